"""Replay stored tables through a streaming job to run it on historical data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_divide
from blotter.scratch import new_scratch_path
from blotter.sources import folders
from blotter.sources.tables import Table
from blotter.streaming.job import StreamJob

# A delivery may have fewer files than there are cores, and Parquet files can be split only at row group boundaries.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 * 1024 * 1024)}


def replay(job: StreamJob, data_dir: str, num_deliveries: int = 3) -> DataFrame:
    """Replay all input rows through `job`, unchanged, in `num_deliveries` batches and return its result.

    The job restarts from its checkpoint for each delivery, as a scheduled job would.
    """
    spark = job.spark
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/outbox"
    landing_dir = f"{replay_dir}/inbox"
    for dataset in job.inputs:
        df = _assign_delivery_numbers(dataset.load(spark, data_dir), num_deliveries)
        Table(dataset.table(staging_dir).path, options=_SMALL_ROW_GROUPS).append(
            df, partition_by=["delivery"]
        )
    for delivery in range(num_deliveries):
        for dataset in job.inputs:
            source, target = (
                f"{dataset.table(root).path}/delivery={delivery}"
                for root in (staging_dir, landing_dir)
            )
            if folders.exists(spark, source):
                folders.move(spark, source, target)
        job.catch_up(landing_dir)
    return job.result()


def _assign_delivery_numbers(df: DataFrame, num_deliveries: int) -> DataFrame:
    """Split each file into contiguous row ranges, so that rows arrive in roughly their stored order."""
    row_index = F.col("_metadata.row_index").alias("position")
    max_index = df.select(row_index).agg(F.max("position")).first()[0] or 0
    return df.withColumn(
        "delivery", floor_divide(row_index, max_index // num_deliveries + 1)
    )
