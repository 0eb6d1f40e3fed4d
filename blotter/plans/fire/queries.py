"""Entry points for running the fire service reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.fire import ambulances, call_types, operations
from blotter.plans.loads.feeds import CALL_FEED
from blotter.scratch import new_scratch_path
from blotter.sources.datasets import FIRE_CALLS, WAREHOUSE_CALLS
from blotter.sources.tables import Table


def monthly_top_call_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly fire call job and return its stored report of the most frequent call type per month."""
    target = Table(new_scratch_path(spark, "top_call_type"))
    return call_types.run_call_type_report(spark, FIRE_CALLS.table(data_dir), target)


def refresh_top_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call type report, then refresh only the months affected by new warehouse calls."""
    existing_calls = FIRE_CALLS.load(spark, data_dir)
    report = call_types.IncrementalCallTypeReport(
        spark, new_scratch_path(spark, "refreshed_call_types")
    )
    report.apply(1, existing_calls)
    report.apply(
        2,
        CALL_FEED.pending(
            WAREHOUSE_CALLS.load(spark, data_dir),
            existing_calls,
            CALL_FEED.mark(existing_calls),
        ),
    )
    return (
        report.read().withColumn("refreshed", F.col("increment") == 2).drop("increment")
    )


def first_arrival_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-unit response time statistics per station area and year."""
    return operations.compute_first_arrival_stats(FIRE_CALLS.load(spark, data_dir))


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 travel times for each unit type, per year and overall."""
    return operations.estimate_travel_time_percentiles(FIRE_CALLS.load(spark, data_dir))


def peak_busy_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent unit responses per station area and day."""
    return operations.compute_peak_concurrent_responses(
        FIRE_CALLS.load(spark, data_dir)
    )


def unit_monthly_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's monthly utilization (share of time spent on calls)."""
    return operations.compute_unit_utilization(FIRE_CALLS.load(spark, data_dir))


def daily_call_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station area's call volume spiked above its trailing four-week baseline."""
    return operations.detect_call_spikes(FIRE_CALLS.load(spark, data_dir))


def ambulance_post_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ambulance response locations into twelve standby posts."""
    return ambulances.compute_standby_posts(FIRE_CALLS.load(spark, data_dir))


def hospital_transport_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict hospital transport probability for ambulance responses from 2019 onward, training on earlier ones."""
    return ambulances.transport_probabilities(
        FIRE_CALLS.load(spark, data_dir), train_before=date(2019, 1, 1)
    )
