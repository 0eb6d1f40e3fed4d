"""Data profiling for table columns and JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.documents import json_type, with_json_object
from blotter.functions.numbers import percent
from blotter.functions.times import format_timestamp
from blotter.operators.unions import union_all
from blotter.scratch import materialize_with_metrics

# Initial and maximum number of nesting levels flattened per pass. The depth doubles after each pass.
_FIRST_LEVELS, _MOST_LEVELS = 2, 16


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null, blank and exact distinct counts and its most frequent value in one scan.

    Ties for the most frequent value go to the earliest timestamp or the smallest string.
    """
    dtypes = dict(df.dtypes)

    def to_value_struct(name: str) -> Column:
        is_timestamp = dtypes[name] == "timestamp_ntz"
        return F.struct(
            F.lit(name).alias("column_name"),
            (F.lit(None) if is_timestamp else F.col(name)).cast("string").alias("text"),
            (F.col(name) if is_timestamp else F.lit(None))
            .cast("timestamp_ntz")
            .alias("time"),
        )

    value_counts = (
        df.select(F.inline(F.array(*map(to_value_struct, columns))))
        .groupBy("column_name", "text", "time")
        .count()
    )
    # Zero-count placeholders keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    has_value = F.col("text").isNotNull() | F.col("time").isNotNull()
    top_value = F.min(F.when(has_value, F.struct(-F.col("count"), "text", "time")))

    def count_or_zero(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    return (
        union_all(value_counts, placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(count_or_zero(~has_value)).alias("null_count"),
            F.sum(count_or_zero(F.trim("text") == "")).alias("blank_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.coalesce(top_value["text"], format_timestamp(top_value["time"])).alias(
                "top_value"
            ),
            F.max(count_or_zero(has_value)).alias("top_count"),
        )
    )


def profile_documents(df: DataFrame, json_col: str) -> DataFrame:
    """Compute the count and percentage of JSON objects containing each field `path` and `json_type`.

    Nested objects are flattened to any depth; arrays are not traversed. Documents are parsed once and
    grouped by schema, and only one sample per schema is flattened.
    """
    schema_samples = (
        with_json_object(df.select(F.col(json_col).alias("body")), "body", "value")
        .groupBy(F.sha2(F.schema_of_variant("value"), 256).alias("shape"))
        .agg(F.count("value").alias("documents"), F.first("value").alias("value"))
        .filter("documents > 0")
        .withColumn("path", F.lit(None).cast("string"))
    )
    objects, input_metrics = materialize_with_metrics(
        schema_samples, documents=F.sum("documents")
    )
    field_dfs, depth = [], _FIRST_LEVELS
    while True:
        fields, pass_metrics = materialize_with_metrics(
            _flatten_fields(objects, depth), unopened=F.count("value")
        )
        field_dfs.append(fields.drop("value"))
        objects = fields.filter("value is not null")
        depth = min(2 * depth, _MOST_LEVELS)
        if not pass_metrics["unopened"]:
            break
    # Deduplicate because a field name containing a dot can produce the same path twice in one document.
    counts = (
        union_all(*field_dfs)
        .distinct()
        .groupBy("path", "json_type")
        .agg(F.sum("documents").alias("documents"))
    )
    return counts.withColumn(
        "share_pct", percent("documents", F.lit(input_metrics["documents"]))
    )


def _flatten_fields(objects: DataFrame, depth: int) -> DataFrame:
    """Flatten `depth` levels of `objects` into one row per field. Only objects not yet expanded keep a `value`."""
    fields = objects.withColumn("json_type", F.lit(None).cast("string"))
    for _ in range(depth):
        # Emit each object twice: once as an output field and once as a parent to expand.
        parent_values = F.when(F.isnull("value"), F.array("value")).otherwise(
            F.array(F.lit(None), "value")
        )
        parents = fields.select(
            "shape",
            "documents",
            "path",
            "json_type",
            F.explode(parent_values).alias("parent"),
        )
        exploded_df = parents.lateralJoin(
            objects.sparkSession.tvf.variant_explode_outer(F.col("parent").outer())
        )
        is_child = F.isnotnull("key")
        fields = exploded_df.filter(
            is_child | (F.isnull("parent") & F.isnotnull("json_type"))
        ).select(
            "shape",
            "documents",
            F.concat_ws(".", "path", "key").alias("path"),
            F.when(is_child, json_type("value"))
            .otherwise(F.col("json_type"))
            .alias("json_type"),
            F.when(json_type("value") == "object", F.col("value")).alias("value"),
        )
    return fields
