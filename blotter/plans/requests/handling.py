"""Agency request handling reports: resolution times, backlog and state history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import (
    DAY,
    HOUR,
    day_of,
    elapsed,
    timestamp_literal,
    to_micros,
)
from blotter.models.regression import CategoricalRegression
from blotter.models.survival import estimate_survival_curves
from blotter.operators.quantiles import exact_percentiles
from blotter.operators.series import fill_gaps
from blotter.operators.unions import union_all
from blotter.operators.versions import build_validity_periods
from blotter.plans.records import get_dated_requests
from blotter.scratch import store

CLOSING_TIME_MODEL = CategoricalRegression(
    main=["category", "complaint_type", "channel"], context=["neighborhood"]
)


def compute_resolution_times(requests: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of hours to close, per agency and category."""
    keys = ["agency_name", "category"]
    duration = F.when(
        F.col("closed_date") >= F.col("created"), elapsed("created", "closed_date")
    )
    durations_df = get_dated_requests(requests).withColumn("duration", duration)
    return exact_percentiles(
        durations_df, keys, "duration", {"median": 50, "p90": 90}, interpolate=True
    ).select(
        *keys,
        F.col("rows").alias("requests"),
        F.col("n").alias("resolved"),
        *[
            (F.col(stat) / to_micros(HOUR)).alias(f"{stat}_hours")
            for stat in ("mean", "median", "p90")
        ],
    )


def closing_curves(requests: DataFrame) -> DataFrame:
    """Estimate a survival curve per category: the percentage of requests open beyond each number of whole days.

    Using only closed requests would underestimate resolution times. Open requests are therefore
    included, right-censored at the table's latest update.
    """
    last_seen = F.coalesce("closed_date", requests.agg(F.max("updated_date")).scalar())
    observations = (
        get_dated_requests(requests)
        .withColumn("last_seen", last_seen)
        .filter("last_seen >= created")
    )
    durations_df = observations.withColumns(
        {
            "days_open": elapsed("created", "last_seen", DAY).cast("int"),
            "is_closed": F.col("closed_date").isNotNull(),
        }
    )
    still_open_pct = (F.col("surviving") * 100).alias("still_open_pct")
    curves = estimate_survival_curves(
        durations_df, ["category"], "days_open", "is_closed"
    )
    return curves.select(
        "category",
        "days_open",
        "at_risk",
        F.col("ended").alias("closed"),
        still_open_pct,
    )


def compute_daily_backlog(requests: DataFrame) -> DataFrame:
    """Count the requests opened, closed and still open at end of day, per agency and day.

    A request whose close date precedes its creation date is treated as closed on the day it was created.
    """
    open_day = day_of("created")
    close_day = F.when(
        F.col("closed_date").isNotNull(), F.greatest(day_of("closed_date"), open_day)
    )
    events = F.stack(F.lit(2), open_day, F.lit(True), close_day, F.lit(False)).alias(
        "day", "opens"
    )
    daily_counts = (
        get_dated_requests(requests)
        .select("agency_name", events)
        .filter("day is not null")
        .groupBy("agency_name", "day")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy("agency_name").orderBy("day")
    backlog = F.sum(F.col("opened") - F.col("closed")).over(cumulative_window)
    return fill_gaps(daily_counts, ["agency_name"], "day").withColumn(
        "backlog", backlog
    )


def build_state_history(store_df: DataFrame, warehouse_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status, agency and category from both tables.

    The warehouse takes precedence when both tables have a version with the same timestamp.
    """
    version_columns = ["unique_key", "updated_date"]
    state_columns = ["status", "agency_name", "category"]
    all_versions = union_all(
        store_df.select(*version_columns, *state_columns, F.lit(0).alias("precedence")),
        warehouse_df.select(
            *version_columns, *state_columns, F.lit(1).alias("precedence")
        ),
    )
    return build_validity_periods(
        all_versions, *version_columns, state_columns, "precedence"
    )


def closing_time_predictions(requests: DataFrame, train_before: date) -> DataFrame:
    """Predict hours to close for requests created on or after `train_before`, training on those closed before it.

    Durations range from minutes to months, so the linear model is fitted on log duration.
    """
    created = F.col("created")
    closed = F.col("closed_date")
    cutoff = timestamp_literal(train_before)
    features_df = get_dated_requests(requests).select(
        "unique_key",
        *CLOSING_TIME_MODEL.main,
        *CLOSING_TIME_MODEL.context,
        F.when(closed > created, elapsed(created, closed) / to_micros(HOUR)).alias(
            "actual_hours"
        ),
        ((closed > created) & (closed < cutoff)).alias("is_earlier"),
        (created >= cutoff).alias("is_later"),
    )
    features_df = store(features_df)
    train_df = features_df.filter("is_earlier").withColumn(
        "log_hours", F.log("actual_hours")
    )
    predictions = CLOSING_TIME_MODEL.means(
        train_df, "log_hours", features_df.filter("is_later")
    )
    return predictions.select(
        "unique_key", "actual_hours", F.exp("prediction").alias("predicted_hours")
    )
