"""Fire service response times, station workload and unit utilization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import percent
from blotter.functions.times import (
    DAY,
    SECOND,
    elapsed,
    to_micros,
    month_index,
    month_label,
)
from blotter.operators.intervals import daily_coverage, daily_peak_concurrency
from blotter.operators.quantiles import exact_percentiles
from blotter.operators.series import count_by_day, detect_spikes
from blotter.operators.sketches import estimate_quantiles
from blotter.operators.versions import get_first_row_per_key
from blotter.plans.records import responses

BUSY_INTERVAL_COLUMNS = ("dispatch_timestamp", "available_timestamp")


def compute_first_arrival_stats(calls: DataFrame) -> DataFrame:
    """Compute the mean and 90th percentile of first-unit response time per station area and year."""
    valid_arrivals = responses(calls).filter("on_scene_timestamp >= received_timestamp")
    response_times = get_first_row_per_key(
        valid_arrivals, ["call_number"], "on_scene_timestamp", "unit_id"
    ).select(
        "station_area",
        F.year("received_timestamp").alias("year"),
        elapsed("received_timestamp", "on_scene_timestamp", SECOND).alias("wait"),
    )
    summary = exact_percentiles(
        response_times,
        ["station_area", "year"],
        "wait",
        {"p90_seconds": 90},
        interpolate=False,
    )
    return summary.drop("rows").withColumnsRenamed(
        {"n": "calls", "mean": "mean_seconds"}
    )


def estimate_travel_time_percentiles(calls: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 travel times per unit type and year; a null year marks the all-years rollup."""
    trips = calls.filter("on_scene_timestamp >= dispatch_timestamp").select(
        "unit_type",
        F.year("dispatch_timestamp").alias("year"),
        elapsed("dispatch_timestamp", "on_scene_timestamp", SECOND).alias("seconds"),
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return estimate_quantiles(trips, "unit_type", "year", "seconds", quantiles)


def compute_peak_concurrent_responses(calls: DataFrame) -> DataFrame:
    """Compute peak concurrent responses per station area and day, and when the peak was first reached."""
    station_responses = responses(calls).filter("station_area is not null")
    return daily_peak_concurrency(
        station_responses, ["station_area"], *BUSY_INTERVAL_COLUMNS
    ).withColumnRenamed("peak", "peak_responses")


def compute_unit_utilization(calls: DataFrame) -> DataFrame:
    """Compute busy time and utilization percentage per unit and month, counting overlapping time once."""
    monthly_coverage = (
        daily_coverage(responses(calls), ["unit_id"], *BUSY_INTERVAL_COLUMNS)
        .groupBy("unit_id", F.last_day("day").alias("last_day"))
        .agg(F.sum("covered").alias("covered"))
    )
    return monthly_coverage.select(
        "unit_id",
        month_label(month_index("last_day")).alias("month_year"),
        (F.col("covered") / to_micros(SECOND)).alias("busy_seconds"),
        percent("covered", F.dayofmonth("last_day") * to_micros(DAY)).alias("busy_pct"),
    )


def count_daily_station_calls(calls: DataFrame) -> DataFrame:
    """Count distinct calls per station area and day."""
    station_calls = calls.filter("station_area is not null")
    return count_by_day(
        station_calls, ["station_area"], "received_timestamp", distinct="call_number"
    )


def detect_call_spikes(
    calls: DataFrame, baseline_days: int = 28, num_stddevs: int = 3, min_calls: int = 3
) -> DataFrame:
    """Find days when a station area had at least `min_calls` and volume spiked above its trailing baseline."""
    spikes = detect_spikes(
        count_daily_station_calls(calls), ["station_area"], baseline_days, num_stddevs
    )
    return spikes.filter(F.col("y") >= min_calls).withColumnRenamed("y", "calls")
