"""As-of and time range joins that avoid materializing matching row pairs.

Both sides are unioned and sorted by time, and each probe row's result comes from running event totals.
The cost is that of a sort, regardless of how many events are in range of a probe.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.functions.times import MICROSECOND, day_of, epoch_micros, to_micros
from blotter.operators.joins import join_lookup
from blotter.operators.unions import union_all

LookbackWindows = Mapping[str, timedelta]


def with_lookback_stats(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    spans: LookbackWindows,
    latest: Column,
    busy: Column,
) -> DataFrame:
    """Enrich each probe with statistics over strictly earlier events with the same key.

    Both sides must have the `keys` and `time` columns. Each entry in `spans` adds a column counting
    the events within that lookback window. The `latest` column is the maximum of the `latest`
    expression over all earlier events, so that expression should have the timestamp as its first field.
    Hot keys, selected by the `busy` predicate, are split across tasks at the cost of extra shuffles.
    """
    events = events.select(*keys, time, latest.alias("latest"))
    return union_all(
        _lookback_single_window(
            probes.filter(~busy), events.filter(~busy), keys, time, spans
        ),
        _lookback_by_day(probes.filter(busy), events.filter(busy), keys, time, spans),
    )


def _lookback_single_window(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    spans: LookbackWindows,
) -> DataFrame:
    """Compute lookback stats in one window per key, subtracting running counts to avoid recomputing sliding frames."""
    time_window = Window.partitionBy(*keys).orderBy("_micros")

    def aggregate_older_than(span: timedelta, agg_expr: Column) -> Column:
        return agg_expr.over(
            time_window.rangeBetween(Window.unboundedPreceding, -to_micros(span) - 1)
        )

    prior_count = aggregate_older_than(timedelta(), F.count("_event"))
    stat_exprs = {
        name: prior_count - aggregate_older_than(span, F.count("_event"))
        for name, span in spans.items()
    }
    stat_exprs["latest"] = aggregate_older_than(timedelta(), F.max("latest"))
    combined_df = union_all(
        probes, events.withColumn("_event", F.lit(True))
    ).withColumn("_micros", epoch_micros(time))
    return (
        combined_df.withColumns(stat_exprs)
        .filter("_event is null")
        .select(*probes.columns, *stat_exprs)
    )


def _lookback_by_day(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    spans: LookbackWindows,
) -> DataFrame:
    """Compute lookback stats from running sums of deltas: +1 when an event enters a window and -1 when it exits."""

    def build_delta(
        timestamp: Column, changes: Mapping[str, int], latest_value: Column
    ) -> Column:
        delta_exprs = [F.lit(changes.get(name, 0)).alias(name) for name in spans]
        return F.struct(
            timestamp.alias(time), *delta_exprs, latest_value.alias("latest")
        )

    entry_delta = build_delta(F.col(time), dict.fromkeys(spans, 1), F.col("latest"))
    exit_deltas = [
        build_delta(F.col(time) + span, {name: -1}, F.lit(None))
        for name, span in spans.items()
    ]
    deltas = union_all(
        events.select(*keys, F.inline(F.array(entry_delta, *exit_deltas))),
        probes.select(*keys, time, F.lit(True).alias("asked")),
    )
    agg_exprs = {name: F.sum(name) for name in spans} | {"latest": F.max("latest")}
    stats_df = _compute_prior_totals(deltas, keys, time, agg_exprs).fillna(
        0, list(spans)
    )
    return join_lookup(probes, stats_df, [*keys, time])


def _compute_prior_totals(
    deltas: DataFrame, keys: Sequence[str], time: str, agg_exprs: dict[str, Column]
) -> DataFrame:
    """Evaluate `agg_exprs` over a key's earlier deltas at each probe timestamp (flagged by `asked`).

    Deltas are pre-aggregated per timestamp, then sorted within (key, day) partitions.
    """
    partial_aggs = [
        F.bool_or("asked").alias("asked"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    ]

    def aggregate_preceding(
        df: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_totals = df.withColumns(
            {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
        )
        return running_totals.filter("asked").drop("asked")

    timestamp_totals = (
        deltas.groupBy(*keys, time).agg(*partial_aggs).withColumn("day", day_of(time))
    )
    # Totals carried over from prior days have a null timestamp, so they sort first within each day.
    carryover_totals = aggregate_preceding(
        timestamp_totals.groupBy(*keys, "day").agg(*partial_aggs), keys, "day"
    )
    return aggregate_preceding(
        union_all(timestamp_totals, carryover_totals), [*keys, "day"], time
    ).drop("day")


def explode_days_in_range(time: str, tolerance: timedelta) -> Column:
    """Generate one row for each day that overlaps the range `time` +/- `tolerance`."""
    return F.explode(
        F.sequence(day_of(F.col(time) - tolerance), day_of(F.col(time) + tolerance))
    )


def match_nearby_events(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    id_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Return the probes that have events with the same key at most `tolerance` before or after them.

    `nearby` is the distinct count of `id_col` among those events, and `earliest` is their minimum
    (`time`, `id_col`). A single task sorts each key's distinct timestamps, so `keys` should include
    a day: the probe's own day, and each day from `explode_days_in_range` for events.
    """
    # The sweep runs backward in time, so the last event to enter the range is the earliest.
    # To count each ID once, an event exits as soon as an earlier event with the same ID enters.
    previous_time = F.lag(time).over(Window.partitionBy(*keys, id_col).orderBy(time))
    events = events.withColumn(
        "leaves",
        F.greatest(F.col(time) - (tolerance + MICROSECOND), previous_time + tolerance),
    )
    entry_delta = (F.col(time) + tolerance, F.lit(1), F.col(id_col))
    exit_delta = (F.col("leaves"), F.lit(-1), F.lit(None))
    deltas = union_all(
        events.select(
            *keys,
            F.stack(F.lit(2), *entry_delta, *exit_delta).alias(
                time, "change", "entering"
            )
        ),
        probes.select(*keys, time, F.lit(True).alias("asked")),
    )
    timestamp_totals = deltas.groupBy(*keys, time).agg(
        F.bool_or("asked").alias("asked"),
        F.sum("change").alias("change"),
        F.min("entering").alias("entering"),
    )

    sweep_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(time))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    entering_event = F.when(
        F.col("entering").isNotNull(),
        named_struct(**{time: F.col(time) - tolerance, id_col: F.col("entering")}),
    )
    stats_df = timestamp_totals.select(
        *keys,
        time,
        "asked",
        F.sum("change").over(sweep_window).alias("nearby"),
        F.min(entering_event).over(sweep_window).alias("earliest")
    )
    return join_lookup(
        probes, stats_df.filter("asked and nearby > 0").drop("asked"), [*keys, time]
    )
