"""Regular series of counts.

A series has the columns `keys`, an index (a month index or a date) and the count `y`. It has at
most one row per month or day, so the calendar bounds every window here, whatever the data's size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import widen_integer
from blotter.functions.times import day_of, month_index, month_label


def monthly_counts(
    rows: DataFrame, keys: Sequence[str], time: str, distinct: str | None = None
) -> DataFrame:
    """Per key and `month` of `time`, the number of rows, or of values of the column `distinct`."""
    return _count_by_group(
        rows.filter(F.col(time).isNotNull()),
        [*keys, month_index(time).alias("month")],
        distinct,
    )


def count_by_day(
    rows: DataFrame, keys: Sequence[str], time: str, distinct: str | None = None
) -> DataFrame:
    """Per key and `day` of `time`, the number of rows, or of values of the column `distinct`."""
    return _count_by_group(
        rows.filter(F.col(time).isNotNull()),
        [*keys, day_of(time).alias("day")],
        distinct,
    )


def _count_by_group(rows: DataFrame, groups: list, distinct: str | None) -> DataFrame:
    return rows.groupBy(*groups).agg(
        (F.count_distinct(distinct) if distinct else F.count("*")).alias("y")
    )


def with_month_label(series: DataFrame) -> DataFrame:
    """`series` with its month index spelled out as `month_year`, in the same place."""
    return series.withColumn("month", month_label("month")).withColumnRenamed(
        "month", "month_year"
    )


def last_active_index(series: DataFrame, index: str) -> Column:
    """The last index at which any key has a count, as a scalar subquery.

    It depends on `y`, so it shares the shuffle behind `series` instead of scanning the input again.
    """
    return series.agg(F.max(F.when(F.col("y") > 0, F.col(index)))).scalar()


def fill_gaps(
    series: DataFrame, keys: Sequence[str], index: str, through: Column | None = None
) -> DataFrame:
    """Add zero rows for a key's missing indexes, from its first to its last, or on to `through`."""
    values = [name for name in series.columns if name not in {*keys, index}]
    following = F.lead(index).over(Window.partitionBy(*keys).orderBy(index))
    end = F.col(index) if through is None else F.greatest(index, through)
    spread = series.withColumn("_until", F.coalesce(following - 1, end)).select(
        *keys,
        F.posexplode(F.sequence(index, "_until")).alias("_offset", index),
        *values,
    )
    zeroed = {
        name: F.when(F.col("_offset") == 0, F.col(name)).otherwise(0) for name in values
    }
    return spread.withColumns(zeroed).drop("_offset")


def with_future_months(
    series: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Add the `horizon` months after each key's last one, with a null `y`."""
    is_last = F.col("month") == F.max("month").over(Window.partitionBy(*keys))
    spread = series.withColumn(
        "_ahead", F.when(is_last, horizon).otherwise(0)
    ).withColumn("_step", F.explode(F.sequence(F.lit(0), "_ahead")))
    return spread.select(
        *keys,
        (F.col("month") + F.col("_step")).alias("month"),
        F.when(F.col("_step") == 0, F.col("y")).alias("y"),
    )


def trim_series(
    series: DataFrame, keys: Sequence[str], head: int, tail: int
) -> DataFrame:
    """Number each key's months from 1 in `position`, and drop the first `head` and the last `tail`."""
    whole = Window.partitionBy(*keys)
    numbered = series.withColumns(
        {
            "position": F.row_number().over(whole.orderBy("month")),
            "_length": F.count("*").over(whole),
        }
    )
    return numbered.filter(
        F.col("position").between(head + 1, F.col("_length") - tail)
    ).drop("_length")


def lagged_value(keys: Sequence[str], months: int) -> Column:
    """In a gap-free monthly series, `y` as it was `months` before."""
    return F.lag("y", months).over(Window.partitionBy(*keys).orderBy("month"))


def collect_ordered_values(index: str) -> Column:
    """An aggregate that gives a key's counts as one array, for models that recurse through time."""
    return F.sort_array(F.collect_list(F.struct(index, "y")))["y"]


def compute_diff_autocorrelation(
    series: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Per key and `lag`, the `autocorrelation` of a gap-free series' monthly changes, from so many `pairs`."""
    whole = Window.partitionBy(*keys)
    lags = range(1, max_lag + 1)
    centred = series.withColumn(
        "change", F.col("y") - lagged_value(keys, 1)
    ).withColumn("z", F.col("change") - F.avg("change").over(whole))
    products = centred.select(
        *keys,
        F.sum(F.col("z") * F.col("z")).over(whole).alias("squares"),
        F.array(
            *[F.col("z") * F.lag("z", lag).over(whole.orderBy("month")) for lag in lags]
        ).alias("products"),
    )
    return (
        products.select(
            *keys, "squares", F.posexplode("products").alias("offset", "product")
        )
        .groupBy(*keys, (F.col("offset") + 1).alias("lag"))
        .agg(
            F.count("product").alias("pairs"),
            F.try_divide(F.sum("product"), F.max("squares")).alias("autocorrelation"),
        )
    )


def decompose(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split a gap-free monthly series into `trend`, `seasonal` and `remainder`.

    This is the classical decomposition: the trend is the centred 2x12 moving average, which is
    unknown for the first and last six months.
    """
    in_order = Window.partitionBy(*keys).orderBy("month")
    outer = in_order.rowsBetween(-6, 6)
    inner = in_order.rowsBetween(-5, 5)
    trend = F.when(
        F.count("*").over(outer) == 13,
        (F.sum("y").over(outer) + F.sum("y").over(inner)) / 24,
    )
    detrended = F.col("y") - F.col("trend")
    return (
        series.withColumn("trend", trend)
        .withColumn(
            "seasonal",
            F.avg(detrended).over(Window.partitionBy(*keys, F.col("month") % 12)),
        )
        .withColumn("remainder", detrended - F.col("seasonal"))
    )


def detect_spikes(
    series: DataFrame, keys: Sequence[str], days: int, deviations: int
) -> DataFrame:
    """The days whose count lies more than `deviations` standard deviations above the `days` before.

    Missing days count as zero. The test is made in whole numbers, so that a count exactly on the
    limit is never a spike.
    """
    in_order = Window.partitionBy(*keys).orderBy(F.unix_date("day"))
    baseline = in_order.rangeBetween(-days, -1)
    sums = series.withColumns(
        {
            "_age": F.datediff("day", F.min("day").over(in_order)),
            "_sum": F.coalesce(F.sum("y").over(baseline), F.lit(0)),
            "_squares": F.coalesce(
                F.sum(widen_integer("y") * F.col("y")).over(baseline), F.lit(0)
            ),
        }
    )
    excess = widen_integer(F.col("y") * days - F.col("_sum"))
    spread = F.col("_squares") * days - widen_integer("_sum") * F.col("_sum")
    is_spike = (
        (F.col("_age") >= days)
        & (excess > 0)
        & (excess * excess > spread * deviations**2)
    )
    return sums.filter(is_spike).select(
        *series.columns,
        (F.col("_sum") / days).alias("baseline_mean"),
        (F.sqrt(spread) / days).alias("baseline_sd"),
    )
