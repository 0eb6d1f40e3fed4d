"""Car crime analyses by frequency, location and time. Input rows are not deduplicated."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName
from blotter.functions.numbers import floor_divide, percent, round_half_even
from blotter.functions.places import NUMBERED_STREET_PATTERN, extract_numbered_street
from blotter.functions.text import is_non_empty
from blotter.functions.times import in_year, in_lookback_window
from blotter.operators.ranking import collect_ranked_items, get_top_items
from blotter.operators.shares import (
    count_by_condition,
    compute_conditional_shares,
    count_sum_exprs,
    with_percentages,
)
from blotter.operators.unions import union_with_tag
from blotter.plans.records import (
    CAR_CRIME_PHRASES,
    car_crime_conditions,
    is_crime,
    is_theft,
)
from blotter.sources.datasets import POLICE_INCIDENTS
from blotter.sources.tables import Table

# Defaults for the reporting year, top-N ranking size and lookback window length.
REPORT_YEAR = 2016
TOP_STREETS = 5
TRAILING_DAYS = 365


@dataclass(frozen=True)
class CrimeDefinition:
    """Rules for counting car crimes: whether to include uncategorised records and whether to ignore case."""

    keep_uncategorised: bool
    ignore_case: bool


STRICT = CrimeDefinition(keep_uncategorised=False, ignore_case=False)
LOOSE = CrimeDefinition(keep_uncategorised=True, ignore_case=True)


def compute_shares_by(
    incidents: DataFrame,
    group_cols: Sequence[ColumnOrName],
    definition: CrimeDefinition,
) -> DataFrame:
    crimes = incidents.filter(is_crime(definition.keep_uncategorised))
    return compute_conditional_shares(
        crimes, group_cols, car_crime_conditions(definition.ignore_case)
    )


def compute_monthly_shares(
    incidents: DataFrame, definition: CrimeDefinition = STRICT
) -> DataFrame:
    """Return monthly counts of stolen cars and thefts from cars, and their percentages of all crimes."""
    group_cols = [
        F.year("incident_ts").alias("year"),
        F.month("incident_ts").alias("month"),
    ]
    return compute_shares_by(incidents, group_cols, definition)


def compute_yearly_shares(
    incidents: DataFrame, definition: CrimeDefinition = STRICT
) -> DataFrame:
    """Return yearly counts of stolen cars and thefts from cars, and their percentages of all crimes."""
    return compute_shares_by(
        incidents, [F.year("incident_ts").alias("year")], definition
    )


def compute_shares_for_year(
    incidents: DataFrame, year: int, definition: CrimeDefinition = LOOSE
) -> DataFrame:
    """Return the shares of stolen cars and thefts from cars in `year`, rounded to whole percentages.

    The result has a single row, or is empty if the year has no crimes.
    """
    shares = compute_shares_by(
        incidents.filter(in_year("incident_ts", year)), [], definition
    )
    return shares.select(
        [
            round_half_even(f"{name}_pct").alias(f"{name}_pct")
            for name in CAR_CRIME_PHRASES
        ]
    )


def compute_share_subtotals(incidents: DataFrame) -> DataFrame:
    """Return car crime shares by district and year, by district, by year and overall.

    Uses the strict definition. The `level` column identifies each row's grouping set.
    """
    group_cols = ["district", F.year("incident_ts").alias("year")]
    counts = count_by_condition(
        incidents.filter(is_crime()), group_cols, car_crime_conditions()
    )
    level = F.lit(["district_year", "district", "year", "all"])[F.grouping_id()]
    totals = counts.cube("district", "year").agg(
        level.alias("level"), *count_sum_exprs(CAR_CRIME_PHRASES)
    )
    return with_percentages(totals, CAR_CRIME_PHRASES).select(
        "level", "district", "year", "total_count", "stolen_pct", "theft_pct"
    )


def compare_definitions(incidents: DataFrame) -> DataFrame:
    """Return yearly counts of crimes, stolen cars and thefts under the strict and loose definitions."""

    def build_count_expr(metric: str, definition: CrimeDefinition) -> Column:
        conditions = {"total": F.lit(True)} | car_crime_conditions(
            definition.ignore_case
        )
        return F.count_if(is_crime(definition.keep_uncategorised) & conditions[metric])

    count_exprs = [
        build_count_expr(metric, definition).alias(f"{label}_{metric}")
        for metric in ("total", *CAR_CRIME_PHRASES)
        for label, definition in (("strict", STRICT), ("loose", LOOSE))
    ]
    dated_crimes = incidents.filter(
        is_crime(keep_uncategorised=True) & F.col("incident_ts").isNotNull()
    )
    return dated_crimes.groupBy(F.year("incident_ts").alias("year")).agg(*count_exprs)


def get_top_streets(
    incidents: DataFrame,
    year: int,
    n: int = TOP_STREETS,
    pattern: str = NUMBERED_STREET_PATTERN,
    drop_unmatched: bool = False,
) -> DataFrame:
    """Return the top `n` numbered streets by theft count per weekday, with the total for those streets only.

    Matching is case-sensitive, and the year filter includes the first instant of the next year. Addresses
    that do not match `pattern` are grouped and ranked as the street '', unless `drop_unmatched` is set.
    """
    street_col = extract_numbered_street("address", pattern)
    thefts = incidents.filter(
        is_theft() & in_year("incident_ts", year, include_end=True)
    )
    if drop_unmatched:
        thefts = thefts.filter(is_non_empty(street_col))
    return _rank_streets_by_weekday(thefts, street_col, n, total=F.sum("count"))


def get_top_addresses(
    incidents: DataFrame, year: int, n: int = TOP_STREETS
) -> DataFrame:
    """Return the top `n` full addresses by theft count per weekday, with the total across all addresses.

    Theft matching is case-insensitive.
    """
    thefts = incidents.filter(is_theft(ignore_case=True) & in_year("incident_ts", year))
    return _rank_streets_by_weekday(
        thefts, F.col("address"), n, total=F.max("total_count")
    )


def _rank_streets_by_weekday(
    thefts: DataFrame, street_col: Column, n: int, total: Column
) -> DataFrame:
    weekday_streets = thefts.select(
        F.dayofweek("incident_ts").alias("dayOfWeek"), street_col.alias("street")
    )
    return (
        get_top_items(weekday_streets, ["dayOfWeek"], "street", n)
        .groupBy("dayOfWeek")
        .agg(
            collect_ranked_items("street").alias("topStreets"),
            total.alias("totalThefts"),
        )
    )


def count_trailing_hourly_thefts(
    incidents: DataFrame, as_of: date | None = None, days: int = TRAILING_DAYS
) -> DataFrame:
    """Count thefts by hour of day, starting `days` days before `as_of` (default: today), with no upper bound."""
    return _count_by_hour(
        incidents.filter(is_theft() & in_lookback_window("incident_ts", days, as_of))
    )


def count_hourly_thefts_for_year(incidents: DataFrame, year: int) -> DataFrame:
    """Count thefts by hour of day for one calendar year, using case-insensitive matching."""
    return _count_by_hour(
        incidents.filter(is_theft(ignore_case=True) & in_year("incident_ts", year))
    )


def _count_by_hour(thefts: DataFrame) -> DataFrame:
    return thefts.groupBy(F.hour("incident_ts").alias("hour")).count()


def count_trailing_hourly_thefts_by_week(
    incidents: DataFrame, start_date: date, end_date: date, days: int = TRAILING_DAYS
) -> DataFrame:
    """Count thefts by hour in the `days` days before each weekly `as_of` date from `start_date` to `end_date`.

    Thefts are pre-aggregated by the range of weeks whose lookback windows contain them, so only the
    aggregated counts are exploded per week.
    """
    day_offset = F.datediff("incident_ts", F.lit(start_date))
    first_week = F.greatest(floor_divide(day_offset, 7) + 1, F.lit(0))
    last_week = F.least(
        floor_divide(day_offset + days, 7),
        F.lit((end_date - start_date) // timedelta(weeks=1)),
    )
    counts = (
        incidents.filter(
            is_theft() & in_lookback_window("incident_ts", days, start_date)
        )
        .groupBy(
            first_week.alias("first_week"),
            last_week.alias("last_week"),
            F.hour("incident_ts").alias("hour"),
        )
        .count()
        .filter("first_week <= last_week")
        .withColumn("week", F.explode(F.sequence("first_week", "last_week")))
        .groupBy(
            F.date_add(F.lit(start_date), (F.col("week") * 7).cast("int")).alias(
                "as_of"
            ),
            "hour",
        )
        .agg(F.sum("count").alias("count"))
    )
    return counts.withColumn(
        "share_pct", percent("count", F.sum("count").over(Window.partitionBy("as_of")))
    )


def run_crime_analysis(
    spark: SparkSession,
    source: Table,
    target: Table,
    as_of: date | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run the weekly incident job and return the result read back from `target`.

    Overwrites `target` with the union of the monthly, weekday and hourly reports, tagged by the `report` column.
    """
    target.require_apart_from(spark, source)
    incidents = POLICE_INCIDENTS.only(
        "category", "descript", "incident_ts", "address"
    ).read(spark, source)
    reports = {
        "monthly": compute_monthly_shares(incidents),
        "weekday": get_top_streets(incidents, year),
        "hourly": count_trailing_hourly_thefts(incidents, as_of),
    }
    combined_reports = union_with_tag("report", reports)
    key_cols = ["report", "year", "month", "dayOfWeek", "hour"]
    return target.publish(
        combined_reports.select(*key_cols, *combined_reports.drop(*key_cols).columns)
    )
