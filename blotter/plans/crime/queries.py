"""Entry points for running the crime reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.crime import car_crime, statistics, theft_patterns
from blotter.plans.crime.car_crime import REPORT_YEAR
from blotter.scratch import new_scratch_path
from blotter.sources.datasets import POLICE_INCIDENTS, SERVICE_REQUESTS
from blotter.sources.tables import Table

# The first Friday with a full year of prior police records, and the last Friday in the dataset.
FIRST_FRIDAY = date(2004, 1, 2)
LAST_FRIDAY = date(2018, 5, 11)


def crime_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly incident job and return its output table of three car crime analyses."""
    target = Table(new_scratch_path(spark, "crime_analysis"))
    return car_crime.run_crime_analysis(
        spark, POLICE_INCIDENTS.table(data_dir), target, LAST_FRIDAY
    )


def monthly_auto_crime_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stolen cars and thefts from locked cars as shares of all crimes per month."""
    return car_crime.compute_monthly_shares(POLICE_INCIDENTS.load(spark, data_dir))


def yearly_auto_crime_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stolen cars and thefts from locked cars as shares of all crimes per year."""
    return car_crime.compute_yearly_shares(POLICE_INCIDENTS.load(spark, data_dir))


def auto_crime_shares_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both car crime shares for the report year, rounded to whole percentages."""
    return car_crime.compute_shares_for_year(
        POLICE_INCIDENTS.load(spark, data_dir), REPORT_YEAR
    )


def crime_share_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute car crime shares by district and year, with subtotals and a grand total."""
    return car_crime.compute_share_subtotals(POLICE_INCIDENTS.load(spark, data_dir))


def report_definition_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly car crime counts under the strict and loose definitions."""
    return car_crime.compare_definitions(POLICE_INCIDENTS.load(spark, data_dir))


def weekday_top_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five numbered streets by thefts from cars for each weekday in the report year."""
    return car_crime.get_top_streets(
        POLICE_INCIDENTS.load(spark, data_dir), REPORT_YEAR
    ).orderBy("dayOfWeek")


def weekday_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five addresses by thefts from cars for each weekday in the report year."""
    return car_crime.get_top_addresses(
        POLICE_INCIDENTS.load(spark, data_dir), REPORT_YEAR
    ).orderBy("dayOfWeek")


def hourly_thefts_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts from cars by hour of day, starting one year before the last Friday in the dataset."""
    return car_crime.count_trailing_hourly_thefts(
        POLICE_INCIDENTS.load(spark, data_dir), LAST_FRIDAY
    ).orderBy("hour")


def hourly_thefts_for_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thefts from cars by hour of day in the report year."""
    return car_crime.count_hourly_thefts_for_year(
        POLICE_INCIDENTS.load(spark, data_dir), REPORT_YEAR
    ).orderBy("hour")


def weekly_trailing_hour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing-year hourly distribution of thefts from cars as of each historical Friday."""
    return car_crime.count_trailing_hourly_thefts_by_week(
        POLICE_INCIDENTS.load(spark, data_dir), FIRST_FRIDAY, LAST_FRIDAY
    )


def yearly_crime_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, share, rank and year-over-year change for each crime category."""
    return statistics.compute_yearly_trends(POLICE_INCIDENTS.load(spark, data_dir))


def street_crime_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offences and car crimes per street, across all of its addresses."""
    return statistics.count_crimes_by_street(POLICE_INCIDENTS.load(spark, data_dir))


def address_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent offence categories per address."""
    return statistics.get_top_categories_by_address(
        POLICE_INCIDENTS.load(spark, data_dir)
    )


def offence_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of offence categories."""
    return statistics.compute_category_cooccurrence(
        POLICE_INCIDENTS.load(spark, data_dir)
    )


def district_week_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's weekday-by-hour distribution of thefts from cars with the citywide distribution."""
    return theft_patterns.build_week_hour_profile(
        POLICE_INCIDENTS.load(spark, data_dir)
    )


def repeat_thefts_at_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each theft from a car, compute the recency and frequency of prior thefts at the same address."""
    return theft_patterns.compute_repeat_theft_stats(
        POLICE_INCIDENTS.load(spark, data_dir)
    )


def requests_before_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each theft from a car, summarise prior service requests at the same address."""
    incidents = POLICE_INCIDENTS.load(spark, data_dir)
    requests = SERVICE_REQUESTS.load(spark, data_dir)
    return theft_patterns.compute_prior_request_stats(incidents, requests)


def theft_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with many thefts from cars into hot spots of arbitrary shape."""
    return theft_patterns.find_hot_spots(POLICE_INCIDENTS.load(spark, data_dir))
