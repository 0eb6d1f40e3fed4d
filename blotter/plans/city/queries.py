"""Entry points for running the city-wide reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.city import events, places
from blotter.scratch import new_scratch_path, store
from blotter.sources.datasets import FIRE_CALLS, POLICE_INCIDENTS, SERVICE_REQUESTS
from blotter.sources.tables import Table


def _load_stores(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        dataset.load(spark, data_dir)
        for dataset in (POLICE_INCIDENTS, FIRE_CALLS, SERVICE_REQUESTS)
    ]


def unified_city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write offences, fire calls and service requests to one event table, and return it."""
    events_df = events.build_city_events(*_load_stores(spark, data_dir))
    target = Table(new_scratch_path(spark, "city_events"))
    target.replace(events_df, partition_by=["dataset"])
    return target.read(spark, events_df.schema).select(events_df.columns)


def fill_missing_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an address directory, use it to impute missing neighborhoods and coordinates, and write the events."""
    events_df = events.build_city_events(
        *_load_stores(spark, data_dir),
        events.LOCATION_COLUMNS + places.COORDINATE_COLUMNS,
    )
    event_locations = store(places.normalize_event_locations(events_df))
    output_dir = new_scratch_path(spark, "places")
    imputed_df = places.impute_event_locations(
        event_locations,
        Table(f"{output_dir}/directory").publish(
            places.build_address_directory(event_locations)
        ),
    )
    target = Table(f"{output_dir}/events")
    target.replace(imputed_df)
    return target.read(spark, imputed_df.schema)


def neighborhood_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count police incidents, fire calls and service requests per neighborhood and month."""
    return events.compute_monthly_demand(*_load_stores(spark, data_dir))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's distinct address count, per year and overall, from stored sketches."""
    sketches = events.build_address_sketches(
        events.union_city_records(*_load_stores(spark, data_dir))
    )
    return events.estimate_distinct_addresses(
        Table(new_scratch_path(spark, "address_summaries")).publish(sketches)
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which addresses account for a significant share of each service's records."""
    return events.estimate_frequent_addresses(
        events.union_city_records(*_load_stores(spark, data_dir))
    )
