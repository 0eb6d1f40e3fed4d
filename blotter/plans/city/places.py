"""An address directory built from all services' events and used to impute missing locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.functions.places import has_valid_coordinates
from blotter.functions.text import is_non_empty, normalise_spaces
from blotter.operators.joins import join_lookup

COORDINATE_COLUMNS = ("latitude", "longitude")


def normalize_event_locations(events: DataFrame) -> DataFrame:
    """Return each event's normalized address as `place`, with its `neighborhood` and `position` (null if invalid)."""
    return events.select(
        "dataset",
        "event_id",
        F.nullif(normalise_spaces(F.upper("address")), F.lit("")).alias("place"),
        F.when(is_non_empty("neighborhood"), F.col("neighborhood")).alias(
            "neighborhood"
        ),
        F.when(has_valid_coordinates(), F.struct(*COORDINATE_COLUMNS)).alias(
            "position"
        ),
    )


def build_address_directory(event_locations: DataFrame) -> DataFrame:
    """Find each address's most frequent `neighborhood` and `position` independently. Ties go to the smallest value."""
    stacked_values = F.stack(
        F.lit(2), F.col("neighborhood"), F.lit(None), F.lit(None), F.col("position")
    )
    counts = (
        event_locations.filter("place is not null")
        .select("place", stacked_values.alias("neighborhood", "position"))
        .groupBy("place", "neighborhood", "position")
        .count()
    )

    def get_most_frequent(name: str) -> Column:
        return F.min(
            F.when(
                F.isnotnull(name), named_struct(rank=-F.col("count"), value=F.col(name))
            )
        )["value"].alias(name)

    return counts.groupBy("place").agg(
        get_most_frequent("neighborhood"), get_most_frequent("position")
    )


def impute_event_locations(
    event_locations: DataFrame, directory: DataFrame
) -> DataFrame:
    """Fill missing locations from the address directory, tagging each value's source as 'own', 'directory' or 'none'."""
    lookup_df = directory.select(
        "place", F.struct("neighborhood", "position").alias("listed")
    )

    def impute(name: str) -> Column:
        return F.coalesce(name, f"listed.{name}")

    def get_source(name: str) -> Column:
        source = (
            F.when(F.isnotnull(name), "own")
            .when(F.isnotnull(impute(name)), "directory")
            .otherwise("none")
        )
        return source.alias(f"{name}_source")

    return join_lookup(event_locations, lookup_df, ["place"], "left").select(
        "dataset",
        "event_id",
        "place",
        impute("neighborhood").alias("neighborhood"),
        *[
            impute("position")[coordinate].alias(coordinate)
            for coordinate in COORDINATE_COLUMNS
        ],
        get_source("neighborhood"),
        get_source("position"),
    )
