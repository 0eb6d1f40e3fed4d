"""Temporal and spatial patterns of thefts from locked cars. Offences are deduplicated before counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import percent
from blotter.functions.places import has_valid_coordinates
from blotter.functions.text import is_non_empty
from blotter.functions.times import DAY, SECOND, elapsed
from blotter.operators.graphs import label_grid_regions
from blotter.operators.joins import join_lookup
from blotter.operators.skew import is_hot_key
from blotter.operators.timeline import with_lookback_stats
from blotter.plans.records import get_dated_requests, is_theft, offences


def build_week_hour_profile(incidents: DataFrame) -> DataFrame:
    """Compute each district's theft count, share and ratio to the citywide share for all 168 hours of the week."""
    slot_cols = ["day_of_week", "hour"]
    valid_thefts = incidents.filter(is_theft()).filter(
        "district is not null and incident_ts is not null"
    )
    thefts_with_slot = valid_thefts.withColumns(
        {"day_of_week": F.dayofweek("incident_ts"), "hour": F.hour("incident_ts")}
    )
    counts = (
        offences(thefts_with_slot, "district", *slot_cols)
        .groupBy("district", *slot_cols)
        .count()
    )

    district_grid = (
        counts.groupBy("district")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.struct(*slot_cols), "count"))
            ).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn("day_of_week", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn(
            "thefts",
            F.coalesce(F.try_element_at("counts", F.struct(*slot_cols)), F.lit(0)),
        )
        .withColumn("share_pct", percent("thefts", "total"))
    )
    # The city profile has at most 168 rows, so the unpartitioned window and the broadcast are both safe.
    city_profile = counts.groupBy(*slot_cols).agg(F.sum("count").alias("count"))
    city_profile = city_profile.select(
        *slot_cols,
        percent("count", F.sum("count").over(Window.partitionBy())).alias("city_pct")
    )
    return district_grid.join(F.broadcast(city_profile), slot_cols, "left").select(
        "district",
        *slot_cols,
        "thefts",
        "share_pct",
        F.try_divide("share_pct", "city_pct").alias("city_ratio")
    )


def compute_repeat_theft_stats(incidents: DataFrame) -> DataFrame:
    """For each theft, compute the time since the previous one at its address and the prior 30- and 365-day counts."""
    thefts = _get_thefts_with_address(incidents)
    lookbacks = {"thefts_30d": 30 * DAY, "thefts_365d": 365 * DAY}
    is_hot_address = is_hot_key(incidents.filter(is_theft()), ["address"])
    history = with_lookback_stats(
        thefts,
        thefts,
        ["address"],
        "incident_ts",
        lookbacks,
        latest=F.col("incident_ts"),
        busy=is_hot_address,
    )
    seconds_since_last = elapsed("latest", "incident_ts", SECOND).alias(
        "seconds_since_last"
    )
    return history.select(
        "offence_id", "address", "incident_ts", seconds_since_last, *lookbacks
    )


def compute_prior_request_stats(incidents: DataFrame, requests: DataFrame) -> DataFrame:
    """For each theft, return its address's prior 30-day service request count and latest prior request of any age."""
    addresses = (
        incidents.filter(is_theft()).select("address").union(requests.select("address"))
    )
    history = with_lookback_stats(
        probes=_get_thefts_with_address(incidents).withColumnRenamed(
            "incident_ts", "at"
        ),
        events=get_dated_requests(requests)
        .filter(is_non_empty("address"))
        .withColumnRenamed("created", "at"),
        keys=["address"],
        time="at",
        spans={"requests_30d": 30 * DAY},
        latest=F.struct("at", "unique_key", "category"),
        busy=is_hot_key(addresses, ["address"]),
    )
    return history.select(
        "offence_id",
        "requests_30d",
        F.col("latest.unique_key").alias("last_request_key"),
        F.col("latest.category").alias("last_request_category"),
    )


def _get_thefts_with_address(incidents: DataFrame) -> DataFrame:
    valid_thefts = incidents.filter(
        is_theft() & is_non_empty("address") & F.col("incident_ts").isNotNull()
    )
    return offences(valid_thefts, "address", "incident_ts")


def find_hot_spots(
    incidents: DataFrame, cells_per_degree: int = 1000, min_thefts: int = 10
) -> DataFrame:
    """Return grid cells with at least `min_thefts`, each labelled with its hot spot (connected component).

    A hot spot is identified by its cell with the smallest y, then x.
    """
    y, x = (
        F.floor(F.col(axis) * cells_per_degree).cast("int")
        for axis in ("latitude", "longitude")
    )
    dense_cells = (
        offences(
            incidents.filter(is_theft() & has_valid_coordinates()),
            y.alias("y"),
            x.alias("x"),
        )
        .groupBy("y", "x")
        .agg(F.count("*").alias("thefts"))
        .filter(F.col("thefts") >= min_thefts)
    )
    labelled_cells = label_grid_regions(dense_cells)
    min_cell = F.min(F.struct("y", "x"))
    hot_spots = labelled_cells.groupBy("region").agg(
        min_cell["y"].alias("spot_y"),
        min_cell["x"].alias("spot_x"),
        F.count("*").alias("spot_cells"),
        F.sum("thefts").alias("spot_thefts"),
    )
    return join_lookup(labelled_cells, hot_spots, ["region"]).drop("region")
