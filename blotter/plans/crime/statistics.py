"""Crime statistics by year, street, address and incident. Offences are deduplicated before counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import percent, percent_change
from blotter.functions.places import extract_street_names
from blotter.functions.text import is_non_empty
from blotter.operators.baskets import compute_co_occurrence
from blotter.operators.ranking import get_top_items
from blotter.plans.records import car_crime_conditions, is_crime, is_theft, offences


def compute_yearly_trends(incidents: DataFrame) -> DataFrame:
    """Compute each category's volume, share and rank within each year, and its year-over-year change."""
    crimes = incidents.filter(is_crime() & F.col("incident_ts").isNotNull())
    counts = (
        offences(
            crimes, F.year("incident_ts").alias("year"), "category", "incident_number"
        )
        .groupBy("year", "category")
        .agg(
            F.count("*").alias("offences"),
            F.count_distinct("incident_number").alias("incidents"),
        )
    )
    year_window = Window.partitionBy("year")
    prior_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return counts.withColumns(
        {
            "share_pct": percent("offences", F.sum("offences").over(year_window)),
            "rank": F.rank().over(year_window.orderBy(F.desc("offences"))),
            "change_pct": percent_change(
                "offences", F.max("offences").over(prior_year_window)
            ),
        }
    )


def count_crimes_by_street(incidents: DataFrame) -> DataFrame:
    """Count offences, thefts and stolen cars per street; an intersection counts towards both streets.

    Offences are pre-aggregated by address, so each address is parsed only once.
    """
    incidents_with_address = incidents.filter(is_non_empty("address"))
    address_counts = (
        offences(
            incidents_with_address,
            "address",
            is_theft().alias("theft"),
            car_crime_conditions()["stolen"].alias("stolen"),
        )
        .groupBy("address")
        .agg(
            F.count("*").alias("offences"),
            F.count_if("theft").alias("thefts"),
            F.count_if("stolen").alias("stolen"),
        )
    )
    return (
        address_counts.withColumn("street", F.explode(extract_street_names("address")))
        .groupBy("street")
        .agg(*[F.sum(name).alias(name) for name in ("offences", "thefts", "stolen")])
        .withColumn("theft_pct", percent("thefts", "offences"))
    )


def get_top_categories_by_address(incidents: DataFrame, n: int = 3) -> DataFrame:
    """Return the `n` most frequent categories per address, with their shares of that address's offences."""
    valid_incidents = incidents.filter(
        is_non_empty("address") & F.col("category").isNotNull()
    )
    return (
        get_top_items(
            offences(valid_incidents, "address", "category"), ["address"], "category", n
        )
        .withColumnsRenamed({"count": "offences", "total_count": "address_offences"})
        .withColumn("share_pct", percent("offences", "address_offences"))
    )


def compute_category_cooccurrence(incidents: DataFrame) -> DataFrame:
    """Count category pairs that co-occur in an incident and compute their `lift` (observed / expected frequency)."""
    return compute_co_occurrence(incidents, "incident_number", "category").toDF(
        "category_a", "category_b", "together", "incidents_a", "incidents_b", "lift"
    )
