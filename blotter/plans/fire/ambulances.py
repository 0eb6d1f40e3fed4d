"""Models for planning the ambulance service."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.places import has_valid_coordinates
from blotter.functions.times import timestamp_literal
from blotter.models.centres import fit_centres
from blotter.models.regression import CategoricalRegression
from blotter.plans.records import RESPONSE_KEY, is_ambulance, responses
from blotter.scratch import checkpoint

TRANSPORT_MODEL = CategoricalRegression(
    main=["call_type", "priority"], context=["watch", "station_area"]
)
HOURS_PER_WATCH = 6


def compute_standby_posts(calls: DataFrame, num_posts: int = 12) -> DataFrame:
    """Cluster ambulance response locations into standby posts and count the responses nearest to each."""
    geolocated_responses = responses(calls).filter(
        is_ambulance() & has_valid_coordinates()
    )
    return fit_centres(geolocated_responses, num_posts).withColumnsRenamed(
        {"centre": "post", "members": "responses"}
    )


def transport_probabilities(calls: DataFrame, train_before: date) -> DataFrame:
    """Train on ambulance responses before `train_before` and predict hospital transport probability for later ones.

    The model uses only features available when the call is received.
    """
    trips = (
        responses(calls)
        .filter(is_ambulance())
        .select(
            *RESPONSE_KEY,
            "call_type",
            "priority",
            "station_area",
            F.floor(F.hour("received_timestamp") / HOURS_PER_WATCH).alias("watch"),
            F.col("hospital_timestamp").isNotNull().alias("transported"),
            (F.col("received_timestamp") < timestamp_literal(train_before)).alias(
                "is_earlier"
            ),
        )
    )
    trips = checkpoint(trips)
    scored = TRANSPORT_MODEL.probabilities(
        trips.filter("is_earlier"), "transported", trips.filter("not is_earlier")
    )
    return scored.select(
        *RESPONSE_KEY, "transported", F.col("prediction").alias("probability")
    )
