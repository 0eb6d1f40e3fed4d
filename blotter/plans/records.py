"""Shared filters, keys and deduplication rules for offences, thefts, responses and requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName
from blotter.functions.text import contains_phrase, is_not_in
from blotter.functions.times import parse_time
from blotter.operators.versions import get_latest_versions

# Police record categories that are not crimes.
NON_CRIME_CATEGORIES = ("NON-CRIMINAL", "SECONDARY CODES", "WARRANTS")
# The theft category, and the description phrases that identify the two types of car crime.
THEFT_CATEGORY = "LARCENY/THEFT"
CAR_CRIME_PHRASES = {"stolen": "STOLEN AUTOMOBILE", "theft": "THEFT FROM LOCKED AUTO"}
# The `unit_type` value for ambulances.
AMBULANCE_UNIT_TYPE = "MEDIC"

OFFENCE_KEY = ["offence_id"]
RESPONSE_KEY = ["call_number", "unit_id"]
REQUEST_KEY = ["unique_key"]


def is_crime(keep_uncategorised: bool = False) -> Column:
    return is_not_in("category", NON_CRIME_CATEGORIES, keep_null=keep_uncategorised)


def car_crime_conditions(ignore_case: bool = False) -> dict[str, Column]:
    """Return the 'stolen' and 'theft' predicates, which match on the description regardless of category."""
    return {
        name: contains_phrase("descript", phrase, ignore_case)
        for name, phrase in CAR_CRIME_PHRASES.items()
    }


def is_theft(ignore_case: bool = False) -> Column:
    """Return a predicate that matches thefts from locked cars."""
    return (F.col("category") == THEFT_CATEGORY) & car_crime_conditions(ignore_case)[
        "theft"
    ]


def is_ambulance() -> Column:
    return F.col("unit_type") == AMBULANCE_UNIT_TYPE


def offences(incidents: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return deduplicated offences with `offence_id` and `columns`.

    Rows for the same offence are exact duplicates, so it is safe to filter and project before the shuffle.
    """
    return incidents.select("offence_id", *columns).distinct()


def responses(calls: DataFrame) -> DataFrame:
    """Return the latest response record for each call and unit."""
    return get_latest_versions(calls, RESPONSE_KEY, "updated_timestamp")


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return the latest version of each service request."""
    return get_latest_versions(requests, REQUEST_KEY, "updated_date")


def get_dated_requests(requests: DataFrame) -> DataFrame:
    """Return each request's latest version with a parsed `created` timestamp, dropping those without a valid one."""
    return get_latest_requests(
        requests.withColumn("created", parse_time("created_date"))
    ).filter("created is not null")
