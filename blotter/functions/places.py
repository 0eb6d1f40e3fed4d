"""Address parsing and coordinate validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName, as_column
from blotter.functions.text import normalise_spaces

# A house number followed by uppercase letters, digits and spaces.
NUMBERED_STREET_PATTERN = r"^\d+\s[A-Z0-9 ]+"
# The prefix before the street name in "27 X AV" and "400 BLOCK OF X ST".
HOUSE_OR_BLOCK_PATTERN = r"^[0-9]+ (BLOCK OF )?"


def extract_numbered_street(
    address: ColumnOrName, pattern: str = NUMBERED_STREET_PATTERN
) -> Column:
    """Extract the leading number and uppercase text ('400 Block of X ST' gives '400 B'), or '' if no match."""
    return F.regexp_extract(address, pattern, 0)


def extract_street_names(address: ColumnOrName) -> Column:
    """Extract the distinct street names in uppercase: one for a house or block, two for an intersection."""
    parts = F.split(F.upper(address), "/")
    names = F.transform(
        parts,
        lambda part: F.regexp_replace(
            normalise_spaces(part), HOUSE_OR_BLOCK_PATTERN, ""
        ),
    )
    return F.array_remove(F.array_distinct(names), "")


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that the coordinates are in range and not (0, 0), the placeholder for an unknown location."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
