"""Predicates and cleaning for free text, with explicit null handling and case sensitivity."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions import ColumnOrName, as_column


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that `text` is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_not_in(
    text: ColumnOrName, values: Iterable[str], keep_null: bool = False
) -> Column:
    """Check that `text` is not in `values`. Nulls pass if `keep_null` is set."""
    text = as_column(text)
    not_in_values = ~text.isin(*values)
    return not_in_values | text.isNull() if keep_null else not_in_values


def contains_phrase(
    text: ColumnOrName, phrase: str, ignore_case: bool = False
) -> Column:
    """Check whether `text` contains `phrase`. `ignore_case` applies to ASCII letters only."""
    text = as_column(text)
    return (
        text.rlike(f"(?i){re.escape(phrase)}") if ignore_case else text.contains(phrase)
    )


def normalise_spaces(text: ColumnOrName) -> Column:
    """Collapse repeated spaces and trim leading and trailing spaces."""
    return F.trim(F.regexp_replace(text, " {2,}", " "))
