"""The test for a value that looks missing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a text value as missing; matching is case-sensitive.
MISSING_MARKERS = ("NULL", "null")


def looks_missing(value: Column) -> Column:
    """True when the value is NULL, its text form is empty, or its text form
    contains one of ``MISSING_MARKERS``.

    Non-text columns are judged by their text form, so a number or a
    timestamp only counts when it is NULL.  The comparison runs on the string
    cast, which keeps ANSI mode from rejecting ``'' = <number>``.
    """
    text = value.cast("string")
    marked = F.lit(False)
    for marker in MISSING_MARKERS:
        marked = marked | text.contains(marker)
    return F.coalesce(text.isNull() | (text == F.lit("")) | marked, F.lit(True))
