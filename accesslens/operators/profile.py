"""Missing-value profiles of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.missing import looks_missing


def missing_value_profile(frame: DataFrame) -> DataFrame:
    """One row with, per input column (same name and order), the number of
    rows whose value looks missing (see :func:`looks_missing`).

    A single global aggregate: each task counts its rows and only one partial
    row per task is shuffled.  No rows give one row of zeros.
    """
    counts = [F.count_if(looks_missing(F.col(f"`{c}`"))).alias(c) for c in frame.columns]
    filled = [F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in frame.columns]
    return frame.agg(*counts).select(*filled)
