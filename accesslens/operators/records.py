"""Versioned request records: exact re-sends, corrections and validation.

The application tier re-sends some records unchanged and some later with a
correction and a later ``logged_at``.  Analyses count each request once, in
its latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "request_id"
VERSION = "logged_at"


def latest_versions(records: DataFrame, *, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows sharing key and version are identical, so the pick is determined.
    This is a group-by on the key with ``max_by`` over the other columns, which
    sorts the records by key.  Select only the columns a query needs before
    calling it; they are all that is sorted and crosses the shuffle.
    """
    others = [c for c in records.columns if c not in (key, version)]
    if not others:
        return records.groupBy(key).agg(F.max(version).alias(version)).select(*records.columns)
    payload = F.struct(*[F.col(f"`{c}`") for c in others])
    picked = records.groupBy(key).agg(
        F.max(version).alias(version),
        F.max_by(payload, F.col(version)).alias("__row"),
    )
    return picked.select(*[F.col(f"__row.`{c}`").alias(c) if c in others else F.col(c) for c in records.columns])


def distinct_versions(records: DataFrame) -> DataFrame:
    """Records without exact re-sent copies: one row per distinct row, all
    columns compared, NULL equal to NULL."""
    return records.dropDuplicates()


# Validation rules in the order they are checked; the first failing rule
# names the reason.
def _rules() -> list[tuple[str, object]]:
    return [
        ("no_host", F.col("host").isNull() | (F.col("host") == "")),
        ("no_time", F.col("ts").isNull()),
        ("no_url", F.col("url").isNull() | (F.col("url") == "")),
        ("bad_status", F.col("status").isNull() | ~F.col("status").between(100, 599)),
        ("bad_bytes", F.coalesce(F.col("bytes") < 0, F.lit(False))),
    ]


def failure_reason():
    """Column with the first rule a record breaks, NULL when it passes."""
    expr = None
    for name, broken in reversed(_rules()):
        expr = F.when(broken, F.lit(name)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def with_failure_reason(records: DataFrame, *, keys: Sequence[str] = (KEY, VERSION)) -> DataFrame:
    """Each distinct (request_id, logged_at) version with ``reason``."""
    versions = records.dropDuplicates(list(keys))
    return versions.withColumn("reason", failure_reason())
