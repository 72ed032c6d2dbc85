"""Turning raw access-log lines into typed requests.

One ``select`` of built-in column expressions (see
:mod:`accesslens.functions.clf`) reads every field; there is no per-row
Python.  Rows whose line has no parseable timestamp are dropped from the
request table and can be set aside, with the reason, by
:func:`unparsed_lines`, so that no line disappears silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import clf

# The typed request table, in order.
REQUEST_COLUMNS = ("host", "ident", "auth_user", "day", "method", "url", "protocol", "status", "bytes")


def request_fields(line_column: str = "line", tz: str = "UTC") -> list:
    """Column expressions for the nine request fields of a line column."""
    line = F.col(line_column)
    tokens = clf.request_tokens(line)
    return [
        clf.host(line).alias("host"),
        clf.ident(line).alias("ident"),
        clf.auth_user(line).alias("auth_user"),
        clf.day(line, tz).alias("day"),
        F.get(tokens, 0).alias("method"),
        F.get(tokens, 1).alias("url"),
        F.get(tokens, 2).alias("protocol"),
        clf.status(line).alias("status"),
        clf.size(line).alias("bytes"),
    ]


def parse_log(
    lines: DataFrame,
    *,
    column: str = "line",
    tz: str = "UTC",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Typed requests from a table of log lines, one row per line that has a
    usable timestamp; repeated lines give repeated rows.

    ``keep`` names input columns to carry in front of the request columns
    (for example ``file``, ``line_no``, ``delivery_id``).  ``day`` is the
    calendar date, in time zone ``tz``, of the timestamp instant.
    """
    parsed = lines.select(*[F.col(c) for c in keep], *request_fields(column, tz))
    return parsed.where(F.col("day").isNotNull())


def unparsed_lines(
    lines: DataFrame,
    *,
    column: str = "line",
    keep: Sequence[str] = (),
) -> DataFrame:
    """The rows :func:`parse_log` drops, with a ``reason``: ``'blank'`` for
    an empty or all-blank line, ``'no_timestamp'`` otherwise.

    Together with :func:`parse_log` every input row is accounted for once.
    """
    line = F.col(column)
    dropped = lines.where(clf.epoch_seconds(line).isNull())
    reason = F.when(clf.is_blank(line), F.lit("blank")).otherwise(F.lit("no_timestamp"))
    return dropped.select(*[F.col(c) for c in keep], line.alias(column), reason.alias("reason"))


def parse_with_status(
    lines: DataFrame,
    *,
    column: str = "line",
    tz: str = "UTC",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every input row with its request fields and a ``reason`` that is NULL
    for a parsed line and 'blank' or 'no_timestamp' for a dropped one.

    One pass over the lines serves both the request table and the
    quarantine; split it with ``reason IS NULL``.
    """
    line = F.col(column)
    reason = (
        F.when(F.col("day").isNotNull(), F.lit(None).cast("string"))
        .when(clf.is_blank(line), F.lit("blank"))
        .otherwise(F.lit("no_timestamp"))
    )
    return lines.select(*[F.col(c) for c in keep], line.alias(column), *request_fields(column, tz)).withColumn(
        "reason", reason
    )


def drop_undated(fields: DataFrame) -> DataFrame:
    """The nine request columns of extracted fields, without rows that have
    no day."""
    return fields.select(*REQUEST_COLUMNS).where(F.col("day").isNotNull())


def with_outcome(marked: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows of :func:`parse_with_status` laid out for one write that holds
    both the request table and the quarantine: ``outcome`` is 'requests' or
    'quarantine'; request fields are kept for parsed rows, the line for
    dropped ones."""
    dropped = F.col("reason").isNotNull()
    outcome = F.when(dropped, F.lit("quarantine")).otherwise(F.lit("requests"))
    fields = [F.when(~dropped, F.col(c)).alias(c) for c in REQUEST_COLUMNS]
    return marked.select(
        *keep, F.when(dropped, F.col("line")).alias("line"), *fields, "reason", outcome.alias("outcome")
    )
