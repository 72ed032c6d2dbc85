"""Jobs that expose each step of the log parse on its own, for every line of
the primary log: one field extraction per job, the undated-row filter, the
key filter of the reports and the unfiltered daily ranking.

Each extraction keeps ``file`` and ``line_no`` so a value can be traced to
its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import clf
from accesslens.operators import parse, ranking
from accesslens.plans.logs import access_lines
from accesslens.sources.tables import spread


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(access_lines(spark, folder).select("file", "line_no", "line"))


def _extract(spark: SparkSession, folder: str, **fields) -> DataFrame:
    line = F.col("line")
    return _lines(spark, folder).select("file", "line_no", *[make(line).alias(name) for name, make in fields.items()])


def extract_host(spark: SparkSession, folder: str) -> DataFrame:
    """The client host of every line (first run of non-blank characters)."""
    return _extract(spark, folder, host=clf.host)


def extract_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The identity and authenticated user of every line."""
    return _extract(spark, folder, ident=clf.ident, auth_user=clf.auth_user)


def extract_day(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC day of every line's timestamp; NULL when it has none."""
    return _extract(spark, folder, day=lambda line: clf.day(line))


def extract_request(spark: SparkSession, folder: str) -> DataFrame:
    """Method, url and protocol of every line's request."""
    return _extract(
        spark,
        folder,
        method=lambda line: F.get(clf.request_tokens(line), 0),
        url=lambda line: F.get(clf.request_tokens(line), 1),
        protocol=lambda line: F.get(clf.request_tokens(line), 2),
    )


def extract_status(spark: SparkSession, folder: str) -> DataFrame:
    """The response status of every line."""
    return _extract(spark, folder, status=clf.status)


def extract_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """The response size of every line."""
    return _extract(spark, folder, bytes=clf.size)


def drop_undated(spark: SparkSession, folder: str) -> DataFrame:
    """All extracted fields, keeping the lines that have a day."""
    fields = _lines(spark, folder).select(*parse.request_fields())
    return parse.drop_undated(fields)


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(day, url) of the parsed requests that have a url."""
    return ranking.drop_null_keys(parse.parse_log(_lines(spark, folder)), "url")


def rank_within_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every (day, url) of the parsed log with its hits and rank, uncut."""
    hits = ranking.daily_hits(parse.parse_log(_lines(spark, folder)), "url")
    return ranking.rank_within_day(hits)
