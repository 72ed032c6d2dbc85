"""Jobs over the raw log lines of a data folder and their delivery manifest."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import clf
from accesslens.operators import compare, deliveries, parse, profile, sharing
from accesslens.sources.tables import ACCESS_LINES, LOG_DELIVERIES, MIRROR_LINES, read_table, spread


def access_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered log lines at the primary location."""
    return read_table(spark, folder, ACCESS_LINES)


def mirror_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered log lines at the backup location."""
    return read_table(spark, folder, MIRROR_LINES)


def log_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The delivery manifest: one row per delivered file copy."""
    return read_table(spark, folder, LOG_DELIVERIES)


def parse_access_log(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Typed requests from every primary log line with a usable timestamp."""
    return parse.parse_log(spread(access_lines(spark, folder).select("line")), tz=tz)


def parse_access_log_in_local_days(spark: SparkSession, folder: str, tz: str = "America/New_York") -> DataFrame:
    """The parsed primary log with days that begin at the site's local midnight."""
    return parse_access_log(spark, folder, tz)


def pseudonymize_access_log(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """The primary log with hosts and user names behind pseudonyms, for sharing.

    Pass the same ``secret`` to get the same pseudonyms in another run; without
    one, a random secret is used once and forgotten."""
    lines = access_lines(spark, folder).select("file", "line_no", "delivery_id", "line")
    return sharing.pseudonymize(lines, secret or secrets.token_hex(32))


def request_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-looking values per field of the parsed primary log."""
    return profile.missing_value_profile(parse_access_log(spark, folder))


def _line_triples(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    cols = ["file", "line_no", "line"]
    return access_lines(spark, folder).select(*cols), mirror_lines(spark, folder).select(*cols)


def diff_primary_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (file, line_no, line) the two locations do not share, as multisets."""
    left, right = _line_triples(spark, folder)
    return compare.table_diff(left, right)


def compare_primary_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the two locations hold the same rows, and by how many they differ."""
    left, right = _line_triples(spark, folder)
    return compare.tables_equal(left, right)


def dedupe_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every (file, line_no), from its earliest delivery."""
    return deliveries.first_copies(access_lines(spark, folder))


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's received lines against the count its sender declared."""
    return deliveries.validate_deliveries(
        log_deliveries(spark, folder), access_lines(spark, folder), mirror_lines(spark, folder)
    )


def assemble_complete_files(spark: SparkSession, folder: str) -> DataFrame:
    """One complete copy of every file, primary when whole, else the best copy."""
    return deliveries.assemble_complete_files(
        log_deliveries(spark, folder), access_lines(spark, folder), mirror_lines(spark, folder)
    )


def reconcile_primary_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Per file held at both locations: lines that match, differ, or exist on one side."""
    return deliveries.reconcile_locations(access_lines(spark, folder), mirror_lines(spark, folder))


def server_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per edge server and UTC day of arrival: deliveries, lines, and the
    lines the parse can't read.

    The manifest has one row per delivery; it is broadcast when its
    estimated size allows, so a delivery holding many lines does not load
    one task of a shuffle join."""
    lines = spread(access_lines(spark, folder).select("delivery_id", "received_at", "line"))
    marked = lines.select(
        "delivery_id",
        F.to_date("received_at").alias("day"),
        clf.epoch_seconds(F.col("line")).isNull().alias("__unparsed"),
    )
    servers = log_deliveries(spark, folder).select("delivery_id", "server")
    health = marked.join(servers, "delivery_id").groupBy("server", "day").agg(
        F.countDistinct("delivery_id").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("__unparsed").alias("unparsed"),
    )
    return health.withColumn("unparsed_share", (F.col("unparsed") / F.col("lines")).cast("double"))
