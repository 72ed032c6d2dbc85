"""Jobs that read log files and write reports.

``daily_reports`` is the end-to-end job: read the access log (from the
backup location only when the primary can't be read), parse it once, and
write each day's top-N URLs and top-N visitors as two CSV reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import parse, ranking
from accesslens.plans.requests import top_urls_per_day
from accesslens.sources import logfiles
from accesslens.sources.reports import read_csv_report, write_csv_report
from accesslens.sources.tables import ACCESS_LINES, MIRROR_LINES, spread, table_path
from accesslens.workspace import fresh_dir

# The two daily reports and the request column each one ranks.
REPORT_KEYS = {"urls": "url", "visitors": "host"}
URL_REPORT_SCHEMA = "day DATE, url STRING, hits BIGINT, rnk INT"
HOST_REPORT_SCHEMA = "day DATE, host STRING, hits BIGINT, rnk INT"


def log_locations(folder: str) -> list[str]:
    """Where the log-line table is kept, in order of preference."""
    return [table_path(folder, ACCESS_LINES), table_path(folder, MIRROR_LINES)]


def read_log_table(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Every row of the first location that exists and can be read."""
    return logfiles.read_first_available(spark, locations, "parquet")


def log_table_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The primary log-line table, or the backup when the primary is missing."""
    return read_log_table(spark, log_locations(folder))


def write_url_report(spark: SparkSession, folder: str, out: str | None = None, n: int = 2) -> DataFrame:
    """Write the top-``n`` URL report as one CSV file with a header and
    return the file read back.  ``out`` defaults to a new folder under the
    session's shared checkpoint folder."""
    target = out or fresh_dir(spark, "url-report")
    report = top_urls_per_day(spark, folder, n)
    write_csv_report(report, target, order_by=ranking.report_order("day", "url"))
    return read_csv_report(spark, target, URL_REPORT_SCHEMA)


def run_daily_reports(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    n: int = 2,
    *,
    tz: str = "UTC",
    column: str = "line",
) -> dict[str, str]:
    """Parse ``lines`` once and write the URL and visitor reports as CSV to
    ``out_dir``/urls and ``out_dir``/visitors; returns the two paths.

    One parse feeds both reports: a single aggregation counts (report, day,
    key) for both, and one ranking keeps the top ``n`` of every report and
    day.  Only that small ranked table is persisted to serve the two writes,
    and it is released in any case, also when a write fails.
    """
    parsed = parse.parse_log(spread(lines.select(column)), column=column, tz=tz)
    counts = ranking.hits_by_report(parsed, REPORT_KEYS)
    ranked = ranking.keep_top(counts, measure="hits", n=n, group=["report", "day"])
    ranked = ranked.persist(StorageLevel.MEMORY_AND_DISK)
    base = out_dir.rstrip("/")
    paths = {report: f"{base}/{report}" for report in REPORT_KEYS}
    try:
        for report, key in REPORT_KEYS.items():
            rows = ranked.where(F.col("report") == report).select("day", F.col("key").alias(key), "hits", "rnk")
            write_csv_report(rows, paths[report], order_by=ranking.report_order("day", key))
    finally:
        ranked.unpersist()
    return paths


def read_daily_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Both written reports as one table: report, day, key, hits, rnk."""
    urls = read_csv_report(spark, paths["urls"], URL_REPORT_SCHEMA).select(
        F.lit("urls").alias("report"), "day", F.col("url").alias("key"), "hits", "rnk"
    )
    hosts = read_csv_report(spark, paths["visitors"], HOST_REPORT_SCHEMA).select(
        F.lit("visitors").alias("report"), "day", F.col("host").alias("key"), "hits", "rnk"
    )
    return urls.unionByName(hosts)


def daily_reports(spark: SparkSession, folder: str, out: str | None = None, n: int = 2) -> DataFrame:
    """End-to-end: log lines -> parse once -> two CSV reports; returns both reports
    read back.  When the primary location is missing or holds damaged data, the
    reports are made from the backup."""
    target = out or fresh_dir(spark, "daily-reports")

    def report(location: str) -> dict[str, str]:
        return run_daily_reports(spark, spark.read.parquet(location), target, n)

    return read_daily_reports(spark, logfiles.first_usable(log_locations(folder), report)[1])
