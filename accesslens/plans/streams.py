"""Streaming jobs over a data folder: the stored tables are the stream source.

Each job streams the table's Parquet files through its micro-batch logic
into a fresh state folder under the shared checkpoint folder and returns the
final stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.sources import store
from accesslens.sources.tables import ACCESS_LINES, REQUEST_RECORDS, table_path
from accesslens.streaming import jobs
from accesslens.workspace import fresh_dir


def stream_ingest_requests(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the primary log through parse-and-quarantine; return the request table."""
    path = state or fresh_dir(spark, "stream-ingest")
    jobs.ingest_requests(spark, table_path(folder, ACCESS_LINES), path)
    return jobs.read_ingested_requests(spark, path)


def stream_top_urls_per_day(spark: SparkSession, folder: str, state: str | None = None, n: int = 2) -> DataFrame:
    """Stream the primary log, keeping each day's top URLs current; return the ranking."""
    path = state or fresh_dir(spark, "stream-top-urls")
    return jobs.read_top_urls(spark, jobs.track_top_urls(spark, table_path(folder, ACCESS_LINES), path, n))


def stream_hourly_hits(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream the primary log into hourly counts with a 24-hour lateness bound."""
    path = state or fresh_dir(spark, "stream-hourly")
    paths = jobs.count_hours(spark, table_path(folder, ACCESS_LINES), path)
    return jobs.read_hour_counts(spark, paths["counts"])


def stream_upsert_request_records(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream request records into the table keyed by request id; return it."""
    path = state or fresh_dir(spark, "stream-upsert")
    table = jobs.upsert_records(spark, table_path(folder, REQUEST_RECORDS), f"{path}/table", path)
    return store.read_keyed(spark, table, jobs.RECORD_SCHEMA)


def stream_visit_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream request records into per-host visits, emitted when they end."""
    path = state or fresh_dir(spark, "stream-visits")
    visits = jobs.visit_sessions(spark, table_path(folder, REQUEST_RECORDS), path)
    return store.read_or_empty(spark, jobs.VISIT_SCHEMA, visits)


def stream_not_found_alerts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Stream request records; return the alerts on bursts of 'not found' responses."""
    path = state or fresh_dir(spark, "stream-alerts")
    return jobs.read_alerts(spark, jobs.alert_on_misses(spark, table_path(folder, REQUEST_RECORDS), path))
