"""Jobs that keep stored tables current: request tables partitioned by day,
the latest version of every request record, and daily reports updated as
log deliveries arrive.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import clf
from accesslens.operators import parse, ranking, records, sharing, tracing
from accesslens.plans.files import REPORT_KEYS
from accesslens.plans.logs import access_lines, assemble_complete_files
from accesslens.plans.requests import host_labels, latest_requests, request_records
from accesslens.sources import fs, store
from accesslens.sources.tables import spread, wall_time
from accesslens.workspace import fresh_dir

REQUEST_SCHEMA = (
    "host STRING, ident STRING, auth_user STRING, day DATE, method STRING, url STRING, "
    "protocol STRING, status INT, bytes BIGINT"
)


# --- requests partitioned by day -------------------------------------------------


def store_requests_by_day(lines: DataFrame, target: str, *, tz: str = "UTC") -> None:
    """Parse ``lines`` and write the requests partitioned by day into
    ``target``, replacing only the days the lines cover; rerunning on the
    same lines leaves the table as it was."""
    store.overwrite_partitions(parse.parse_log(spread(lines.select("line")), tz=tz), target, ["day"])


def read_requests_by_day(spark: SparkSession, target: str) -> DataFrame:
    """The stored day-partitioned request table, in request-column order."""
    cols = [c.split()[0] for c in REQUEST_SCHEMA.split(", ")]
    return spark.read.schema(REQUEST_SCHEMA).parquet(target).select(*cols)


def partition_requests_by_day(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store the parsed primary log by day and return the stored table."""
    path = target or fresh_dir(spark, "requests-by-day")
    store_requests_by_day(access_lines(spark, folder), path)
    return read_requests_by_day(spark, path)


# --- one table for both tiers ------------------------------------------------------

_SITE_SCHEMA = (
    "tier STRING, file STRING, line_no BIGINT, request_id BIGINT, ts TIMESTAMP_NTZ, host STRING, ident STRING, "
    "auth_user STRING, method STRING, url STRING, protocol STRING, status INT, bytes BIGINT, line STRING, "
    "reason STRING, day DATE"
)


def store_site_requests(lines: DataFrame, latest: DataFrame, target: str) -> None:
    """Write log lines and the application tier's latest records as one request
    table by day (``outcome=requests``); rows without a usable time go to
    ``outcome=quarantine`` with the reason.  A rerun replaces the table and
    leaves out the visitors erased from it before (:func:`erase_hosts`)."""
    seconds = clf.epoch_seconds(F.col("line"))
    edge = lines.select(
        F.lit("edge").alias("tier"), "file", "line_no", "line", *parse.request_fields("line", "UTC"),
        F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("ts"),
    )
    app = latest.select(F.lit("app").alias("tier"), "request_id", "ts", F.to_date("ts").alias("day"),
                        *[c for c in parse.REQUEST_COLUMNS if c != "day"])
    rows = edge.unionByName(app, allowMissingColumns=True)
    timed = F.col("day").isNotNull()
    rows = rows.withColumns({
        "reason": F.when(~timed, F.when(clf.is_blank(F.col("line")), "blank").otherwise("no_timestamp")),
        "line": F.when(~timed, F.col("line")),
        "outcome": F.when(timed, "requests").otherwise("quarantine"),
    })
    erased = erased_visitors(lines.sparkSession, target)
    if erased is not None:
        rows = rows.join(erased, _visitor_hash() == F.col("visitor"), "left_anti")
    # Few files for a quiet day, several for a busy one.
    rows.hint("rebalance", "day").write.mode("overwrite").partitionBy("outcome", "day").parquet(target)


def read_site_requests(spark: SparkSession, target: str) -> DataFrame:
    """The requests stored by :func:`store_site_requests`."""
    stored = store.read_or_empty(spark, _SITE_SCHEMA, f"{target}/outcome=requests")
    return stored.select("tier", "file", "line_no", "request_id", "ts", "day",
                         *[c for c in parse.REQUEST_COLUMNS if c != "day"])


def consolidate_site_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole site's requests: repaired log files and application records."""
    path = target or fresh_dir(spark, "site-requests")
    store_site_requests(assemble_complete_files(spark, folder), latest_requests(spark, folder), path)
    return read_site_requests(spark, path)


def _visitor_hash() -> Column:
    return F.sha2("host", 256)


def erased_visitors(spark: SparkSession, target: str) -> DataFrame | None:
    """Hashes of the hosts erased from the site's request table at ``target``, or
    None.  They lie beside the table, so that replacing it keeps them."""
    path = f"{target.rstrip('/')}-erased"
    return spark.read.schema("visitor STRING").parquet(path).distinct() if fs.exists(spark, path) else None


def erase_hosts(spark: SparkSession, hosts: DataFrame, target: str) -> int:
    """Delete the requests of ``hosts`` (column ``host``, compared verbatim) from the
    site's request table at ``target``, quarantined lines included; returns how
    many days were rewritten.

    The hosts are first noted, as hashes, so that a rebuilt table leaves them out.
    Then every day that holds one of them gets new files without them.  A run that
    was stopped is finished by calling this again, or, if it was just replacing
    files, by building the table anew.
    """
    noted = hosts.where(F.col("host").isNotNull()).select(_visitor_hash().alias("visitor")).distinct()
    noted.write.mode("append").parquet(f"{target.rstrip('/')}-erased")
    erased = erased_visitors(spark, target)
    site = spark.read.schema(f"{_SITE_SCHEMA}, outcome STRING").parquet(target)
    known = site.select("outcome", "day", _visitor_hash().alias("visitor")).join(erased.withColumn("gone", F.lit(True)), "visitor", "left")
    days = known.groupBy("outcome", "day").agg(F.count("gone").alias("gone"), F.count(F.lit(1)).alias("rows")).where("gone > 0").collect()
    if not days:
        return 0
    # Quarantined rows are those without a day.
    touched = F.col("day").isin([d.day for d in days if d.day])
    if any(d.day is None for d in days):
        touched |= F.col("day").isNull()
    rest = site.where(touched).join(erased, _visitor_hash() == F.col("visitor"), "left_anti")
    store.overwrite_partitions(rest.hint("rebalance", "day"), target, ["outcome", "day"])
    # A day without any other visitor has no rows that could replace its files.
    nothing = site.drop("outcome", "day").limit(0)
    for d in days:
        if d.gone == d.rows:
            nothing.write.mode("overwrite").parquet(f"{target}/outcome={d.outcome}/day={d.day or '__HIVE_DEFAULT_PARTITION__'}")
    return len(days)


def erase_visitors(
    spark: SparkSession, folder: str, target: str | None = None, hosts: Sequence[str] | None = None
) -> DataFrame:
    """Build the site's request table, erase ``hosts`` from it (default: those that a
    honeypot caught) and return what is left."""
    path = target or fresh_dir(spark, "site-requests")
    consolidate_site_requests(spark, folder, path)
    if hosts is None:
        unwanted = host_labels(spark, folder).where("source = 'honeypot'").select("host")
    else:
        unwanted = spark.createDataFrame([(host,) for host in hosts], "host STRING")
    erase_hosts(spark, unwanted, path)
    return read_site_requests(spark, path)


def trace_requests_across_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """For each application request, the edge request of the same visitor and url
    that is nearest in time."""
    site = consolidate_site_requests(spark, folder)
    return tracing.nearest_edge_requests(site.where("tier = 'app'"), site.where("tier = 'edge'"))


def export_access_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the application tier's requests as access-log files by day for
    tools that read those; return the written lines."""
    path = target or fresh_dir(spark, "exported-log")
    sharing.write_log_files(latest_requests(spark, folder), path)
    # Without requests there is no folder of a day, and none to read the day from.
    if not any(name.startswith("day=") for name in fs.list_names(spark, path)):
        return spark.createDataFrame([], "day DATE, line STRING")
    return spark.read.schema("line STRING, day DATE").text(path).select("day", "line")


# --- parse with quarantine ------------------------------------------------------


def store_parsed_and_quarantined(lines: DataFrame, target: str, *, tz: str = "UTC") -> dict[str, str]:
    """Parse ``lines`` once and write two tables beside each other:
    ``requests`` (parsed rows with file, line_no, delivery_id) and
    ``quarantine`` (dropped rows with the line and the reason).

    Both come out of one write partitioned by outcome, so the lines are read
    and parsed once and nothing is cached or sorted, however large the log."""
    keep = ["file", "line_no", "delivery_id"]
    rows = parse.with_outcome(parse.parse_with_status(spread(lines), keep=keep, tz=tz), keep)
    with store.few_partitions(lines.sparkSession):
        rows.write.mode("overwrite").partitionBy("outcome").parquet(target)
    return {"requests": f"{target}/outcome=requests", "quarantine": f"{target}/outcome=quarantine"}


PARSED_SCHEMA = (
    "file STRING, line_no BIGINT, delivery_id BIGINT, line STRING, " + REQUEST_SCHEMA + ", reason STRING"
)


def read_parsed(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The request table written by :func:`store_parsed_and_quarantined`."""
    cols = ["file", "line_no", "delivery_id", *parse.REQUEST_COLUMNS]
    return store.read_or_empty(spark, PARSED_SCHEMA, paths["requests"]).select(*cols)


def read_quarantine(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The quarantine table written by :func:`store_parsed_and_quarantined`."""
    cols = ["file", "line_no", "delivery_id", "line", "reason"]
    return store.read_or_empty(spark, PARSED_SCHEMA, paths["quarantine"]).select(*cols)


def quarantine_unparsed_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse the primary log into a request table and a quarantine table;
    return the quarantine."""
    paths = store_parsed_and_quarantined(access_lines(spark, folder), target or fresh_dir(spark, "parsed"))
    return read_quarantine(spark, paths)


def validate_request_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check every record version; write failing versions (with the first
    reason) to a quarantine table and passing ones to a clean table, in one
    write partitioned by outcome; return the quarantine."""
    base = target or fresh_dir(spark, "validated")
    checked = records.with_failure_reason(request_records(spark, folder))
    outcome = F.when(F.col("reason").isNotNull(), F.lit("quarantine")).otherwise(F.lit("clean"))
    with store.few_partitions(spark):
        checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(base)
    schema = read_table_schema(request_records(spark, folder)) + ", reason STRING"
    failing = store.read_or_empty(spark, schema, f"{base}/outcome=quarantine")
    return failing.select("request_id", "logged_at", "reason")


def read_table_schema(frame: DataFrame) -> str:
    """A DDL schema string of ``frame``'s columns."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields)


# --- latest version per request id -----------------------------------------------


def merge_record_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: str, **options) -> bool:
    """Upsert a batch of request records into the table keyed by request_id,
    keeping the version with the greatest logged_at."""
    return store.merge_batch(spark, table, batch, batch_id, records.latest_versions, records.KEY, **options)


def record_batches(records_frame: DataFrame, days: int = 7) -> list[DataFrame]:
    """Split records into batches of ``days`` calendar days of logged_at, in
    order, records without it first.  Only the distinct batch numbers reach the
    driver; each batch compares logged_at with literal bounds, which the
    Parquet scan uses to skip data."""
    key = F.floor(F.unix_date(F.to_date("logged_at")) / F.lit(int(days)))
    keys = [row[0] for row in records_frame.select(key.alias("k")).distinct().orderBy(F.asc_nulls_first("k")).collect()]
    first_day = dt.datetime(1970, 1, 1)
    logged = F.col("logged_at")
    return [
        records_frame.where(
            logged.isNull() if k is None
            else (logged >= wall_time(first_day + dt.timedelta(days * k)))
            & (logged < wall_time(first_day + dt.timedelta(days * (k + 1))))
        )
        for k in keys
    ]


def update_latest_records(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge into the keyed table the records it doesn't hold yet, one week per
    batch, and return the table (empty when nothing was ever merged).

    A record is left out when the table has its request in the same version or a
    later one.  So records may come in any order, and a run that was stopped goes
    on where it ended."""
    stored = store.read_keyed(spark, table, incoming.schema).select(
        F.col("request_id").alias("stored_id"), F.col("logged_at").alias("stored_at")
    )
    known = (F.col("request_id") == F.col("stored_id")) & (F.col("logged_at") <= F.col("stored_at"))
    incoming = incoming.join(stored, known, "left_anti")
    for batch in record_batches(incoming):
        merge_record_batch(spark, table, batch, f"logged-{uuid.uuid4().hex}")
    return store.read_keyed(spark, table, incoming.schema)


def latest_request_records(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The latest version of every request record, kept in a keyed table."""
    return update_latest_records(spark, request_records(spark, folder), table or fresh_dir(spark, "latest-records"))


# --- daily reports kept current as deliveries arrive ------------------------------

_PROCESSED = "delivery_id BIGINT, run STRING"
_PARTIALS = "key STRING, hits BIGINT, report STRING, day DATE, run STRING"


def update_daily_reports(spark: SparkSession, lines: DataFrame, state: str, n: int = 2, *, tz: str = "UTC") -> int:
    """Process the deliveries in ``lines`` not yet processed into the stored
    daily reports under ``state``; returns how many days were rewritten.

    A run first stores which deliveries it takes (``taken``), then its counts
    per (report, day, key) by day and run (``partials``).  Only days the new
    lines touch are ranked again, from their own partitions, and rewritten in
    ``reports``.  Marking the deliveries as processed is the last step, and
    counts of runs that never got there are left out, so after a stop the next
    run takes the same deliveries again and nothing counts twice.
    """
    run = uuid.uuid4().hex
    processed = store.read_or_empty(spark, _PROCESSED, f"{state}/processed")
    arrived = lines.select("delivery_id").distinct()
    new = arrived.join(processed, arrived.delivery_id.eqNullSafe(processed.delivery_id), "left_anti")
    new.withColumn("run", F.lit(run)).write.parquet(f"{state}/taken/{run}")
    taken = spark.read.schema(_PROCESSED).parquet(f"{state}/taken/{run}")
    if taken.isEmpty():
        return 0
    pending = spread(lines.select("delivery_id", "line"))
    pending = pending.join(taken, pending.delivery_id.eqNullSafe(taken.delivery_id), "left_semi")
    counts = ranking.hits_by_report(parse.parse_log(pending, tz=tz), REPORT_KEYS).withColumn("run", F.lit(run))
    # Few files for a quiet day, several for a busy one.
    counts.hint("rebalance", "day").write.mode("append").partitionBy("day", "run").parquet(f"{state}/partials")
    partials = store.read_or_empty(spark, _PARTIALS, f"{state}/partials")
    touched = [r[0] for r in partials.where(F.col("run") == run).select("day").distinct().collect()]
    if touched:
        counted = processed.select("run").union(taken.select("run")).distinct()
        totals = (
            partials.where(F.col("day").isin(touched))
            .join(counted, "run", "left_semi")
            .groupBy("report", "day", "key")
            .agg(F.sum("hits").cast("bigint").alias("hits"))
        )
        # Every touched day has a key, so it gets rows unless n <= 0.
        ranked = ranking.keep_top(totals, measure="hits", n=n, group=["report", "day"])
        store.overwrite_partitions(ranked, f"{state}/reports", ["day"])
    mark_processed(taken, state)
    return len(touched)


def mark_processed(taken: DataFrame, state: str) -> None:
    """Record a run's deliveries as processed (the last step of an update), in
    one file, so that all of them are recorded or none."""
    taken.coalesce(1).write.mode("append").parquet(f"{state}/processed")


def read_daily_reports_state(spark: SparkSession, state: str) -> DataFrame:
    """The stored daily reports: report, day, key, hits, rnk."""
    schema = "report STRING, key STRING, hits BIGINT, rnk INT, day DATE"
    return store.read_or_empty(spark, schema, f"{state}/reports").select("report", "day", "key", "hits", "rnk")


def incremental_daily_reports(spark: SparkSession, folder: str, state: str | None = None, n: int = 2) -> DataFrame:
    """Process every pending delivery of the primary log into the stored
    reports and return them."""
    path = state or fresh_dir(spark, "incremental-reports")
    update_daily_reports(spark, access_lines(spark, folder), path, n)
    return read_daily_reports_state(spark, path)
