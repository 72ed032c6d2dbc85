"""Structured Streaming jobs over arriving log lines and request records.

Every job reads a file source (new Parquet files landing in a folder),
processes each micro-batch with ``foreachBatch``, and writes results so that
replaying a batch after a restart replaces what that batch wrote before:
outputs are partitioned by the micro-batch id and written with dynamic
partition overwrite, or committed with a per-batch marker.  Together with
the query checkpoint this gives exactly-once results across restarts.

Queries run with ``availableNow`` triggers in the helpers below (process
what has arrived, then stop); a long-running deployment uses a processing
time trigger instead with the same batch functions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accesslens.functions import clf
from accesslens.operators import parse, ranking, records
from accesslens.operators.visits import mark_visits
from accesslens.sources import fs, store
from accesslens.sources.tables import spread, wall_time

LINE_SCHEMA = "file STRING, line_no BIGINT, line STRING, delivery_id BIGINT, received_at TIMESTAMP_NTZ"
RECORD_SCHEMA = (
    "request_id BIGINT, host STRING, ident STRING, auth_user STRING, ts TIMESTAMP_NTZ, method STRING, "
    "url STRING, protocol STRING, status INT, bytes BIGINT, referrer STRING, user_agent STRING, "
    "server STRING, logged_at TIMESTAMP_NTZ"
)


def stream_path(spark: SparkSession, source: str) -> str:
    """``source`` as a file-stream path: a folder stays as it is; a single
    file becomes a glob matching just that file, since a file stream lists
    a folder or a glob."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    filesystem = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if filesystem.exists(path) and filesystem.getFileStatus(path).isFile():
        return f"{path.getParent().toString()}/{{{path.getName()}}}"
    return source


def read_stream(
    spark: SparkSession, source: str, schema: str | StructType, *, max_files: int | None = None
) -> DataFrame:
    """A Parquet file stream: every file that lands under ``source``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(stream_path(spark, source))


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Run ``handle(batch, batch_id)`` over everything available, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _of_batch(frame: DataFrame, batch_id: int) -> DataFrame:
    """``frame`` marked with the micro-batch that wrote it."""
    return frame.withColumn("batch_id", F.lit(int(batch_id)))


# --- parse arriving lines into a request table with a quarantine -----------------


def ingest_requests(spark: SparkSession, source: str, state: str, *, tz: str = "UTC") -> dict[str, str]:
    """Parse the lines arriving under ``source`` into a request table (with
    file, line_no, delivery_id) and quarantine the lines the parse drops.

    Each micro-batch is one write partitioned by outcome and batch id under
    ``state``/parsed, so a batch is parsed once and a replayed batch replaces
    exactly what it wrote before."""
    base = f"{state}/parsed"
    keep = ["file", "line_no", "delivery_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = parse.with_outcome(parse.parse_with_status(spread(batch), keep=keep, tz=tz), keep)
        store.overwrite_partitions(_of_batch(rows, batch_id), base, ["outcome", "batch_id"], few=True)

    run_batches(read_stream(spark, source, LINE_SCHEMA), handle, f"{state}/_checkpoint", "ingest_requests")
    return {"requests": f"{base}/outcome=requests", "quarantine": f"{base}/outcome=quarantine"}


_INGESTED = (
    "file STRING, line_no BIGINT, delivery_id BIGINT, line STRING, host STRING, ident STRING, auth_user STRING, "
    "day DATE, method STRING, url STRING, protocol STRING, status INT, bytes BIGINT, reason STRING, batch_id INT"
)


def read_ingested_requests(spark: SparkSession, state: str) -> DataFrame:
    """The stored request table of an ingest stream."""
    cols = ["file", "line_no", "delivery_id", *parse.REQUEST_COLUMNS]
    return store.read_or_empty(spark, _INGESTED, f"{state}/parsed/outcome=requests").select(*cols)


def read_ingested_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """The stored quarantine of an ingest stream: file, line_no, delivery_id, line, reason."""
    cols = ["file", "line_no", "delivery_id", "line", "reason"]
    return store.read_or_empty(spark, _INGESTED, f"{state}/parsed/outcome=quarantine").select(*cols)


# --- each day's top URLs kept current ---------------------------------------------


def track_top_urls(spark: SparkSession, source: str, state: str, n: int = 2, *, tz: str = "UTC") -> str:
    """Keep each day's top-``n`` URLs in ``state``/ranking as lines arrive.

    Each micro-batch stores its own counts per (day, url), partitioned by day
    and batch id; the days it touches are then re-ranked from their own
    partitions and their ranking rows replaced.  Late lines count for their own
    day, however late."""
    counts_path, ranking_path = f"{state}/counts", f"{state}/ranking"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse.parse_log(spread(batch.select("line")), tz=tz).where(F.col("url").isNotNull())
        counts = parsed.groupBy("day", "url").agg(F.count(F.lit(1)).alias("hits")).cache()
        try:
            if counts.isEmpty():
                return
            store.overwrite_partitions(_of_batch(counts, batch_id), counts_path, ["day", "batch_id"])
            touched = [r[0] for r in counts.select("day").distinct().collect()]
        finally:
            counts.unpersist()
        stored = spark.read.schema("url STRING, hits BIGINT, day DATE, batch_id INT").parquet(counts_path)
        stored = stored.where(F.col("day").isin(touched))
        totals = stored.groupBy("day", "url").agg(F.sum("hits").cast("bigint").alias("hits"))
        ranked = ranking.keep_top(totals, measure="hits", n=n, group=["day"])
        store.overwrite_partitions(ranked, ranking_path, ["day"])

    run_batches(read_stream(spark, source, LINE_SCHEMA), handle, f"{state}/_checkpoint", "top_urls")
    return ranking_path


def read_top_urls(spark: SparkSession, ranking_path: str) -> DataFrame:
    """The stored top-URL ranking: day, url, hits, rnk."""
    schema = "url STRING, hits BIGINT, rnk INT, day DATE"
    return store.read_or_empty(spark, schema, ranking_path).select("day", "url", "hits", "rnk")


# --- hourly counts with a lateness bound -------------------------------------------

LATENESS_SECONDS = 24 * 3600
_HOUR_COUNTS = "window_t BIGINT, requests BIGINT, bytes BIGINT, window_day DATE, batch_id INT"
_ARRIVAL_MARKS = "received_at TIMESTAMP_NTZ, max_t BIGINT, batch_id INT"
_CLOSED = "window_t BIGINT, requests BIGINT, bytes BIGINT, batch_id INT"


def _greatest(marks: DataFrame, column: str):
    return marks.agg(F.max(column)).first()[0]


def _closing_time(marks: DataFrame, lateness_seconds: int) -> int | None:
    """Event time before which no line is accepted any more.  More lines of the
    newest delivery may follow, so its own times do not count yet."""
    newest = _greatest(marks, "received_at")
    reached = None if newest is None else _greatest(marks.where(F.col("received_at") < wall_time(newest)), "max_t")
    return None if reached is None else reached - lateness_seconds


def _hour_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_t").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def _utc_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def count_hours(
    spark: SparkSession,
    source: str,
    state: str,
    *,
    lateness_seconds: int = LATENESS_SECONDS,
) -> dict[str, str]:
    """Requests and bytes per UTC event-time hour of the arriving lines.

    A line is late, and left out, when its event time is more than
    ``lateness_seconds`` before the greatest event time of the lines of
    deliveries received strictly earlier.  The rule depends on arrival times
    only, not on how lines fall into micro-batches: ``state``/marks holds the
    greatest event time per delivery time, and all marks from before a batch
    count as one.  Hour counts are stored by day.  Windows that no later line
    can change are appended once to ``state``/closed; only the days between the
    previous closing time and the new one are read for them.
    """
    paths = {"counts": f"{state}/counts", "marks": f"{state}/marks", "closed": f"{state}/closed"}

    def handle(batch: DataFrame, batch_id: int) -> None:
        seconds = clf.epoch_seconds(F.col("line"))
        timed = spread(batch).select("received_at", seconds.alias("t"), clf.size(F.col("line")).alias("bytes"))
        timed = timed.where(F.col("t").isNotNull()).cache()
        try:
            marks_here = timed.groupBy("received_at").agg(F.max("t").alias("max_t"))
            store.overwrite_partitions(_of_batch(marks_here, batch_id), paths["marks"], ["batch_id"])
            first = timed.agg(F.min("received_at")).first()[0]
            if first is None:
                return
            marks = spark.read.schema(_ARRIVAL_MARKS).parquet(paths["marks"]).where(F.col("batch_id") <= batch_id)
            reached = _greatest(marks.where(F.col("received_at") < wall_time(first)), "max_t")
            # One row per delivery time since this batch's first one.
            recent = marks.where(F.col("received_at") >= wall_time(first)).groupBy("received_at")
            before = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
            bounds = recent.agg(F.max("max_t").alias("max_t")).select(
                "received_at",
                F.greatest(F.max("max_t").over(before), F.lit(reached).cast("bigint")).alias("prior_max"),
            )
            kept = timed.join(bounds, "received_at").where(
                F.col("prior_max").isNull() | (F.col("t") >= F.col("prior_max") - F.lit(int(lateness_seconds)))
            )
            hours = kept.groupBy((F.floor(F.col("t") / 3600) * 3600).alias("window_t")).agg(
                F.count(F.lit(1)).alias("requests"),
                F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
            )
            hours = _of_batch(hours.withColumn("window_day", _utc_date(F.col("window_t"))), batch_id)
            store.overwrite_partitions(hours, paths["counts"], ["window_day", "batch_id"])
        finally:
            timed.unpersist()
        limit = _closing_time(marks, lateness_seconds)
        if limit is None:
            return
        end = F.col("window_t") + 3600
        counts = store.read_or_empty(spark, _HOUR_COUNTS, paths["counts"])
        counts = counts.where((end <= limit) & (F.col("window_day") <= _utc_date(F.lit(limit))))
        closed_before = _closing_time(marks.where(F.col("batch_id") < batch_id), lateness_seconds)
        if closed_before is not None:
            since = _utc_date(F.lit(closed_before - 3600))
            counts = counts.where((end > closed_before) & (F.col("window_day") >= since))
        store.overwrite_partitions(_of_batch(_hour_totals(counts), batch_id), paths["closed"], ["batch_id"])

    run_batches(read_stream(spark, source, LINE_SCHEMA), handle, f"{state}/_checkpoint", "hourly_hits")
    return paths


def _window_start() -> Column:
    return F.timestamp_add("SECOND", F.col("window_t"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("window_start")


def read_hour_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Requests and bytes per hour window summed over all micro-batches."""
    totals = _hour_totals(store.read_or_empty(spark, _HOUR_COUNTS, counts_path))
    return totals.select(_window_start(), "requests", "bytes")


def read_closed_hours(spark: SparkSession, closed_path: str) -> DataFrame:
    """The hour windows closed so far, each as it was emitted."""
    return store.read_or_empty(spark, _CLOSED, closed_path).select(_window_start(), "requests", "bytes")


# --- latest record versions, merged batch by batch ----------------------------------


def upsert_records(spark: SparkSession, source: str, table: str, state: str) -> str:
    """Merge arriving request records into the keyed table at ``table``,
    keeping the latest version of each request id.  Each micro-batch is one
    committed merge; a replayed batch finds its marker and changes nothing.
    Markers carry an id stored with the stream's state, so another stream, or
    the same one restarted with a new state, never takes them for its own."""
    id_path = f"{state}/_stream_id"
    if not fs.exists(spark, id_path):
        fs.write_text(spark, id_path, uuid.uuid4().hex)
    stream = fs.read_text(spark, id_path).strip()

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{stream}-{batch_id:010d}"
        store.merge_batch(spark, table, batch, name, records.latest_versions, records.KEY)

    run_batches(read_stream(spark, source, RECORD_SCHEMA), handle, f"{state}/_checkpoint", "upsert_records")
    return table


# --- visits emitted when they end ------------------------------------------------------

VISIT_GAP = "30 minutes"
VISIT_LATENESS_SECONDS = 3600
VISIT_SCHEMA = (
    "host STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, requests BIGINT, distinct_urls BIGINT"
)
_ARRIVED = RECORD_SCHEMA + ", event_time TIMESTAMP, late BOOLEAN, batch_id INT"


def _split_late_records(spark: SparkSession, source: str, state: str, lateness_seconds: int) -> None:
    """Store arriving records under ``state``/arrived, apart by whether they
    come more than ``lateness_seconds`` after a record of an earlier batch."""
    arrived, marks_path = f"{state}/arrived", f"{state}/marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Watermarks need an instant; ts holds UTC wall-clock time.
        micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("ts"))
        timed = batch.where(F.col("ts").isNotNull() & F.col("host").isNotNull() & (F.col("host") != ""))
        timed = timed.withColumn("event_time", F.timestamp_micros(micros))
        marks = store.read_or_empty(spark, "ts TIMESTAMP_NTZ, batch_id INT", marks_path)
        reached = _greatest(marks.where(F.col("batch_id") < batch_id), "ts")
        late = F.lit(False)
        if reached is not None:
            late = F.col("ts") < wall_time(reached - dt.timedelta(seconds=lateness_seconds))
        timed = _of_batch(timed.withColumn("late", late), batch_id)
        store.overwrite_partitions(timed, arrived, ["late", "batch_id"], few=True)
        store.overwrite_partitions(_of_batch(timed.agg(F.max("ts").alias("ts")), batch_id), marks_path, ["batch_id"])

    run_batches(read_stream(spark, source, RECORD_SCHEMA), handle, f"{state}/_arrivals", "visit_arrivals")


def visit_sessions(
    spark: SparkSession,
    source: str,
    state: str,
    *,
    gap: str = VISIT_GAP,
    lateness_seconds: int = VISIT_LATENESS_SECONDS,
) -> str:
    """Per-host visits closed after ``gap`` without requests, appended to
    ``state``/visits when the event-time watermark passes their end.

    Records that come too late to count are set aside first (see
    :func:`read_late_records`), so every record is in one place or the other.
    Session windows then hold only open visits as state.  Each task merges a
    host's requests into visits before they are shuffled, so a host with a
    large share of all traffic sends few rows; ``distinct_urls`` is an estimate
    of fixed size (about 2%), so a visit that never ends does not grow.
    Re-sent copies of a record are dropped within the watermark."""
    _split_late_records(spark, source, state, lateness_seconds)
    target = f"{state}/visits"
    on_time = f"{state}/arrived/late=false"
    if not fs.exists(spark, on_time):
        return target
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    visits = (
        read_stream(session, on_time, _ARRIVED.replace(", late BOOLEAN", ""))
        .withWatermark("event_time", f"{int(lateness_seconds)} seconds")
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy("host", F.session_window("event_time", gap).alias("visit"))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("requests"),
            F.approx_count_distinct("url", 0.02).alias("distinct_urls"),
        )
        .select("host", "session_start", "session_end", "requests", "distinct_urls")
    )
    query = (
        visits.writeStream.queryName("visit_sessions")
        .outputMode("append")
        .format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{state}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return target


def read_late_records(spark: SparkSession, state: str) -> DataFrame:
    """Records that came too late for their visit, as they arrived."""
    late = store.read_or_empty(spark, _ARRIVED.replace(", late BOOLEAN", ""), f"{state}/arrived/late=true")
    return late.drop("event_time", "batch_id")


# --- alerts on bursts of 'not found' responses ---------------------------------------

# How long a request may be sent again after it was first logged.
RESENT_WITHIN = dt.timedelta(days=30)
_FIRST_VERSIONS = "request_id BIGINT, ts TIMESTAMP_NTZ, host STRING, missed BOOLEAN, day DATE, batch_id INT"
_BURSTS = "host STRING, burst_start TIMESTAMP_NTZ, latest TIMESTAMP_NTZ, misses BIGINT, alert_at TIMESTAMP_NTZ, day DATE, batch_id INT"


def _store_first_versions(batch: DataFrame, batch_id: int, path: str, since: dt.datetime) -> DataFrame:
    """Store each request of the batch in its first version, and return the misses
    that no earlier batch had in another version; ``ts`` is when they were logged."""
    missed = F.coalesce((F.col("status") == 404) & (F.col("host") != ""), F.lit(False))
    first = F.min(F.struct(F.col("logged_at").alias("ts"), "host", missed.alias("missed"))).alias("first")
    first = batch.groupBy("request_id").agg(first).select("request_id", "first.*").withColumn("day", F.to_date("ts"))
    store.overwrite_partitions(_of_batch(first, batch_id), path, ["missed", "day", "batch_id"])
    stored = store.read_or_empty(batch.sparkSession, _FIRST_VERSIONS, path)
    misses = stored.where(F.col("missed") & (F.col("batch_id") == batch_id))
    earlier = stored.where((F.col("batch_id") < batch_id) & (F.col("day") >= F.lit((since - RESENT_WITHIN).date())))
    # Few requests are misses, so it is they that are sent to the many known ones.
    known = earlier.select("request_id").join(misses.select("request_id"), "request_id", "left_semi")
    return misses.join(known, "request_id", "left_anti")


def alert_on_misses(
    spark: SparkSession, source: str, state: str, *, min_misses: int = 3, quiet: dt.timedelta = dt.timedelta(minutes=10)
) -> str:
    """One alert per burst of 'not found' responses to a host, stored with the batch
    that brings the miss that makes the burst ``min_misses`` long.  A burst ends
    when the host has no miss for ``quiet``.

    Records arrive in the order of logged_at, which is the time that counts; a
    request counts once, in its first version.  ``state``/bursts keeps every burst
    as each batch left it.  A host's first burst in a batch goes on with its latest
    stored one unless that ended before."""
    bursts_path = f"{state}/bursts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        since = batch.agg(F.min("logged_at")).first()[0]
        if since is None:
            return
        misses = _store_first_versions(batch, batch_id, f"{state}/requests", since).withColumn("url", F.lit(None).cast("string"))
        marked = mark_visits(misses.select("request_id", "host", "ts", "url"), gap_seconds=int(quiet.total_seconds()))
        burst = ["host", "session_start"]
        # Only the first misses of a burst can complete it.
        place = F.row_number().over(Window.partitionBy(*burst).orderBy("ts", "request_id"))
        times = marked.withColumn("place", place).where(F.col("place") <= min_misses).groupBy(*burst).agg(F.array_sort(F.collect_list("ts")).alias("times"))
        found = marked.groupBy(*burst).agg(F.max("ts").alias("latest"), F.count(F.lit(1)).alias("misses")).join(times, burst)

        stored = store.read_or_empty(spark, _BURSTS, bursts_path).where(
            (F.col("batch_id") < batch_id) & (F.col("day") >= F.lit((since - quiet).date()))
        )
        opened = stored.groupBy("host").agg(F.max(F.struct("latest", "burst_start", "misses")).alias("open"))
        found = found.join(opened, "host", "left")
        goes_on = F.coalesce(F.timestamp_add("SECOND", F.lit(int(quiet.total_seconds())), F.col("open.latest")) >= F.col("session_start"), F.lit(False))
        before = F.when(goes_on, F.col("open.misses")).otherwise(0)
        completes = F.get("times", (F.lit(min_misses - 1) - before).cast("int"))
        found = found.select(
            "host", F.when(goes_on, F.col("open.burst_start")).otherwise(F.col("session_start")).alias("burst_start"), "latest",
            (F.col("misses") + before).alias("misses"), F.when(before < min_misses, completes).alias("alert_at"), F.to_date("latest").alias("day"),
        )
        store.overwrite_partitions(_of_batch(found, batch_id), bursts_path, ["day", "batch_id"])

    run_batches(read_stream(spark, source, RECORD_SCHEMA), handle, f"{state}/_checkpoint", "alert_on_misses")
    return bursts_path


def read_alerts(spark: SparkSession, bursts_path: str) -> DataFrame:
    """The alerts raised so far: host, burst_start, alert_at."""
    bursts = store.read_or_empty(spark, _BURSTS, bursts_path)
    return bursts.where(F.col("alert_at").isNotNull()).select("host", "burst_start", "alert_at")
