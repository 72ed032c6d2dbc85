"""Visits: a visitor's requests split where they pause for more than 30 minutes.

A plain ``Window.partitionBy("host")`` would put every request of a host in
one task, and one caching relay can send a large share of all traffic.  The
timeline of each host is therefore cut into fixed time buckets.  Neighbours
are found with a window over (host, bucket); the first and last request of
each bucket are stitched to the adjacent buckets through a small table with
one row per (host, bucket), whose own window per host holds at most one row
per bucket of time, however many requests the host made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 3600

def _epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ, independent of the
    session time zone."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), ts)


def visit_requests(requests: DataFrame) -> DataFrame:
    """Requests that can belong to a visit: a known time and a named host."""
    return requests.where(F.col("ts").isNotNull() & F.col("host").isNotNull() & (F.col("host") != ""))


def mark_visits(
    requests: DataFrame,
    *,
    gap_seconds: int = GAP_SECONDS,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Every request (host, ts, request_id, url, ...) with its visit.

    Added columns:
      ``session_start`` ts of the visit's first request (with ``host`` the
      visit's key); ``is_entry`` / ``is_exit`` whether it opens / closes the
      visit; ``next_url`` the url of the next request of the same visit
      (NULL at the exit).  Requests of a host are ordered by ts, then
      request_id; a pause longer than ``gap_seconds`` starts a new visit and
      equal times never split.
    """
    gap = F.lit(int(gap_seconds) * 1_000_000)
    rows = visit_requests(requests).withColumn("__t", micros(F.col("ts")))
    rows = rows.withColumn("__b", F.floor(F.col("__t") / F.lit(int(bucket_seconds) * 1_000_000)))

    inner = Window.partitionBy("host", "__b").orderBy("__t", "request_id")
    prev_t = F.lag("__t").over(inner)
    rows = rows.select(
        "*",
        prev_t.alias("__prev_t"),
        F.lead("__t").over(inner).alias("__next_t"),
        F.lead("url").over(inner).alias("__next_url"),
    )
    inner_start = F.col("__prev_t").isNotNull() & ((F.col("__t") - F.col("__prev_t")) > gap)
    rows = rows.withColumn("__inner_start", F.when(inner_start, F.col("__t")))
    rows = rows.withColumn(
        "__run_start", F.max("__inner_start").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    )

    # One row per (host, bucket): its first and last request and last inner start.
    edges = rows.groupBy("host", "__b").agg(
        F.min("__t").alias("__first_t"),
        F.min_by("url", F.struct("__t", "request_id")).alias("__first_url"),
        F.max("__t").alias("__last_t"),
        F.max("__inner_start").alias("__last_inner_start"),
    )
    across = Window.partitionBy("host").orderBy("__b")
    edges = edges.select(
        "host",
        "__b",
        "__first_t",
        F.lag("__last_t").over(across).alias("__before_t"),
        F.lead("__first_t").over(across).alias("__after_t"),
        F.lead("__first_url").over(across).alias("__after_url"),
        "__last_inner_start",
    )
    first_starts = F.col("__before_t").isNull() | ((F.col("__first_t") - F.col("__before_t")) > gap)
    edges = edges.withColumn("__first_start", F.when(first_starts, F.col("__first_t")))
    edges = edges.withColumn(
        "__carry_start",
        F.max(F.coalesce("__last_inner_start", "__first_start")).over(
            across.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )

    joined = rows.join(edges, ["host", "__b"])
    is_first_in_bucket = F.col("__prev_t").isNull()
    is_last_in_bucket = F.col("__next_t").isNull()
    prev_any = F.when(is_first_in_bucket, F.col("__before_t")).otherwise(F.col("__prev_t"))
    next_any = F.when(is_last_in_bucket, F.col("__after_t")).otherwise(F.col("__next_t"))
    next_url_any = F.when(is_last_in_bucket, F.col("__after_url")).otherwise(F.col("__next_url"))
    is_entry = prev_any.isNull() | ((F.col("__t") - prev_any) > gap)
    is_exit = next_any.isNull() | ((next_any - F.col("__t")) > gap)
    start_micros = F.coalesce("__run_start", "__first_start", "__carry_start")
    session_start = F.timestamp_add("MICROSECOND", start_micros, _epoch_ntz())
    keep = [c for c in requests.columns]
    return joined.select(
        *keep,
        session_start.alias("session_start"),
        is_entry.alias("is_entry"),
        is_exit.alias("is_exit"),
        F.when(~is_exit, next_url_any).alias("next_url"),
    )


def sessionize(requests: DataFrame, **kwargs) -> DataFrame:
    """One row per visit: host, session_start, session_end, requests,
    distinct_urls."""
    marked = mark_visits(requests, **kwargs)
    return marked.groupBy("host", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("url").alias("distinct_urls"),
    )


def session_summary_per_day(visits: DataFrame) -> DataFrame:
    """Per UTC day of session_start: visits, their requests, mean requests
    and mean duration in seconds, and one-request visits."""
    duration = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("session_end")) / F.lit(1_000_000.0)
    return (
        visits.withColumn("day", F.to_date("session_start"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("requests").cast("bigint").alias("requests"),
            F.avg(duration).alias("avg_duration_seconds"),
            F.count_if(F.col("requests") == 1).alias("bounce_sessions"),
        )
        .select(
            "day",
            "sessions",
            "requests",
            (F.col("requests") / F.col("sessions")).cast("double").alias("avg_requests"),
            F.col("avg_duration_seconds").cast("double"),
            "bounce_sessions",
        )
    )


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Per UTC day: the most visits under way at one instant, and the first
    instant with that number.  Both ends of a visit belong to it.

    The number can only grow at a visit's start, so starts and the midnights
    that visits span are looked at.  Changes are summed per minute first; only
    that table, one row per minute, is added up in order, and each minute then
    counts its own instants."""
    start, end = micros(F.col("session_start")), micros(F.col("session_end"))
    day = 86_400_000_000
    midnights = F.sequence(F.floor(start / day) + 1, F.floor(end / day) + 1)
    none = F.lit(0)
    changes = F.concat(
        F.array(
            F.struct(start.alias("t"), F.lit(1).alias("starts"), none.alias("ends")),
            F.struct(end.alias("t"), none.alias("starts"), F.lit(1).alias("ends")),
        ),
        F.transform(
            F.filter(midnights, lambda d: d * day <= end),
            lambda d: F.struct((d * day).alias("t"), none.alias("starts"), none.alias("ends")),
        ),
    )
    instants = visits.select(F.inline(changes)).groupBy("t").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    instants = instants.withColumn("minute", F.floor(F.col("t") / 60_000_000))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("minute").agg(F.sum(F.col("starts") - F.col("ends")).alias("change"))
    minutes = minutes.select("minute", F.coalesce(F.sum("change").over(earlier), none).alias("open"))
    within = Window.partitionBy("minute").orderBy("t")
    ended = F.coalesce(F.sum("ends").over(within.rowsBetween(Window.unboundedPreceding, -1)), none)
    started = F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0))
    under_way = instants.join(minutes, "minute").select("t", (F.col("open") + started - ended).alias("visits"))
    peaks = under_way.groupBy(F.date_from_unix_date(F.floor(F.col("t") / day).cast("int")).alias("day")).agg(
        F.max(F.struct("visits", (-F.col("t")).alias("before"))).alias("peak")
    )
    at = F.timestamp_add("MICROSECOND", -F.col("peak.before"), _epoch_ntz())
    return peaks.select("day", F.col("peak.visits").alias("peak_visits"), at.alias("peak_at"))


def url_transitions(marked: DataFrame) -> DataFrame:
    """Counts of moves from one url straight to the next within a visit;
    pairs with a NULL url are skipped, not bridged."""
    moves = marked.where(F.col("url").isNotNull() & F.col("next_url").isNotNull())
    return moves.groupBy(F.col("url").alias("from_url"), F.col("next_url").alias("to_url")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def entry_exit_pages(marked: DataFrame) -> DataFrame:
    """Per url: visits that start on it and visits that end on it."""
    ends = marked.where(F.col("url").isNotNull() & (F.col("is_entry") | F.col("is_exit")))
    return ends.groupBy("url").agg(
        F.count_if("is_entry").alias("entries"),
        F.count_if("is_exit").alias("exits"),
    )
