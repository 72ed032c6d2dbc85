"""Bursts of errors of one visitor, and what happened to others meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.visits import mark_visits, micros


def _counted_until(requests: DataFrame, *by: str) -> DataFrame:
    """Per ``by`` and time ``t``: the requests and errors before t (``requests_before``,
    ``errors_before``) and up to it, t included (``requests_until``, ``errors_until``).

    Counts are added up over minutes first, one row each however busy they are,
    and then within each minute."""
    counts = ["requests", "errors"]
    instants = requests.groupBy(*by, "t").agg(F.count(F.lit(1)).alias("requests"), F.count_if("is_error").alias("errors"))
    instants = instants.withColumn("minute", F.floor(F.col("t") / 60_000_000))
    earlier = Window.partitionBy(*by).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy(*by, "minute").agg(*[F.sum(c).alias(c) for c in counts])
    minutes = minutes.select(*by, "minute", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_by_minute") for c in counts])
    within = Window.partitionBy(*by, "minute").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    until = {f"{c}_until": F.col(f"{c}_by_minute") + F.sum(c).over(within) for c in counts}
    found = instants.join(minutes, [*by, "minute"]).withColumns(until)
    before = [(F.col(f"{c}_until") - F.col(c)).alias(f"{c}_before") for c in counts]
    return found.select(*by, "t", *until, *before)


def error_burst_context(requests: DataFrame, gap_seconds: int = 600, min_errors: int = 3) -> DataFrame:
    """Bursts of at least ``min_errors`` errors (status 400 to 599) of a host, no
    two more than ``gap_seconds`` apart, with the requests of all others from the
    burst's first error to its last, and the errors among these.

    Requests (request_id, host, ts, status) without a time are left out; those
    without a host belong to the others.  What lies in a burst is the difference
    between the running counts at its ends, of all requests and of the host's own,
    so bursts aren't joined with the requests in them.
    """
    error = F.coalesce(F.col("status").between(400, 599), F.lit(False))
    requests = requests.where(F.col("ts").isNotNull()).select("request_id", "host", "ts", micros(F.col("ts")).alias("t"), error.alias("is_error"))
    errors = mark_visits(requests.where("is_error").withColumn("url", F.lit(None).cast("string")), gap_seconds=gap_seconds)
    bursts = errors.groupBy("host", F.col("session_start").alias("burst_start")).agg(
        F.max("ts").alias("burst_end"), F.count(F.lit(1)).alias("errors")
    )
    bursts = bursts.where(F.col("errors") >= min_errors)
    bursts = bursts.withColumns({"start": micros(F.col("burst_start")), "end": micros(F.col("burst_end"))})

    everyone = _counted_until(requests)
    own = _counted_until(requests.join(bursts.select("host").distinct(), "host", "left_semi"), "host")
    # Both ends of a burst are times of requests, so the counts are found by equality.
    for name, counted, by in (("all", everyone, []), ("own", own, ["host"])):
        first = counted.select(*by, F.col("t").alias("start"), F.struct("requests_before", "errors_before").alias(f"{name}_start"))
        last = counted.select(*by, F.col("t").alias("end"), F.struct("requests_until", "errors_until").alias(f"{name}_end"))
        bursts = bursts.join(first, [*by, "start"]).join(last, [*by, "end"])

    def others(count: str):
        spanned = [F.col(f"{name}_end.{count}_until") - F.col(f"{name}_start.{count}_before") for name in ("all", "own")]
        return spanned[0] - spanned[1]

    return bursts.select(
        "host", "burst_start", "burst_end", "errors",
        others("requests").alias("other_requests"), others("errors").alias("other_errors"),
    )
