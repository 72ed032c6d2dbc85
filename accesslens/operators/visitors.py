"""Visitor histories: first and last visits, returning visitors, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.visits import visit_requests

RETENTION_DAYS = 30


def _host_days(requests: DataFrame) -> DataFrame:
    """Distinct (host, day) pairs of named, timed requests."""
    return visit_requests(requests).select("host", F.to_date("ts").alias("day")).distinct()


def first_last_seen(requests: DataFrame) -> DataFrame:
    """Per host: first and last request time, active days, requests."""
    return visit_requests(requests).groupBy("host").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.countDistinct(F.to_date("ts")).alias("active_days"),
        F.count(F.lit(1)).alias("requests"),
    )


def _with_first_day(host_days: DataFrame) -> DataFrame:
    """(host, day) pairs with the host's first day.

    A window per host over its distinct active days: a host holds at most
    one row per calendar day, so even the busiest host stays small here."""
    return host_days.withColumn("first_day", F.min("day").over(Window.partitionBy("host")))


def returning_visitors_per_day(requests: DataFrame) -> DataFrame:
    """Per day: distinct visitors, first-time visitors, returning visitors."""
    marked = _with_first_day(_host_days(requests))
    per_day = marked.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_visitors"),
    )
    return per_day.withColumn("returning_visitors", (F.col("visitors") - F.col("new_visitors")).cast("bigint"))


def retention_cohorts(requests: DataFrame, days: int = RETENTION_DAYS) -> DataFrame:
    """Per first-day cohort and day offset 0..``days`` (not past the last day
    with requests): cohort size and how many of its hosts were active.

    The grid of (cohort, offset) is generated per cohort with ``sequence``;
    the activity counts come from one aggregate over (host, day) pairs."""
    marked = _with_first_day(_host_days(requests))
    offset = F.datediff("day", "first_day")
    active = (
        marked.where(offset <= days)
        .groupBy(F.col("first_day").alias("cohort_day"), offset.cast("int").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = active.where(F.col("day_offset") == 0).select("cohort_day", F.col("active").alias("cohort_size"))
    # Last day with requests, attached to each cohort through the per-day
    # table (one row per day; the unpartitioned window sees only days).
    day_list = marked.select("day").distinct()
    last = day_list.select(
        F.col("day").alias("cohort_day"), F.max("day").over(Window.partitionBy()).alias("__last")
    )
    grid = sizes.join(last, "cohort_day").select(
        "cohort_day",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(days), F.datediff("__last", "cohort_day")))).alias("day_offset"),
    )
    return grid.join(active, ["cohort_day", "day_offset"], "left").select(
        "cohort_day",
        F.col("day_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    )
