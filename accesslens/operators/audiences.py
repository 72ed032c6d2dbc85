"""How many visitors periods have in common, from small daily summaries.

A day's visitors are kept as a theta sketch, which can be merged with those of
other days and intersected with those of other periods.  Sketches of up to
``2 ** LOG_ENTRIES`` visitors are exact; beyond that the standard error is about
0.6% of the visitors of both periods together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources import store

LOG_ENTRIES = 15

_DAILY = "visitors BINARY, day DATE"


def store_daily_visitors(requests: DataFrame, target: str) -> None:
    """Write one summary of the visitors of each UTC day in ``requests`` (ts,
    host) to ``target``, replacing those of the same days."""
    days = requests.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts").alias("day"))
    store.overwrite_partitions(days.agg(F.theta_sketch_agg("host", LOG_ENTRIES).alias("visitors")), target, ["day"])


def read_daily_visitors(spark: SparkSession, target: str) -> DataFrame:
    """The stored summaries: (visitors, day)."""
    return store.read_or_empty(spark, _DAILY, target)


def active_weeks(daily: DataFrame) -> list[tuple[dt.date, dt.date]]:
    """Calendar weeks, Monday to Sunday, that have a summary."""
    mondays = daily.select(F.date_trunc("week", "day").cast("date").alias("monday")).distinct().orderBy("monday")
    return [(row.monday, row.monday + dt.timedelta(days=6)) for row in mondays.collect()]


def audience_overlap(daily: DataFrame, periods: Iterable[tuple[dt.date, dt.date]]) -> DataFrame:
    """For every two of ``periods`` (first and last day, both included): the
    estimated visitors of each, and those that visited in both.

    Only the stored summaries are read.  The period that starts earlier comes
    first, or ends earlier if both start together."""
    spark = daily.sparkSession
    listed = sorted(set(periods))
    periods = spark.createDataFrame(listed, "start DATE, end DATE")
    days = periods.select("start", "end", F.explode(F.sequence("start", "end")).alias("day"))
    merged = days.join(daily, "day").groupBy("start", "end").agg(F.theta_union_agg("visitors", LOG_ENTRIES).alias("visitors"))
    pairs = [(*a, *b) for place, a in enumerate(listed) for b in listed[place + 1:]]
    pairs = spark.createDataFrame(pairs, "a_start DATE, a_end DATE, b_start DATE, b_end DATE")
    for name in "ab":
        side = merged.select(F.col("start").alias(f"{name}_start"), F.col("end").alias(f"{name}_end"), F.col("visitors").alias(name))
        pairs = pairs.join(side, [f"{name}_start", f"{name}_end"], "left")

    def estimate(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return pairs.select(
        "a_start", "a_end", "b_start", "b_end", estimate(F.col("a")).alias("visitors_a"), estimate(F.col("b")).alias("visitors_b"),
        estimate(F.theta_intersection("a", "b")).alias("shared"),
    )
