"""Joining traffic to the reviewed robot/human verdicts of hosts.

Requests are first aggregated per host (and day or url), so a host that
sends a large share of all traffic becomes a handful of rows before it
meets the labels; the join then moves aggregates, not requests.  Adaptive
execution broadcasts the labels where they turn out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_class() -> Column:
    """'robot' or 'human' by the verdict ``is_robot``, 'unlabeled' without one."""
    return F.when(F.col("is_robot"), "robot").when(~F.col("is_robot"), "human").otherwise("unlabeled")


def host_class_per_day(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Per (day, host_class): requests, distinct hosts and share of the day.

    host_class is 'robot' or 'human' from the host's label (exact, case
    sensitive match) and 'unlabeled' for hosts without one or NULL hosts."""
    dated = requests.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    per_host = dated.groupBy("day", "host").agg(F.count(F.lit(1)).alias("requests"))
    verdicts = labels.select("host", "is_robot")
    classed = per_host.join(verdicts, "host", "left").withColumn("host_class", host_class())
    counts = classed.groupBy("day", "host_class").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count("host").alias("hosts"),
    )
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return counts.withColumn("share", (F.col("requests") / day_total).cast("double"))


def without_robots(requests: DataFrame, labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Request counts per ``keys`` after removing hosts labelled robot.

    Requests are pre-aggregated per (keys, host) before the anti-join, so
    the join sees one row per host and key rather than one per request."""
    per_host = requests.groupBy(*keys, "host").agg(F.count(F.lit(1)).alias("__n"))
    robots = labels.where(F.col("is_robot")).select("host")
    kept = per_host.join(robots, "host", "left_anti")
    return kept.groupBy(*keys).agg(F.sum("__n").cast("bigint").alias("hits"))
