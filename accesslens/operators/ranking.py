"""Counting and ranking keys within groups (per day, or overall).

The count is a hash aggregate with a map-side partial step, so a hot key is
combined before the shuffle.  The rank is ``rank()`` over the group ordered by
the measure, followed by a filter ``rnk <= n`` with ``n`` a literal: Catalyst
then plans a ``WindowGroupLimit`` before and after the shuffle, so only the
leading rows of each group cross the network however many keys a group has.
Ties share a rank and leave gaps, so a group can keep more than ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(frame: DataFrame, keys: Sequence[str], *, name: str = "hits") -> DataFrame:
    """Rows per distinct combination of ``keys``."""
    return frame.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def drop_null_keys(requests: DataFrame, key: str, *, day: str = "day") -> DataFrame:
    """Only ``day`` and ``key``, without rows whose key is NULL."""
    return requests.select(day, key).where(F.col(key).isNotNull())


def rank_within_day(hits: DataFrame, *, day: str = "day", measure: str = "hits", rank_name: str = "rnk") -> DataFrame:
    """Every row with its rank by descending ``measure`` within its day;
    ties share a rank and leave gaps.

    The rank is 1 plus the number of rows of the day with a larger measure,
    so it is read off a per-day histogram of measure values (few distinct
    values per day) and joined back.  No task has to sort all keys of a day,
    however many there are."""
    levels = hits.groupBy(day, measure).agg(F.count(F.lit(1)).alias("__rows"))
    larger = Window.partitionBy(day).orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        F.col(day).alias("__day"),
        F.col(measure).alias("__measure"),
        (F.coalesce(F.sum("__rows").over(larger), F.lit(0)) + 1).cast("int").alias(rank_name),
    )
    same = F.col(day).eqNullSafe(F.col("__day")) & (F.col(measure) == F.col("__measure"))
    return hits.join(levels, same).drop("__day", "__measure")


def daily_hits(requests: DataFrame, key: str, *, day: str = "day") -> DataFrame:
    """Requests per (day, key), leaving out NULL keys; an empty string and a
    NULL day are groups like any other."""
    return count_by(drop_null_keys(requests, key, day=day), [day, key])


def hits_by_report(
    requests: DataFrame,
    keys: dict[str, str],
    *,
    day: str = "day",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Requests per (report, day, key) for several reports in one pass.

    ``keys`` maps a report name to its key column (for example
    ``{"urls": "url", "visitors": "host"}``).  Each request gives one
    (report, key) pair per report; a single aggregation, combined map-side,
    counts them all, so the requests are read once however many reports
    there are.  NULL keys are left out.  ``extra`` columns are kept as
    further grouping keys.  Columns: *extra, report, day, key, hits."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(report).alias("report"), F.col(key).alias("key")) for report, key in keys.items()])
    )
    return (
        requests.select(*extra, day, pairs.alias("__p"))
        .where(F.col("__p.key").isNotNull())
        .groupBy(*extra, F.col("__p.report").alias("report"), day, F.col("__p.key").alias("key"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def keep_top(
    counts: DataFrame,
    *,
    measure: str,
    n: int,
    group: Sequence[str] = (),
    rank_name: str = "rnk",
) -> DataFrame:
    """Rows whose rank by descending ``measure`` within ``group`` is at most
    ``n``; the rank is 1 plus the number of rows of the group with a larger
    measure.  ``n <= 0`` keeps nothing."""
    window = Window.orderBy(F.col(measure).desc())
    if group:
        window = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    ranked = counts.withColumn(rank_name, F.rank().over(window))
    kept = ranked.where(F.col(rank_name) <= F.lit(int(n)))
    return kept.withColumn(rank_name, F.col(rank_name).cast("int"))


def top_per_day(requests: DataFrame, key: str, n: int = 2, *, day: str = "day") -> DataFrame:
    """Each day's keys ranked ``n`` or better by request count, ties kept.

    Columns: day, key, hits, rnk."""
    return keep_top(daily_hits(requests, key, day=day), measure="hits", n=n, group=[day])


def report_order(day: str, key: str, rank: str = "rnk") -> list[Column]:
    """Reading order of a ranked daily report: NULL day first, then days
    ascending, rank ascending, key ascending by code point."""
    return [F.col(day).asc_nulls_first(), F.col(rank).asc(), F.col(key).asc_nulls_first()]


def order_report(report: DataFrame, key: str, *, day: str = "day", rank: str = "rnk") -> DataFrame:
    """The report sorted into its reading order (a global range sort)."""
    return report.orderBy(*report_order(day, key, rank))
