"""What visitors view within a visit: pages seen together, and paths followed.

Both take the marked requests of :func:`accesslens.operators.visits.mark_visits`.
A visit may hold a large share of all requests (a relay never pauses), so no
step gathers all requests of one visit.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.visits import micros
from accesslens.workspace import fresh_dir

VISIT = ["host", "session_start"]


def page_association_rules(
    marked: DataFrame, min_support: Fraction = Fraction(1, 100), min_confidence: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Pages that tend to be viewed in the same visit, as rules (from_url, to_url)
    with the visits that hold both, their share of all visits (``support``), of
    the visits with from_url (``confidence``), and ``lift``, the confidence by the
    share of visits with to_url.  Both limits are kept exactly, so they are
    fractions.

    A pair is never in more visits than either of its pages, so pages below the
    support go before pairs are made.  What is left is few pages, at most the mean
    number of pages in a visit divided by ``min_support``: they fit a broadcast,
    and bound the pairs that even the longest visit makes.
    """
    spark = marked.sparkSession
    path = fresh_dir(spark, "visit-pages")
    pages = marked.groupBy(*VISIT, "url").agg(F.max("is_entry").alias("is_entry"))
    pages.write.parquet(path)
    pages = spark.read.schema(pages.schema).parquet(path)

    total = pages.agg(F.count_if("is_entry")).first()[0]
    holding = pages.where(F.col("url").isNotNull()).groupBy("url").agg(F.count(F.lit(1)).alias("held"))
    common = holding.where(F.col("held") * min_support.denominator >= F.lit(total) * min_support.numerator)
    together = pages.join(F.broadcast(common), "url").groupBy(*VISIT).agg(F.collect_list(F.struct("url", "held")).alias("pages"))
    # Partners that come later by url, so that each pair of a visit is made once.
    later = F.transform("pages", lambda one: F.transform(
        F.filter("pages", lambda other: other["url"] > one["url"]), lambda other: F.struct(one.alias("a"), other.alias("b"))
    ))
    pairs = together.select(F.inline(F.flatten(later))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("visits"))
    pairs = pairs.where(F.col("visits") * min_support.denominator >= F.lit(total) * min_support.numerator)

    rules = pairs.select("visits", F.explode(F.array(
        F.struct(F.col("a").alias("from"), F.col("b").alias("to")), F.struct(F.col("b").alias("from"), F.col("a").alias("to"))
    )).alias("rule"))
    rules = rules.where(F.col("visits") * min_confidence.denominator >= F.col("rule.from.held") * min_confidence.numerator)
    return rules.select(
        F.col("rule.from.url").alias("from_url"),
        F.col("rule.to.url").alias("to_url"),
        "visits",
        (F.col("visits") / F.lit(total)).alias("support"),
        (F.col("visits") / F.col("rule.from.held")).alias("confidence"),
        (F.col("visits").cast("double") * total / (F.col("rule.from.held").cast("double") * F.col("rule.to.held"))).alias("lift"),
    )


def page_path_funnel(marked: DataFrame, path: Sequence[str], limit_seconds: int = 600) -> DataFrame:
    """How many visits follow ``path`` in order, step by step: (step, url, visits,
    share of the visits that reach step 1).

    A visit reaches step k with k different requests for the first k pages in
    order, the last at most ``limit_seconds`` after the first; others may lie
    between them.  Every request for a page extends the path that started last,
    which leaves the most time.

    No path is longer than the limit, so a visit's time is cut into pieces of that
    length: a piece looks for paths that start in it, with the requests of the
    next piece at hand.
    """
    limit = F.lit(int(limit_seconds) * 1_000_000)
    rows = marked.where(F.col("url").isin(list(path))).withColumn("t", micros(F.col("ts")))
    own = F.floor(F.col("t") / F.greatest(limit, F.lit(1)))
    rows = rows.select(*VISIT, "t", "request_id", "url", own.alias("own"), F.explode(F.array(own, own - 1)).alias("piece"))
    before = Window.partitionBy(*VISIT, "piece").orderBy("t", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start_1", F.when((F.col("url") == path[0]) & (F.col("own") == F.col("piece")), F.col("t")))
    for step, url in enumerate(path[1:], 2):
        started = F.max(f"start_{step - 1}").over(before)
        rows = rows.withColumn(f"start_{step}", F.when((F.col("url") == url) & (F.col("t") - started <= limit), started))
    steps = range(1, len(path) + 1)
    reached = rows.groupBy(*VISIT).agg(*[F.count(f"start_{step}").alias(f"reached_{step}") for step in steps])
    counts = reached.agg(*[F.count_if(F.col(f"reached_{step}") > 0).alias(f"visits_{step}") for step in steps])
    listed = F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(url).alias("url"), F.col(f"visits_{step}").alias("visits"),
                 F.try_divide(F.col(f"visits_{step}"), F.col("visits_1")).alias("share"))
        for step, url in zip(steps, path)
    ])
    return counts.select(F.inline(listed))
