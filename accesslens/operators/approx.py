"""Approximate and sampled views of the traffic.

Distinct visitors use HyperLogLog++ sketches and quantiles use Spark's
mergeable quantile summaries, and heavy hitters a frequent-items sketch: each
task builds a sketch of fixed size that is merged after the shuffle, so memory
does not grow with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile sketch: rank error about 1/accuracy.
QUANTILE_ACCURACY = 1000
# Hash range used to turn a row key into a uniform number in [0, 1).
_UNIT = 1 << 53


def approx_unique_visitors_per_day(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL hosts per UTC day."""
    dated = requests.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    return dated.groupBy("day").agg(F.approx_count_distinct("host", rsd).cast("bigint").alias("visitors"))


def approx_size_quantiles(
    requests: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per UTC day, response sizes at the given quantiles (values that occur)."""
    sized = requests.where(F.col("ts").isNotNull() & F.col("bytes").isNotNull() & (F.col("bytes") >= 0))
    dated = sized.withColumn("day", F.to_date("ts"))
    qs = dated.groupBy("day").agg(
        F.percentile_approx("bytes", list(quantiles), accuracy).alias("__q")
    )
    return qs.select("day", *[F.col("__q")[i].cast("bigint").alias(name) for i, name in enumerate(names)])


def visitor_bandwidth_percentiles(requests: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC day: visitors, bytes served, and the median, 90th and 99th
    percentile of bytes served per visitor (the sum of a host's non-NULL
    bytes that day, 0 when none).

    Per-visitor sums are one aggregate (combined map-side, so a busy host is
    one partial row per task); the percentiles come from the mergeable
    quantile sketch, with a rank error of about 1/``accuracy``."""
    dated = requests.where(F.col("ts").isNotNull() & F.col("host").isNotNull())
    per_visitor = dated.groupBy(F.to_date("ts").alias("day"), "host").agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("__b")
    )
    return per_visitor.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.sum("__b").cast("bigint").alias("bytes"),
        F.percentile_approx("__b", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    ).select(
        "day",
        "visitors",
        "bytes",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitter_urls(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, the urls taking at least ``share`` of the day's requests
    (among requests with a url), with their estimated counts.

    A frequent-items sketch per day tracks 30 / ``share`` urls.  Estimates are
    never below the true count and exceed it by less than a tenth of ``share``
    of the day's requests, so no heavy url is missed, and fewer than
    2 / ``share`` can look heavy.  Days with fewer distinct urls than the
    sketch tracks are exact."""
    dated = requests.where(F.col("ts").isNotNull() & F.col("url").isNotNull())
    kept, tracked = math.ceil(2 / share), math.ceil(30 / share)
    days = dated.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("__m"), F.expr(f"approx_top_k(url, {kept}, {tracked})").alias("__top")
    )
    rows = days.select("day", "__m", F.explode("__top").alias("__url"))
    heavy = rows.where(F.col("__url.count") >= F.lit(share) * F.col("__m"))
    return heavy.select("day", F.col("__url.item").alias("url"), F.col("__url.count").alias("est_hits"))


def sample_by_key(frame: DataFrame, fraction: float, seed: int, key: str = "request_id") -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a
    seeded hash of ``key``.

    The choice depends only on the key and the seed, not on partitioning or
    task order, so the same input, fraction and seed give the same rows on
    any cluster and after any retry."""
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(int(seed))), F.lit(_UNIT)) / F.lit(float(_UNIT))
    return frame.where(unit < F.lit(float(fraction)))
