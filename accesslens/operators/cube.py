"""Traffic totals with every subtotal, for dashboards that drill down."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import web
from accesslens.operators.labels import host_class

DIMENSIONS = ("day", "server", "host_class", "status_class")


def traffic_cube(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Requests, distinct visitors and bytes for each combination of day, server,
    host_class ('robot', 'human', 'unlabeled') and status_class, and for every
    subtotal, where a dimension that is left out is NULL.

    Requests without a time are left out; the server must be known.  Visitors are
    counted without a distinct count over requests: subtotals are first made per
    host, which has one class, so that each host is then one row of a total.
    """
    dated = requests.where(F.col("ts").isNotNull()).select(
        web.utc_day(F.col("ts")).alias("day"), "server", web.status_class(F.col("status")).alias("status_class"), "host", "bytes"
    )
    own = ["day", "server", "status_class"]
    counts = dated.groupBy(*own, "host").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    classed = counts.join(labels.select("host", "is_robot"), "host", "left").withColumn("host_class", host_class())
    sums = [F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")]
    host = ["host", "host_class"]
    subsets = [[*host, *some] for size in range(len(own) + 1) for some in combinations(own, size)]
    per_host = classed.groupingSets([[F.col(c) for c in some] for some in subsets], *host, *own).agg(*sums)
    both = [[F.col(c) for c in own], [F.col(c) for c in (*own, "host_class")]]
    totals = per_host.groupingSets(both, *own, "host_class").agg(*sums, F.count("host").alias("visitors"))
    return totals.select(*DIMENSIONS, "requests", "visitors", F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
