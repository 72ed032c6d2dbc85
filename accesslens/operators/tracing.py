"""Following requests from the edge servers to the application tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.visits import micros

# A host with more than one in this many requests is busy, so fewer hosts than this are.
BUSY_SHARE = 1000


def _busy_hosts(requests: DataFrame) -> DataFrame:
    counts = requests.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return counts.crossJoin(F.broadcast(total)).where(F.col("n") * BUSY_SHARE > F.col("total")).select(F.col("host").alias("busy"))


def nearest_edge_requests(app: DataFrame, edge: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every application request (request_id, ts, host, url) with the edge request
    (file, line_no, ts, host, url) of the same host and url that is nearest in
    time: ``file``, ``line_no`` and ``edge_ts``, null if there is none.

    Of equally near ones the earlier counts, then the smaller file and line_no.  A
    null host, url or ts matches nothing.

    One relay may send a large share of all requests for a page, so the time of
    busy hosts is cut into buckets.  Neighbours are looked for within a bucket; the
    nearest edge requests outside it come from a table with one row per busy host,
    url and bucket.
    """
    key = ["host", "url"]
    known = F.col("host").isNotNull() & F.col("url").isNotNull() & F.col("ts").isNotNull()
    rows = app.where(known).select("request_id", "ts", *key).unionByName(
        edge.where(known).select("ts", *key, F.struct("ts", "file", "line_no").alias("edge")), allowMissingColumns=True
    )
    busy = F.broadcast(_busy_hosts(app.select("host").unionByName(edge.select("host")).where("host is not null")))
    bucket = F.floor(micros(F.col("ts")) / (int(bucket_seconds) * 1_000_000))
    rows = rows.join(busy, F.col("host") == F.col("busy"), "left")
    rows = rows.withColumn("bucket", F.when(F.col("busy").isNotNull(), bucket)).drop("busy")

    # At the same time, edge requests come first, and of these the one that counts last.
    ties = [F.col("edge").isNull(), F.desc("edge.file"), F.desc("edge.line_no")]
    place = Window.partitionBy(*key, "bucket").rowsBetween(Window.unboundedPreceding, 0)
    near = rows.select(
        "*",
        F.last("edge", ignorenulls=True).over(place.orderBy("ts", *ties)).alias("before"),
        F.last("edge", ignorenulls=True).over(place.orderBy(F.desc("ts"), *ties)).alias("after"),
    ).where(F.col("edge").isNull())

    # All buckets with requests of either tier, so that each one finds its neighbours.
    ends = rows.where(F.col("bucket").isNotNull()).groupBy(*key, "bucket", "ts").agg(F.min("edge").alias("edge"))
    ends = ends.groupBy(*key, "bucket").agg(F.min("edge").alias("first"), F.max("edge").alias("last"))
    others = Window.partitionBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(
        *key, "bucket",
        F.last("last", ignorenulls=True).over(others.orderBy("bucket")).alias("earlier"),
        F.last("first", ignorenulls=True).over(others.orderBy(F.desc("bucket"))).alias("later"),
    )
    found = near.join(ends, [*key, "bucket"], "left").select(
        "request_id", "ts", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")
    )
    t = micros(F.col("ts"))
    gone, coming = t - micros(F.col("before.ts")), micros(F.col("after.ts")) - t
    nearest = F.when(F.col("after").isNull() | (gone <= coming), F.col("before")).otherwise(F.col("after"))
    found = found.select("request_id", "ts", nearest.alias("edge"))
    found = found.unionByName(app.where(~known).select("request_id", "ts"), allowMissingColumns=True)
    return found.select("request_id", "ts", "edge.file", "edge.line_no", F.col("edge.ts").alias("edge_ts"))
