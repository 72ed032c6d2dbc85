"""Graph algorithms on DataFrames: connected components and stationary rank.

Both iterate joins and aggregates until a fixed point.  Every iteration writes
its result into the session's shared folder (never a local checkpoint), which
cuts the growing lineage and lets a job survive the loss of executors.  Each
iteration brings a few numbers to the driver: how much changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.workspace import fresh_dir, shared_dir


def _cut(frame: DataFrame) -> DataFrame:
    shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def _written(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` stored at ``path`` and read back: the plan starts afresh and
    Spark's size estimates come from the files."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def linked_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of the graph whose edges are the (left, right)
    pairs of ``links``: one row (node, component) per node that has an edge to
    another node, ``component`` being the smallest node of its component.

    Alternating large-star and small-star steps (Kiveris et al., 2014) hang
    every node below ever smaller neighbours until each component is one star;
    a chain of n nodes takes about log n rounds.  Neighbour lists are never
    gathered: each step is a minimum per node and a join.  Null ends and
    self-links are ignored."""
    spark = links.sparkSession
    folder = fresh_dir(spark, "components")
    edges = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .distinct()
    )
    edges = _written(edges, f"{folder}/0")
    before, done = None, 0
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            break
        before, done = now, done + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low"))
        large = (
            both.join(lowest, "u")
            .where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
            .distinct()
        )
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = small.unionByName(lowest.select("u", F.col("low").alias("v"))).distinct()
        edges = _written(small, f"{folder}/{done}")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(memberships: DataFrame, node: str, via: str) -> DataFrame:
    """Components of the graph linking ``node`` values that share a ``via``
    value.

    Returns (node, group_id, group_size) with group_id the smallest node of
    the component.  Every ``via`` value links its nodes to the smallest of
    them, so node pairs are never enumerated.
    """
    shared = memberships.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    shared = _written(shared, fresh_dir(memberships.sparkSession, "memberships"))
    hubs = shared.groupBy("v").agg(F.min("n").alias("hub"))
    found = linked_components(shared.join(hubs, "v"), "n", "hub")
    groups = shared.select("n").distinct().join(found.withColumnRenamed("node", "n"), "n", "left")
    groups = groups.select("n", F.coalesce("component", "n").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(
        F.col("n").alias(node), "group_id", F.col("group_size").cast("bigint")
    )


def stationary_rank(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 300,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph: (node, score), scores summing
    to 1, with teleport ``1 - damping`` spread evenly and the mass of
    dangling nodes (no outgoing weight) spread evenly too.

    Power iteration until the L1 change drops below ``tolerance``; an error if
    ``max_rounds`` rounds do not get there.
    """
    # The edges are read three times below; compute them once.
    edges = _cut(edges.select(src, dst, weight))
    arcs = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    arcs = arcs.where(F.col("w") > 0)
    nodes = _cut(
        edges.select(F.col(src).alias("node")).union(edges.select(F.col(dst).alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias(src), F.lit(0.0).alias("score")).limit(0)
    out_weight = arcs.groupBy("u").agg(F.sum("w").alias("out_w"))
    moves = _cut(arcs.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("out_w")).alias("p")))
    has_out = out_weight.select(F.col("u").alias("node"), F.lit(True).alias("out"))
    scores = _cut(
        nodes.join(has_out, "node", "left").select(
            "node", F.coalesce("out", F.lit(False)).alias("out"), F.lit(1.0 / n).alias("score")
        )
    )
    base = (1.0 - damping) / n
    for done in range(1, max_rounds + 1):
        dangling = scores.where(~F.col("out")).agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        flow = moves.join(scores.select(F.col("node").alias("u"), "score"), "u").groupBy("v").agg(
            F.sum(F.col("p") * F.col("score")).alias("inflow")
        )
        spread = F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(float(n)))
        updated = scores.join(flow.withColumnRenamed("v", "node"), "node", "left").select(
            "node", "out", (F.lit(base) + spread).alias("score"), F.col("score").alias("__old")
        )
        updated = _cut(updated)
        scores = updated.drop("__old")
        # The change is measured every few rounds only: one small job.
        if done % check_every == 0 or done == max_rounds:
            change = updated.agg(F.sum(F.abs(F.col("score") - F.col("__old")))).collect()[0][0] or 0.0
            if change < tolerance:
                break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    return scores.select(F.col("node").alias(src), "score")
