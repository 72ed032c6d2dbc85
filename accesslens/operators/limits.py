"""Whom a request limit would turn away, replayed over past requests.

Whether a request is refused depends on those accepted before it, so a visitor's
requests have to be followed in order.  Most need no following: a window of time
in which a visitor, together with the window before, stays within the limit has
no refusals.  What is left is cut into pieces of time that separate tasks
follow at once, each as if nothing came before it.  Where a piece ended
differently from what the next one took for granted, the next one is followed
again.  Pieces whose visitor pauses settle at once; a visitor who never does
takes one turn per piece at most.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.visits import micros, visit_requests
from accesslens.workspace import fresh_dir

# Length of a piece, in windows of the limit.
PIECE_WINDOWS = 144
_NEVER = -(2**62)
_TURN = "host STRING, piece BIGINT, refused BIGINT, accepted_last ARRAY<BIGINT>"


class _Visitor:
    """One visitor's requests in a piece of time, taken in order."""

    def __init__(self, limit: int, window: int):
        self.window = window
        self.latest = deque([_NEVER] * limit, maxlen=limit)
        self.refused = 0

    def take(self, times: np.ndarray, known: int) -> None:
        """Follow sorted ``times``; the first ``known`` were accepted before the piece."""
        self.latest.extend(times[:known].tolist())
        at = known
        self.refused += len(times) - known
        # The next request accepted is the first one a window after the oldest that counts.
        while (at := bisect_left(times, self.latest[0] + self.window, at)) < len(times):
            self.latest.append(int(times[at]))
            self.refused -= 1
            at += 1


def _follow(rows: DataFrame, limit: int, window: int, piece_windows: int) -> DataFrame:
    """Per visitor and piece: refused requests, and the times of those accepted
    in the piece's last window."""

    def result(done: list[tuple[tuple, _Visitor]]) -> pa.RecordBatch:
        ends = [(piece + 1) * piece_windows * window - window for (_, piece), _ in done]
        return pa.RecordBatch.from_arrays([
            pa.array([host for (host, _), _ in done], pa.string()),
            pa.array([piece for (_, piece), _ in done], pa.int64()),
            pa.array([visitor.refused for _, visitor in done], pa.int64()),
            pa.array([[t for t in visitor.latest if t > end] for (_, visitor), end in zip(done, ends)], pa.list_(pa.int64())),
        ], ["host", "piece", "refused", "accepted_last"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = visitor = None
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            hosts, pieces, times = batch["host"], batch["piece"], batch["t"].to_numpy()
            known = batch["known"].to_numpy(zero_copy_only=False)
            changes = pc.or_(*[pc.not_equal(c.slice(1), c.slice(0, size - 1)) for c in (hosts, pieces)])
            done = []
            for start, end in pairwise([0, *(np.flatnonzero(changes) + 1), size]):
                # A batch may start within a piece.
                if (here := (hosts[start].as_py(), pieces[start].as_py())) != key:
                    if visitor:
                        done.append((key, visitor))
                    key, visitor = here, _Visitor(limit, window)
                visitor.take(times[start:end], int(known[start:end].sum()))
            yield result(done)
        if visitor:
            yield result([(key, visitor)])

    rows = rows.repartition("host", "piece").sortWithinPartitions("host", "piece", "t")
    return rows.select("host", "piece", "t", "known").mapInArrow(follow, _TURN)


def _busy_windows(windows: DataFrame, limit: int) -> DataFrame:
    """The windows (host, slot, requests) that may have refusals, each with the one
    before it.  A host has one row per window at most, however busy it is."""
    by_time = Window.partitionBy("host").orderBy("slot")
    before = F.when(F.lag("slot").over(by_time) == F.col("slot") - 1, F.lag("requests").over(by_time))
    windows = windows.withColumn("busy", F.col("requests") + F.coalesce(before, F.lit(0)) > limit)
    leads = (F.lead("slot").over(by_time) == F.col("slot") + 1) & F.lead("busy").over(by_time)
    return windows.withColumn("leads", F.coalesce(leads, F.lit(False))).where("busy or leads").select("host", "slot")


def refused_by_limit(
    requests: DataFrame, limit: int = 10, window_seconds: int = 600, piece_windows: int = PIECE_WINDOWS
) -> DataFrame:
    """Visitors whom a limit would have turned away: (host, requests, refused).

    A request is refused when ``limit`` (at least 1) earlier requests of its host
    were accepted less than ``window_seconds`` before it.  Refused requests don't
    count against later ones.  Requests without a time or host are left out.
    """
    if limit < 1 or window_seconds < 1:
        raise ValueError("the limit and its window must be at least 1")
    spark = requests.sparkSession
    folder = fresh_dir(spark, "request-limit")
    window = int(window_seconds) * 1_000_000
    times = visit_requests(requests).select("host", micros(F.col("ts")).alias("t"))
    times = times.withColumn("slot", F.floor(F.col("t") / window))
    times.write.parquet(f"{folder}/times")
    times = spark.read.schema(times.schema).parquet(f"{folder}/times")

    windows = times.groupBy("host", "slot").agg(F.count(F.lit(1)).alias("requests"))
    busy = times.join(_busy_windows(windows, limit), ["host", "slot"], "left_semi")
    busy = busy.select("host", "t", F.floor(F.col("slot") / piece_windows).alias("piece"))
    busy.hint("rebalance", "piece").write.partitionBy("piece").parquet(f"{folder}/busy")
    busy = spark.read.schema("host STRING, t BIGINT, piece BIGINT").parquet(f"{folder}/busy")

    rows = busy.withColumn("known", F.lit(False))
    for turn in count():
        _follow(rows, limit, window, piece_windows).write.parquet(f"{folder}/turns/turn={turn}")
        turns = spark.read.schema(f"{_TURN}, turn INT").parquet(f"{folder}/turns")
        newest = F.max_by(F.struct("refused", "accepted_last"), "turn")
        earlier = turns.where(F.col("turn") < turn).groupBy("host", "piece").agg(newest["accepted_last"].alias("assumed"))
        ended = turns.where(F.col("turn") == turn).join(earlier, ["host", "piece"], "left")
        # The next piece took for granted what this one ended with before: nothing, at first.
        differs = F.col("accepted_last") != F.coalesce("assumed", F.array().cast("array<bigint>"))
        again = ended.where(differs).select("host", (F.col("piece") + 1).alias("piece"), "accepted_last")
        pieces = [row[0] for row in again.select("piece").distinct().collect()]
        if not pieces:
            break
        known = again.select("host", F.explode("accepted_last").alias("t"), "piece", F.lit(True).alias("known"))
        rows = busy.where(F.col("piece").isin(pieces)).join(again, ["host", "piece"], "left_semi")
        rows = rows.select("host", "t", "piece", F.lit(False).alias("known")).unionByName(known)

    refused = turns.groupBy("host", "piece").agg(newest["refused"].alias("refused"))
    refused = refused.groupBy("host").agg(F.sum("refused").alias("refused")).where("refused > 0")
    totals = windows.groupBy("host").agg(F.sum("requests").alias("requests"))
    return totals.join(refused, "host").select("host", "requests", "refused")
