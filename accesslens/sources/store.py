"""Stored tables maintained across runs: keyed upserts and day partitions.

Plain Parquet has no MERGE, so a keyed table is split into ranges of its key
and every merged batch writes new files for the ranges it touches:

    <table>/merge-<id>/key_range=<n>/   rows of one range, as one merge left them
    <table>/_commits/<number>-<batch>   which folder holds each range from then on

The commit is written last, so a stop at any point leaves the last committed
state intact.  A batch whose commit exists is skipped, so a batch merged twice
changes nothing.  Nothing is ever deleted: an attempt cut short leaves a folder
that no reader looks at.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sources import fs

COMMITS = "_commits"
KEY_RANGE = "key_range"
# Keys in one range.  A merge rewrites whole ranges, so a range should fill a
# few files and no more; a table keeps the width it was created with.
RANGE_WIDTH = 10_000_000


def _last_commit(spark: SparkSession, table: str) -> tuple[int, dict]:
    """Number and content of the newest commit; (0, an empty table) if none."""
    names = fs.list_names(spark, f"{table}/{COMMITS}")
    if not names:
        return 0, {"ranges": {}}
    return int(names[-1].split("-")[0]), json.loads(fs.read_text(spark, f"{table}/{COMMITS}/{names[-1]}"))


def read_keyed(spark: SparkSession, table: str, schema) -> DataFrame:
    """The committed rows of a keyed table; no rows when nothing was merged."""
    _, commit = _last_commit(spark, table)
    return _read_ranges(spark, table, commit, list(commit["ranges"]), schema)


def _read_ranges(spark: SparkSession, table: str, commit: dict, ranges: list[str], schema) -> DataFrame:
    paths = [f"{table}/{commit['ranges'][r]}/{KEY_RANGE}={r}" for r in ranges if r in commit["ranges"]]
    # The limit lets Spark leave out joins with an empty table.
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema).limit(0)


def is_committed(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether the batch ``batch_id`` was merged into the table."""
    return any(name.partition("-")[2] == batch_id for name in fs.list_names(spark, f"{table}/{COMMITS}"))


def merge_batch(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: str,
    combine: Callable[[DataFrame], DataFrame],
    key: str,
    range_width: int = RANGE_WIDTH,
) -> bool:
    """Merge ``batch`` into the table at ``table``, keyed by the integer ``key``.

    ``combine`` turns the union of stored rows and the batch into the new rows
    (for example, the latest version per key); it must give the same result
    whatever the order of merged batches.  Only ranges in which the batch has
    keys are read and rewritten.  Returns False when the batch was already
    committed.
    """
    if is_committed(spark, table, batch_id):
        return False
    number, commit = _last_commit(spark, table)
    width = commit.get("width", range_width)
    key_range = F.coalesce(F.floor(F.col(key) / F.lit(width)).cast("string"), F.lit("none"))
    touched = [r[0] for r in batch.select(key_range).distinct().collect()]
    if touched:
        rows = _read_ranges(spark, table, commit, touched, batch.schema).unionByName(batch)
        folder = f"merge-{uuid.uuid4().hex}"
        # Tasks take neighbouring keys: all rows of a key meet in one shuffle, and each
        # task writes few ranges, sorted for skipping.
        merged = combine(rows.repartitionByRange(key)).withColumn(KEY_RANGE, key_range).sortWithinPartitions(KEY_RANGE, key)
        merged.write.partitionBy(KEY_RANGE).parquet(f"{table}/{folder}")
        commit["ranges"].update(dict.fromkeys(touched, folder))
    commit["width"] = width
    fs.write_text(spark, f"{table}/{COMMITS}/{number + 1:010d}-{batch_id}", json.dumps(commit))
    return True


def read_or_empty(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet table at ``path``; an empty table when no row was written
    there (a partition with no rows has no folder)."""
    if fs.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def few_partitions(spark: SparkSession, most: int = 8) -> Iterator[None]:
    """For writes whose tasks meet few partition values: a task keeps a file open
    for each one, instead of first sorting all its rows by them in memory.  Tasks
    that meet more than ``most`` values sort the rest."""
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, str(most))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES, before)


def overwrite_partitions(frame: DataFrame, path: str, partition_by: list[str], *, few: bool = False) -> None:
    """Write ``frame`` partitioned by ``partition_by``, replacing only the
    partitions it holds rows for (dynamic partition overwrite).

    Rows are sorted by the partition columns within each task, so a task
    writes one file per partition value it holds, without a shuffle.  With
    ``few`` values they need no sorting (:func:`few_partitions`)."""
    if few:
        with few_partitions(frame.sparkSession):
            _replace_partitions(frame, path, partition_by)
    else:
        _replace_partitions(frame.sortWithinPartitions(*partition_by), path, partition_by)


def _replace_partitions(frame: DataFrame, path: str, partition_by: list[str]) -> None:
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(path)
