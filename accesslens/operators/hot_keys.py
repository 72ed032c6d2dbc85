"""Looking up keys of which a few may belong to a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many rows is hot, so fewer keys than this are.
SHARE = 1000


def look_up(frame: DataFrame, table: DataFrame, key: str, hot: Column, *spread: str) -> DataFrame:
    """``frame`` with the columns of ``table``, which has one row per ``key``;
    null where the key is missing there.

    ``hot`` tells which rows of ``table`` have a hot key.  As these are few,
    whatever the size of the tables, they are broadcast.  Their rows in
    ``frame`` are then spread by the columns ``spread`` instead of meeting in
    one task.
    """
    values = [column for column in table.columns if column != key]
    held = table.select(F.col(key).alias("_key"), F.struct(*values).alias("_value"), F.coalesce(hot, F.lit(False)).alias("_is_hot"))
    top = held.where("_is_hot").select(F.col("_key").alias("_hot_key"), F.col("_value").alias("_hot"))
    found = frame.join(F.broadcast(top), F.col(key) == F.col("_hot_key"), "left")
    # Rows of other keys have place 0; those of hot keys look for places that don't exist.
    place = F.when(F.col("_hot").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*spread), F.lit(1 << 20)) + 1)
    found = found.withColumn("_place", place.cast("bigint"))
    rest = held.where("not _is_hot").select("_key", "_value", F.lit(0).cast("bigint").alias("_at"))
    found = found.join(rest, (F.col(key) == F.col("_key")) & (F.col("_place") == F.col("_at")), "left")
    both = F.coalesce("_hot", "_value")
    return found.select(*frame.columns, *[both[value].alias(value) for value in values])
