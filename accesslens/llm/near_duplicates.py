"""Near-duplicate documents by MinHash banding.

A document's shingles are the distinct runs of five words of its whole text.
Two documents are linked when their shingle sets have a Jaccard similarity of
at least 0.75, and the linked documents of a component count as one document.

How it runs:

1. One pass over the texts stores, per document, the set's size, a key of the
   set and 1024 universal-hash minima.  Documents with equal sets, such as exact
   copies, collapse to one representative by that key.
2. The first 128 minima are cut into 32 bands of 4; equal bands put representatives into a
   bucket.  Every bucket compares its members with one of them, a hub that
   differs from band to band, so a bucket of n members makes n - 1 pairs.
3. Minima and sizes rule out pairs that cannot reach the threshold; the rest
   is confirmed on the full shingle sets.
4. Components of the confirmed links come from alternating large-star and
   small-star steps.  Buckets that still hold several components compare the
   members outside the bucket's largest component with the others, so links
   that no hub saw are found too.  No bucket or partner count is capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.words import NON_SPACE, Words, mix, slices, texts_of
from accesslens.operators.graph import linked_components
from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
# Minima that estimate the similarity of two documents before their sets are
# compared, and the bits kept of each.
SKETCH_SIZE, SKETCH_BITS = 1024, 2
# How far below the threshold the estimate from the minima may lie, in
# standard deviations, before a pair is ruled out.
SLACK = 4.0

_SKETCH_LONGS = SKETCH_SIZE * SKETCH_BITS // 64
_HASHES = np.random.default_rng(20240601)
_FACTORS = _HASHES.integers(0, 1 << 32, SKETCH_SIZE, np.uint32) | np.uint32(1)
_OFFSETS = _HASHES.integers(0, 1 << 32, SKETCH_SIZE, np.uint32)
_PLACES = _HASHES.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text."""
    for first, last in slices(texts):
        words = Words(texts[first:last], NON_SPACE)
        hashes = words.hashes()
        runs = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
        for place, factor in enumerate(_PLACES):
            runs += hashes[place:place + len(runs)] * factor
        runs = mix(runs)
        for start, end in zip(words.first[:-1], words.first[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(runs[start:end - SHINGLE_WORDS + 1])
            elif end > start:
                short = hashes[start:end] * _PLACES[:end - start]
                yield mix(short.sum(keepdims=True) + np.uint64(end - start))
            else:
                yield hashes[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash over the shingles."""
    lowest = np.full(SKETCH_SIZE, 0xFFFFFFFF, np.uint32)
    upper = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(upper), 256):
        values = upper[at:at + 256, None] * _FACTORS + _OFFSETS
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return lowest


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles + np.uint64(len(shingles))).sum(keepdims=True)).view(np.int64)[0])


def _sketch(minima: np.ndarray) -> list[int]:
    parts = (mix(minima.astype(np.uint64)) & np.uint64((1 << SKETCH_BITS) - 1)).reshape(_SKETCH_LONGS, -1)
    places = np.arange(parts.shape[1], dtype=np.uint64) * np.uint64(SKETCH_BITS)
    return np.bitwise_or.reduce(parts << places, axis=1).view(np.int64).tolist()


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, sketches = [], [], [], []
        for shingles in _shingle_sets(texts_of(batch.column(1))):
            minima = _minima(shingles)
            sizes.append(len(shingles))
            keys.append(_set_key(shingles))
            bands.append(minima[:BANDS * ROWS].tobytes())
            sketches.append(_sketch(minima))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             pa.array(bands, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "minima", "sketch"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last in slices(texts := texts_of(batch.column(1))):
            sets = [shingles.view(np.int64) for shingles in _shingle_sets(texts[first:last])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(sets, pa.list_(pa.int64()))],
                ["set_key", "shingles"],
            )


def _sizes_fit(one: str, other: str) -> Column:
    return F.least(one, other) * 100 >= F.greatest(one, other) * SIMILARITY_PERCENT


def _minima_fit(one: str, other: str) -> Column:
    """Whether two sketches agree in as many places as similar sets' do,
    allowing for chance agreement of the kept bits and for sampling error."""
    low_bits = int("1" * (64 // SKETCH_BITS), 1 << SKETCH_BITS)
    differing = []
    for at in range(_SKETCH_LONGS):
        bits = F.col(one)[at].bitwiseXOR(F.col(other)[at])
        step = 1
        while step < SKETCH_BITS:
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
            step *= 2
        differing.append(F.bit_count(bits.bitwiseAND(F.lit(low_bits))))
    similar = SIMILARITY_PERCENT / 100
    agree = similar + (1 - similar) / (1 << SKETCH_BITS)
    most = SKETCH_SIZE * (1 - agree) + SLACK * (SKETCH_SIZE * agree * (1 - agree)) ** 0.5
    return reduce(Column.__add__, differing) <= F.lit(int(most) + 1)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The (a, b) pairs whose full sets reach the similarity."""
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return both.where(shared * 100 >= union * SIMILARITY_PERCENT).select("a", "b")


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    ``component_id`` is the smallest id among the documents reachable over
    links, and ``kept`` marks the documents that carry it.  A text of fewer
    than five words is one shingle; null texts and texts without words have
    none and are linked with nothing.  Repeated rows stay repeated.  A row
    without an id gets the smallest id of its component and is kept only if no
    other document there has an id.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    source = documents.select(F.col(id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    profiles = stored(
        source.mapInArrow(
            _profile, "doc_id bigint, n_shingles bigint, set_key bigint, minima binary, sketch array<bigint>"
        ),
        "profiles",
    )

    # One representative per distinct set, in every bucket its bands name.
    distinct = profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"),
        F.any_value("n_shingles").alias("n"),
        F.any_value("minima").alias("minima"),
        F.any_value("sketch").alias("sketch"),
    )
    width = 4 * ROWS
    bands = [F.xxhash64(F.lit(band), F.substring("minima", band * width + 1, width)) for band in range(BANDS)]
    banded = distinct.select("set_key", "n", F.explode(F.array(*bands)).alias("bucket"))
    hubs = banded.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "set_key").alias("order"), F.col("set_key").alias("hub"))).alias("first"),
        F.count(F.lit(1)).alias("members"),
    )
    shared = stored(
        banded.join(hubs.where("members > 1"), "bucket").select("bucket", "set_key", "first.hub"), "buckets"
    )
    involved = shared.select("set_key").distinct()
    sketches = stored(distinct.join(involved, "set_key").select(
        "set_key", "doc_id", "n", "sketch", F.array(*bands).alias("buckets")
    ), "sketches")

    # Full sets of the documents that share a bucket with another one.
    wanted = sketches.select("set_key", "doc_id")
    texts = wanted.join(source, wanted.doc_id.eqNullSafe(source.doc_id)).select("set_key", "text")
    sets = texts.mapInArrow(_full_sets, "set_key bigint, shingles array<bigint>")
    sets = stored(sets, "sets")

    side = lambda name: sketches.select(
        F.col("set_key").alias(name), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}")
    )
    likely = _sizes_fit("n_a", "n_b") & _minima_fit("sketch_a", "sketch_b")
    pairs = shared.where("set_key <> hub").select(*_pair("set_key", "hub")).distinct()
    pairs = pairs.join(side("a"), "a").join(side("b"), "b").where(likely).select("a", "b")
    links = stored(_confirmed(pairs, sets), "hub-links")
    found = linked_components(links, "a", "b").withColumnRenamed("node", "set_key")

    # Buckets whose members ended in several components: compare across them.
    placed = shared.select("bucket", "set_key").join(found, "set_key", "left")
    placed = placed.select("bucket", "set_key", F.coalesce("component", "set_key").alias("component"))
    largest = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max(F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("components")
    )
    several = largest.where("components > 1").select("bucket", F.col("main.component").alias("main"))
    split = placed.join(several, "bucket")
    split = stored(split.join(sketches.drop("doc_id"), "set_key"), "split-buckets")
    member = lambda name: split.select(
        "bucket", F.col("set_key").alias(name), F.col("component").alias(f"component_{name}"),
        F.col("main").alias(f"main_{name}"), F.col("n").alias(f"n_{name}"), F.col("sketch").alias(f"sketch_{name}"),
        F.col("buckets").alias(f"buckets_{name}"),
    )
    outside = member("a").where("component_a <> main_a")
    across = F.col("component_a") != F.col("component_b")
    # Two members outside the main component meet once, not twice.
    once = (F.col("component_b") == F.col("main_b")) | (F.col("a") < F.col("b"))
    # A pair that shares several buckets is compared in the first of them.
    here = F.array_intersect("buckets_a", "buckets_b")[0] == F.col("bucket")
    missed = outside.join(member("b"), "bucket").where(across & once & likely & here).select(*_pair("a", "b")).distinct()
    links = links.unionByName(_confirmed(missed, sets))

    joined = linked_components(links, "a", "b").withColumnRenamed("node", "set_key")
    lowest = joined.join(sketches, "set_key").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    smallest = distinct.select("set_key", "doc_id").join(joined, "set_key", "left").join(lowest, "component", "left")
    smallest = smallest.select("set_key", F.coalesce("linked_id", "doc_id").alias("component_id"))
    result = profiles.select("doc_id", "n_shingles", "set_key").join(smallest, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus repeat or nearly repeat one another."""
    return near_duplicates(read_table(spark, folder, "documents"))
