"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in a codebook, learned by Lloyd's rounds.

Members stay where their entry lives.  Parts of vectors are stored by (position
in the vector, entry, salt); each owner of an entry adds up the members that
reside with it, so the new codebook comes from few, short partial sums.  When a
round assigns parts to the new entries, those that keep theirs stay in place and
only those that change it migrate in the next shuffle.  The salt splits an entry
with many members, so no task holds more than a bounded share.

All arithmetic is on integers and exact, so results don't depend on how the data
are partitioned, and a task that runs again gives the same rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.hot_keys import SHARE, look_up
from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir

PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Components count in steps of 1 / SCALE.
SCALE = 1024
# Parts of one entry that reside together.
OWNER_ROWS = 1 << 17

_PLACED = "row BIGINT, position INT, part ARRAY<BIGINT>, entry INT, error BIGINT, moved BOOLEAN"
_LARGEST = (1 << 63) - 1


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``parts`` the nearest entry, the first on ties, and the squared
    distance to it.  Products of doubles are exact while they stay below 2^53;
    larger values are multiplied as Python integers."""
    most = max([abs(int(edge)) for values in (parts, entries) if values.size for edge in (values.min(), values.max())], default=0)
    kind = np.float64 if 4 * most * most * max(parts.shape[1], 1) < 1 << 53 else object
    parts, entries = parts.astype(kind), entries.astype(kind)
    distances = (parts * parts).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries * entries).sum(axis=1)
    found = distances.argmin(axis=1)
    least = np.minimum(distances[np.arange(len(parts)), found], _LARGEST if kind is object else np.inf)
    return found, least.astype(np.int64)


def _by_position(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position, rows, parts as a matrix) of a batch."""
    positions, parts = batch.column("position").to_numpy(), batch.column("part")
    values, offsets = parts.values.to_numpy(), parts.offsets.to_numpy()
    for position in np.unique(positions):
        rows = np.flatnonzero(positions == position)
        width = offsets[rows[0] + 1] - offsets[rows[0]]
        yield int(position), rows, values[offsets[rows][:, None] + np.arange(width)]


def _assign(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry, error = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            for position, rows, parts in _by_position(batch):
                entry[rows], error[rows] = nearest(parts, codebooks[position])
            moved = entry != batch.column("entry").to_numpy()
            columns = [*(batch.column(name) for name in ("row", "position", "part")), *map(pa.array, (entry, error, moved))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "position", "part", "entry", "error", "moved"])

    return assign


def _resident_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Component sums of the members of each entry, per batch."""
    for batch in batches:
        entries = batch.column("entry").to_numpy()
        for position, rows, parts in _by_position(batch):
            order = np.argsort(entries[rows], kind="stable")
            held, first, members = np.unique(entries[rows][order], return_index=True, return_counts=True)
            sums = np.add.reduceat(parts[order], first, axis=0) if parts.shape[1] else np.zeros((len(held), 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(held), position, np.int32)), pa.array(held), pa.array(members), pa.array(list(sums), pa.list_(pa.int64()))],
                ["position", "entry", "members", "sums"],
            )


def _updated(members: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with each entry at the mean of its members, rounded down;
    entries without members stay."""
    sums = members.select("position", "entry", "part").mapInArrow(
        _resident_sums, "position INT, entry INT, members BIGINT, sums ARRAY<BIGINT>"
    )
    sums = sums.select("position", "entry", "members", F.posexplode("sums").alias("place", "sum"))
    sums = sums.groupBy("position", "entry", "place").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"), F.sum("members").alias("members"))
    codebooks = [book.copy() for book in codebooks]
    # One row per component of the codebooks, however many vectors there are.
    for position, entry, place, total, count in sums.collect():
        codebooks[position][entry, place] = int(total) // count
    return codebooks


def vector_codes(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """(``vectors`` with ``code`` and ``error``, codebooks).

    ``code`` lists the entry of each part in order, ``error`` is the squared
    distance between the vector and its entries in steps of 1 / 1024.  The
    codebooks start from the vectors with the smallest ids.  A vector that is
    null, or holds a null or a component that is no finite number, is dropped,
    as is one of another length than the first vector's.  Lengths that ``parts``
    doesn't divide give parts of nearly equal length.  Repeated rows stay
    repeated, and all other columns stay.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "vector-codes")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    vectors.where(F.col(vector).isNotNull() & sound).select(
        F.monotonically_increasing_id().alias("row"), steps.alias("steps"), F.struct(*vectors.columns).alias("given")
    ).write.parquet(f"{folder}/vectors")
    kept = spark.read.parquet(f"{folder}/vectors")

    first = kept.select(F.col("given").getField(id).alias("id"), "steps").orderBy("id", "steps")
    width = (first.select(F.size("steps")).first() or [0])[0]
    kept = kept.where(F.size("steps") == width)
    start = [row.steps for row in first.where(F.size("steps") == width).limit(entries).collect()]
    edges = [width * part // parts for part in range(parts + 1)]
    codebooks = [np.array([steps[a:b] for steps in start], np.int64).reshape(len(start), b - a) for a, b in zip(edges, edges[1:])]

    cut = F.array(*[F.slice("steps", a + 1, b - a) for a, b in zip(edges, edges[1:])])
    members = kept.select("row", F.posexplode(cut).alias("position", "part")).withColumn("entry", F.lit(-1))
    salts = -(-kept.count() // OWNER_ROWS) or 1
    owner = ["position", "entry", F.pmod(F.xxhash64("row"), F.lit(salts))]
    for number in range(rounds + 1):
        placed = members.select("row", "position", "part", "entry").mapInArrow(_assign(codebooks), _PLACED)
        placed.write.partitionBy("moved").parquet(f"{folder}/round-{number}")
        members.unpersist()
        placed = spark.read.schema(_PLACED).parquet(f"{folder}/round-{number}")
        if number < rounds:
            members = placed.where("not moved").unionByName(placed.where("moved").repartition(*owner)).persist()
            codebooks = _updated(members, codebooks)

    coded = placed.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("position", "entry"))).alias("code"), F.try_sum("error").alias("error")
    )
    coded = kept.select("row", "given").join(coded, "row")
    return coded.select("given.*", F.col("code.entry").alias("code"), "error"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code in hexadecimal, its error, that of all embeddings
    with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    spelled = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    # A struct holds a null label like any other and equals another one with it.
    coded = coded.select("vec_id", spelled.alias("code"), "error", F.struct("label").alias("label"))
    by_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    total = by_label.agg(F.sum("rows")).first()[0] or 0
    components = ",".join(str(value) for book in codebooks for value in book.ravel().tolist())
    found = look_up(coded, by_label, "label", F.col("rows") * SHARE > total, "vec_id")
    digest = hashlib.sha256(components.encode()).hexdigest()
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
