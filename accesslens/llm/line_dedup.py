"""Lines that many documents share, such as menus and notices, found batch by batch.

How many documents hold each line is kept in sorted runs of line hashes on
levels.  A new batch of documents counts its own lines, drops those that a run
already knows to be common by a merge anti-join, and adds the rest as a run of
the lowest level.  A level that is full is merged into one run of the next
level, so every hash is rewritten only as often as there are levels.  Runs are
never changed or deleted: a small commit file names the current ones, so a stop
at any point leaves the last state intact.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.annotate import annotate
from accesslens.llm.words import texts_of
from accesslens.operators.hot_keys import SHARE, look_up
from accesslens.sources import fs
from accesslens.sources.tables import read_table
from accesslens.workspace import fresh_dir

# A line is common once this many documents hold it.
LEAST_DOCUMENTS = 10
# Batches that a whole table is taken in, and runs that fill a level.
BATCHES, LEVEL_RUNS = 8, 4

_RUNS = "line BINARY, documents BIGINT, run INT, common BOOLEAN"
_LINES = "_text STRING, lines ARRAY<BINARY>"
KEPT = "struct<text: string, n_lines: bigint, n_dropped: bigint>"
_KEPT = pa.struct([("text", pa.large_string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def _line_keys(text: bytes) -> list[bytes | None]:
    """A 128-bit hash per line, without outer white space and case; None for a
    blank line."""
    keys = (line.strip().lower() for line in text.split(b"\n"))
    return [hashlib.blake2b(key, digest_size=16).digest() if key else None for key in keys]


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [list(set(_line_keys(text)) - {None}) for text in texts_of(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lines, pa.list_(pa.binary()))], ["_text", "lines"])


class LineRuns:
    """How many documents hold each line, stored in sorted runs in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, least_documents: int = LEAST_DOCUMENTS):
        self.spark, self.folder, self.least = spark, folder, least_documents
        commits = fs.list_names(spark, f"{folder}/commits")
        state = json.loads(fs.read_text(spark, f"{folder}/commits/{commits[-1]}")) if commits else {"levels": [], "next": 0}
        self.levels, self.next = state["levels"], state["next"]

    def _read(self, runs: list[int]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], _RUNS)
        return self.spark.read.schema(_RUNS).parquet(f"{self.folder}/runs").where(F.col("run").isin(runs))

    def _write(self, lines: DataFrame) -> int:
        """A new run of (line, documents), its common lines in a folder of their own."""
        run, self.next = self.next, self.next + 1
        lines = lines.withColumn("common", F.col("documents") >= self.least).sortWithinPartitions("common", "line")
        # A run left over from an attempt that was cut short is replaced.
        lines.write.mode("overwrite").partitionBy("common").parquet(f"{self.folder}/runs/run={run}")
        return run

    def add(self, lines: DataFrame) -> None:
        """Add the lines of new documents, given as (line, documents) rows."""
        counted = lines.groupBy("line").agg(F.sum("documents").alias("documents"))
        known = self._read(sum(self.levels, [])).where("common").select("line")
        added = self._write(counted.join(known.hint("merge"), "line", "left_anti"))
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(added)
            if len(self.levels[level]) < LEVEL_RUNS:
                break
            added = self._write(self.totals(self.levels[level]))
            self.levels[level] = []
        state = json.dumps({"levels": self.levels, "next": self.next})
        fs.write_text(self.spark, f"{self.folder}/commits/{self.next:010d}", state)

    def totals(self, runs: list[int] | None = None) -> DataFrame:
        """(line, documents) over the given runs, or all.  Of a line left out of
        later batches as common, only the documents before them are counted."""
        rows = self._read(sum(self.levels, []) if runs is None else runs)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """The common lines, as (line, documents)."""
        return self.totals().where(F.col("documents") >= self.least)


def _without(texts: pa.Array, common: pa.Array) -> pa.Array:
    kept = []
    for text, drop in zip(texts_of(texts), common.to_pylist()):
        lines = text.split(b"\n")
        stay = lines
        if drop:
            drop = set(drop)
            stay = [line for line, key in zip(lines, _line_keys(text)) if key not in drop]
        kept.append({"text": b"\n".join(stay).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(stay)})
    return pa.array(kept, _KEPT)


def drop_common_lines(
    documents: DataFrame, name: str = "kept", text: str = "text", least_documents: int = LEAST_DOCUMENTS,
    folder: str | None = None, batches: int = BATCHES,
) -> DataFrame:
    """``documents`` with a column ``name``: the text without the lines that at
    least ``least_documents`` rows hold, its number of lines before, and how many
    were dropped.

    Lines end at a line feed; outer ASCII white space and the case of ASCII
    letters don't tell them apart.  Blank lines stay.  A null text is an empty
    one, which is one blank line.  Repeated rows count as documents of their own
    and stay repeated.  With a ``folder``, its runs are gone on with: lines that
    were common in earlier documents go, too.  The column replaces none of the
    input's unless it has its name.
    """
    spark = documents.sparkSession
    work = fresh_dir(spark, "lines")
    documents = documents.drop(name)
    rows = documents.select("*", F.md5(F.coalesce(F.col(text), F.lit(""))).alias("_text"))

    # Copies of a text have the same lines: one row, with the number of copies.
    lines = rows.select("_text", text).mapInArrow(_distinct_lines, _LINES)
    lines = lines.groupBy("_text").agg(F.any_value("lines").alias("lines"), F.count(F.lit(1)).alias("copies"))
    lines = lines.withColumn("batch", F.pmod(F.xxhash64("_text"), F.lit(batches)).cast("int"))
    lines.write.partitionBy("batch").parquet(f"{work}/texts")
    texts = spark.read.schema(f"{_LINES}, copies BIGINT, batch INT").parquet(f"{work}/texts")

    runs = LineRuns(spark, folder or f"{work}/store", least_documents)
    held = texts.select("_text", "batch", F.explode("lines").alias("line"), F.col("copies").alias("documents"))
    for batch in range(batches):
        runs.add(held.where(F.col("batch") == batch).select("line", "documents"))
    runs.common().write.parquet(f"{work}/common")
    common = spark.read.schema("line BINARY, documents BIGINT").parquet(f"{work}/common")

    # Very common lines, in bounded memory: no other has a larger share of the rows.
    top = held.select(F.expr(f"approx_top_k(xxhash64(line), {SHARE}, 16384)").alias("top"))
    top = top.select(F.inline("top")).select(F.col("item").alias("top"))
    common = common.join(F.broadcast(top), F.xxhash64("line") == F.col("top"), "left").select("line", F.col("top").isNotNull().alias("top"))
    found = look_up(held.select("_text", "line"), common, "line", F.col("top"), "_text").where(F.col("top").isNotNull())
    found = found.groupBy("_text").agg(F.collect_list("line").alias("_common")).join(texts.select("_text", "copies"), "_text")
    total = texts.agg(F.sum("copies")).first()[0] or 0
    found = found.select("_text", "_common", (F.col("copies") * SHARE > total).alias("_top"))
    found = look_up(rows, found, "_text", F.col("_top"), *documents.columns)
    kept = annotate(found.select(*documents.columns, "_common"), name, KEPT, _without, F.col(text), F.col("_common"))
    return kept.drop("_common")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them many documents share, and a
    digest of the text without those."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_lines", "kept.n_dropped", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
