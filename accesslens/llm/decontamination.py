"""Benchmark passages inside training documents, by Wu-Manber search.

The test strings are all runs of ten consecutive words of the benchmark items
(an item of fewer words is one string).  The search works on words instead of
characters: a table maps each pair of words to the distance it allows the
search to jump, so most of a clean document is never looked at; where the jump
is zero, the pair's bucket gives the strings that may end there, and a
comparison of the text itself confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.annotate import annotate
from accesslens.llm.words import ALPHANUMERIC, Words, mix, slices, texts_of
from accesslens.sources.tables import read_table
from accesslens.workspace import shared_dir

WINDOW_WORDS = 10
# Benchmark text searched for at a time; a larger benchmark takes several
# passes over the documents, so what is broadcast and held in memory stays bounded.
BLOCK_BYTES = 16 << 20

FOUND = "struct<n_words: bigint, n_hit: bigint, first: array<bigint>, last: array<bigint>, items: array<string>>"
_FOUND = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("first", pa.list_(pa.int64())),
     ("last", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
)
_LEAST_TABLE_BITS = 20
# Words that one search pointer covers; many pointers move at once.
_LANE_WORDS = 256


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return changed


class Strings:
    """Test strings of one length in words, with their jump table and buckets.

    A string is kept as the place of its first word in ``passages``, so memory
    grows with the benchmark's words and not with the strings that share them.
    """

    def __init__(self, length: int, passages: Words, hashes: np.ndarray, places: np.ndarray, items: np.ndarray):
        self.length, self.passages, self.hashes = length, passages, hashes
        self.block = min(2, length)
        self.bits = max(_LEAST_TABLE_BITS, len(places).bit_length() + 3)
        ends = places + length - 1
        self.jumps = np.full(1 << self.bits, length - self.block + 1, np.uint8)
        for jump in range(length - self.block, -1, -1):
            self.jumps[self._suffix(hashes, ends - jump) >> np.uint64(64 - self.bits)] = jump
        buckets = self._bucket(hashes, ends)
        whole = np.zeros(len(places), np.uint64)
        for word in range(length):
            whole = mix(whole + hashes[places + word])
        # Strings of one bucket lie together, and so do the items that share a string.
        order = np.lexsort((items, whole, buckets))
        buckets, whole, items = buckets[order], whole[order], items[order]
        once = _changes(buckets, whole, items)
        strings = _changes(buckets[once], whole[once])
        self.items = items[once]
        self.item_bounds = np.append(np.flatnonzero(strings), len(strings))
        self.buckets, self.places = buckets[once][strings], places[order][once][strings]

    def _suffix(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the block of words that ends at each position."""
        return mix(hashes[ends] if self.block == 1 else hashes[ends] + hashes[ends - 1] * np.uint64(0x9E3779B97F4A7C15))

    def _bucket(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bucket of the string that ends at each position: its last block and first word."""
        return mix(self._suffix(hashes, ends) + hashes[ends - self.length + 1])

    def _spelled(self, words: Words, first: int) -> list[bytes]:
        places = slice(first, first + self.length)
        return [words.data[start:end] for start, end in zip(words.starts[places].tolist(), words.ends[places].tolist())]

    def items_of(self, string: int) -> np.ndarray:
        """The items that hold a string."""
        return self.items[self.item_bounds[string]:self.item_bounds[string + 1]]

    def matches(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word, last word, string) of every occurrence."""
        starts, stops = words.first[:-1] + self.length - 1, words.first[1:]
        lanes = np.maximum(-(-(stops - starts) // _LANE_WORDS), 0)
        text = np.repeat(np.arange(len(lanes)), lanes)
        order = np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = starts[text] + order * _LANE_WORDS
        until = np.minimum(at + _LANE_WORDS, stops[text])
        while len(at):
            jumps = self.jumps[self._suffix(hashes, at) >> np.uint64(64 - self.bits)]
            ends = at[jumps == 0]
            buckets = self._bucket(hashes, ends)
            low, high = (np.searchsorted(self.buckets, buckets, side) for side in ("left", "right"))
            for place in np.flatnonzero(low < high).tolist():
                end = int(ends[place])
                first = end - self.length + 1
                hashed = hashes[first:end + 1].tobytes()
                for string in range(low[place], high[place]):
                    passage = int(self.places[string])
                    alike = self.hashes[passage:passage + self.length].tobytes() == hashed
                    if alike and self._spelled(self.passages, passage) == self._spelled(words, first):
                        yield first, end, string
            at = at + np.maximum(jumps, 1)
            going = at < until
            at, until = at[going], until[going]


def test_strings(texts: list[bytes]) -> list[Strings]:
    """The strings of benchmark texts, grouped by length; their items are
    positions in ``texts``."""
    passages = Words(texts, ALPHANUMERIC)
    hashes = passages.hashes()
    sizes = np.diff(passages.first)
    lengths = np.minimum(sizes, WINDOW_WORDS)
    strings = np.where(sizes > 0, sizes - lengths + 1, 0)
    items = np.repeat(np.arange(len(texts), dtype=np.int32), strings)
    places = np.arange(len(items)) + np.repeat(passages.first[:-1] - np.cumsum(strings) + strings, strings)
    groups = [(length, lengths[items] == length) for length in np.unique(lengths[sizes > 0]).tolist()]
    return [Strings(length, passages, hashes, places[own], items[own]) for length, own in groups]


def search(
    texts: list[bytes], strings: list[Strings], names: list[str | None], before: list[dict | None]
) -> list[dict]:
    """Per text its words, hit words and their ranges, and the items found by
    their ``names``, together with what ``before`` has of earlier passes."""
    found = []
    for start, stop in slices(texts):
        words = Words(texts[start:stop], ALPHANUMERIC)
        hashes = words.hashes()
        edges = np.zeros(len(hashes) + 1, np.int64)
        items: dict[int, set[str | None]] = defaultdict(set)
        strings_found: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for at, earlier in enumerate(before[start:stop]):
            if earlier and earlier["first"]:
                np.add.at(edges, words.first[at] + np.array(earlier["first"]), 1)
                np.add.at(edges, words.first[at] + np.array(earlier["last"]) + 1, -1)
                items[at] |= set(earlier["items"])
        for group, of_length in enumerate(strings):
            for first, last, string in of_length.matches(words, hashes):
                edges[first] += 1
                edges[last + 1] -= 1
                strings_found[int(np.searchsorted(words.first, first, "right")) - 1].add((group, string))
        for at, held in strings_found.items():
            holding = np.unique(np.concatenate([strings[group].items_of(string) for group, string in held]))
            items[at].update(names[item] for item in holding.tolist())
        hit = np.cumsum(edges)[:-1] > 0
        for at, (first, end) in enumerate(zip(words.first[:-1], words.first[1:])):
            turns = np.flatnonzero(np.diff(hit[first:end].astype(np.int8), prepend=0, append=0))
            found.append({
                "n_words": int(end - first), "n_hit": int(hit[first:end].sum()),
                "first": turns[0::2].tolist(), "last": (turns[1::2] - 1).tolist(), "items": sorted(items[at] - {None}),
            })
    return found


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    block, held, full = [], 0, False
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        block.append((row[0], (row[1] or "").encode()))
        held += len(block[-1][1])
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
            full = True
    if block or not full:
        yield block


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, name: str = "found", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """``documents`` with a column ``name``: the text's number of words, how
    many lie inside an occurrence of a test string, the word ranges (from 0)
    that do, and the ids of the items found, as strings.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters.  Null and wordless texts have no words and no hits; a
    benchmark row without an id still marks words; rows repeated in either
    table change nothing for the others.  The column replaces none of the
    input's unless it has the same name.
    """
    spark = documents.sparkSession
    found = documents.drop(name)
    before = F.lit(None).cast(FOUND)
    for number, block in enumerate(_blocks(benchmark, item, text)):
        if number:
            # Without this all passes would run at once, each with its strings in memory.
            shared_dir(spark)
            found = found.checkpoint()
        shared = spark.sparkContext.broadcast(block)
        step = f"__{name}_pass{number}"

        def compute(texts: pa.Array, earlier: pa.Array, shared=shared, built=[]) -> pa.Array:
            if not built:
                names, passages = zip(*shared.value) if shared.value else ((), ())
                built.extend((test_strings(list(passages)), names))
            return pa.array(search(texts_of(texts), *built, earlier.to_pylist()), _FOUND)

        found = annotate(found, step, FOUND, compute, F.col(text), before).select(
            *[column for column in found.columns if not column.startswith(f"__{name}_pass")], F.col(step)
        )
        before = F.col(step)
    return found.withColumnRenamed(step, name)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_passages(documents, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )
