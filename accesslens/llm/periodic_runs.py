"""Stretches of text that say the same words over and over.

A run is a stretch of consecutive words with a smallest period q (words q apart
are the same) that holds at least four periods and six words and can't be made
longer.  Text generators stuck in a loop and padded pages leave such runs.

The search seeds and extends on diagonals.  A run of period q repeats at least
3q consecutive words q places further on, so for the lags from q to 2q - 1 it
is enough to look at k-grams of that guaranteed overlap.  These are longer than
any of the lags, so inside a run a k-gram comes again exactly one period later:
each occurrence is paired with the next one in the same text only, never with
all others.  A table with the furthest word covered for each lag keeps a run
from being extended again from its other seeds.  Lags double from level to
level, and only k-grams that came twice go on to the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.annotate import annotate
from accesslens.llm.words import NON_SPACE, Words, mix, slices, texts_of

MIN_PERIODS, MIN_WORDS = 4, 6

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.large_string())])
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Places in the table of repeated k-grams that rules out most others, in bits.
_TABLE_BITS = 22


def _longer(grams: np.ndarray, size: int, wanted: int) -> np.ndarray:
    """Hashes of ``wanted`` words from those of ``size`` words."""
    while size < wanted:
        step = min(size, wanted - size)
        grams = mix(grams[:-step] * _STEP + grams[step:])
        size += step
    return grams


def _next_occurrences(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places ``at`` in ascending order: those whose key comes again, and
    where it does so next."""
    ordered = np.sort(keys)
    shift = np.uint64(64 - _TABLE_BITS)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[ordered[1:][ordered[1:] == ordered[:-1]] >> shift] = True
    maybe = table[keys >> shift]
    keys, at = keys[maybe], at[maybe]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return at[order[:-1][same]], at[order[1:][same]]


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values of two arrays agree."""
    done, block = 0, 64
    while done < len(one):
        differ = np.flatnonzero(one[done:done + block] != other[done:done + block])
        if len(differ):
            return done + int(differ[0])
        done, block = done + block, block * 2
    return len(one)


def _runs(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, start, length, period) of every run; text t has the word hashes
    ``words[first[t]:first[t + 1]]``."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at, grams, size, low = np.arange(len(words)), words, 1, 1
    covered: dict[int, int] = {}
    while len(at):
        overlap = max(MIN_WORDS - low, (MIN_PERIODS - 1) * low)
        at = at[at + overlap <= first[text[at] + 1]]
        if not len(at):
            return
        grams, size = _longer(grams, size, overlap), overlap
        here, again = _next_occurrences(mix(grams[at] + text[at].astype(np.uint64) * _STEP), at)
        lags = again - here
        fits = (lags >= low) & (lags < 2 * low)
        order = np.lexsort((here[fits], lags[fits]))
        seeds, periods = here[fits][order], lags[fits][order]
        # Seeds in a row on one diagonal belong to one run.
        new = np.ones(len(seeds), bool)
        new[1:] = (np.diff(seeds) != 1) | (np.diff(periods) != 0)
        for seed, period in zip(seeds[new].tolist(), periods[new].tolist()):
            if seed < covered.get(period, 0):
                continue
            begin, end = int(first[text[seed]]), int(first[text[seed] + 1])
            after = _agreeing(words[seed:end - period], words[seed + period:end])
            before = _agreeing(words[begin:seed][::-1], words[begin + period:seed + period][::-1])
            covered[period] = seed + after
            length = before + after + period
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                yield int(text[seed]), seed - before - begin, length, period
        at = np.union1d(here, again)
        low *= 2


def find_runs(texts: list[bytes]) -> Iterator[dict]:
    """Per text its runs, by start and period, and the text without repetitions."""
    for start, stop in slices(texts):
        part = texts[start:stop]
        words = Words(part, NON_SPACE, fold=False)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in part]
        for text, *run in _runs(words.hashes(), words.first):
            runs[text].append(tuple(run))
        for text, found, first, end in zip(part, runs, words.first[:-1], words.first[1:]):
            if found:
                edges = np.zeros(end - first + 1, np.int64)
                for begin, length, period in found:
                    edges[begin + period] += 1
                    edges[begin + length] -= 1
                kept = first + np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                spelled = [words.data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]
            else:
                spelled = text.split()
            yield {
                "runs": [dict(zip(("start", "length", "period"), run)) for run in sorted(found, key=lambda r: (r[0], r[2]))],
                "collapsed": b" ".join(spelled).decode(),
            }


def periodic_runs(documents: DataFrame, name: str = "found", text: str = "text") -> DataFrame:
    """``documents`` with a column ``name``: the runs of each text as (start,
    length, period) in words, by start and period, and the text ``collapsed`` to
    one period of each run, its words joined by single spaces.

    Words are separated by ASCII white space and compared verbatim.  Null and
    empty texts have no runs and collapse to an empty text; repeated rows stay
    repeated.  The column replaces none of the input's unless it has its name.
    """

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(find_runs(texts_of(texts)), _FOUND)

    return annotate(documents.drop(name), name, FOUND, compute, F.col(text))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest run (the first on ties),
    and digests of all its runs and of its collapsed text."""
    found = periodic_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("found.runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("order")
    )))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "found", longest.alias("top"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id",
        F.size("found.runs").cast("bigint").alias("n_runs"),
        (-F.col("top.before")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.order")).alias("period"),
        F.expr("1000 * top.length div -top.order").alias("exponent_milli"),
        _sha256(F.col("lines")).alias("runs_sha256"),
        _sha256(F.col("found.collapsed")).alias("collapsed_sha256"),
    )
