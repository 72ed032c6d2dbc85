"""Benchmark passages against a search at every word position."""

import random
import re

from pyspark.sql import functions as F

from accesslens.llm import decontamination
from accesslens.llm.decontamination import benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    found, hit, spelled = set(), set(), words(text)
    for item, passage in items:
        test = words(passage)
        size = min(10, len(test))
        for at in range(len(test) - size + 1 if size else 0):
            for start in range(len(spelled) - size + 1):
                if spelled[start:start + size] == test[at:at + size]:
                    hit |= set(range(start, start + size))
                    found |= {str(item)} - {"None"}
    return len(spelled), len(hit), sorted(found)


def rows(pick):
    text = lambda n: " ".join(pick.choice(["a", "the", "Été", "x1", "cat", "dog", "sun"]) for _ in range(n))
    items = [(n, text(pick.choice([1, 4, 9, 10, 11, 30]) if n else 12)) for n in range(12)]
    items = [i for i in items if len(words(i[1])) > 3] + [(50, ""), (51, None), (None, text(14)), (3, text(20))]
    texts = [text(pick.randrange(0, 700)) for _ in range(25)] + [None, "", "!?", "A" * 50_000]
    for at, (_, passage) in enumerate(items):
        texts[at] += ". " + (passage or "").replace(" ", ", ").upper() + " - " + text(5)
    return items, texts


def check(spark, documents, seed):
    items, texts = rows(random.Random(seed))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    table = documents(enumerate(texts)).withColumn("n_words", F.lit("kept"))
    got = {r.doc_id: r for r in benchmark_passages(table, benchmark).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts):
        found = got[doc].found
        assert (found.n_words, found.n_hit, sorted(found["items"])) == expected(text, items)
        assert sum(last - first + 1 for first, last in zip(found.first, found.last)) == found.n_hit
        assert got[doc].n_words == "kept"


def test_matches_search_at_every_position(spark, documents):
    check(spark, documents, 1)


def test_benchmark_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60)
    check(spark, documents, 2)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_passages(documents([]), none).count() == 0
    found = benchmark_passages(documents([(1, "some words")]), none).first().found
    assert (found.n_words, found.n_hit, found["items"]) == (2, 0, [])
