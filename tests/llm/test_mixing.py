"""Mixing: targets by hand, words taken, and the blocks themselves."""

import random
from collections import Counter, defaultdict

import pytest

from accesslens.llm.mixing import mixed_blocks, source_targets, taken_words


def test_targets_share_out_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("0a", 10), ("0b", 1000), ("0c", 90), ("1", 100)], "source_key string, source_size long")
    weights = spark.createDataFrame([("0a", 1.0), ("0b", 2.0), ("0c", 3.0), ("1", 1.0)], "source_key string, weight double")
    got = {r.source_key: r.target for r in source_targets(sizes, weights).collect()}
    # 1200 words: a stops at 30 and c at 270; b and the last share 900 by 2 to 1, which is its 300.
    assert got == pytest.approx({"0a": 30, "0b": 600, "0c": 270, "1": 300})


def corpus(pick):
    rows = [(at, " ".join(f"d{at}w{n}" for n in range(pick.choice([3, 50, 900]))), "en", pick.choice(["a", "b", "b", "b", None, "é"]))
            for at in range(200)]
    return [*rows, (500, None, "en", "a"), (501, " \n", "en", None), (502, "alone", "en", "tiny"), (None, "no id", "en", "b"), rows[0]]


def test_taken_words_meet_targets(documents):
    table = documents(corpus(random.Random(2)))
    rows = taken_words(table, block_words=16).collect()
    assert len(rows) == table.count()
    sources = {(r.source_size, r.target) for r in rows}
    assert sum(target for _, target in sources) == pytest.approx(sum(r.size for r in rows))
    for size, target in sources:
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == (size, target))
        assert abs(taken - target) <= 16 and target <= 3 * size
    assert all(r.taken <= 3 * r.size for r in rows)
    assert sorted(rows, key=repr) == sorted(taken_words(table.repartition(5), block_words=16).collect(), key=repr)


def test_blocks_hold_the_words_taken(documents):
    table = documents(corpus(random.Random(3)))
    taken = defaultdict(int)
    for row in taken_words(table, block_words=16).collect():
        taken[row.doc_id] += row.taken
    blocks = mixed_blocks(table, block_words=16, shard_blocks=64).collect()
    found = Counter(word.split("w")[0] for block in blocks for word in block.text.split())
    assert all(len(block.text.split()) == block.n_words <= 16 for block in blocks)
    assert {f"d{doc}": n for doc, n in taken.items() if n and doc is not None and doc < 500} == {
        doc: n for doc, n in found.items() if doc.startswith("d")
    }
    assert len({block.shard for block in blocks}) > 10


def test_empty_tables(documents):
    for table in (documents([]), documents([(1, None), (2, "")])):
        assert sum(r.taken for r in taken_words(table).collect()) == 0
        assert mixed_blocks(table).count() == 0
