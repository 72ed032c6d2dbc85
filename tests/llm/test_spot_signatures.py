"""Fingerprints: chains by hand, similar pairs and order by direct comparison."""

import hashlib
import random

from pyspark.sql import functions as F

from accesslens.llm import spot_signatures
from accesslens.llm.spot_signatures import document_fingerprints, fingerprints, similar_fingerprints, with_following


def test_chains_after_anchors(documents):
    rows = [(1, "The cat and dog ran, the BIRD sang."), (2, "menu the cat dog ran; and dog ran bird! The bird sang"),
            (3, "the cat and dog ran the bird sang"), (4, None), (5, ""), (6, "home news sport"), (7, "home news weather")]
    got = {r.doc_id: r.spots for r in fingerprints(documents(rows)).collect()}
    assert got[1] == got[2] == got[3] and len(got[1]) == 3
    assert got[4] == got[5] == []
    assert got[6] and got[7] and got[6] != got[7]


def test_similar_pairs_match_comparison_of_all(spark):
    pick = random.Random(4)
    rows = []
    for _ in range(25):
        base = set(pick.sample(range(400), pick.choice([4, 20, 60])))
        for _ in range(4):
            rows.append(sorted(base ^ set(pick.sample(range(400), pick.randrange(0, 6)))))
    table = spark.createDataFrame(list(enumerate([*rows, [], []])), "doc_id bigint, spots array<int>")
    classes, pairs = similar_fingerprints(table)
    name = {r.doc_id: r["class"] for r in classes.collect()}
    want = set()
    for i, one in enumerate(rows):
        for j, other in enumerate(rows[:i]):
            if name[i] != name[j] and len(set(one) & set(other)) >= 0.75 * len(set(one) | set(other)):
                want.add(frozenset((name[i], name[j])))
    assert {frozenset((r.a, r.b)) for r in pairs.collect()} == want and want


def test_following_documents(documents, monkeypatch):
    monkeypatch.setattr(spot_signatures, "ORDERED_ROWS", 7)
    ids = random.Random(1).sample(range(10**9), 60) + list(range(100))
    rows = with_following(documents([(i, f"text {i}") for i in [*ids, None]]), ["doc_id"]).collect()
    order = sorted(ids, reverse=True) + [None]
    assert {r.doc_id: r.next_doc_id for r in rows} == dict(zip(order, order[1:] + order[:1]))
    assert with_following(documents([]), ["doc_id"]).count() == 0
    assert [r.next_doc_id for r in with_following(documents([(4, "a")]), ["doc_id"]).collect()] == [4]


def test_edited_texts(spark, data_root):
    folder = str(data_root / "sf0.001")
    stored = spark.read.parquet(f"{folder}/documents.parquet").orderBy(F.desc("doc_id")).collect()
    got = {r.doc_id: r for r in document_fingerprints(spark, folder).collect()}
    for row, following in zip(stored, stored[1:] + stored[:1]):
        text, changed = row.text or "", len(row.text or "") // 3
        edited = text[:len(text) - changed] + (following.text or "")[:changed]
        assert got[row.doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[row.doc_id].n_chars == len(text)
    near = [r.near_edited for r in got.values()]
    assert sum(near) / len(near) > 0.4 > sum(r.near_next for r in got.values()) / len(near) * 4
