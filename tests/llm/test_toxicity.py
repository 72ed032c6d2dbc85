"""Toxicity: the automaton against edit distances, contexts, held-out labels."""

import random

from pyspark.sql import functions as F

from accesslens.llm.toxicity import Lexicon, context_features, document_toxicity, learn, toxicity


def one_edit_apart(a, b):
    letters = sorted(set(a + b))
    near = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    near |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    near |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in near


def test_automaton_finds_words_within_one_edit():
    pick = random.Random(1)
    word = lambda: "".join(pick.choice("abc") for _ in range(pick.randrange(4, 8)))
    terms = {word() for _ in range(6)}
    lexicon = Lexicon(dict.fromkeys(terms, 1.0))
    for _ in range(4000):
        tried = word()
        near = tried in terms or any(len(t) >= 5 and one_edit_apart(t, tried) for t in terms)
        assert (lexicon.weight(tried) > 0) == near, (tried, terms)


def test_stems_exceptions_and_contexts():
    lexicon = Lexicon({"grotty": 1.0, "blarg*": 1.0}, {"grotto"})
    assert lexicon.weight("blarging") == lexicon.weight("grotty") == 1.0
    assert lexicon.weight("grotto") == lexicon.weight("blurging") == 0.0
    abuse = context_features("you grotty blargs", lexicon)
    plain = context_features("a grotty day", lexicon)
    quoted = context_features('they wrote "a grotty day" there', lexicon)
    assert abuse[0] > plain[0] > quoted[0] > 0
    assert context_features("", lexicon) == [0.0, 0.0, 0.0]
    # A long quotation neither counts in full nor leaves the text after it quoted.
    long = "x " * 400
    assert context_features(f'they wrote "a grotty day {long}" there', lexicon)[0] == quoted[0]
    assert context_features(f'"{long}" a grotty day "said"', lexicon)[0] == plain[0]


def test_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.02


def test_odd_rows(spark, documents):
    table = documents([(1, None), (2, ""), (3, "x " * 100_000), (None, "x")]).withColumn("score", F.lit("kept"))
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (3, 0), (3, 0)], "doc_id bigint, toxic int")
    for given in (labels, labels.limit(0)):
        got = toxicity(table, learn(table, given)).collect()
        assert len(got) == 4 and all(0 <= r.toxicity < 0.3 and r.score == "kept" for r in got)
    assert toxicity(documents([]), learn(documents([]), labels)).count() == 0
