"""The pipeline's stages on a small corpus whose every document has a known fate."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def corpus(pick):
    """(rows, labels, ids that must be left after the filters).  All texts are
    made up for the test."""
    english = ["the", "house", "walks", "water", "green", "which", "through", "other", "year", "night"]
    french = ["le", "maison", "été", "vous", "très", "quand", "même", "jour", "nuit", "où"]
    write = lambda words, n=120: " ".join(pick.choice(words) + pick.choice(["", "", "s", "x", "z"]) for _ in range(n))
    rows, labels, left = [], [], set()
    for doc in range(120):
        words, lang = (french, "fr") if doc % 3 == 0 else (english, "en")
        text = write(words)
        if doc % 6 == 1:
            text = text.replace(" ", " blargface ", 2)
        else:
            left.add(doc)
        labels.append((doc, int(doc % 6 == 1)))
        rows.append((doc, text, lang, f"src{doc % 4}"))
    passage = " ".join(rows[2][1].split()[10:40])
    left -= {2}
    rows += [(200, rows[3][1] + " more", "fr", "src0"), (201, rows[3][1], "fr", None), rows[4]]
    rows += [(300, None, None, None), (301, "", "en", "src1"), (302, "12 34 !", "en", "src1")]
    return rows, labels, left, passage


def test_each_document_meets_its_fate(spark, documents, tmp_path):
    rows, labels, left, passage = corpus(random.Random(6))
    folder = str(tmp_path)
    documents(rows).withColumn("found", F.lit("kept")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    assert sorted(r.doc_id for r in docs.collect()) == sorted(left)
    words = docs.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    blocks = corpus_pipeline.run(spark, folder)
    assert abs(blocks.agg(F.sum("n_words")).first()[0] - words) < 0.05 * words


def test_corpus_without_languages_keeps_its_documents(spark, documents):
    docs = documents([(1, "some words"), (2, "12 34"), (3, None)])
    assert [r.doc_id for r in corpus_pipeline.drop_unknown_language(spark, docs, "").collect()] == [1]


def test_near_duplicates_are_decided_by_row(spark, documents):
    """Texts made up for the test; ids are missing or shared."""
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abc"]
    rows = [(None, texts[0]), (None, texts[1] + " more"), (4, texts[1]), (5, texts[2]), (5, texts[0] + " more"), (5, texts[2]), (6, None)]
    got = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(4, texts[1]), (5, texts[0] + " more"), (5, texts[2]), (6, "")]


def test_empty_corpus(spark, documents, tmp_path):
    folder = str(tmp_path)
    documents([]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
