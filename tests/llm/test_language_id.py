"""Language identification: gradients, held-out accuracy and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from accesslens.llm import language_id
from accesslens.llm.language_id import byte_windows, document_languages, learn, predict_language


def test_gradients_match_finite_differences():
    network = language_id.train([b"abc", b"xyz"], ["a", "b"])
    for way in (network.forward, network.backward):
        way.bytes, way.recurrent, way.output = (part.astype(float) for part in (way.bytes, way.recurrent, way.output))
    windows, present, owner = byte_windows([b"one text" * 12, b"another"])
    truth = np.array([0, 1])[owner]

    def loss():
        chances = network.probabilities(windows)[:, np.arange(len(truth)), truth]
        return -(np.log(chances) * present).sum() / present.sum()

    gradients = language_id._backpropagate(network, windows, present, truth)
    parts = [part for way in (network.forward, network.backward) for part in (way.bytes, way.recurrent, way.output)]
    for part, gradient in zip(parts, gradients):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        part[place] += 0.01
        above = loss()
        part[place] -= 0.02
        slope = (above - loss()) / 0.02
        part[place] += 0.01
        assert np.isclose(slope, gradient[place], rtol=0.05), (slope, gradient[place])


def test_held_out_accuracy(spark, data_root):
    folder = str(data_root / "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark, documents):
    table = documents([(1, None), (2, ""), (3, "12 + 3"), (4, "the words of it " * 20_000), (4, "é"), (None, "the")])
    table = table.withColumn("score", F.lit("kept"))
    trained = learn(documents([(1, "the words of the text", "en"), (2, "les mots et la suite", "fr"), (3, None, "en")]))
    got = predict_language(table, trained).orderBy("doc_id", "text").collect()
    assert [r.language.lang for r in got if not r.text or r.doc_id == 3] == ["und"] * 3
    assert all(r.language.lang in ("en", "fr") and 0 < r.language.score <= 1 for r in got if r.doc_id in (None, 4))
    assert {r.score for r in got} == {"kept"}
    assert learn(documents([])) is None
    assert predict_language(documents([(1, "text")]), None).first().language.lang == "und"
    assert predict_language(documents([]), trained).count() == 0
