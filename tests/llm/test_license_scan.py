"""Licence notices against a direct comparison of every sentence."""

import re
import time

import pytest
from pyspark.sql import functions as F

from accesslens.llm.license_scan import NOTICES, document_licenses, license_notices, license_texts


def pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return set(zip(words, words[1:]))


def expected(text):
    found = []
    for sentence in re.split(r"(?<=[.!?])\s+|[\r\n]+", text or ""):
        scores = []
        for licence, notice in NOTICES:
            a, b = pairs(sentence), pairs(notice)
            scores.append((2 * len(a & b) / max(len(a) + len(b), 1), licence))
        top = max(scores, key=lambda s: s[0])
        if top[0] >= 0.8:
            found.append((sentence, top[1], round(top[0], 6)))
    return found


def test_matches_comparison_of_every_sentence(spark, documents, data_root):
    texts = [notice for _, notice in NOTICES] + [
        None, "", "word", "Some text. RELEASED under the MIT-License! And more.", "released under mit license",
        "We like it: licensed under the Apache License, version 2.0, of course.\nlicensed under CC BY 4.0 " * 3,
        "licensed " * 50_000, "Été. Released  under\tthe MIT License.",
    ]
    table = documents(enumerate(texts)).withColumn("notices", F.lit("other"))
    stored = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "text")
    for frame in (table, stored):
        want = {r.doc_id: expected(r.text) for r in frame.collect()}
        got = {r.doc_id: [(n.sentence, n.license, round(n.dice, 6)) for n in r.notices] for r in license_notices(frame).collect()}
        assert got == want and any(want.values())


def test_whole_texts_and_headers_are_named(documents):
    texts = license_texts()
    wrapped = [f"Our program.\n{body}\nThe end of it." for _, body in texts]
    one_line = [f"Our program. {' '.join(body.split())} The end of it." for _, body in texts]
    got = {r.doc_id: r.notices for r in license_notices(documents(enumerate(wrapped + one_line))).collect()}
    for place, (licence, _) in enumerate(texts * 2):
        best = max(got[place], key=lambda n: n.dice, default=None)
        assert best and best.license == licence, (licence, got[place])


def test_time_grows_with_the_length_of_a_text(documents):
    """Sentences made up for the test, with enough licence phrases to be compared."""
    licence = " ".join(license_texts()[-1][1].split())
    took = []
    for sentences in (800, 1600):
        text = f"{licence} " + "The copyright holder of this file likes tea. " * sentences
        frame = documents([(1, text)])
        license_notices(frame).collect()
        start = time.perf_counter()
        assert license_notices(frame).first().notices
        took.append(time.perf_counter() - start)
    assert took[1] < 3 * took[0] + 1, took


def test_licences_with_similar_names(documents):
    named = {"GNU Lesser": "LGPL-3.0", "GNU Affero": "AGPL-3.0", "GNU": "GPL-3.0"}
    rows = [(at, f"This work is licensed under the {name} General Public License, version 3.") for at, name in enumerate(named)]
    got = {r.doc_id: [n.license for n in r.notices] for r in license_notices(documents(rows)).collect()}
    assert got == {at: [licence] for at, licence in enumerate(named.values())}


def test_empty_inputs(spark, documents):
    assert license_notices(documents([])).count() == 0
    assert license_notices(documents([(1, "Released under the MIT License.")]), []).first().notices == []


def test_summary_of_stored_documents(spark, data_root):
    rows = document_licenses(spark, str(data_root / "sf0.001")).collect()
    assert all(bool(r.n_notices) == bool(r.license) and r.dice != pytest.approx(0) for r in rows)
