"""Runs of repeated words against a direct search of every start and period."""

import random

from accesslens.llm.periodic_runs import find_runs, periodic_runs, run_summary


def expected(words):
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(6, 4 * period):
                # Periods ascend, so the first one of a stretch is its smallest.
                runs.setdefault((at, end - at + period), period)
            at = end + 1
    dropped = {i for (start, length), period in runs.items() for i in range(start + period, start + length)}
    found = sorted((start, length, period) for (start, length), period in runs.items())
    return found, " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_text(pick):
    words = []
    while len(words) < pick.choice([3, 40, 300]):
        alphabet = "ab" if pick.random() < 0.5 else "abcdefgh"
        block = [pick.choice(alphabet) for _ in range(pick.choice([1, 2, 3, 5, 7, 8, 17, 40]))]
        words += block * pick.choice([1, 1, 2, 4, 5, 9])
        words = words[:-1] if pick.random() < 0.3 else words
    return words


def test_equals_direct_search():
    pick = random.Random(11)
    texts = [made_up_text(pick) for _ in range(400)]
    got = list(find_runs([" ".join(words).encode() for words in texts]))
    for words, found in zip(texts, got, strict=True):
        runs = [(r["start"], r["length"], r["period"]) for r in found["runs"]]
        assert (runs, found["collapsed"]) == expected(words)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, " \n\t"), (3, "no no  no\nno no no"), (3, "no no  no\nno no no"), (4, "No no no no no no"),
            (5, "é é " * 6), (6, "x " * 200_000)]
    frame = spark.createDataFrame(rows, "found bigint, text string").withColumnRenamed("found", "doc_id")
    got = {r.doc_id: r for r in periodic_runs(frame).collect()}
    assert [got[i].found.collapsed for i in (1, 2, None, 3, 4, 5, 6)] == ["", "", "", "no", "No no no no no no", "é é", "x"]
    assert [tuple(r) for r in got[6].found.runs] == [(0, 200_000, 1)]
    assert run_summary(frame).count() == 8
    assert run_summary(frame.limit(0)).count() == 0
