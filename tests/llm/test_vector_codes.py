"""Vector codes against Lloyd's rounds in plain Python integers."""

import math
import random

import numpy as np

from accesslens.llm.vector_codes import nearest, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string"


def distance(one, other):
    return sum((a - b) ** 2 for a, b in zip(one, other))


def expected(rows, parts, entries, rounds):
    steps = {i: [math.floor(float(np.float32(x)) * 1024) for x in v] for i, v in rows}
    width = len(next(iter(steps.values())))
    cuts = [slice(width * p // parts, width * (p + 1) // parts) for p in range(parts)]
    books = [[steps[i][cut] for i in sorted(steps)[:entries]] for cut in cuts]
    for last in [False] * rounds + [True]:
        codes = {i: [min(range(len(book)), key=lambda e: (distance(v[cut], book[e]), e)) for cut, book in zip(cuts, books)]
                 for i, v in steps.items()}
        if last:
            errors = {i: sum(distance(v[cut], book[e]) for cut, book, e in zip(cuts, books, codes[i])) for i, v in steps.items()}
            return codes, errors, books
        for place, (cut, book) in enumerate(zip(cuts, books)):
            for e in range(len(book)):
                held = [steps[i][cut] for i in steps if codes[i][place] == e]
                if held:
                    book[e] = [sum(column) // len(held) for column in zip(*held)]


def check(spark, rows, parts, entries, rounds=4):
    frame = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows], SCHEMA).repartition(5)
    coded, books = vector_codes(frame, parts=parts, entries=entries, rounds=rounds)
    got = coded.collect()
    codes, errors, want = expected(rows, parts, entries, rounds)
    assert {r.vec_id: r.code for r in got} == codes and {r.vec_id: r.error for r in got} == errors
    assert [book.tolist() for book in books] == want
    assert coded.columns == ["vec_id", "embedding", "label", "row", "code", "error"]


def test_equals_plain_rounds(spark):
    pick = random.Random(8)
    hot = [pick.gauss(0, 1) for _ in range(10)]
    rows = [(i, hot if i % 3 == 0 else [pick.gauss(0, 1) for _ in range(10)]) for i in pick.sample(range(10**6), 240)]
    check(spark, rows, parts=4, entries=16)
    check(spark, rows[:5], parts=2, entries=256, rounds=1)


def test_values_beyond_exact_doubles():
    parts = np.array([[2**40, -3], [2**40 + 1, 7]], np.int64)
    found, error = nearest(parts, np.array([[2**40, 0], [2**40 + 2, 0]], np.int64))
    assert found.tolist() == [0, 0] and error.tolist() == [9, 50]


def test_odd_rows(spark):
    rows = [(1, [0.5, -0.5]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [None, 1.0]),
            (6, [1.0]), (None, [0.25, 0.0]), (7, [0.5, -0.5]), (7, [0.5, -0.5]), (8, []), (9, [1e30, -1e30])]
    coded, _ = vector_codes(spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA))
    assert sorted((str(r.vec_id) for r in coded.collect())) == ["1", "7", "7", "9", "None"]
    assert vector_codes(spark.createDataFrame([], SCHEMA))[0].count() == 0
