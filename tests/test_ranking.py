"""Daily counts, ranks with ties, and report order."""

import datetime as dt

import pytest

from accesslens.operators.ranking import daily_hits, order_report, top_per_day

D3, D5 = dt.date(1995, 7, 3), dt.date(1995, 7, 5)


def frame(spark, rows, key):
    return spark.createDataFrame(rows, f"day date, {key} string")


@pytest.mark.parametrize("key", ["url", "host"])
def test_counts_per_day(spark, key):
    rows = [(D3, "A")] * 3 + [(D5, "B")] * 2
    got = {tuple(r) for r in top_per_day(frame(spark, rows, key), key, 4).collect()}
    assert got == {(D3, "A", 3, 1), (D5, "B", 2, 1)}


@pytest.mark.parametrize("key", ["url", "host"])
def test_ranks_per_day(spark, key):
    rows = [(D3, "A")] * 2 + [(D3, "B")] + [(D5, "A")] * 3 + [(D5, "B")] * 2
    got = {tuple(r) for r in top_per_day(frame(spark, rows, key), key, 2).collect()}
    assert got == {(D3, "A", 2, 1), (D3, "B", 1, 2), (D5, "A", 3, 1), (D5, "B", 2, 2)}


@pytest.mark.parametrize("key", ["url", "host"])
def test_null_keys_are_ignored(spark, key):
    rows = [(D3, "A")] * 2 + [(D5, None)] * 2
    got = {tuple(r) for r in top_per_day(frame(spark, rows, key), key, 2).collect()}
    assert got == {(D3, "A", 2, 1)}


@pytest.mark.parametrize("n,expected", [(0, 0), (1, 1), (2, 3), (3, 3), (4, 4), (-1, 0)])
def test_ties_share_rank_and_leave_gaps(spark, n, expected):
    rows = [(D3, "a")] * 5 + [(D3, "b")] * 3 + [(D3, "c")] * 3 + [(D3, "d")]
    report = top_per_day(frame(spark, rows, "url"), "url", n)
    assert report.count() == expected
    if n >= 4:
        assert sorted(r.rnk for r in report.collect()) == [1, 2, 2, 4]


def test_top_n_is_subset_of_top_n_plus_one(spark):
    rows = [(D3, f"u{i % 7}") for i in range(40)] + [(D5, f"u{i % 3}") for i in range(10)]
    f = frame(spark, rows, "url")
    for n in range(0, 5):
        small = {tuple(r) for r in top_per_day(f, "url", n).collect()}
        large = {tuple(r) for r in top_per_day(f, "url", n + 1).collect()}
        assert small <= large


def test_empty_key_and_null_day_are_groups(spark):
    rows = [(None, ""), (None, ""), (D3, "")]
    got = {tuple(r) for r in daily_hits(frame(spark, rows, "url"), "url").collect()}
    assert got == {(None, "", 2), (D3, "", 1)}


def test_report_order(spark):
    rows = [(D5, "b")] * 2 + [(D5, "B")] * 2 + [(D3, "z")] + [(None, "q")] + [(D5, "a")]
    report = order_report(top_per_day(frame(spark, rows, "host"), "host", 3), "host")
    assert [tuple(r) for r in report.collect()] == [
        (None, "q", 1, 1), (D3, "z", 1, 1), (D5, "B", 2, 1), (D5, "b", 2, 1), (D5, "a", 1, 3),
    ]


def test_rank_filter_is_planned_as_group_limit(spark):
    rows = [(D3, f"u{i}") for i in range(20)]
    plan = top_per_day(frame(spark, rows, "url"), "url", 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


def test_uncut_rank_from_histogram(spark):
    from accesslens.operators.ranking import rank_within_day

    rows = [(None, "a", 5), (None, "b", 5), (None, "c", 1), (D3, "x", 3), (D3, "y", 7), (D3, "z", 3), (D3, "w", 1)]
    hits = spark.createDataFrame(rows, "day date, url string, hits bigint")
    got = {(r.day, r.url): r.rnk for r in rank_within_day(hits).collect()}
    assert got == {
        (None, "a"): 1, (None, "b"): 1, (None, "c"): 3,
        (D3, "y"): 1, (D3, "x"): 2, (D3, "z"): 2, (D3, "w"): 4,
    }
