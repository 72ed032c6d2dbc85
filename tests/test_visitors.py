"""Visitor histories of a few made-up requests, worked out by hand."""

from datetime import date, datetime

import pytest

from accesslens.operators import visitors


@pytest.fixture
def requests(spark):
    rows = [
        ("ann", datetime(2024, 6, 1, 23, 59)), ("ann", datetime(2024, 6, 2)), ("ann", datetime(2024, 6, 4, 8)),
        ("bob", datetime(2024, 6, 2, 9)), ("bob", datetime(2024, 6, 2, 10)), ("Bob", datetime(2024, 6, 4)),
        (None, datetime(2024, 6, 3)), ("", datetime(2024, 6, 5)), ("ann", None),
    ]
    return spark.createDataFrame(rows, "host string, ts timestamp_ntz")


def test_first_and_last_requests(requests):
    assert sorted(tuple(r) for r in visitors.first_last_seen(requests).collect()) == [
        ("Bob", datetime(2024, 6, 4), datetime(2024, 6, 4), 1, 1),
        ("ann", datetime(2024, 6, 1, 23, 59), datetime(2024, 6, 4, 8), 3, 3),
        ("bob", datetime(2024, 6, 2, 9), datetime(2024, 6, 2, 10), 1, 2),
    ]


def test_new_and_returning_visitors(requests):
    assert sorted(tuple(r) for r in visitors.returning_visitors_per_day(requests).collect()) == [
        (date(2024, 6, 1), 1, 1, 0), (date(2024, 6, 2), 2, 1, 1), (date(2024, 6, 4), 2, 1, 1)
    ]


def test_cohorts_end_with_the_last_day_of_requests(requests):
    got = visitors.retention_cohorts(requests).select("cohort_day", "day_offset", "cohort_size", "active").collect()
    assert sorted((r[0].day, *r[1:]) for r in got) == [
        (1, 0, 1, 1), (1, 1, 1, 1), (1, 2, 1, 0), (1, 3, 1, 1),
        (2, 0, 1, 1), (2, 1, 1, 0), (2, 2, 1, 0),
        (4, 0, 1, 1),
    ]
