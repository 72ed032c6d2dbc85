"""The request limit against a plain loop over each host's requests."""

import datetime as dt
import random

import pytest

from accesslens.operators.limits import refused_by_limit

SCHEMA = "host string, ts timestamp_ntz"
START = dt.datetime(2024, 6, 1)


def expected(rows, limit, seconds):
    accepted, totals, refused = {}, {}, {}
    for ts, host in sorted((ts, host) for host, ts in rows if ts and host):
        earlier = accepted.setdefault(host, [])
        totals[host] = totals.get(host, 0) + 1
        if sum(ts - t < dt.timedelta(seconds=seconds) for t in earlier[-limit:]) >= limit:
            refused[host] = refused.get(host, 0) + 1
        else:
            earlier.append(ts)
    return sorted((host, totals[host], n) for host, n in refused.items())


# Requests made up for the test: one host never pauses, others come and go.
def made_up_requests(pick):
    rows = [("relay", START + dt.timedelta(seconds=round(pick.uniform(0, 6000), 2))) for _ in range(4000)]
    for host in range(40):
        for _ in range(pick.randrange(12)):
            start = pick.randrange(6000)
            rows += [(f"h{host}", START + dt.timedelta(seconds=start + pick.choice([0, 0, 1, 9.5, 10, 20]))) for _ in range(pick.randrange(8))]
    return rows + [(None, START), ("", START), ("h1", None)] * 9


@pytest.mark.parametrize("limit, seconds, pieces", [(3, 10, 100), (1, 60, 144), (5, 1, 2000)])
def test_equals_plain_loop(spark, limit, seconds, pieces):
    rows = made_up_requests(random.Random(limit))
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = sorted(map(tuple, refused_by_limit(frame, limit, seconds, pieces).collect()))
    assert got == expected(rows, limit, seconds)
    assert got


def test_accepted_again_exactly_one_window_later(spark):
    rows = [("a", START + dt.timedelta(seconds=s)) for s in (0, 0, 0, 599, 600, 600, 600)]
    got = refused_by_limit(spark.createDataFrame(rows, SCHEMA), 2).collect()
    assert list(map(tuple, got)) == [("a", 7, 3)]


def test_nobody_refused(spark):
    assert refused_by_limit(spark.createDataFrame([], SCHEMA)).collect() == []
    assert refused_by_limit(spark.createDataFrame([("a", START)] * 10, SCHEMA)).collect() == []
