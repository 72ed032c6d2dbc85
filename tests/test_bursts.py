"""Error bursts and what others met meanwhile, against a nested loop."""

import datetime as dt
import random

from accesslens.operators.bursts import error_burst_context

SCHEMA = "request_id bigint, host string, ts timestamp_ntz, status int"
START = dt.datetime(2024, 6, 1, 23, 50)


def expected(rows, gap, least):
    timed = [(host, ts, 400 <= (status or 0) <= 599) for _, host, ts, status in rows if ts]
    for host in {host for host, _, _ in timed if host}:
        bursts = []
        for ts in sorted(ts for other, ts, failed in timed if other == host and failed):
            if bursts and (ts - bursts[-1][-1]).total_seconds() <= gap:
                bursts[-1].append(ts)
            else:
                bursts.append([ts])
        for burst in bursts:
            if len(burst) >= least:
                others = [failed for other, ts, failed in timed if other != host and burst[0] <= ts <= burst[-1]]
                yield host, burst[0], burst[-1], len(burst), len(others), sum(others)


def test_equals_nested_loop(spark):
    pick = random.Random(5)
    # Requests made up for the test; one host sends half of them.
    rows = [(i, pick.choice(["relay"] * 6 + ["a", "b", "A", "", None, "c"]),
             START + dt.timedelta(seconds=pick.choice([1, 60, 600]) * pick.randrange(120), microseconds=pick.choice([0, 1])),
             pick.choice([200, 200, 404, 500, 600, None])) for i in range(1500)] + [(-1, "a", None, 404)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for gap, least in ((30, 3), (60, 1), (600, 4)):
        got = sorted(map(tuple, error_burst_context(frame, gap, least).collect()))
        assert got == sorted(expected(rows, gap, least)) and got
    assert error_burst_context(frame.limit(0)).count() == 0
