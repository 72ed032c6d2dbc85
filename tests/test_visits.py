"""Visits split at 30 idle minutes, checked against a direct computation."""

import datetime as dt
import random

from accesslens.operators.visits import entry_exit_pages, mark_visits, sessionize, url_transitions

SCHEMA = "request_id bigint, host string, ts timestamp_ntz, url string"


def brute_force(rows, gap=dt.timedelta(minutes=30)):
    by_host = {}
    for rid, host, ts, url in rows:
        if ts is None or host in (None, ""):
            continue
        by_host.setdefault(host, []).append((ts, rid, url))
    visits, moves, ends = [], {}, {}
    for host, reqs in by_host.items():
        reqs.sort()
        current = [reqs[0]]
        groups = []
        for prev, cur in zip(reqs, reqs[1:]):
            if cur[0] - prev[0] > gap:
                groups.append(current)
                current = []
            current.append(cur)
        groups.append(current)
        for g in groups:
            visits.append((host, g[0][0], g[-1][0], len(g), len({u for _, _, u in g if u is not None})))
            for a, b in zip(g, g[1:]):
                if a[2] is not None and b[2] is not None:
                    moves[(a[2], b[2])] = moves.get((a[2], b[2]), 0) + 1
            for url, kind in ((g[0][2], 0), (g[-1][2], 1)):
                if url is not None:
                    counts = ends.setdefault(url, [0, 0])
                    counts[kind] += 1
    return sorted(visits), moves, {u: tuple(c) for u, c in ends.items()}


# Requests made up for the test.
def make_rows(seed=3, n=600):
    rng = random.Random(seed)
    start = dt.datetime(2024, 6, 1, 23, 0, 0)
    rows = []
    for rid in range(n):
        # One host sends half of all requests, crossing many hour buckets.
        host = "relay.example" if rid % 2 == 0 else rng.choice(["a.example", "b.example", "A.example", ""])
        ts = start + dt.timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801, 3599, 3600, 7200, 20000]) + rid * 37)
        if rid % 50 == 0:
            ts = None
        url = None if rid % 17 == 0 else rng.choice(["/", "/a", "/b", "/c"])
        rows.append((rid, host, ts, url))
    # Equal times never split, and a pause of exactly 30 minutes does not split.
    t0 = dt.datetime(2024, 6, 3, 0, 59, 59)
    rows += [(10_000, "eq.example", t0, "/x"), (10_001, "eq.example", t0, "/y"),
             (10_002, "eq.example", t0 + dt.timedelta(minutes=30), "/z"),
             (10_003, "eq.example", t0 + dt.timedelta(minutes=60, seconds=1), "/w"),
             (10_004, None, t0, "/n")]
    return rows


def test_sessions_match_direct_computation(spark):
    rows = make_rows()
    frame = spark.createDataFrame(rows, SCHEMA)
    expected, moves, ends = brute_force(rows)
    got = sorted(tuple(r) for r in sessionize(frame, bucket_seconds=900).collect())
    assert got == expected
    marked = mark_visits(frame, bucket_seconds=600)
    assert {(r.from_url, r.to_url): r.transitions for r in url_transitions(marked).collect()} == moves
    assert {r.url: (r.entries, r.exits) for r in entry_exit_pages(marked).collect()} == ends


def test_sessions_do_not_depend_on_bucket_width(spark):
    frame = spark.createDataFrame(make_rows(seed=9, n=300), SCHEMA)
    results = [sorted(tuple(r) for r in sessionize(frame, bucket_seconds=b).collect()) for b in (60, 3600, 86400 * 30)]
    assert results[0] == results[1] == results[2]
