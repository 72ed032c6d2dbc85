"""The nearest edge request of each application request, against all of them."""

import datetime as dt
import random

from accesslens.operators.tracing import nearest_edge_requests

START = dt.datetime(2024, 6, 1)


def expected(app, edge):
    for request, ts, host, url in app:
        near = [(abs(other - ts), other, file, line) for file, line, other, *key in edge if None not in key and key == [host, url]]
        _, at, file, line = min(near, default=(None,) * 4)
        yield request, ts, file, line, at


def test_equals_search_of_all_edge_requests(spark):
    pick = random.Random(7)

    # Requests made up for the test; most are of one host and page.
    def key():
        return ("relay", "/") if pick.random() < 0.6 else (pick.choice(["a", "A", None]), pick.choice(["/", "/x", None]))

    def after():
        return dt.timedelta(seconds=pick.choice([1, 1, 3600]) * pick.randrange(60))

    edge = [(pick.choice("ab"), i % 50, START + after(), *key()) for i in range(300)]
    app = [(i, START + after() + dt.timedelta(milliseconds=pick.choice([0, 500])), *key()) for i in range(500)]
    got = nearest_edge_requests(
        spark.createDataFrame(app, "request_id bigint, ts timestamp_ntz, host string, url string").repartition(3),
        spark.createDataFrame(edge, "file string, line_no bigint, ts timestamp_ntz, host string, url string").repartition(3),
        bucket_seconds=30,
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected(app, edge))


def test_quiet_hosts_and_requests_without_a_time(spark):
    # Requests made up for the test: one busy relay among hosts with few requests each.
    def at(seconds):
        return START + dt.timedelta(seconds=seconds)

    hosts = [f"h{i}" for i in range(1500)]
    edge = [(f, n, at(7 * i % 50 + 10 * n), host, "/") for i, host in enumerate(hosts) for f, n in (("b", 0), ("a", 0), ("a", 2))]
    edge += [("c", i, at(40 * i), "relay", "/") for i in range(20)]
    app = [(i, at(i % 60), host, "/") for i, host in enumerate(hosts)] + [(2000 + i, at(13 * i), "relay", "/") for i in range(60)]
    untimed = (3000, None, "relay", "/")
    got = nearest_edge_requests(
        spark.createDataFrame([*app, untimed], "request_id bigint, ts timestamp_ntz, host string, url string"),
        spark.createDataFrame(edge, "file string, line_no bigint, ts timestamp_ntz, host string, url string"),
        bucket_seconds=30,
    )
    by_host = {}
    for row in edge:
        by_host.setdefault(row[3], []).append(row)
    wanted = [row for request in app for row in expected([request], by_host[request[2]])]
    assert sorted(map(tuple, got.collect())) == [*sorted(wanted), (3000, None, None, None, None)]
