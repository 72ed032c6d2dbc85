"""Traffic figures of six requests, worked out by hand."""

import datetime as dt

import pytest

from accesslens.operators import cube, labels, traffic
from accesslens.plans import logs

D1, D2, D4 = dt.date(2024, 6, 1), dt.date(2024, 6, 2), dt.date(2024, 6, 4)


def at(day, hour, minute=0):
    return dt.datetime(2024, 6, day, hour, minute)


# Requests made up for the test; the last one has no time.
ROWS = [
    (at(1, 10), "a.example.com", "/x", 200, 100, "s1"),
    (at(1, 10, 30), "a.example.com", "/x", 404, 0, "s1"),
    (at(1, 11), "10.0.0.1", "/y", 200, 8, "s2"),
    (at(2, 0), "b.Example.com", "/x", 500, None, "s1"),
    (at(4, 5), "::1", "/z", None, 1, "s1"),
    (None, "a.example.com", "/x", 200, 5, "s1"),
]
LABELS = [("a.example.com", True), ("b.Example.com", False), ("A.example.com", False)]

EXPECTED = {
    traffic.hourly_request_counts: [(at(1, 10), 2, 100, 1), (at(1, 11), 1, 8, 0), (at(2, 0), 1, 0, 1), (at(4, 5), 1, 1, 0)],
    traffic.daily_traffic_summary: [(D1, 3, 2, 2, 108, 1, 0), (D2, 1, 1, 1, 0, 0, 1), (D4, 1, 1, 1, 1, 0, 0)],
    traffic.status_class_per_day: [(D1, "2xx", 2, 2 / 3), (D1, "4xx", 1, 1 / 3), (D2, "5xx", 1, 1.0), (D4, "invalid", 1, 1.0)],
    traffic.error_rate_per_url: [("/x", 4, 2, 0.5), ("/y", 1, 0, 0.0), ("/z", 1, 0, 0.0)],
    traffic.new_urls_per_day: [(D1, 2, 2), (D2, 0, 1), (D4, 1, 1)],
    traffic.rolling_7day_url_hits: [("/x", D1, 2, 2), ("/x", D2, 1, 3), ("/y", D1, 1, 1), ("/z", D4, 1, 1)],
    traffic.url_day_over_day_change: [("/x", D1, 2, 0, 2), ("/x", D2, 1, 2, -1), ("/y", D1, 1, 0, 1), ("/z", D4, 1, 0, 1)],
    traffic.host_domain_rollup: [("example.com", 4, 2), ("ipv4", 1, 1), ("ipv6", 1, 1)],
    traffic.response_size_histogram: [(D1, -1, 1, 0), (D1, 3, 1, 8), (D1, 6, 1, 100), (D4, 0, 1, 1)],
}


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(ROWS, "ts timestamp_ntz, host string, url string, status int, bytes bigint, server string")


@pytest.fixture
def verdicts(spark):
    return spark.createDataFrame(LABELS, "host string, is_robot boolean")


@pytest.mark.parametrize("figures", EXPECTED, ids=lambda f: f.__name__)
def test_traffic_figures(requests, figures):
    assert sorted(map(tuple, figures(requests).collect())) == EXPECTED[figures]


def test_host_classes(requests, verdicts):
    got = sorted(map(tuple, labels.host_class_per_day(requests, verdicts).collect()))
    assert got == [(D1, "robot", 2, 1, 2 / 3), (D1, "unlabeled", 1, 1, 1 / 3), (D2, "human", 1, 1, 1.0), (D4, "unlabeled", 1, 1, 1.0)]
    human = labels.without_robots(requests, verdicts, ["url"]).collect()
    assert sorted(map(tuple, human)) == [("/x", 1), ("/y", 1), ("/z", 1)]


def test_cube(requests, verdicts):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.traffic_cube(requests, verdicts).collect()}
    assert got[None, None, None, None] == (5, 4, 109)
    assert got[D1, None, None, None] == (3, 2, 108)
    assert got[None, "s1", "robot", None] == (2, 1, 100)
    assert got[None, None, None, "2xx"] == (2, 2, 108)
    assert got[D2, "s1", "human", "5xx"] == (1, 1, 0)
    assert sum(key.count(None) == 0 for key in got) == 5


def test_server_log_health(spark, tmp_path):
    # Log lines made up for the test: delivery 1 has a cut line, delivery 9 is not listed.
    good = 'h - - [01/Jun/2024:10:00:00 +0000] "GET / HTTP/1.0" 200 1'
    lines = [(1, at(1, 12), good), (1, at(1, 12), "h - - [01/Ju"), (2, at(1, 23), good), (3, at(2, 1), good), (9, at(2, 1), good)]
    lines = spark.createDataFrame(lines, "delivery_id bigint, received_at timestamp_ntz, line string")
    lines.selectExpr("'f' AS file", "1L AS line_no", "*").write.parquet(f"{tmp_path}/access_lines.parquet")
    servers = spark.createDataFrame([(1, "e1"), (2, "e1"), (3, "e2")], "delivery_id bigint, server string")
    servers.write.parquet(f"{tmp_path}/log_deliveries.parquet")
    got = sorted(map(tuple, logs.server_log_health(spark, str(tmp_path)).collect()))
    assert got == [("e1", D1, 2, 3, 1, 1 / 3), ("e2", D2, 1, 1, 0, 0.0)]
