"""Queries without a fixed answer, checked against direct computations,
held-out accuracy, or stated error bounds."""

import math
import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from accesslens.operators import graph
from accesslens.plans import learned, requests, visits

LATEST = (
    "WITH latest AS (SELECT * FROM read_parquet('{folder}/request_records.parquet') "
    "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY logged_at DESC) = 1)\n"
)


def duck(folder, sql):
    return duckdb.connect().execute(LATEST.format(folder=folder) + sql).df()


def auc(labels, scores):
    ranks = pd.Series(scores).rank().values
    labels = np.asarray(labels, dtype=bool)
    pos, neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_bot_classifier_held_out_auc(spark, data_root):
    folder = data_root / "sf0.1"
    scores = learned.bot_classifier(spark, str(folder)).toPandas()
    assert scores.host.is_unique
    assert scores.robot_score.between(0, 1).all()
    held = duckdb.connect().execute(
        f"SELECT host, is_robot FROM read_parquet('{folder}/host_labels.parquet') WHERE labeled_at >= '2024-08-21'"
    ).df()
    joined = held.merge(scores, on="host")
    assert joined.is_robot.sum() >= 20 and (~joined.is_robot).sum() >= 20
    assert auc(joined.is_robot, joined.robot_score) >= 0.80


def test_forecast_error(spark, data_root):
    folder = data_root / "sf0.1"
    got = learned.daily_traffic_forecast(spark, str(folder)).toPandas()
    actual = duck(folder, "SELECT CAST(ts AS DATE) AS day, count(*) AS n FROM latest WHERE ts IS NOT NULL GROUP BY 1")
    got["day"] = pd.to_datetime(got.day)
    actual["day"] = pd.to_datetime(actual.day)
    joined = got.merge(actual, on="day")
    assert len(joined) == 7
    if (joined.n >= 500).all():
        assert ((joined.predicted_requests - joined.n).abs() / joined.n).mean() <= 0.20


def test_approximate_distinct_visitors(spark, data_root):
    folder = data_root / "sf0.01"
    got = requests.approx_unique_visitors_per_day(spark, str(folder)).toPandas()
    exact = duck(folder, "SELECT CAST(ts AS DATE) AS day, count(DISTINCT host) AS e FROM latest WHERE ts IS NOT NULL GROUP BY 1")
    got["day"] = pd.to_datetime(got.day)
    exact["day"] = pd.to_datetime(exact.day)
    joined = got.merge(exact, on="day")
    assert len(joined) == len(exact)
    assert ((joined.visitors - joined.e).abs() <= np.maximum(0.05 * joined.e, 2)).all()


def test_size_quantiles_rank_error(spark, data_root):
    folder = data_root / "sf0.01"
    got = requests.approx_response_size_quantiles(spark, str(folder)).toPandas()
    sizes = duck(folder, "SELECT CAST(ts AS DATE) AS day, bytes FROM latest WHERE ts IS NOT NULL AND bytes >= 0")
    got["day"] = pd.to_datetime(got.day)
    sizes["day"] = pd.to_datetime(sizes.day)
    assert len(got) == sizes.day.nunique()
    for day, group in sizes.groupby("day"):
        values = np.sort(group.bytes.values)
        row = got[got.day == day].iloc[0]
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[column]
            assert v in set(values)
            assert np.searchsorted(values, v, "left") <= (q + 0.01) * len(values)
            assert np.searchsorted(values, v, "right") >= (q - 0.01) * len(values)


def test_heavy_hitters(spark, data_root):
    folder = data_root / "sf0.01"
    got = requests.approx_heavy_hitter_urls(spark, str(folder)).toPandas()
    counts = duck(folder, "SELECT day, url, h, sum(h) OVER (PARTITION BY day) AS m FROM ("
                  "SELECT CAST(ts AS DATE) AS day, url, count(*) AS h FROM latest "
                  "WHERE ts IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)")
    got["day"] = pd.to_datetime(got.day)
    counts["day"] = pd.to_datetime(counts.day)
    keys = set(zip(got.day, got.url))
    must = counts[counts.h >= 0.01 * counts.m]
    never = counts[counts.h < 0.005 * counts.m]
    assert set(zip(must.day, must.url)) <= keys
    assert not set(zip(never.day, never.url)) & keys
    joined = got.merge(counts, on=["day", "url"])
    assert ((joined.est_hits - joined.h).abs() <= 0.005 * joined.m).all()


def test_sample_is_reproducible_and_sized(spark, data_root):
    folder = str(data_root / "sf0.01")
    first = requests.sample_requests(spark, folder, 0.05, seed=7).toPandas()
    again = requests.sample_requests(spark, folder, 0.05, seed=7).toPandas()
    other = requests.sample_requests(spark, folder, 0.05, seed=8).toPandas()
    population = requests.latest_request_versions(spark, folder).count()
    p = 0.05
    assert first.request_id.is_unique
    assert sorted(first.request_id) == sorted(again.request_id)
    assert sorted(first.request_id) != sorted(other.request_id)
    assert abs(len(first) - p * population) <= 4 * math.sqrt(population * p * (1 - p)) + 1


def test_long_chain_of_hosts_is_one_group(spark):
    order = list(range(5000))
    random.Random(3).shuffle(order)
    pairs = [(f"host{host:04d}", f"login{at + step}") for at, host in enumerate(order) for step in (0, 1)]
    chain = spark.createDataFrame([*pairs, ("alone", "other")], "host string, login string")
    groups = graph.connected_components(chain, "host", "login")
    sizes = groups.groupBy("group_id", "group_size").count().collect()
    assert sorted(map(tuple, sizes)) == [("alone", 1, 1), ("host0000", 5000, 5000)]


def test_identity_groups_match_union_find(spark, data_root):
    folder = data_root / "sf0.01"
    got = learned.visitor_identity_groups(spark, str(folder)).toPandas()
    pairs = duck(folder, "SELECT DISTINCT host, auth_user FROM latest WHERE host IS NOT NULL AND host <> '' "
                 "AND auth_user IS NOT NULL AND auth_user <> '-' AND lower(auth_user) <> 'null'")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for host, user in zip(pairs.host, pairs.auth_user):
        a, b = find(("h", host)), find(("u", user))
        if a != b:
            parent[a] = b
    groups = {}
    for host in set(pairs.host):
        groups.setdefault(find(("h", host)), []).append(host)
    expected = {h: (min(g), len(g)) for g in groups.values() for h in g}
    assert {h: (g, n) for h, g, n in zip(got.host, got.group_id, got.group_size)} == expected


def test_transition_rank_is_stationary(spark, data_root):
    folder = str(data_root / "sf0.01")
    ranks = learned.url_transition_rank(spark, folder).toPandas()
    moves = visits.url_transitions(spark, folder).toPandas()
    nodes = sorted(set(moves.from_url) | set(moves.to_url))
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for a, b, w in zip(moves.from_url, moves.to_url, moves.transitions):
        weights[index[a], index[b]] += w
    out = weights.sum(1, keepdims=True)
    step = np.where(out > 0, weights / np.where(out > 0, out, 1), 1.0 / n)
    matrix = 0.85 * step.T + 0.15 / n
    values, vectors = np.linalg.eig(matrix)
    exact = np.real(vectors[:, np.argmin(abs(values - 1))])
    exact = exact / exact.sum()
    got = ranks.set_index("url").score.reindex(nodes).values
    assert np.abs(got - exact).max() < 1e-9
    assert abs(got.sum() - 1) < 1e-9


@pytest.mark.parametrize("job", [learned.host_traffic_clusters])
def test_clusters_cover_every_named_host(spark, data_root, job):
    folder = data_root / "sf0.01"
    got = job(spark, str(folder)).toPandas()
    hosts = duck(folder, "SELECT count(DISTINCT host) AS n FROM latest WHERE host IS NOT NULL AND host <> ''").n[0]
    assert got.host.is_unique and len(got) == hosts
    assert got.cluster.nunique() > 1


def test_visitor_bandwidth_percentiles_rank_error(spark, data_root):
    folder = data_root / "sf0.01"
    got = requests.visitor_bandwidth_percentiles(spark, str(folder)).toPandas()
    sums = duck(folder, "SELECT CAST(ts AS DATE) AS day, host, coalesce(sum(bytes), 0) AS b FROM latest "
                "WHERE ts IS NOT NULL AND host IS NOT NULL GROUP BY 1, 2")
    got["day"] = pd.to_datetime(got.day)
    sums["day"] = pd.to_datetime(sums.day)
    assert len(got) == sums.day.nunique()
    for day, group in sums.groupby("day"):
        values = np.sort(group.b.values)
        row = got[got.day == day].iloc[0]
        assert row.visitors == len(values) and row.bytes == values.sum()
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[column]
            assert v in set(values)
            assert np.searchsorted(values, v, "left") <= (q + 0.01) * len(values)
            assert np.searchsorted(values, v, "right") >= (q - 0.01) * len(values)
