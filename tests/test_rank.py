"""Stationary rank on graphs small enough to solve by hand."""

import pytest

from accesslens.operators.graph import stationary_rank


def test_rank_of_two_pages_where_one_leads_nowhere(spark):
    edges = spark.createDataFrame([("a", "b", 1)], "src string, dst string, n int")
    got = {r.src: r.score for r in stationary_rank(edges, "src", "dst", "n", damping=0.5).collect()}
    # a = 1/4 + b/4 and b = 1/4 + a/2 + b/4
    assert got == pytest.approx({"a": 0.4, "b": 0.6})


def test_unfinished_ranks_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1)], "src string, dst string, n int")
    with pytest.raises(RuntimeError, match="after 2 rounds"):
        stationary_rank(edges, "src", "dst", "n", max_rounds=2)
