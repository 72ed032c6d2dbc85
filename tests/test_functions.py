"""Column helpers over typed request fields."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.functions import web
from accesslens.functions.missing import looks_missing


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("x")).collect()[0].x


@pytest.mark.parametrize(
    "host,domain",
    [
        ("2001:db8::1", "ipv6"), ("[::1]", "ipv6"), ("10.0.0.18", "ipv4"), ("999.1.2.3", "ipv4"),
        ("1.2.3", "2.3"), ("Pc-26.A0.Univ1700.Example", "univ1700.example"),
        ("localhost", "localhost"), ("relay-01.cachegate.example", "cachegate.example"), ("a.example.", "example."),
    ],
)
def test_host_domain(spark, host, domain):
    assert one(spark, web.host_domain, host, "string") == domain


@pytest.mark.parametrize("size,bucket", [(0, -1), (1, 0), (2, 1), (3, 1), (1023, 9), (1024, 10), (2**62, 62)])
def test_size_bucket(spark, size, bucket):
    assert one(spark, web.size_bucket, size, "bigint") == bucket


@pytest.mark.parametrize("status,cls", [(None, "invalid"), (99, "invalid"), (100, "1xx"), (404, "4xx"), (599, "5xx"), (600, "invalid")])
def test_status_class(spark, status, cls):
    assert one(spark, web.status_class, status, "int") == cls


@pytest.mark.parametrize("url,path", [("/a?x=1?y", "/a"), ("/a", "/a"), ("?q", ""), ("", "")])
def test_path_of(spark, url, path):
    assert one(spark, web.path_of, url, "string") == path


@pytest.mark.parametrize(
    "url,site",
    [
        ("https://WWW.Site.Example/a?b", "www.site.example"), ("http://user@host.example:8080/x", "host.example"),
        ("/relative/path", None), ("-", None), ("ftp://files.example", "files.example"),
        ("http://[2001:DB8::1]:8080/x", "[2001:db8::1]"),
    ],
)
def test_url_site(spark, url, site):
    assert one(spark, web.url_site, url, "string") == site


def test_hour_start_keeps_wall_clock(spark):
    ts = dt.datetime(2024, 6, 1, 13, 59, 59, 999999)
    assert one(spark, web.hour_start, ts, "timestamp_ntz") == dt.datetime(2024, 6, 1, 13)


@pytest.mark.parametrize(
    "value,ddl,missing",
    [(None, "string", True), ("", "string", True), ("null", "string", True), ("Null", "string", False),
     ("-", "string", False), (0, "int", False), (None, "int", True)],
)
def test_looks_missing(spark, value, ddl, missing):
    assert one(spark, looks_missing, value, ddl) is missing


def test_spread_only_when_partitions_are_few(spark):
    from accesslens.sources.tables import spread

    few = spark.range(100).coalesce(1)
    assert spread(few, 4).rdd.getNumPartitions() == 4
    many = spark.range(100).repartition(6)
    assert spread(many, 4) is many
