"""Visitors erased from the site's stored request table."""

import datetime as dt

from pyspark.sql import functions as F

from accesslens.plans import storage

RECORD = "request_id bigint, ts timestamp_ntz, host string, ident string, auth_user string, method string, url string, protocol string, status int, bytes bigint"
LINES = "file string, line_no bigint, line string"


# Requests made up for the test.
def tables(spark):
    stamp = '[0{}/Jun/2024:10:00:00 +0000] "GET / HTTP/1.0" 200 1'
    texts = [f"gone - - {stamp.format(1)}", f"stays - gone {stamp.format(1)}", f"gone - - {stamp.format(2)}", "gone - - cut", "Gone - -", ""]
    lines = spark.createDataFrame([("f", n, text) for n, text in enumerate(texts)], LINES)
    hosts = [(1, "gone"), (1, None), (1, ""), (3, "gone"), (3, "stays"), (None, "gone")]
    rows = [(n, day and dt.datetime(2024, 6, day, 9), host, "-", "-", "GET", "/gone", "HTTP/1.0", 200, 1) for n, (day, host) in enumerate(hosts)]
    return lines, spark.createDataFrame(rows, RECORD)


def hosts_in_files(spark, target):
    return sorted(str(r.host) for r in spark.read.option("recursiveFileLookup", True).parquet(target).collect())


def test_no_file_keeps_an_erased_visitor(spark, tmp_path):
    target = str(tmp_path / "site")
    storage.store_site_requests(*tables(spark), target)
    before = storage.read_site_requests(spark, target).collect()
    erase = spark.createDataFrame([("gone",), ("unknown",), (None,)], "host string")
    # Days 1, 2 (which has nobody else) and 3, and the lines and records without a time.
    assert storage.erase_hosts(spark, erase, target) == 4
    left = ["", "Gone", "None", "None", "stays", "stays"]
    assert hosts_in_files(spark, target) == left
    after = storage.read_site_requests(spark, target).collect()
    assert sorted(map(str, after)) == sorted(str(r) for r in before if r.host != "gone")
    assert storage.erase_hosts(spark, erase, target) == 0
    storage.store_site_requests(*tables(spark), target)
    assert hosts_in_files(spark, target) == left


def test_erased_and_remaining_rows_are_all_rows(spark, data_root, tmp_path):
    folder = str(data_root / "sf0.001")
    site = storage.consolidate_site_requests(spark, folder)
    busiest = site.groupBy("host").count().orderBy(F.desc("count")).first().host
    rest = storage.erase_visitors(spark, folder, str(tmp_path / "site"), [busiest])
    kept = site.where(~F.col("host").eqNullSafe(F.lit(busiest)))
    assert kept.exceptAll(rest).isEmpty() and rest.exceptAll(kept).isEmpty()
