"""Log files for others, and the table that joins both tiers."""

import hashlib
import hmac

from pyspark.sql import functions as F

from accesslens.operators.parse import parse_log
from accesslens.operators.sharing import pseudonymize
from accesslens.plans import logs, requests, storage


def test_exported_lines(spark, tmp_path):
    # Requests made up for the test.
    spark.createDataFrame([(1,)], "n int").selectExpr(
        "1L AS request_id", "'a b' AS host", "'' AS ident", "CAST(NULL AS STRING) AS auth_user",
        "TIMESTAMP_NTZ'2024-07-02 03:04:05.678' AS ts", "'GET' AS method", r"'/é%\n\"\u0001x' AS url",
        "'HTTP/1.0' AS protocol", "99 AS status", "-1L AS bytes", "'' AS referrer", "'' AS user_agent",
        "'s' AS server", "TIMESTAMP_NTZ'2024-07-02 04:00:00' AS logged_at",
    ).write.parquet(f"{tmp_path}/request_records.parquet")
    line = storage.export_access_log(spark, str(tmp_path), str(tmp_path / "out")).first().line
    assert line == 'a%20b - - [02/Jul/2024:03:04:05 +0000] "GET /é%%0A%22%01x HTTP/1.0" - -'


def test_exported_log_parses_to_the_same_days(spark, data_root):
    folder = str(data_root / "sf0.001")
    exported = storage.export_access_log(spark, folder).withColumnRenamed("day", "written")
    parsed = parse_log(exported, keep=["written"])
    timed = requests.latest_requests(spark, folder).where("ts IS NOT NULL")
    assert parsed.where("written = day").count() == timed.count()


def test_pseudonyms(spark):
    # Log lines and the secret are made up for the test.
    def name(field, value):
        return hmac.new(b"key", f"{field}:{value}".encode(), hashlib.sha256).hexdigest()[:32]

    stamp = '[02/Jul/2024:03:04:05 +0000] "GET /h1 HTTP/1.0" 200 1'
    lines = [f" h1  - bob {stamp}", f"h1 {stamp}", "h1 h1\tx rest h1", "", None]
    rows = pseudonymize(spark.createDataFrame([(t,) for t in lines], "line string"), "key").collect()
    assert [r.line for r in rows] == [
        f" {name('host', 'h1')}  - {name('user', 'bob')} {stamp}",
        f"{name('host', 'h1')} {stamp}",
        f"{name('host', 'h1')} {name('ident', 'h1')}\t{name('user', 'x')} rest h1",
        "",
        None,
    ]


def test_secret_stays_out_of_the_plan(spark):
    lines = pseudonymize(spark.createDataFrame([("h - -",)], "line string"), "key")
    inner = bytes(b ^ 0x36 for b in b"key".ljust(64, b"\0"))
    assert inner.hex() not in lines._jdf.queryExecution().toString().lower()


def test_export_of_no_requests(spark, data_root, tmp_path):
    records = requests.request_records(spark, str(data_root / "sf0.001"))
    records.limit(0).write.parquet(f"{tmp_path}/request_records.parquet")
    assert storage.export_access_log(spark, str(tmp_path)).columns == ["day", "line"]
    assert storage.export_access_log(spark, str(tmp_path)).count() == 0


def test_pseudonymized_log_keeps_its_requests(spark, data_root):
    folder = str(data_root / "sf0.001")
    kept = ["day", "method", "url", "protocol", "status", "bytes"]
    before = logs.parse_access_log(spark, folder).select(*kept)
    after = parse_log(logs.pseudonymize_access_log(spark, folder)).select(*kept)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_site_table_accounts_for_every_request(spark, data_root, tmp_path):
    folder, target = str(data_root / "sf0.001"), str(tmp_path / "site")
    site = storage.consolidate_site_requests(spark, folder, target)
    tiers = {r.tier: r["count"] for r in site.groupBy("tier").count().collect()}
    lines = logs.assemble_complete_files(spark, folder)
    assert tiers["edge"] == parse_log(lines).count()
    aside = spark.read.parquet(f"{target}/outcome=quarantine").count()
    records = requests.request_records(spark, folder).select("request_id").distinct().count()
    assert sum(tiers.values()) + aside == lines.count() + records
    assert site.where(F.col("day") != F.to_date("ts")).isEmpty()
