"""Reading log files (plain, gzip, damaged, fallback) and writing CSV reports."""

import datetime as dt
import gzip

import pytest

from accesslens.operators.ranking import report_order
from accesslens.plans.files import URL_REPORT_SCHEMA, daily_reports, log_table_with_fallback, read_log_table, run_daily_reports
from accesslens.sources.logfiles import NoReadableLocation, read_first_available, read_log_lines
from accesslens.sources.reports import csv_part_files, read_csv_report, write_csv_report

# Log lines made up for the test.
LINES = [
    'a.example - - [01/Jul/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
    "",
    "   ",
    'b.example - - [01/Jul/1995:11:00:00 -0400] "GET /b HTTP/1.0" 404 -\r',
    'a.example - - [01/Jul/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
]


def write_plain(path, lines):
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")


def write_gzip(path, lines):
    with gzip.open(path, "wt", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))


def expected_lines():
    return sorted(line[:-1] if line.endswith("\r") else line for line in LINES)


def test_plain_and_gzip_read_the_same(spark, tmp_path):
    (tmp_path / "p").mkdir()
    (tmp_path / "g").mkdir()
    write_plain(tmp_path / "p" / "access.log", LINES)
    write_gzip(tmp_path / "g" / "access.log.gz", LINES)
    plain = sorted(r.line for r in read_log_lines(spark, str(tmp_path / "p")).collect())
    packed = sorted(r.line for r in read_log_lines(spark, str(tmp_path / "g")).collect())
    assert plain == packed == expected_lines()


def test_damaged_gzip_fails_unless_skipping(spark, tmp_path):
    write_gzip(tmp_path / "good.log.gz", LINES)
    # Made up for the test: plain text under a gzip name, so it can't be decompressed.
    write_plain(tmp_path / "bad.log.gz", ["not compressed at all"])
    with pytest.raises(Exception):
        read_log_lines(spark, str(tmp_path)).count()
    kept = sorted(r.line for r in read_log_lines(spark, str(tmp_path), skip_corrupt=True).collect())
    assert kept == expected_lines()


def test_fallback_uses_first_readable_location(spark, tmp_path):
    backup = tmp_path / "backup.parquet"
    spark.createDataFrame([(1, "x")], "line_no bigint, line string").write.parquet(str(backup))
    frame = read_log_table(spark, [str(tmp_path / "missing.parquet"), str(backup)])
    assert [tuple(r) for r in frame.collect()] == [(1, "x")]


def test_fallback_when_any_file_of_the_primary_is_damaged(spark, tmp_path):
    primary, backup = str(tmp_path / "primary"), str(tmp_path / "backup")
    for part in ("a", "b", "c"):
        spark.createDataFrame([(part,)], "line string").coalesce(1).write.mode("append").parquet(primary)
    spark.createDataFrame([("backup",)], "line string").write.parquet(backup)
    damaged = sorted((tmp_path / "primary").glob("part-*"))[-1]
    damaged.write_bytes(damaged.read_bytes()[:-20])
    (tmp_path / "primary" / f".{damaged.name}.crc").unlink()
    assert [r.line for r in read_first_available(spark, [primary, backup]).collect()] == ["backup"]
    with pytest.raises(NoReadableLocation) as error:
        read_first_available(spark, [primary, primary])
    assert str(error.value).count(primary) >= 2


def test_fallback_names_every_location_when_none_reads(spark, tmp_path):
    first, second = str(tmp_path / "one"), str(tmp_path / "two")
    with pytest.raises(NoReadableLocation) as info:
        read_log_table(spark, [first, second])
    assert first in str(info.value) and second in str(info.value)


def test_csv_report_round_trip(spark, tmp_path):
    day = dt.date(2024, 6, 1)
    rows = [
        (day, 'a,b "quoted"', 5, 1),
        (day, "", 4, 2),
        (day, "/café/日本", 4, 2),
        (day, "/" + "x" * 5000, 1, 4),
        (day, " /spaced out ", 1, 4),
        (day, "/line\nbreak", 1, 4),
        (None, "/nullday", 3, 1),
    ]
    report = spark.createDataFrame(rows, URL_REPORT_SCHEMA)
    target = str(tmp_path / "report")
    write_csv_report(report, target, order_by=report_order("day", "url"))
    write_csv_report(report, target, order_by=report_order("day", "url"))
    assert len(csv_part_files(spark, target)) == 1
    back = read_csv_report(spark, target, URL_REPORT_SCHEMA).collect()
    assert [tuple(r) for r in back] == [
        (None, "/nullday", 3, 1),
        (day, 'a,b "quoted"', 5, 1),
        (day, "", 4, 2),
        (day, "/café/日本", 4, 2),
        (day, " /spaced out ", 1, 4),
        (day, "/line\nbreak", 1, 4),
        (day, "/" + "x" * 5000, 1, 4),
    ]


def test_empty_report_is_header_only(spark, tmp_path):
    target = tmp_path / "empty"
    write_csv_report(spark.createDataFrame([], URL_REPORT_SCHEMA), str(target))
    files = csv_part_files(spark, str(target))
    assert len(files) == 1
    assert (target / files[0]).read_text().strip() == "day,url,hits,rnk"
    assert read_csv_report(spark, str(target), URL_REPORT_SCHEMA).count() == 0


def test_daily_reports_write_both_reports_and_release_cache(spark, tmp_path):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    paths = run_daily_reports(spark, lines, str(tmp_path / "out"), n=2)
    urls = {tuple(r) for r in read_csv_report(spark, paths["urls"], URL_REPORT_SCHEMA).collect()}
    assert urls == {(dt.date(1995, 7, 1), "/a", 2, 1), (dt.date(1995, 7, 1), "/b", 1, 2)}
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before


def test_fallback_skips_a_location_that_exists_but_cannot_be_read(spark, tmp_path):
    broken = tmp_path / "primary.parquet"
    broken.mkdir()
    # Made up for the test: a file that claims to be Parquet but is not.
    (broken / "part-0.parquet").write_bytes(b"not parquet at all")
    backup = tmp_path / "backup.parquet"
    spark.createDataFrame([(7, "y")], "line_no bigint, line string").write.parquet(str(backup))
    frame = read_log_table(spark, [str(broken), str(backup)])
    assert [tuple(r) for r in frame.collect()] == [(7, "y")]


def test_damaged_data_in_the_primary_gives_the_backup(spark, tmp_path):
    """The file's footer is whole, so only reading the data shows the damage."""
    stored = [f'h{i}.example - - [01/Jul/1995:10:00:00 -0400] "GET /{i % 7} HTTP/1.0" 200 10' for i in range(5000)]
    table = spark.createDataFrame([(line,) for line in stored], "line string").coalesce(1)
    table.write.parquet(str(tmp_path / "access_lines.parquet"))
    table.limit(100).coalesce(1).write.parquet(str(tmp_path / "mirror_lines.parquet"))

    def damage(name):
        # Made up for the test: bytes in the middle of the data are overwritten.
        part = next((tmp_path / name).glob("part-*"))
        data = bytearray(part.read_bytes())
        middle = len(data) // 2
        data[middle:middle + 400] = b"\xff" * 400
        part.write_bytes(bytes(data))
        (tmp_path / name / f".{part.name}.crc").unlink()

    damage("access_lines.parquet")
    assert spark.read.parquet(str(tmp_path / "access_lines.parquet")).count() == 5000
    assert sorted(r.line for r in log_table_with_fallback(spark, str(tmp_path)).collect()) == sorted(stored[:100])
    reports = daily_reports(spark, str(tmp_path), str(tmp_path / "out"), 1)
    assert {(r.key, r.hits) for r in reports.where("report = 'urls'").collect()} == {("/0", 15), ("/1", 15)}
    damage("mirror_lines.parquet")
    with pytest.raises(NoReadableLocation) as error:
        daily_reports(spark, str(tmp_path), str(tmp_path / "out"), 1)
    assert "access_lines" in str(error.value) and "mirror_lines" in str(error.value)
