"""Stored tables: keyed upserts, day partitions, incremental reports, streams."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter

from accesslens.operators.ranking import top_per_day
from accesslens.operators.parse import parse_log
from accesslens.operators.records import latest_versions
from accesslens.plans import requests, storage
from accesslens.plans.files import run_daily_reports
from accesslens.sources import store
from accesslens.streaming import jobs

RECORD_SCHEMA = "request_id bigint, host string, status int, logged_at timestamp_ntz"
T = dt.datetime(2024, 6, 1)


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def rows_of(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_merge_keeps_latest_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "t")
    first = records(spark, [(1, "a", 200, T), (2, "b", 200, T), (2, "b", 200, T)])
    second = records(spark, [(1, "a", 404, T + dt.timedelta(hours=1)), (3, "c", None, T)])
    assert storage.merge_record_batch(spark, table, first, "b1")
    assert storage.merge_record_batch(spark, table, second, "b2")
    assert not storage.merge_record_batch(spark, table, second, "b2")
    expected = [(1, "a", 404, T + dt.timedelta(hours=1)), (2, "b", 200, T), (3, "c", None, T)]
    assert rows_of(store.read_keyed(spark, table, RECORD_SCHEMA)) == expected
    other = str(tmp_path / "u")
    storage.merge_record_batch(spark, other, second, "b2")
    storage.merge_record_batch(spark, other, first, "b1")
    assert rows_of(store.read_keyed(spark, other, RECORD_SCHEMA)) == expected


def test_later_records_of_a_merged_week_are_merged_too(spark, tmp_path):
    hours = [0, 5, 5, 30, 200, 201]
    rows = [(at % 4, f"h{at}", 200, T + dt.timedelta(hours=hour)) for at, hour in enumerate(hours)]
    for end in (2, 4, 6, 6):
        table = storage.update_latest_records(spark, records(spark, rows[:end]), str(tmp_path / "table"))
        assert rows_of(table) == rows_of(latest_versions(records(spark, rows[:end])))
    assert storage.update_latest_records(spark, records(spark, []), str(tmp_path / "none")).count() == 0


def test_records_merge_in_any_order(spark, data_root, tmp_path):
    table = str(tmp_path / "table")
    every = requests.request_records(spark, str(data_root / "sf0.001"))
    half = every.selectExpr("timestamp_micros(cast(avg(unix_micros(cast(logged_at as timestamp))) as bigint)) as half").first()[0]
    for part in (every.where(every.logged_at >= half), every.where(every.logged_at < half)):
        merged = storage.update_latest_records(spark, part, table)
    want = latest_versions(every)
    assert merged.exceptAll(want).isEmpty() and want.exceptAll(merged).isEmpty()


def test_merge_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    table = tmp_path / "t"
    first = records(spark, [(i, "a", 200, T) for i in (None, -1, 5, 15, 25)])
    storage.merge_record_batch(spark, str(table), first, "b1", range_width=10)
    late = records(spark, [(15, "b", 404, T + dt.timedelta(hours=1)), (16, "c", 200, T)])
    storage.merge_record_batch(spark, str(table), late, "b2")
    rewritten = [{p.name for p in folder.glob("key_range=*")} for folder in table.glob("merge-*")]
    assert sorted(rewritten, key=len)[0] == {"key_range=1"}
    stored = store.read_keyed(spark, str(table), RECORD_SCHEMA)
    assert {(r.request_id, r.host) for r in stored.collect()} == {
        (None, "a"), (-1, "a"), (5, "a"), (15, "b"), (16, "c"), (25, "a")
    }


def test_merge_resumes_after_a_stop_before_commit(spark, tmp_path):
    table = str(tmp_path / "t")
    batch = records(spark, [(1, "a", 200, T)])

    def broken(rows):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        store.merge_batch(spark, table, batch, "b1", broken, "request_id")
    assert store.read_keyed(spark, table, RECORD_SCHEMA).isEmpty()
    assert storage.merge_record_batch(spark, table, batch, "b1")
    assert rows_of(store.read_keyed(spark, table, RECORD_SCHEMA)) == [(1, "a", 200, T)]


# Log lines made up for the test.
def line(host, day, url):
    return f'{host} - - [{day:02d}/Jul/2024:10:00:00 +0000] "GET {url} HTTP/1.0" 200 1'


def delivery_lines(spark):
    rows = []
    for delivery in range(1, 7):
        for i in range(12):
            rows.append((delivery, line(f"h{i % (delivery + 1)}", 1 + (i + delivery) % 4, f"/u{i % 3}")))
        rows.append((delivery, "garbage line"))
    return spark.createDataFrame(rows, "delivery_id bigint, line string")


def direct_reports(spark, lines, n=2):
    parsed = parse_log(lines.select("line"))
    out = []
    for report, key in (("urls", "url"), ("visitors", "host")):
        out += [(report, r.day, r[key], r.hits, r.rnk) for r in top_per_day(parsed, key, n).collect()]
    return sorted(out)


@pytest.mark.parametrize("splits", [[6], [2, 4, 6], [1, 2, 3, 4, 5, 6]])
def test_incremental_reports_equal_direct_reports(spark, tmp_path, splits):
    lines = delivery_lines(spark)
    state = str(tmp_path / "state")
    for upto in splits:
        storage.update_daily_reports(spark, lines.where(f"delivery_id <= {upto}"), state)
    assert rows_of(storage.read_daily_reports_state(spark, state)) == direct_reports(spark, lines)
    storage.update_daily_reports(spark, lines, state)
    assert rows_of(storage.read_daily_reports_state(spark, state)) == direct_reports(spark, lines)


def test_incremental_reports_resume_after_a_stop(spark, tmp_path, monkeypatch):
    lines = delivery_lines(spark)
    state = str(tmp_path / "state")
    storage.update_daily_reports(spark, lines.where("delivery_id <= 3"), state)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before marking")

    monkeypatch.setattr(storage, "mark_processed", stop)
    with pytest.raises(RuntimeError):
        storage.update_daily_reports(spark, lines, state)
    monkeypatch.undo()
    storage.update_daily_reports(spark, lines, state)
    assert rows_of(storage.read_daily_reports_state(spark, state)) == direct_reports(spark, lines)


def test_day_partitions_replace_only_covered_days(spark, tmp_path):
    target = str(tmp_path / "by_day")
    first = spark.createDataFrame([(line("a", 1, "/x"),), (line("a", 2, "/x"),)], "line string")
    storage.store_requests_by_day(first, target)
    second = spark.createDataFrame([(line("b", 2, "/y"),), (line("b", 2, "/y"),)], "line string")
    storage.store_requests_by_day(second, target)
    storage.store_requests_by_day(second, target)
    got = sorted((r.day.day, r.host, r.url) for r in storage.read_requests_by_day(spark, target).collect())
    assert got == [(1, "a", "/x"), (2, "b", "/y"), (2, "b", "/y")]


def test_daily_reports_release_cache_when_a_write_fails(spark, tmp_path):
    lines = spark.createDataFrame([(line("a", 1, "/x"),)], "line string")
    blocker = tmp_path / "file"
    blocker.write_text("not a folder")
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    with pytest.raises(Exception):
        run_daily_reports(spark, lines, str(blocker / "out"))
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before


def write_line_files(spark, lines, folder, ids):
    for delivery in ids:
        frame = lines.where(f"delivery_id = {delivery}").selectExpr(
            "'f' AS file", "CAST(1 AS BIGINT) AS line_no", "line", "delivery_id",
            f"TIMESTAMP_NTZ'2024-08-01 00:00:00' + make_interval(0, 0, 0, 0, {delivery}, 0, 0) AS received_at",
        )
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/d{delivery}")


def test_stream_top_urls_survive_restarts(spark, tmp_path):
    lines = delivery_lines(spark)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_line_files(spark, lines, source, [1, 2])
    jobs.track_top_urls(spark, f"{source}/*", state)
    write_line_files(spark, lines, source, [3, 4, 5, 6])
    path = jobs.track_top_urls(spark, f"{source}/*", state)
    got = rows_of(jobs.read_top_urls(spark, path))
    expected = [r[1:] for r in direct_reports(spark, lines) if r[0] == "urls"]
    assert got == sorted(expected)


def test_stream_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    lines = delivery_lines(spark)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    write_line_files(spark, lines, source, [1, 2, 3])
    jobs.ingest_requests(spark, f"{source}/*", state)
    jobs.ingest_requests(spark, f"{source}/*", state)
    write_line_files(spark, lines, source, [4, 5, 6])
    jobs.ingest_requests(spark, f"{source}/*", state)
    assert jobs.read_ingested_requests(spark, state).count() == parse_log(lines).count()
    assert jobs.read_ingested_quarantine(spark, state).count() == 6


def test_stream_upserts_equal_latest_versions(spark, tmp_path):
    rows = [
        (i % 5, f"h{i}", "-", "-", T, "GET", "/", "HTTP/1.0", 200 + i, 1, "-", "ua", "s1", T + dt.timedelta(minutes=i))
        for i in range(20)
    ]
    frame = spark.createDataFrame(rows, jobs.RECORD_SCHEMA)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    frame.where("logged_at < TIMESTAMP_NTZ'2024-06-01 00:10:00'").write.parquet(f"{source}/a")
    table = jobs.upsert_records(spark, f"{source}/*", f"{state}/table", state)
    frame.where("logged_at >= TIMESTAMP_NTZ'2024-06-01 00:10:00'").write.parquet(f"{source}/b")
    jobs.upsert_records(spark, f"{source}/*", table, state)
    jobs.upsert_records(spark, f"{source}/*", table, state)
    assert rows_of(store.read_keyed(spark, table, jobs.RECORD_SCHEMA)) == rows_of(latest_versions(frame))
    # Another stream into the same table numbers its batches from zero again.
    more = frame.withColumn("request_id", frame.request_id + 100)
    more.write.parquet(f"{tmp_path}/other/a")
    jobs.upsert_records(spark, f"{tmp_path}/other/*", table, f"{state}-other")
    assert rows_of(store.read_keyed(spark, table, jobs.RECORD_SCHEMA)) == rows_of(latest_versions(frame.union(more)))


def test_hourly_stream_drops_late_lines_and_closes_windows_once(spark, tmp_path):
    def at(day, hour, minute=0):
        return f'h - - [{day:02d}/Jul/2024:{hour:02d}:{minute:02d}:00 +0000] "GET /a HTTP/1.0" 200 5'

    deliveries = {
        1: [at(1, 10), at(1, 11)],
        2: [at(3, 12), at(1, 9)],          # 1 Jul 09:00 is more than 24 h before 1 Jul 11:00? no: kept
        3: [at(1, 11, 30), at(3, 13)],     # 1 Jul 11:30 is more than 24 h before 3 Jul 12:00: late
        4: [at(5, 0)],
    }
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for delivery, lines in deliveries.items():
        rows = [("f", i, text, delivery) for i, text in enumerate(lines)]
        frame = spark.createDataFrame(rows, "file string, line_no bigint, line string, delivery_id bigint")
        frame = frame.selectExpr(
            "file", "line_no", "line", "delivery_id",
            f"TIMESTAMP_NTZ'2024-08-01 00:00:00' + make_interval(0, 0, 0, 0, {delivery}, 0, 0) AS received_at",
        )
        frame.coalesce(1).write.parquet(f"{source}/d{delivery}")
        paths = jobs.count_hours(spark, f"{source}/*", state)
    counts = {r.window_start: (r.requests, r.bytes) for r in jobs.read_hour_counts(spark, paths["counts"]).collect()}
    assert counts == {
        dt.datetime(2024, 7, 1, 9): (1, 5),
        dt.datetime(2024, 7, 1, 10): (1, 5),
        dt.datetime(2024, 7, 1, 11): (1, 5),
        dt.datetime(2024, 7, 3, 12): (1, 5),
        dt.datetime(2024, 7, 3, 13): (1, 5),
        dt.datetime(2024, 7, 5, 0): (1, 5),
    }
    # The newest delivery may still grow, so the bound is 3 Jul 13:00 minus 24 h.
    closed = rows_of(jobs.read_closed_hours(spark, paths["closed"]))
    assert closed == [(dt.datetime(2024, 7, 1, hour), 1, 5) for hour in (9, 10, 11)]


def test_delivery_split_over_batches_counts_in_windows_still_open(spark, tmp_path):
    # Log lines made up for the test: (delivery, day, hour) per batch.
    batches = [[(1, 1, 10)], [(2, 5, 0)], [(2, 1, 10), (2, 1, 9)], [(3, 6, 0), (3, 1, 10)]]
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for number, batch in enumerate(batches):
        rows = [("f", 1, f'h - - [{day:02d}/Jul/2024:{hour:02d}:00:00 +0000] "GET /a HTTP/1.0" 200 5', delivery,
                 T + dt.timedelta(hours=delivery)) for delivery, day, hour in batch]
        spark.createDataFrame(rows, jobs.LINE_SCHEMA).coalesce(1).write.parquet(f"{source}/{number}")
        paths = jobs.count_hours(spark, f"{source}/*", state)
    assert rows_of(jobs.read_closed_hours(spark, paths["closed"])) == [
        (dt.datetime(2024, 7, 1, 9), 1, 5), (dt.datetime(2024, 7, 1, 10), 2, 10)
    ]


def test_streams_without_usable_input_give_empty_results(spark, tmp_path):
    source = str(tmp_path / "lines")
    spark.createDataFrame([("f", 1, "no log line", 1, T)], jobs.LINE_SCHEMA).write.parquet(source)
    assert jobs.read_top_urls(spark, jobs.track_top_urls(spark, source, str(tmp_path / "top"))).isEmpty()
    paths = jobs.count_hours(spark, source, str(tmp_path / "hours"))
    assert jobs.read_hour_counts(spark, paths["counts"]).isEmpty()


def test_late_records_and_a_dominant_host_in_visits(spark, tmp_path):
    def record(number, host, minute):
        ts = T + dt.timedelta(minutes=minute)
        return (number, host, "-", "-", ts, "GET", f"/{number % 7}", "HTTP/1.0", 200, 1, "-", "ua", "s", ts)

    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    first = [record(i, "relay", i / 50) for i in range(5000)] + [record(5000, "a", 0), record(5001, "a", 300)]
    second = [record(5002, "b", 10), record(5003, "b", 290), record(5004, "b", 900)]
    for name, rows in (("1", first), ("2", second), ("3", [record(5005, "c", 2000)])):
        spark.createDataFrame(rows, jobs.RECORD_SCHEMA).write.parquet(f"{source}/{name}")
        target = jobs.visit_sessions(spark, f"{source}/*", state)
    visits = {(r.host, r.session_start): (r.requests, r.distinct_urls) for r in spark.read.parquet(target).collect()}

    def at(minute):
        return T + dt.timedelta(minutes=minute)

    assert visits == {
        ("relay", at(0)): (5000, 7), ("a", at(0)): (1, 1), ("a", at(300)): (1, 1),
        ("b", at(290)): (1, 1), ("b", at(900)): (1, 1),
    }
    assert [r.request_id for r in jobs.read_late_records(spark, state).collect()] == [5002]


def test_streamed_visits_match_batch_visits_once_ended(spark, tmp_path):
    from accesslens.operators.visits import sessionize

    rows = []
    rid = 0
    for host, starts in (("a", [0, 10, 50, 200]), ("b", [5, 6, 7, 100, 101]), ("c", [300])):
        for minute in starts:
            rid += 1
            ts = T + dt.timedelta(minutes=minute)
            rows.append((rid, host, "-", "-", ts, "GET", f"/{minute % 3}", "HTTP/1.0", 200, 1, "-", "ua", "s", ts))
    frame = spark.createDataFrame(rows, jobs.RECORD_SCHEMA)
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    frame.write.parquet(f"{source}/a")
    streamed = spark.read.parquet(jobs.visit_sessions(spark, f"{source}/*", state))
    batch = sessionize(frame.select("request_id", "host", "ts", "url"))
    got = sorted(tuple(r) for r in streamed.collect())
    ended = [r for r in sorted(tuple(r) for r in batch.collect()) if r[2] <= T + dt.timedelta(minutes=300 - 90)]
    assert got == ended


def test_quarantine_tables_when_every_line_parses(spark, tmp_path):
    frame = spark.createDataFrame(
        [("f", 1, line("a", 1, "/x"), 1), ("f", 2, line("b", 2, "/y"), 1)],
        "file string, line_no bigint, line string, delivery_id bigint",
    )
    paths = storage.store_parsed_and_quarantined(frame, str(tmp_path / "parsed"))
    assert storage.read_quarantine(spark, paths).count() == 0
    got = sorted((r.file, r.line_no, r.host, r.url) for r in storage.read_parsed(spark, paths).collect())
    assert got == [("f", 1, "a", "/x"), ("f", 2, "b", "/y")]


def test_one_alert_per_burst_however_the_stream_is_split(spark, tmp_path):
    minutes = [("a", 0), ("a", 10), ("b", 11), ("a", 20), ("b", 12), ("a", 21), ("a", 32), ("a", 33), ("b", 40), ("a", 34), ("a", 35), ("c", 36)]
    # Records made up for the test: all are misses; the last ones repeat earlier requests.
    rows = [(i, host, 404, T + dt.timedelta(minutes=at)) for i, (host, at) in enumerate(sorted(minutes, key=lambda m: m[1]))]
    rows += [(0, "c", 404, T + dt.timedelta(minutes=41)), (1, "c", 404, T + dt.timedelta(minutes=42)), (99, None, 404, T), (98, "a", 200, T)]
    want = [("a", T, T + dt.timedelta(minutes=20)), ("a", T + dt.timedelta(minutes=32), T + dt.timedelta(minutes=34))]
    for size in (3, 100):
        source, state = tmp_path / f"in-{size}", str(tmp_path / f"state-{size}")
        for start in range(0, len(rows), size):
            # The stream stops and starts again from its checkpoint after each part.
            records(spark, rows[start:start + size]).coalesce(1).write.mode("append").parquet(str(source))
            bursts = jobs.alert_on_misses(spark, f"{source}/*", state)
            if size == 3 and start == 3:
                assert rows_of(jobs.read_alerts(spark, bursts)) == want[:1]
        assert rows_of(jobs.read_alerts(spark, bursts)) == want


@pytest.mark.parametrize("store_lines", ["table", "stream"])
def test_lines_are_set_apart_without_sorting_them(spark, tmp_path, monkeypatch, store_lines):
    open_files = "spark.sql.maxConcurrentOutputFileWriters"
    lines = spark.createDataFrame(
        [("f", i, '1.2.3.4 - - [01/Jun/2024:00:00:00 +0000] "GET / HTTP/1.1" 200 5' if i % 3 else "?", 1, dt.datetime(2024, 6, 1)) for i in range(30)],
        jobs.LINE_SCHEMA,
    )
    lines.write.parquet(f"{tmp_path}/lines")
    before, during, write = spark.conf.get(open_files), [], DataFrameWriter.parquet

    def noted(writer, path, *args, **options):
        during.append(int(writer._df.sparkSession.conf.get(open_files)))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    if store_lines == "table":
        paths = storage.store_parsed_and_quarantined(lines, f"{tmp_path}/out")
    else:
        paths = jobs.ingest_requests(spark, f"{tmp_path}/lines", f"{tmp_path}/out")
    assert during and min(during) >= 2
    assert spark.conf.get(open_files) == before
    assert [spark.read.parquet(paths[name]).count() for name in ("requests", "quarantine")] == [20, 10]


def test_a_merge_shuffles_rows_once(spark, tmp_path):
    plans = []

    def combine(rows):
        latest = latest_versions(rows)
        plans.append(latest._jdf.queryExecution().executedPlan().toString())
        return latest

    batch = spark.range(100).selectExpr("id % 50 AS request_id", "id AS logged_at", "string(id) AS host")
    store.merge_batch(spark, f"{tmp_path}/t", batch, "b", combine, "request_id")
    # Rows come dealt by key, as they are written, so that grouping them needs no other shuffle.
    assert plans[0].count("Exchange") == 1 and "rangepartitioning" in plans[0]
    got = store.read_keyed(spark, f"{tmp_path}/t", batch.schema).collect()
    assert sorted(map(tuple, got)) == [(i, i + 50, str(i + 50)) for i in range(50)]
