"""Query plans stay inside the JVM and prune columns at the scan."""

import pytest

from accesslens.plans import fields, logs, requests, visits

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "PythonMapInArrow")

LAZY_JOBS = [
    logs.parse_access_log, logs.request_quality_profile, logs.diff_primary_backup, logs.dedupe_delivered_lines,
    logs.validate_deliveries, logs.assemble_complete_files, logs.reconcile_primary_backup, logs.server_log_health,
    requests.top_urls_per_day, requests.top_visitors_per_day, requests.daily_url_hits, requests.daily_traffic_summary,
    requests.status_class_per_day, requests.top_not_found_urls_per_day, requests.error_rate_per_url,
    requests.top_urls_overall, requests.top_paths_per_day, requests.busiest_hour_per_day, requests.new_urls_per_day,
    requests.rolling_7day_url_hits, requests.url_day_over_day_change, requests.host_domain_rollup,
    requests.method_protocol_mix, requests.user_agent_share, requests.late_arrival_profile,
    requests.traffic_anomaly_days, requests.robot_traffic_per_day, requests.top_human_urls_per_day,
    requests.approx_unique_visitors_per_day, requests.approx_response_size_quantiles, requests.sample_requests,
    requests.visitor_bandwidth_percentiles, requests.referrer_site_rollup, requests.url_status_changes,
    visits.sessionize_visits, visits.url_transitions, visits.entry_exit_pages, visits.retention_cohorts,
    fields.extract_request, fields.rank_within_day,
]


def physical_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: f"{j.__module__.split('.')[-1]}.{j.__name__}")
def test_no_python_in_plan(spark, data_root, job):
    plan = physical_plan(job(spark, str(data_root / "sf0.001")))
    assert not [node for node in PYTHON_NODES if node in plan]


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = physical_plan(requests.top_urls_per_day(spark, str(data_root / "sf0.001")))
    assert "ReadSchema: struct<request_id:bigint,ts:timestamp_ntz,url:string,logged_at:timestamp_ntz>" in plan


def test_both_reports_rank_with_group_limit(spark):
    from accesslens.operators import parse, ranking

    # Made up for the test.
    lines = spark.createDataFrame([('a - - [01/Jul/2024:10:00:00 +0000] "GET /x HTTP/1.0" 200 1',)], "line string")
    counts = ranking.hits_by_report(parse.parse_log(lines), {"urls": "url", "visitors": "host"})
    plan = physical_plan(ranking.keep_top(counts, measure="hits", n=2, group=["report", "day"]))
    assert plan.count("WindowGroupLimit") == 2


def test_visit_windows_never_partition_by_host_alone(spark):
    import datetime as dt
    import re

    from accesslens.operators.visits import sessionize

    # Made up for the test: one host sends a third of all requests.
    start = dt.datetime(2024, 6, 1)
    rows = [(i, "relay.example" if i % 3 == 0 else f"h{i % 7}", start + dt.timedelta(minutes=i), "/") for i in range(300)]
    frame = spark.createDataFrame(rows, "request_id bigint, host string, ts timestamp_ntz, url string")
    plan = physical_plan(sessionize(frame))
    windows = [w for w in plan.splitlines() if "Window [" in w and "request_id" in w]
    assert windows
    for line in windows:
        keys = re.search(r"windowspecdefinition\(([^,]+), ([^,]+),", line)
        assert keys and keys.group(1).startswith("host") and keys.group(2).startswith("__b")
