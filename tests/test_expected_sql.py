"""Every query with expected-result SQL beside it returns the same rows as
DuckDB running that SQL over the same Parquet tables."""

from pathlib import Path

import pytest

import accesslens.plans as plans
from accesslens.plans import fields, files, learned, logs, requests, storage, streams, visits
from sql_results import TABLES, rows_of_duckdb, rows_of_spark

JOBS = {
    "daily_reports": files.daily_reports,
    "scan_with_fallback": files.log_table_with_fallback,
    "write_csv_report": files.write_url_report,
    "parse_log": logs.parse_access_log,
    "extract_host": fields.extract_host,
    "extract_identity": fields.extract_identity,
    "extract_day": fields.extract_day,
    "extract_request": fields.extract_request,
    "extract_status": fields.extract_status,
    "extract_bytes": fields.extract_bytes,
    "drop_undated": fields.drop_undated,
    "drop_null_keys": fields.drop_null_keys,
    "rank_within_day": fields.rank_within_day,
    "quarantine_unparsed_lines": storage.quarantine_unparsed_lines,
    "request_quality_profile": logs.request_quality_profile,
    "table_diff": logs.diff_primary_backup,
    "tables_equal": logs.compare_primary_backup,
    "dedupe_delivered_lines": logs.dedupe_delivered_lines,
    "validate_deliveries": logs.validate_deliveries,
    "assemble_complete_files": logs.assemble_complete_files,
    "reconcile_primary_backup": logs.reconcile_primary_backup,
    "server_log_health": logs.server_log_health,
    "top_urls_per_day": requests.top_urls_per_day,
    "top_visitors_per_day": requests.top_visitors_per_day,
    "daily_url_hits": requests.daily_url_hits,
    "daily_visitor_hits": requests.daily_visitor_hits,
    "order_report": requests.ordered_visitor_report,
    "missing_value_profile": requests.missing_values_of_records,
    "hourly_request_counts": requests.hourly_request_counts,
    "daily_traffic_summary": requests.daily_traffic_summary,
    "status_class_per_day": requests.status_class_per_day,
    "top_not_found_urls_per_day": requests.top_not_found_urls_per_day,
    "error_rate_per_url": requests.error_rate_per_url,
    "top_bandwidth_visitors_per_day": requests.top_bandwidth_visitors_per_day,
    "top_urls_overall": requests.top_urls_overall,
    "top_paths_per_day": requests.top_paths_per_day,
    "busiest_hour_per_day": requests.busiest_hour_per_day,
    "new_urls_per_day": requests.new_urls_per_day,
    "rolling_7day_url_hits": requests.rolling_7day_url_hits,
    "url_day_over_day_change": requests.url_day_over_day_change,
    "host_domain_rollup": requests.host_domain_rollup,
    "auth_user_activity": requests.auth_user_activity,
    "method_protocol_mix": requests.method_protocol_mix,
    "response_size_histogram": requests.response_size_histogram,
    "top_referrers_per_day": requests.top_referrers_per_day,
    "user_agent_share": requests.user_agent_share,
    "late_arrival_profile": requests.late_arrival_profile,
    "referrer_site_rollup": requests.referrer_site_rollup,
    "url_status_changes": requests.url_status_changes,
    "traffic_anomaly_days": requests.traffic_anomaly_days,
    "error_burst_hosts": requests.error_burst_hosts,
    "robots_txt_fetchers": requests.robots_txt_fetchers,
    "dedupe_request_records": requests.dedupe_request_records,
    "validate_request_records": storage.validate_request_records,
    "latest_request_records": storage.latest_request_records,
    "partition_requests_by_day": storage.partition_requests_by_day,
    "incremental_daily_reports": storage.incremental_daily_reports,
    "sessionize_visits": visits.sessionize_visits,
    "session_summary_per_day": visits.session_summary_per_day,
    "url_transitions": visits.url_transitions,
    "entry_exit_pages": visits.entry_exit_pages,
    "visitor_first_last_seen": visits.visitor_first_last_seen,
    "returning_visitors_per_day": visits.returning_visitors_per_day,
    "retention_cohorts": visits.retention_cohorts,
    "robot_traffic_per_day": requests.robot_traffic_per_day,
    "approx_heavy_hitter_urls": requests.approx_heavy_hitter_urls,
    "top_human_urls_per_day": requests.top_human_urls_per_day,
    "parse_log_by_timezone": logs.parse_access_log_in_local_days,
    "peak_concurrent_visits_per_day": visits.peak_concurrent_visits_per_day,
    "page_association_rules": visits.page_association_rules,
    "page_path_funnel": visits.page_path_funnel,
    "traffic_cube": requests.traffic_cube,
    "url_templates": requests.url_templates,
    "stream_not_found_alerts": streams.stream_not_found_alerts,
    "error_burst_context": requests.error_burst_context,
    "stream_ingest_requests": streams.stream_ingest_requests,
    "stream_top_urls_per_day": streams.stream_top_urls_per_day,
    "stream_hourly_hits": streams.stream_hourly_hits,
    "stream_upsert_request_records": streams.stream_upsert_request_records,
}

SQL_FILES = sorted(Path(plans.__file__).parent.glob("*.sql"))


def test_every_sql_file_has_a_job():
    assert {p.stem for p in SQL_FILES} <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_matches_expected_sql(spark, data_root, scale, sql_file):
    """sf0.01 is the regular sample; 'odd', when present beside it, holds
    NULLs, repeated rows and repeated keys."""
    folder = data_root / scale
    if not folder.exists():
        pytest.skip(f"no {scale} tables")
    got = rows_of_spark(JOBS[sql_file.stem](spark, str(folder)))
    expected = rows_of_duckdb(sql_file.read_text(), folder, TABLES)
    assert got == expected


def test_learned_module_imports():
    assert callable(learned.bot_classifier)
