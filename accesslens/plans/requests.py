"""Jobs over the typed request records of a data folder.

Each job reads ``request_records`` from ``folder``, keeps each request once
in its latest version, and applies one operator.  Only the columns a job
needs are read (Parquet column pruning) and carried through the
latest-version shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import web
from accesslens.operators import audiences, bursts, caching, cube, limits, ranking, records, templates, traffic
from accesslens.sources.tables import HOST_LABELS, RECORD_COLUMNS, REQUEST_RECORDS, read_table
from accesslens.workspace import fresh_dir


def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request record, re-sent copies included."""
    return read_table(spark, folder, REQUEST_RECORDS)


def latest_requests(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Each request once, in its latest version, with ``columns``."""
    wanted = list(columns) if columns else list(RECORD_COLUMNS)
    cols = ["request_id", *[c for c in wanted if c not in ("request_id", "logged_at")], "logged_at"]
    latest = records.latest_versions(request_records(spark, folder).select(*cols))
    return latest.select(*wanted)


def _dated(spark: SparkSession, folder: str, columns: Sequence[str], *, drop_undated: bool = False) -> DataFrame:
    frame = latest_requests(spark, folder, ["ts", *columns])
    if drop_undated:
        frame = frame.where(F.col("ts").isNotNull())
    return frame.withColumn("day", web.utc_day(F.col("ts")))


def daily_url_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (day, url); a NULL ts gives a NULL day, a group of its own."""
    return ranking.daily_hits(_dated(spark, folder, ["url"]), "url")


def daily_visitor_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (day, host)."""
    return ranking.daily_hits(_dated(spark, folder, ["host"]), "host")


def top_urls_per_day(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Each day's most requested urls, top ``n`` with ties."""
    return ranking.top_per_day(_dated(spark, folder, ["url"]), "url", n)


def top_visitors_per_day(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Each day's most active hosts, top ``n`` with ties."""
    return ranking.top_per_day(_dated(spark, folder, ["host"]), "host", n)


def ordered_visitor_report(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The visitor report in reading order: day, rank, host."""
    return ranking.order_report(top_visitors_per_day(spark, folder, n), "host")


def missing_values_of_records(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-looking values per column over every stored record."""
    from accesslens.operators.profile import missing_value_profile

    return missing_value_profile(request_records(spark, folder))


def hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, bytes and error responses per UTC clock hour."""
    return traffic.hourly_request_counts(latest_requests(spark, folder, ["ts", "bytes", "status"]))


def daily_traffic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: requests, distinct visitors and URLs, bytes, client and server errors."""
    return traffic.daily_traffic_summary(latest_requests(spark, folder, ["ts", "host", "url", "bytes", "status"]))


def status_class_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's requests per status class (1xx-5xx, invalid) with their share."""
    return traffic.status_class_per_day(latest_requests(spark, folder, ["ts", "status"]))


def top_not_found_urls_per_day(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each day's URLs with the most 404 responses, top ``n`` with ties (broken links)."""
    return traffic.top_not_found_urls_per_day(latest_requests(spark, folder, ["ts", "url", "status"]), n)


def error_rate_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, 4xx/5xx errors and error rate of every URL over the whole period."""
    return traffic.error_rate_per_url(latest_requests(spark, folder, ["url", "status"]))


def top_bandwidth_visitors_per_day(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each day's hosts that were served the most bytes, top ``n`` with ties."""
    return traffic.top_bandwidth_visitors_per_day(latest_requests(spark, folder, ["ts", "host", "bytes"]), n)


def top_urls_overall(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The most requested URLs over the whole period, top ``n`` with ties."""
    return traffic.top_urls_overall(latest_requests(spark, folder, ["url"]), n)


def top_paths_per_day(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each day's most requested paths (query strings ignored), top ``n`` with ties."""
    return traffic.top_paths_per_day(latest_requests(spark, folder, ["ts", "url"]), n)


def busiest_hour_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's busiest UTC hour(s) by requests."""
    return traffic.busiest_hour_per_day(latest_requests(spark, folder, ["ts"]))


def new_urls_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: URLs requested for the first time, and all distinct URLs."""
    return traffic.new_urls_per_day(latest_requests(spark, folder, ["ts", "url"]))


def rolling_7day_url_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per (url, day): that day's requests and those of the trailing seven days."""
    return traffic.rolling_7day_url_hits(latest_requests(spark, folder, ["ts", "url"]))


def url_day_over_day_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per (url, day): requests, the previous calendar day's requests and the change."""
    return traffic.url_day_over_day_change(latest_requests(spark, folder, ["ts", "url"]))


def host_domain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct hosts per visitor domain (ipv4/ipv6 for bare addresses)."""
    return traffic.host_domain_rollup(latest_requests(spark, folder, ["host"]))


def auth_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per authenticated user and day: requests and distinct hosts used."""
    return traffic.auth_user_activity(latest_requests(spark, folder, ["ts", "auth_user", "host"]))


def method_protocol_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per (method, protocol) with their share of all requests."""
    return traffic.method_protocol_mix(latest_requests(spark, folder, ["method", "protocol"]))


def response_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, requests and bytes in powers-of-two size buckets."""
    return traffic.response_size_histogram(latest_requests(spark, folder, ["ts", "bytes"]))


def top_referrers_per_day(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each day's most frequent referring pages, top ``n`` with ties."""
    return traffic.top_referrers_per_day(latest_requests(spark, folder, ["ts", "referrer"]), n)


def user_agent_share(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct hosts and share of all requests per user-agent string."""
    return traffic.user_agent_share(latest_requests(spark, folder, ["user_agent", "host"]))


def referrer_site_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct visitors and share of referred traffic per referring site."""
    return traffic.referrer_site_rollup(latest_requests(spark, folder, ["referrer", "host"]))


def url_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a URL's dominant status differs from its previous active day."""
    return traffic.url_status_changes(latest_requests(spark, folder, ["ts", "url", "status"]))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lags over every stored record: each copy is an arrival."""
    return traffic.late_arrival_profile(request_records(spark, folder).select("ts", "logged_at"))


def traffic_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day with its requests, the previous week's mean, and an anomaly flag."""
    return traffic.traffic_anomaly_days(latest_requests(spark, folder, ["ts"]))


def error_burst_hosts(spark: SparkSession, folder: str, threshold: int = 20) -> DataFrame:
    """(host, hour) pairs with at least ``threshold`` 404 responses, a sign of scanning."""
    return traffic.error_burst_hosts(latest_requests(spark, folder, ["ts", "host", "status", "url"]), threshold)


def robots_txt_fetchers(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that fetched /robots.txt: how often, when first, and all their requests."""
    return traffic.robots_txt_fetchers(latest_requests(spark, folder, ["host", "url", "ts"]))


def dedupe_request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records without exact re-sent copies; corrections stay."""
    return records.distinct_versions(request_records(spark, folder))


def latest_request_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each request once, in its latest version, all columns."""
    return latest_requests(spark, folder)


def host_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewed robot/human verdicts, one per host."""
    return read_table(spark, folder, HOST_LABELS)


def robot_traffic_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's requests split by the host's label: robot, human, unlabeled."""
    from accesslens.operators.labels import host_class_per_day

    return host_class_per_day(latest_requests(spark, folder, ["ts", "host"]), host_labels(spark, folder))


def top_human_urls_per_day(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each day's top urls after removing hosts labelled robot."""
    from accesslens.operators.labels import without_robots

    dated = _dated(spark, folder, ["host", "url"], drop_undated=True).where(F.col("url").isNotNull())
    counts = without_robots(dated, host_labels(spark, folder), ["day", "url"])
    return ranking.keep_top(counts, measure="hits", n=n, group=["day"])


def approx_unique_visitors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per day (HyperLogLog++ sketch)."""
    from accesslens.operators.approx import approx_unique_visitors_per_day as estimate

    return estimate(latest_requests(spark, folder, ["ts", "host"]))


def approx_response_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile response size per day."""
    from accesslens.operators.approx import approx_size_quantiles

    return approx_size_quantiles(latest_requests(spark, folder, ["ts", "bytes"]))


def approx_heavy_hitter_urls(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Each day's URLs taking at least ``share`` of the day's requests."""
    from accesslens.operators.approx import heavy_hitter_urls

    return heavy_hitter_urls(latest_requests(spark, folder, ["ts", "url"]), share)


def sample_requests(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible uniform sample of the latest request versions."""
    from accesslens.operators.approx import sample_by_key

    return sample_by_key(latest_requests(spark, folder), fraction, seed)


def visitor_bandwidth_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: visitors, bytes served, and percentiles of bytes per visitor."""
    from accesslens.operators.approx import visitor_bandwidth_percentiles as percentiles

    return percentiles(latest_requests(spark, folder, ["ts", "host", "bytes"]))


def cache_savings_by_lifetime(
    spark: SparkSession, folder: str, lifetimes: Sequence[int] = caching.LIFETIMES
) -> DataFrame:
    """Requests and bytes that a shared page cache would have saved, per lifetime
    of a cached page: successful GET requests only."""
    frame = latest_requests(spark, folder, ["request_id", "ts", "url", "method", "status", "bytes"])
    return caching.cache_savings(frame.where("method = 'GET' and status = 200"), lifetimes)


def rate_limit_replay(
    spark: SparkSession, folder: str, limit: int = 10, window: dt.timedelta = dt.timedelta(minutes=10)
) -> DataFrame:
    """Visitors whom a limit of requests per window of time would turn away."""
    frame = latest_requests(spark, folder, ["host", "ts"])
    return limits.refused_by_limit(frame, limit, int(window.total_seconds()))


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic totals with every subtotal by day, server, host class and status class."""
    frame = latest_requests(spark, folder, ["ts", "server", "status", "host", "bytes"])
    return cube.traffic_cube(frame, host_labels(spark, folder))


def error_burst_context(
    spark: SparkSession, folder: str, gap_seconds: int = 600, min_errors: int = 3
) -> DataFrame:
    """For each burst of errors of one visitor, how the others fared meanwhile."""
    frame = latest_requests(spark, folder, ["request_id", "host", "ts", "status"])
    return bursts.error_burst_context(frame, gap_seconds, min_errors)


def url_templates(spark: SparkSession, folder: str, min_paths: int = 10) -> DataFrame:
    """The template behind each url, such as ``/story/{}``."""
    return templates.url_templates(request_records(spark, folder).select("url"), min_paths)


def audience_overlap(
    spark: SparkSession, folder: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None, summaries: str | None = None
) -> DataFrame:
    """Visitors that any two periods have in common (default: calendar weeks),
    estimated from one stored summary per day."""
    path = summaries or fresh_dir(spark, "daily-visitors")
    audiences.store_daily_visitors(latest_requests(spark, folder, ["ts", "host"]), path)
    daily = audiences.read_daily_visitors(spark, path)
    return audiences.audience_overlap(daily, audiences.active_weeks(daily) if periods is None else periods)
