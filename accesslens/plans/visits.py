"""Jobs about visits and visitors over the request records of a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import journeys, visitors, visits
from accesslens.plans.requests import latest_requests

_VISIT_COLUMNS = ["request_id", "host", "ts", "url"]


def sessionize_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visit (30 idle minutes end a visit)."""
    return visits.sessionize(latest_requests(spark, folder, _VISIT_COLUMNS))


def session_summary_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of visit start: visits, requests, mean requests and duration, bounces."""
    return visits.session_summary_per_day(sessionize_visits(spark, folder))


def peak_concurrent_visits_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: the most visits under way at once, and when."""
    return visits.peak_concurrent_visits(sessionize_visits(spark, folder))


def url_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often visitors go from one URL straight to another within a visit."""
    return visits.url_transitions(visits.mark_visits(latest_requests(spark, folder, _VISIT_COLUMNS)))


def entry_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL: visits that start on it and visits that end on it."""
    return visits.entry_exit_pages(visits.mark_visits(latest_requests(spark, folder, _VISIT_COLUMNS)))


def page_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that visitors tend to view in the same visit."""
    return journeys.page_association_rules(visits.mark_visits(latest_requests(spark, folder, _VISIT_COLUMNS)))


def page_path_funnel(
    spark: SparkSession, folder: str, path: Sequence[str] = ("/", "/index.html", "/search"), limit_seconds: int = 600
) -> DataFrame:
    """How many visits follow a path of pages, and where the others drop out."""
    marked = visits.mark_visits(latest_requests(spark, folder, _VISIT_COLUMNS))
    return journeys.page_path_funnel(marked, path, limit_seconds)


def visitor_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: first and last request time, active days and requests."""
    return visitors.first_last_seen(latest_requests(spark, folder, ["host", "ts"]))


def returning_visitors_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct visitors split into first-time and returning."""
    return visitors.returning_visitors_per_day(latest_requests(spark, folder, ["host", "ts"]))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-day cohort and day offset 0-30: cohort size and active hosts."""
    return visitors.retention_cohorts(latest_requests(spark, folder, ["host", "ts"]))
