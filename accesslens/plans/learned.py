"""Jobs that learn from the traffic: robot scores, client clusters, forecasts,
and graph-based views (url flow rank, visitor identity groups)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import graph, models, visits
from accesslens.plans.requests import host_labels, latest_requests

# Labels given on or after this time are held out from training.
LABEL_CUTOFF = dt.datetime(2024, 8, 21)
# The week to forecast: the model sees only the days before it.
FORECAST_FIRST_DAY = dt.date(2024, 7, 25)
FORECAST_LAST_DAY = dt.date(2024, 7, 31)

_FEATURE_COLUMNS = ["host", "ts", "method", "url", "status", "referrer", "user_agent"]


def bot_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Robot score in [0, 1] for every named host."""
    requests = latest_requests(spark, folder, _FEATURE_COLUMNS)
    return models.robot_scores(requests, host_labels(spark, folder), LABEL_CUTOFF)


def host_traffic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts grouped into clusters of similar traffic patterns."""
    return models.traffic_clusters(latest_requests(spark, folder, _FEATURE_COLUMNS))


def daily_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted requests for each day of the last week, from the weeks before."""
    dated = latest_requests(spark, folder, ["ts"]).where(F.col("ts").isNotNull())
    daily = dated.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("requests"))
    return models.forecast_daily_requests(daily, FORECAST_FIRST_DAY, FORECAST_LAST_DAY)


def url_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stationary rank of urls in the graph of moves between them within visits."""
    marked = visits.mark_visits(latest_requests(spark, folder, ["request_id", "host", "ts", "url"]))
    moves = visits.url_transitions(marked)
    ranked = graph.stationary_rank(moves, "from_url", "to_url", "transitions")
    return ranked.withColumnRenamed("from_url", "url")


def visitor_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts linked through shared logins, as transitive groups."""
    requests = latest_requests(spark, folder, ["host", "auth_user"])
    logins = requests.where(
        F.col("host").isNotNull()
        & (F.col("host") != "")
        & F.col("auth_user").isNotNull()
        & (F.col("auth_user") != "-")
        & (F.lower(F.col("auth_user")) != "null")
    )
    return graph.connected_components(logins, "host", "auth_user")
