"""Learned views of the traffic: robot scores, client clusters, volume forecast.

Host features are one group-by over the requests (map-side combined, so a
hot host costs one partial row per task).  Models come from Spark MLlib and
train and score as distributed jobs; the training set is the labelled hosts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.workspace import shared_dir

# Words in a user-agent string that mark an automated client.
ROBOT_AGENT_WORDS = ("bot", "crawl", "spider", "slurp", "python", "curl", "wget", "fetch")
# File endings of static assets (images, style sheets, scripts, icons).
ASSET_ENDINGS = ("gif", "jpg", "jpeg", "png", "css", "js", "ico")

HOST_FEATURES = (
    "log_requests",
    "url_variety",
    "error_share",
    "not_found_share",
    "robots_share",
    "head_share",
    "no_referrer_share",
    "robot_agent_share",
    "asset_share",
    "night_share",
    "mean_url_length",
)


def host_features(requests: DataFrame) -> DataFrame:
    """One row per named host with traffic-pattern features (all doubles)."""
    named = requests.where(F.col("host").isNotNull() & (F.col("host") != ""))
    agent_pattern = "(" + "|".join(ROBOT_AGENT_WORDS) + ")"
    asset_pattern = r"\.(" + "|".join(ASSET_ENDINGS) + r")$"

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    feats = named.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("url").alias("distinct_urls"),
        share(F.col("status") >= 400).alias("error_share"),
        share(F.col("status") == 404).alias("not_found_share"),
        share(F.col("url") == "/robots.txt").alias("robots_share"),
        share(F.upper(F.col("method")) == "HEAD").alias("head_share"),
        share(F.col("referrer").isNull() | (F.col("referrer") == "-")).alias("no_referrer_share"),
        share(F.regexp_like(F.lower(F.col("user_agent")), F.lit(agent_pattern))).alias("robot_agent_share"),
        share(F.regexp_like(F.lower(F.col("url")), F.lit(asset_pattern))).alias("asset_share"),
        share(F.hour("ts") < 6).alias("night_share"),
        F.coalesce(F.avg(F.length("url")), F.lit(0.0)).alias("mean_url_length"),
    )
    return feats.select(
        "host",
        "requests",
        F.log1p("requests").alias("log_requests"),
        (F.col("distinct_urls") / F.col("requests")).alias("url_variety"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in HOST_FEATURES[2:]],
    )


def _assembled(cols=HOST_FEATURES):
    return [
        VectorAssembler(inputCols=list(cols), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def robot_scores(requests: DataFrame, labels: DataFrame, trained_before: dt.datetime | str) -> DataFrame:
    """Probability that each host is an automated client, from a logistic
    regression trained on the labels given before ``trained_before``."""
    # Written once to the shared checkpoint folder: training and scoring
    # both read it, and no cached blocks outlive the job.
    shared_dir(requests.sparkSession)
    feats = host_features(requests).checkpoint(eager=True)
    # A text literal cast to TIMESTAMP_NTZ involves no time zone.
    cutoff = F.lit(str(trained_before)).cast("timestamp_ntz")
    train = feats.join(
        labels.where(F.col("labeled_at") < cutoff).select(
            "host", F.col("is_robot").cast("double").alias("label")
        ),
        "host",
    )
    model = Pipeline(stages=[*_assembled(), LogisticRegression(maxIter=30, regParam=0.01)]).fit(train)
    scored = model.transform(feats)
    return scored.select("host", vector_to_array("probability")[1].alias("robot_score"))


def traffic_clusters(requests: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """K-means clusters of hosts by standardised traffic features.

    Returns host, cluster and the features, so each cluster can be read."""
    # k-means passes over its input many times; read it from a checkpoint.
    shared_dir(requests.sparkSession)
    feats = host_features(requests).checkpoint(eager=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[*_assembled(), kmeans]).fit(feats)
    return model.transform(feats).select("host", F.col("cluster").cast("int"), "requests", *HOST_FEATURES)


def forecast_daily_requests(
    daily: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    *,
    level_days: int = 14,
) -> DataFrame:
    """Forecast ``requests`` per day from ``first_day`` to ``last_day`` using
    only days before ``first_day``.

    Model: the mean daily volume of the last ``level_days`` days times a
    day-of-week factor (the average ratio of each weekday to its week's mean
    over the history).  ``daily`` has one row per day (day, requests).
    """
    history = daily.where(F.col("day") < F.lit(first_day))
    level = history.where(F.col("day") >= F.date_sub(F.lit(first_day), level_days)).agg(
        F.avg("requests").alias("level")
    )
    weeks = history.withColumn("week", F.floor(F.datediff("day", F.lit(first_day)) / 7))
    weekly = weeks.groupBy("week").agg(F.avg("requests").alias("week_mean"), F.count(F.lit(1)).alias("days"))
    ratios = weeks.join(weekly.where(F.col("days") == 7), "week").select(
        F.dayofweek("day").alias("dow"), (F.col("requests") / F.col("week_mean")).alias("ratio")
    )
    factors = ratios.groupBy("dow").agg(F.avg("ratio").alias("factor"))
    targets = daily.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    level_value = level.scalar()
    return targets.withColumn("dow", F.dayofweek("day")).join(factors, "dow", "left").select(
        "day", (level_value * F.coalesce(F.col("factor"), F.lit(1.0))).cast("double").alias("predicted_requests")
    )
