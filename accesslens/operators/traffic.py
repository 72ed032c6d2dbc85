"""Traffic analytics over typed requests (one row per request).

Every function takes a requests DataFrame with the request-record columns it
needs (``ts`` as UTC wall-clock TIMESTAMP_NTZ) and returns an aggregate.  All
are group-bys with map-side partial aggregation; distinct counts are
expanded by Catalyst into a second aggregation level, so a hot host or url
is combined before any single task sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import web
from accesslens.operators.ranking import count_by, keep_top


def _dated(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("ts").isNotNull()).withColumn("day", web.utc_day(F.col("ts")))


def _bytes_sum() -> F.Column:
    return F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")


def hourly_request_counts(requests: DataFrame) -> DataFrame:
    """Requests, bytes and error responses per UTC clock hour."""
    hours = requests.where(F.col("ts").isNotNull()).withColumn("hour_start", web.hour_start(F.col("ts")))
    return hours.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("requests"),
        _bytes_sum().alias("bytes"),
        F.count_if(web.is_error(F.col("status"))).alias("errors"),
    )


def daily_traffic_summary(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, distinct hosts and urls, bytes, 4xx and 5xx."""
    return _dated(requests).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("url").alias("urls"),
        _bytes_sum().alias("bytes"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
    )


def share_within(group: list[str], count: str = "requests") -> F.Column:
    """``count`` divided by its sum over rows with the same ``group``.

    Meant for aggregated rows with few rows per group (a handful of status
    classes or host classes per day)."""
    return F.col(count) / F.sum(count).over(Window.partitionBy(*group))


def with_global_share(counts: DataFrame, count: str = "requests") -> DataFrame:
    """``counts`` with ``share``: ``count`` over the sum of all rows.

    The total is a scalar subquery, computed once and broadcast to every
    task, so no single partition has to hold all rows."""
    total = counts.agg(F.sum(count)).scalar()
    return counts.withColumn("share", (F.col(count) / total).cast("double"))


def status_class_per_day(requests: DataFrame) -> DataFrame:
    """Requests per (day, status class) with the class's share of the day."""
    classes = _dated(requests).withColumn("status_class", web.status_class(F.col("status")))
    counts = count_by(classes, ["day", "status_class"], name="requests")
    return counts.withColumn("share", share_within(["day"]).cast("double"))


def top_not_found_urls_per_day(requests: DataFrame, n: int = 10) -> DataFrame:
    """Each day's urls ranked by 404 responses, top ``n`` with ties."""
    misses = _dated(requests).where((F.col("status") == 404) & F.col("url").isNotNull())
    counts = count_by(misses, ["day", "url"], name="misses")
    return keep_top(counts, measure="misses", n=n, group=["day"])


def error_rate_per_url(requests: DataFrame) -> DataFrame:
    """Per url over the whole period: requests, 4xx/5xx errors, error rate."""
    counts = requests.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(web.is_error(F.col("status"))).alias("errors"),
    )
    return counts.withColumn("error_rate", (F.col("errors") / F.col("requests")).cast("double"))


def top_bandwidth_visitors_per_day(requests: DataFrame, n: int = 5) -> DataFrame:
    """Each day's hosts ranked by bytes served, top ``n`` with ties."""
    sums = _dated(requests).where(F.col("host").isNotNull()).groupBy("day", "host").agg(_bytes_sum().alias("bytes"))
    return keep_top(sums, measure="bytes", n=n, group=["day"])


def top_urls_overall(requests: DataFrame, n: int = 10) -> DataFrame:
    """Urls ranked by requests over the whole period, top ``n`` with ties.

    The ranking window has no partition, but the filter on a literal rank
    lets Catalyst keep only the leading rows of each task before they meet
    in one partition."""
    counts = count_by(requests.where(F.col("url").isNotNull()), ["url"])
    return keep_top(counts, measure="hits", n=n)


def top_paths_per_day(requests: DataFrame, n: int = 3) -> DataFrame:
    """Each day's paths (url without query string) ranked by requests."""
    paths = _dated(requests).where(F.col("url").isNotNull()).withColumn("path", web.path_of(F.col("url")))
    return keep_top(count_by(paths, ["day", "path"]), measure="hits", n=n, group=["day"])


def busiest_hour_per_day(requests: DataFrame) -> DataFrame:
    """Each day's UTC hours with the most requests, ties all kept."""
    hours = _dated(requests).withColumn("hour", F.hour("ts").cast("int"))
    counts = count_by(hours, ["day", "hour"], name="requests")
    return keep_top(counts, measure="requests", n=1, group=["day"]).drop("rnk")


def new_urls_per_day(requests: DataFrame) -> DataFrame:
    """Per day: urls seen for the first time, and all distinct urls."""
    dated = _dated(requests)
    day_urls = dated.where(F.col("url").isNotNull()).select("day", "url").distinct()
    first = day_urls.groupBy("url").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_urls")
    )
    per_day = day_urls.groupBy("day").agg(F.count(F.lit(1)).alias("urls"))
    days = dated.select("day").distinct()
    return (
        days.join(per_day, "day", "left")
        .join(first, "day", "left")
        .select(
            "day",
            F.coalesce("new_urls", F.lit(0)).cast("bigint").alias("new_urls"),
            F.coalesce("urls", F.lit(0)).cast("bigint").alias("urls"),
        )
    )


def _daily_url_hits(requests: DataFrame) -> DataFrame:
    dated = _dated(requests).where(F.col("url").isNotNull())
    return count_by(dated, ["url", "day"])


def rolling_7day_url_hits(requests: DataFrame) -> DataFrame:
    """Per (url, day) with requests: that day's hits and the hits of the
    seven calendar days ending with it.

    A range frame over the day number counts absent days as 0 without
    generating them.  The window is partitioned by url over daily counts,
    so a popular url holds at most one row per day."""
    hits = _daily_url_hits(requests).withColumn("__d", F.unix_date("day"))
    frame = Window.partitionBy("url").orderBy("__d").rangeBetween(-6, 0)
    return hits.select("url", "day", "hits", F.sum("hits").over(frame).cast("bigint").alias("hits_7d"))


def url_day_over_day_change(requests: DataFrame) -> DataFrame:
    """Per (url, day) with requests: hits, the previous calendar day's hits
    (0 if none) and the change."""
    hits = _daily_url_hits(requests).withColumn("__d", F.unix_date("day"))
    frame = Window.partitionBy("url").orderBy("__d").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("hits").over(frame), F.lit(0)).cast("bigint")
    return hits.select("url", "day", "hits", prev.alias("prev_hits")).withColumn(
        "change", (F.col("hits") - F.col("prev_hits")).cast("bigint")
    )


def host_domain_rollup(requests: DataFrame) -> DataFrame:
    """Requests and distinct hosts per visitor domain (ipv4/ipv6 for
    address-only hosts)."""
    named = requests.where(F.col("host").isNotNull() & (F.col("host") != ""))
    return named.withColumn("domain", web.host_domain(F.col("host"))).groupBy("domain").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("host").alias("hosts")
    )


def auth_user_activity(requests: DataFrame) -> DataFrame:
    """Per (authenticated user, day): requests and distinct hosts."""
    users = _dated(requests).where(F.col("auth_user").isNotNull() & (F.col("auth_user") != "-"))
    return users.groupBy("auth_user", "day").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("host").alias("hosts")
    )


def method_protocol_mix(requests: DataFrame) -> DataFrame:
    """Requests per (method, protocol) with the share of all requests."""
    return with_global_share(count_by(requests, ["method", "protocol"], name="requests"))


def response_size_histogram(requests: DataFrame) -> DataFrame:
    """Per (day, power-of-two size bucket): requests and bytes."""
    sized = _dated(requests).where(F.col("bytes").isNotNull() & (F.col("bytes") >= 0))
    bucketed = sized.withColumn("bucket", web.size_bucket(F.col("bytes")))
    return bucketed.groupBy("day", "bucket").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def top_referrers_per_day(requests: DataFrame, n: int = 5) -> DataFrame:
    """Each day's referring pages ranked by requests, top ``n`` with ties."""
    referred = _dated(requests).where(F.col("referrer").isNotNull() & (F.col("referrer") != "-"))
    return keep_top(count_by(referred, ["day", "referrer"]), measure="hits", n=n, group=["day"])


def user_agent_share(requests: DataFrame) -> DataFrame:
    """Per user-agent string (NULL its own group): requests, distinct hosts
    and share of all requests."""
    counts = requests.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("host").alias("hosts")
    )
    return with_global_share(counts)


def late_arrival_profile(records: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``, over every arrival (copies included): records,
    those logged more than an hour late, and the largest lag in seconds."""
    dated = _dated(records)
    lag = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("logged_at"))
    return dated.withColumn("__lag", lag).groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("__lag") > F.lit(3600 * 1_000_000)).alias("late_records"),
        F.floor(F.max("__lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )


def traffic_anomaly_days(requests: DataFrame, *, window_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Every calendar day from the first to the last day with requests, with
    its requests (0 when none), the mean of the preceding ``window_days`` and
    whether it departs from that mean by more than ``sigmas`` population
    standard deviations.

    The calendar is generated from the data's first and last day (one row
    per day); the trailing statistics are a window over that short series.
    """
    counts = count_by(_dated(requests), ["day"], name="requests")
    bounds = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    series = calendar.join(counts, "day", "left").select(
        "day", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )
    ordered = Window.orderBy("day")
    trailing = ordered.rowsBetween(-window_days, -1)
    with_stats = series.select(
        "day",
        "requests",
        F.row_number().over(ordered).alias("__i"),
        F.avg("requests").over(trailing).alias("__mean"),
        F.stddev_pop("requests").over(trailing).alias("__sd"),
    )
    enough = F.col("__i") > F.lit(window_days)
    baseline = F.when(enough, F.col("__mean")).cast("double")
    anomalous = F.coalesce(
        enough & (F.abs(F.col("requests") - F.col("__mean")) > F.lit(sigmas) * F.col("__sd")), F.lit(False)
    )
    return with_stats.select("day", "requests", baseline.alias("baseline"), anomalous.alias("anomalous"))


def error_burst_hosts(requests: DataFrame, threshold: int = 20) -> DataFrame:
    """(host, hour) pairs with at least ``threshold`` 404 responses."""
    misses = requests.where(F.col("ts").isNotNull() & F.col("host").isNotNull() & (F.col("status") == 404))
    counts = misses.withColumn("hour_start", web.hour_start(F.col("ts"))).groupBy("host", "hour_start").agg(
        F.count(F.lit(1)).alias("misses"), F.countDistinct("url").alias("distinct_urls")
    )
    return counts.where(F.col("misses") >= F.lit(threshold))


ROBOTS_FILE = "/robots.txt"


def robots_txt_fetchers(requests: DataFrame) -> DataFrame:
    """Hosts that fetched the crawler instructions file: fetches, first
    fetch time and all their requests."""
    hosts = requests.where(F.col("host").isNotNull())
    fetch = F.col("url") == F.lit(ROBOTS_FILE)
    per_host = hosts.groupBy("host").agg(
        F.count_if(fetch).alias("fetches"),
        F.min(F.when(fetch, F.col("ts"))).alias("first_fetch"),
        F.count(F.lit(1)).alias("requests"),
    )
    return per_host.where(F.col("fetches") > 0)


def referrer_site_rollup(requests: DataFrame) -> DataFrame:
    """Requests and distinct visitors per referring site (host part of the
    referrer URL, lower-cased), with the site's share of referred requests.
    Referrers that are NULL or '-' are not referrals; referrers without a
    readable site form the NULL group."""
    referred = requests.where(F.col("referrer").isNotNull() & (F.col("referrer") != "-"))
    sites = referred.withColumn("site", web.url_site(F.col("referrer")))
    counts = sites.groupBy("site").agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("host").alias("visitors"))
    return with_global_share(counts)


def url_status_changes(requests: DataFrame) -> DataFrame:
    """Days on which a url's dominant status differs from its dominant status
    on the url's previous day with requests.

    The dominant status of a (url, day) is its most frequent non-NULL status,
    the smallest one among ties.  The window runs per url over one row per
    active day, so a popular url stays small here."""
    dated = _dated(requests).where(F.col("url").isNotNull() & F.col("status").isNotNull())
    per_status = dated.groupBy("url", "day", "status").agg(F.count(F.lit(1)).alias("__n"))
    dominant = per_status.groupBy("url", "day").agg(
        F.max_by("status", F.struct(F.col("__n"), -F.col("status"))).alias("status")
    )
    previous = Window.partitionBy("url").orderBy("day")
    flagged = dominant.select(
        "url",
        "day",
        F.lag("day").over(previous).alias("prev_day"),
        F.lag("status").over(previous).alias("prev_status"),
        "status",
    )
    return flagged.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
