"""Results do not depend on partitioning or on the session time zone."""

import pytest

from accesslens.plans import learned, logs, requests, visits

JOBS = [
    requests.top_urls_per_day,
    requests.hourly_request_counts,
    requests.busiest_hour_per_day,
    requests.late_arrival_profile,
    requests.robot_traffic_per_day,
    requests.url_status_changes,
    requests.sample_requests,
    visits.sessionize_visits,
    visits.retention_cohorts,
    logs.parse_access_log,
    logs.server_log_health,
    learned.daily_traffic_forecast,
]


def collected(frame):
    return sorted(repr(tuple(r)) for r in frame.collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_independent_of_partitions_and_time_zone(spark, data_root, job):
    folder = str(data_root / "sf0.001")
    base = collected(job(spark, folder))
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        for partitions, zone in (("1", "America/Los_Angeles"), ("13", "Asia/Kolkata")):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert collected(job(spark, folder)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
