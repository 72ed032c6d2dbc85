"""Visitors that periods share, estimated from daily summaries, against exact sets."""

import datetime as dt
import random

from accesslens.operators import audiences

START = dt.date(2024, 6, 3)


def test_estimates_lie_near_exact_counts(spark, tmp_path):
    pick = random.Random(1)
    # Visits made up for the test: more visitors a week than a summary holds exactly.
    rows = [(f"h{int(pick.triangular(0, 60_000, day * 3000))}", day) for day in range(20) for _ in range(9000)] + [(None, 3), (None, 40)]
    frame = spark.createDataFrame(rows, "host string, day int").selectExpr(
        "host", f"cast(date_add(date'{START}', day) as timestamp_ntz) + interval 13 hours as ts")
    audiences.store_daily_visitors(frame, str(tmp_path / "daily"))
    daily = audiences.read_daily_visitors(spark, str(tmp_path / "daily"))
    weeks = audiences.active_weeks(daily)
    assert weeks == [(START + dt.timedelta(days=7 * n), START + dt.timedelta(days=7 * n + 6)) for n in (0, 1, 2, 5)]
    periods = [*weeks, (START, START), (START, START + dt.timedelta(days=12)), (START - dt.timedelta(days=9), START - dt.timedelta(days=8))]

    def visitors(first, last):
        return {host for host, day in rows if host and first <= START + dt.timedelta(days=day) <= last}

    got = audiences.audience_overlap(daily, periods + weeks).collect()
    assert len(got) == 21 and all((r.a_start, r.a_end) < (r.b_start, r.b_end) for r in got)
    for r in got:
        a, b = visitors(r.a_start, r.a_end), visitors(r.b_start, r.b_end)
        allowed = max(0.05 * len(a | b), 2)
        assert abs(r.visitors_a - len(a)) <= allowed and abs(r.visitors_b - len(b)) <= allowed and abs(r.shared - len(a & b)) <= allowed
