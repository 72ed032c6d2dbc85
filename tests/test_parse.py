"""Parsing of Common Log Format lines, including damaged and unusual lines."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslens.operators.parse import REQUEST_COLUMNS, parse_log, parse_with_status, unparsed_lines

# Log lines in these tests are made up for the test.
PREFIX = "a.example - - [01/Jul/1995:10:00:00 -0400]"
BASE = dict(
    host="a.example", ident="-", auth_user="-", day=dt.date(1995, 7, 1), method="GET", url="/a",
    protocol="HTTP/1.0", status=200, bytes=10,
)


def parse_one(spark, line, tz="UTC"):
    rows = parse_log(spark.createDataFrame([(line,)], "line string"), tz=tz).collect()
    return None if not rows else rows[0].asDict()


def test_complete_line_gives_typed_fields(spark):
    line = 'gate7.office.example - - [14/Mar/2021:23:10:42 +0100] "GET /menu/today.html HTTP/1.1" 200 51207'
    frame = parse_log(spark.createDataFrame([(line,)], "line string"))
    assert tuple(frame.columns) == REQUEST_COLUMNS
    assert frame.schema.simpleString() == (
        "struct<host:string,ident:string,auth_user:string,day:date,method:string,url:string,"
        "protocol:string,status:int,bytes:bigint>"
    )
    assert frame.collect()[0].asDict() == dict(
        host="gate7.office.example", ident="-", auth_user="-", day=dt.date(2021, 3, 14), method="GET",
        url="/menu/today.html", protocol="HTTP/1.1", status=200, bytes=51207,
    )


def test_line_without_timestamp_is_dropped(spark):
    line = 'gate7.office.example - - "GET /menu/today.html HTTP/1.1" 200 51207'
    assert parse_one(spark, line) is None


EDGE_CASES = [
    (f'{PREFIX} "GET /a HTTP/1.0" 200 10', {}),
    (f'{PREFIX} "GET /a HTTP/1.0" 404 -', dict(status=404, bytes=None)),
    (f'{PREFIX} "GET /a" 200 10', dict(protocol=None)),
    (f'{PREFIX} "-" 408 -', dict(method="-", url=None, protocol=None, status=408, bytes=None)),
    (f'{PREFIX} "" 400 0', dict(method=None, url=None, protocol=None, status=400, bytes=0)),
    (f'{PREFIX} "GET /a', dict(method=None, url=None, protocol=None, status=None, bytes=None)),
    (f'{PREFIX} "GET /a b HTTP/1.0" 200 10', dict(protocol="b")),
    (f'{PREFIX} "GET /A?x=1 HTTP/1.0" 200 10', dict(url="/A?x=1")),
    ('a.example - - [01/Jul/1995:20:00:00 -0400] "GET /a HTTP/1.0" 200 10', dict(day=dt.date(1995, 7, 2))),
    ('::1 - - [01/Jul/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10', dict(host="::1")),
    ('[::1] - - [01/Jul/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10', dict(host="[::1]")),
    (f'{PREFIX} "GET  /a HTTP/1.0" 200 10', {}),
    (f'{PREFIX} "GET /a"b HTTP/1.0" 200 10', dict(url='/a"b')),
    (f'{PREFIX} "GET /a HTTP/1.0" 200', dict(bytes=None)),
    (f'{PREFIX} "GET /a HTTP/1.0" 200 10 "-" "Agent/1.0 (X11)"', {}),
    ('a.example id7 sam [01/Jul/1995:10:00:00 -0400] "POST /a HTTP/1.1" 201 3000000000',
     dict(ident="id7", auth_user="sam", method="POST", protocol="HTTP/1.1", status=201, bytes=3000000000)),
    ('a.example - - [1/jul/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10', {}),
    ("   " + f'{PREFIX} "GET /a HTTP/1.0" 200 10\r', {}),
]


@pytest.mark.parametrize("line,changes", EDGE_CASES)
def test_edge_lines(spark, line, changes):
    assert parse_one(spark, line) == {**BASE, **changes}


@pytest.mark.parametrize(
    "line",
    [
        'a.example - - [01/Foo/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
        "a.examp",
        'a.example - - [31/Feb/1995:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
        'a.example - - [31/Jun/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 10',
        'a.example - - [01/Jul/+999999:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
        "",
        "   ",
    ],
)
def test_unusable_timestamps_are_dropped(spark, line):
    assert parse_one(spark, line) is None


def test_time_zone_parameter_moves_day(spark):
    line = 'a.example - - [01/Jul/1995:20:00:00 -0400] "GET /a HTTP/1.0" 200 10'
    assert parse_one(spark, line)["day"] == dt.date(1995, 7, 2)
    assert parse_one(spark, line, tz="America/New_York")["day"] == dt.date(1995, 7, 1)


def test_day_ignores_session_time_zone(spark):
    line = 'a.example - - [01/Jul/1995:00:00:06 -0400] "GET /a HTTP/1.0" 200 10'
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert parse_one(spark, line)["day"] == dt.date(1995, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quarantine_accounts_for_every_line(spark):
    lines = [
        f'{PREFIX} "GET /a HTTP/1.0" 200 10',
        f'{PREFIX} "GET /a HTTP/1.0" 200 10',
        "",
        "  \t",
        "no timestamp here",
        'a.example - - [31/Jun/2024:10:00:00 +0000] "GET /a HTTP/1.0" 200 10',
    ]
    frame = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no bigint, line string")
    dropped = unparsed_lines(frame, keep=["line_no"]).orderBy("line_no").collect()
    assert [(r.line_no, r.reason) for r in dropped] == [(2, "blank"), (3, "blank"), (4, "no_timestamp"), (5, "no_timestamp")]
    assert parse_log(frame).count() + len(dropped) == len(lines)
    marked = parse_with_status(frame, keep=["line_no"]).orderBy("line_no").collect()
    assert [r.reason for r in marked] == [None, None, "blank", "blank", "no_timestamp", "no_timestamp"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=20))
def test_parsing_never_fails_on_arbitrary_text(spark, texts):
    frame = spark.createDataFrame([(t,) for t in texts], "line string")
    kept = parse_log(frame).count()
    dropped = unparsed_lines(frame).count()
    assert kept + dropped == len(texts)
