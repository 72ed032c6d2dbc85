"""Column expressions that read the fields of a Common Log Format line.

A line looks like::

    host ident auth_user [d/Mon/yyyy:HH:mm:ss +hhmm] "METHOD url PROTOCOL" status bytes

optionally followed by ``"referrer" "user-agent"`` (combined format).

Every field has its own small pattern instead of one pattern for the whole
line.  A damaged request therefore still yields the host and the day, and
Catalyst drops the patterns that a query does not use.  All expressions are
JVM built-ins, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The bracketed timestamp: one- or two-digit day, three-letter month in any
# case, four-digit year, clock time and a signed four-digit UTC offset.
STAMP_SHAPE = r"\[(\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]"
# Spark datetime pattern for the text inside the brackets.
STAMP_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# First, second and third runs of non-blank characters.
HOST_SHAPE = r"^\s*(\S+)"
IDENT_SHAPE = r"^\s*\S+\s+(\S+)"
AUTH_USER_SHAPE = r"^\s*\S+\s+\S+\s+(\S+)"

# After the first timestamp bracket: the quoted request, closed by the first
# quote that is followed by a status (three digits or '-') and an optional
# size (digits or '-') and then a blank or the line end, or by nothing but
# blanks.  The whole line always matches; groups 1-3 (request, status,
# size) are empty when a part is missing.
TAIL_SHAPE = (
    r"(?s)^(?:.*?\[\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\]"
    r"(?:[^\"]*\"(.*?)\"(?:\s+(\d{3}|-)(?:\s+(\d+|-))?(?:\s|$)|\s*$))?)?.*$"
)
# The three groups, status and size first: they never hold the separator,
# so a request holding it still splits into the right three parts.
_TAIL_LAYOUT = "$2\u0000$3\u0000$1"

BLANK_LINE = r"^\s*$"


def _epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _field(line: Column, pattern: str, group: int = 1) -> Column:
    """Text of one pattern group, NULL when the pattern finds nothing."""
    return F.nullif(F.regexp_extract(line, pattern, group), F.lit(""))


def host(line: Column) -> Column:
    """First run of non-blank characters after leading blanks."""
    return _field(line, HOST_SHAPE)


def _unless_bracket(run: Column) -> Column:
    return F.when(~run.startswith("["), run)


def ident(line: Column) -> Column:
    """Second run, NULL when absent or when it opens the timestamp bracket."""
    return _unless_bracket(_field(line, IDENT_SHAPE))


def auth_user(line: Column) -> Column:
    """Third run, NULL when absent or when it opens the timestamp bracket."""
    return _unless_bracket(_field(line, AUTH_USER_SHAPE))


def stamp_text(line: Column) -> Column:
    """Text of the first bracket shaped like a timestamp, or NULL."""
    return _field(line, STAMP_SHAPE)


def epoch_seconds(line: Column) -> Column:
    """Seconds since the epoch of the line's timestamp; NULL when the bracket
    is missing, malformed or names an impossible date."""
    return F.unix_seconds(F.try_to_timestamp(stamp_text(line), F.lit(STAMP_FORMAT)))


def seconds_to_wall_clock(seconds: Column, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of an epoch second, as TIMESTAMP_NTZ.

    The result does not depend on the session time zone."""
    utc = F.timestamp_add("SECOND", seconds, _epoch_ntz())
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def event_time(line: Column, tz: str = "UTC") -> Column:
    """The line's timestamp instant as wall-clock time in ``tz``."""
    return seconds_to_wall_clock(epoch_seconds(line), tz)


def day(line: Column, tz: str = "UTC") -> Column:
    """Calendar date in ``tz`` of the line's timestamp instant."""
    return F.to_date(event_time(line, tz))


def tail_parts(line: Column) -> Column:
    """[status, size, request] of the line, each '' when missing, from one
    pass of the tail pattern."""
    return F.split(F.regexp_replace(line, TAIL_SHAPE, _TAIL_LAYOUT), "\u0000", 3)


def request(line: Column) -> Column:
    """The quoted request text after the timestamp ('' when there is none)."""
    return F.get(tail_parts(line), 2)


def request_tokens(line: Column) -> Column:
    """The request split on runs of blanks; NULL for an empty request."""
    trimmed = F.regexp_replace(request(line), r"^\s+|\s+$", "")
    # Unlike nullif, this lets Spark match the line once for all fields after the timestamp.
    return F.split(F.when(trimmed != "", trimmed), r"\s+")


def status(line: Column) -> Column:
    """Status after the request as an int; NULL when absent or '-'."""
    return F.get(tail_parts(line), 0).try_cast("int")


def size(line: Column) -> Column:
    """Response size after the status as a bigint; NULL when absent or '-'."""
    return F.get(tail_parts(line), 1).try_cast("bigint")


def is_blank(line: Column) -> Column:
    """True for an empty line or one holding only white space."""
    return F.regexp_like(line, F.lit(BLANK_LINE))
