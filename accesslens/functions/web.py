"""Column expressions over typed request fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IPV4_SHAPE = r"^\d+\.\d+\.\d+\.\d+\z"
# Scheme, optional user info, then the host part of an absolute URL.
URL_HOST_SHAPE = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)"


def utc_day(ts: Column) -> Column:
    """Calendar date of a TIMESTAMP_NTZ that holds UTC wall-clock time."""
    return F.to_date(ts)


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its clock hour, still TIMESTAMP_NTZ.

    Built from the wall-clock fields, so the session time zone plays no
    part (``date_trunc`` would go through it)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def status_class(status: Column) -> Column:
    """'1xx' to '5xx' by the first digit of a status from 100 to 599,
    'invalid' for NULL or anything else."""
    valid = status.between(100, 599)
    return F.when(valid, F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))).otherwise(
        F.lit("invalid")
    )


def is_error(status: Column) -> Column:
    """True for status 400 to 599; NULL status is not an error."""
    return F.coalesce(status.between(400, 599), F.lit(False))


def path_of(url: Column) -> Column:
    """The url up to, not including, its first '?'."""
    return F.substring_index(url, "?", 1)


def host_domain(host: Column) -> Column:
    """'ipv6' for a host holding ':', 'ipv4' for four dot-separated digit
    groups, else the last two dot-separated labels lower-cased (the whole
    host lower-cased when it has no dot)."""
    lowered = F.lower(host)
    return (
        F.when(host.contains(":"), F.lit("ipv6"))
        .when(F.regexp_like(host, F.lit(IPV4_SHAPE)), F.lit("ipv4"))
        .when(host.contains("."), F.substring_index(lowered, ".", -2))
        .otherwise(lowered)
    )


def size_bucket(size: Column) -> Column:
    """-1 for 0, else the largest k with 2^k <= size (size >= 1).

    Uses the bit length of the integer, not a floating logarithm, so exact
    powers of two never fall into the bucket below."""
    return F.when(size == 0, F.lit(-1)).otherwise((F.length(F.bin(size)) - 1).cast("int"))


def url_site(url: Column) -> Column:
    """Lower-cased host part of an absolute URL, NULL when it has none."""
    return F.lower(F.nullif(F.regexp_extract(url, URL_HOST_SHAPE, 1), F.lit("")))
