"""Access logs for others: requests written as Common Log Format lines, and
log lines whose visitors are hidden behind pseudonyms.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import clf

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# Characters that would end a field or a line: controls, the space and the quote.
_SPECIAL = r"[\x00-\x20\x22\x7F]"


def _text(value: Column) -> Column:
    """A field's text with special characters as %XX; '-' when it has none."""
    pieces = F.split(value, f"(?={_SPECIAL})|(?<={_SPECIAL})")

    def escape(piece: Column) -> Column:
        code = F.concat(F.lit("%"), F.lpad(F.hex(F.ascii(piece)), 2, "0"))
        return F.when(piece.rlike(f"^{_SPECIAL}"), code).otherwise(piece)

    escaped = F.array_join(F.transform(pieces, escape), "")
    return F.when(value.isNull() | (value == ""), "-").when(value.rlike(_SPECIAL), escaped).otherwise(value)


def _stamp(ts: Column) -> Column:
    """Bracketed UTC time of a TIMESTAMP_NTZ, read off its text so that no
    session time zone can shift it."""
    text = ts.cast("string")
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.substring(text, 6, 2).cast("int"))
    return F.concat(
        F.lit("["), F.substring(text, 9, 2), F.lit("/"), month, F.lit("/"), F.substring(text, 1, 4), F.lit(":"),
        F.substring(text, 12, 8), F.lit(" +0000]"),
    )


def log_line(requests: DataFrame) -> Column:
    """One Common Log Format line of a request record with a time."""
    col = requests.__getitem__
    status = F.when(col("status").between(100, 999), col("status").cast("string")).otherwise("-")
    size = F.when(col("bytes") >= 0, col("bytes").cast("string")).otherwise("-")
    request = F.concat(F.lit('"'), F.concat_ws(" ", *[_text(col(c)) for c in ("method", "url", "protocol")]), F.lit('"'))
    visitor = [_text(col(c)) for c in ("host", "ident", "auth_user")]
    return F.concat_ws(" ", *visitor, _stamp(col("ts")), request, status, size)


def write_log_files(requests: DataFrame, target: str) -> None:
    """Write requests as text files under ``target``, one folder per UTC day.
    A day's lines are in order of ts, then request_id, within and across its
    files, however many tasks share a busy day."""
    rows = requests.where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    rows = rows.withColumn("line", log_line(rows))
    order = ["day", "ts", "request_id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.select("day", "line").write.partitionBy("day").text(target)


def _padded_keys(spark: SparkSession, secret: bytes) -> tuple[Column, Column]:
    """The two padded keys of HMAC-SHA-256.  They are read from a table of one row:
    literals would show in query plans and event logs."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    keys = spark.createDataFrame([tuple(bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))], "inner binary, outer binary")
    return keys.select("inner").scalar(), keys.select("outer").scalar()


def _pseudonym(field: str, value: Column, inner: Column, outer: Column) -> Column:
    """Keyed hash (HMAC-SHA-256) of a field's value, 32 hexadecimal digits."""
    message = F.concat(F.lit(f"{field}:"), value).cast("binary")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.when(value.isin("", "-"), value).otherwise(F.substring(digest, 1, 32))


def pseudonymize(lines: DataFrame, secret: str, *, column: str = "line") -> DataFrame:
    """``lines`` with host, identity and user name replaced by pseudonyms.

    They are the first three runs of non-blank characters before the timestamp
    (in the whole line if it has none); '-' and all other text stay.  Equal
    values of a field get equal pseudonyms under one secret, and without the
    secret trying out addresses finds nothing."""
    line = F.col(column)
    before_stamp = F.regexp_extract(line, f"(?s)^(.*?){clf.STAMP_SHAPE}", 1)
    head = F.when(line.rlike(clf.STAMP_SHAPE), before_stamp).otherwise(line)
    parts = [F.regexp_extract(head, r"(?s)^(\s*)(\S*)(\s*)(\S*)(\s*)(\S*)(.*)$", n) for n in range(1, 8)]
    keys = _padded_keys(lines.sparkSession, secret.encode())
    for place, field in ((1, "host"), (3, "ident"), (5, "user")):
        parts[place] = _pseudonym(field, parts[place], *keys)
    rest = F.substring(line, F.length(head) + 1, F.length(line))
    return lines.withColumn(column, F.concat(*parts, rest))
