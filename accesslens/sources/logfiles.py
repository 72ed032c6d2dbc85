"""Reading raw access-log files and choosing among storage locations.

Plain and gzip-compressed files are read by Spark's text source, which picks
the codec from the file extension.  A gzip file cannot be split, so each one
is read by a single task; many files give many tasks, and ``partitions``
spreads the lines before the (CPU-heavy) parse when files are few and large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")


class NoReadableLocation(RuntimeError):
    """Raised when none of the given locations can be read."""


def read_log_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    *,
    skip_corrupt: bool = False,
    recursive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """One row per line of the log files under ``paths``, as column ``line``.

    Lines are split on ``\\n`` only, and a carriage return that ends a line is
    dropped, so ``\\r\\n`` files read the same as ``\\n`` files while a stray
    ``\\r`` inside a line stays part of it.  Empty and all-blank lines are rows.

    ``skip_corrupt`` carries on past files that cannot be decompressed
    (Spark's ``ignoreCorruptFiles``).  It is off by default because a
    truncated gzip file then silently yields fewer lines.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = (
        spark.read.option("lineSep", "\n")
        .option("ignoreCorruptFiles", str(bool(skip_corrupt)).lower())
        .option("recursiveFileLookup", str(bool(recursive)).lower())
    )
    lines = reader.text(list(paths)).select(F.regexp_replace("value", "\r$", "").alias("line"))
    if partitions:
        lines = lines.repartition(partitions)
    return lines


def first_usable(locations: Sequence[str], use: Callable[[str], T]) -> tuple[str, T]:
    """The first location in ``locations`` for which ``use`` succeeds, and what it
    returned.

    A job given as ``use`` reads its input once: a missing path or damaged data
    anywhere in a location stops the job there, and it runs again on the next one.
    Later locations are not touched once one succeeds.  When all fail,
    :class:`NoReadableLocation` names every location tried together with its
    error.
    """
    failures: list[str] = []
    for location in locations:
        try:
            return location, use(location)
        except Exception as err:  # any failure moves on to the next location
            text = str(err).strip()
            failures.append(f"{location}: {text.splitlines()[0] if text else type(err).__name__}")
    raise NoReadableLocation("no readable location; tried " + "; ".join(failures))


def read_first_available(spark: SparkSession, locations: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Every row of the first of ``locations`` that exists and can be read.

    The rows are read later, when it is too late to turn to another location, so
    each one is first read whole in a distributed pass that keeps nothing.  To
    read the data only once, run the job itself with :func:`first_usable`."""

    def read(location: str) -> DataFrame:
        frame = spark.read.format(fmt).load(location)
        frame.write.format("noop").mode("overwrite").save()
        return frame

    return first_usable(locations, read)[1]
