"""Loading the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reads
are lazy: Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ACCESS_LINES = "access_lines"
MIRROR_LINES = "mirror_lines"
LOG_DELIVERIES = "log_deliveries"
REQUEST_RECORDS = "request_records"
HOST_LABELS = "host_labels"

# Columns of the typed request records, in stored order.
RECORD_COLUMNS = (
    "request_id",
    "host",
    "ident",
    "auth_user",
    "ts",
    "method",
    "url",
    "protocol",
    "status",
    "bytes",
    "referrer",
    "user_agent",
    "server",
    "logged_at",
)

# Columns of a raw log-line table (primary or backup location).
LINE_COLUMNS = ("file", "line_no", "line", "delivery_id", "received_at")


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet dataset ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def wall_time(value: dt.datetime) -> Column:
    """``value`` as a TIMESTAMP_NTZ literal, whatever zone the machine is in."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def spread(frame: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``frame`` spread over at least ``min_partitions`` tasks (default: the
    session's parallelism) before CPU-heavy per-row work such as parsing.

    A scan of a few large unsplittable files (gzip, single row group) gives
    few tasks; a round-robin repartition then puts every core to work.  A
    scan that already has enough partitions, as any large input does, is
    returned unchanged, so no shuffle is added at scale."""
    spark = frame.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() >= wanted:
        return frame
    return frame.repartition(wanted)
