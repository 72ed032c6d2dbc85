"""Rows of Spark and of DuckDB in one form, to compare a job with its SQL."""

from __future__ import annotations

import math
from pathlib import Path


def normalise(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "item"):
        return normalise(value.item())
    return value


def rows_of_spark(frame) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in row) for row in frame.collect()), key=repr)


def rows_of_duckdb(sql: str, folder: Path, tables: list[str]) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


TABLES = ["access_lines", "mirror_lines", "log_deliveries", "request_records", "host_labels"]
