"""Checking and reconciling delivered log files.

Edge servers ship rotated log files; a file can arrive more than once, cut
short, or only at the backup location.  These operators work per delivery
and per file with aggregates and joins on small keys, so the line tables
are only ever shuffled by (delivery, line) or (file, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def received_line_counts(lines: DataFrame) -> DataFrame:
    """Distinct ``line_no`` values per ``delivery_id``.

    Counted as a two-level aggregate (delivery, line) then delivery, so exact
    repeated rows and a hot delivery are combined map-side."""
    per_line = lines.select("delivery_id", "line_no").distinct()
    return per_line.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("received_lines"))


def delivery_line_counts(deliveries: DataFrame, primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Every delivery with ``received_lines`` counted in the location it names
    (0 when none of its lines arrived)."""
    counted = (
        received_line_counts(primary).withColumn("location", F.lit("primary"))
        .unionByName(received_line_counts(backup).withColumn("location", F.lit("backup")))
    )
    return deliveries.join(counted, ["delivery_id", "location"], "left").withColumn(
        "received_lines", F.coalesce(F.col("received_lines"), F.lit(0)).cast("bigint")
    )


def validate_deliveries(deliveries: DataFrame, primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Compare each delivery's received lines with the count its sender
    declared: 'unstated', 'short', 'excess' or 'complete'."""
    counted = delivery_line_counts(deliveries, primary, backup)
    declared = F.col("declared_lines")
    got = F.col("received_lines")
    verdict = (
        F.when(declared.isNull(), F.lit("unstated"))
        .when(got < declared, F.lit("short"))
        .when(got > declared, F.lit("excess"))
        .otherwise(F.lit("complete"))
    )
    return counted.select(
        "delivery_id", "file", "location", "declared_lines", "received_lines", verdict.alias("verdict")
    )


def first_copies(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no): the one from the delivery with the
    earliest ``received_at``, then the smallest ``delivery_id``.

    A group-by with ``min_by`` rather than a window, so repeated rows and
    re-delivered files collapse map-side before the shuffle."""
    order = F.struct("received_at", "delivery_id")
    best = lines.groupBy("file", "line_no").agg(
        F.min_by(F.struct("line", "delivery_id", "received_at"), order).alias("__b")
    )
    return best.select("file", "line_no", "__b.line", "__b.delivery_id", "__b.received_at")


def assemble_complete_files(deliveries: DataFrame, primary: DataFrame, backup: DataFrame) -> DataFrame:
    """One complete copy of every delivered file.

    Per file, the whole primary delivery received first is used; a delivery
    is whole when it holds at least the declared lines (or none were
    declared).  Without one, the delivery with the most lines wins, primary
    before backup, then earliest arrival, then smallest id.  The choice is
    made on the delivery manifest (one row per delivery); the lines are then
    joined to the chosen delivery ids.
    """
    counted = delivery_line_counts(deliveries, primary, backup)
    whole = F.col("declared_lines").isNull() | (F.col("received_lines") >= F.col("declared_lines"))
    preference = Window.partitionBy("file").orderBy(
        F.when((F.col("location") == "primary") & whole, 0).otherwise(1),
        F.when((F.col("location") == "primary") & whole, F.lit(0)).otherwise(-F.col("received_lines")),
        F.when(F.col("location") == "primary", 0).otherwise(1),
        F.col("delivered_at"),
        F.col("delivery_id"),
    )
    chosen = (
        counted.withColumn("__pick", F.row_number().over(preference))
        .where(F.col("__pick") == 1)
        .select("delivery_id", "location")
    )
    located = (
        primary.select("delivery_id", "line_no", "line", F.lit("primary").alias("location"))
        .unionByName(backup.select("delivery_id", "line_no", "line", F.lit("backup").alias("location")))
    )
    picked = located.join(chosen, ["delivery_id", "location"], "left_semi")
    # Within one delivery a line_no holds one text; keep one row per line_no.
    one = picked.groupBy("delivery_id", "location", "line_no").agg(F.min("line").alias("line"))
    files = deliveries.select("delivery_id", "file")
    return one.join(files, "delivery_id").select("file", "line_no", "line", "location", "delivery_id")


def reconcile_locations(primary: DataFrame, backup: DataFrame) -> DataFrame:
    """Per file held at both locations, line_no counts that match, differ in
    text, or exist on one side only.  Text compares verbatim."""
    def text_sets(lines: DataFrame, name: str) -> DataFrame:
        distinct = lines.select("file", "line_no", "line").distinct()
        return distinct.groupBy("file", "line_no").agg(F.array_sort(F.collect_list("line")).alias(name))

    # Lines of files that only one location holds never reach the shuffle by line.
    p = text_sets(primary.join(backup.select("file").distinct(), "file", "left_semi"), "__p")
    b = text_sets(backup.join(primary.select("file").distinct(), "file", "left_semi"), "__b")
    joined = p.join(b, ["file", "line_no"], "full_outer")
    in_p = F.col("__p").isNotNull()
    in_b = F.col("__b").isNotNull()
    same = in_p & in_b & (F.col("__p") == F.col("__b"))
    return joined.groupBy("file").agg(
        F.count_if(same).alias("matching"),
        F.count_if(in_p & in_b & ~same).alias("text_differs"),
        F.count_if(in_p & ~in_b).alias("primary_only"),
        F.count_if(in_b & ~in_p).alias("backup_only"),
    )
