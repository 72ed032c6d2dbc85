"""Comparing two tables as multisets of rows.

Both operators are distributed.  Left rows count +1 and right rows -1; one
hash aggregate over all columns sums the signs per distinct row, combining
copies map-side before the single shuffle.  A row whose sum is not zero is
held more often on one side.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType


def _comparable(frame: DataFrame) -> DataFrame:
    """Maps can't be grouped or joined on; compare them as sorted entries."""
    cols = []
    for field in frame.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, MapType):
            col = F.array_sort(F.map_entries(col))
        cols.append(col.alias(field.name))
    return frame.select(*cols)


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows the two tables do not share, as multisets.

    A row held ``a`` times on the left and ``b`` times on the right appears
    once with ``side='left'`` and ``surplus=a-b`` when ``a > b``, or with
    ``side='right'`` and ``surplus=b-a`` when ``b > a``.  NULLs compare equal.
    Columns: side, the input columns, surplus.
    """
    if left.columns != right.columns:
        raise ValueError(f"column names differ: {left.columns} vs {right.columns}")
    cols = [f"`{c}`" for c in left.columns]
    signed = _comparable(left).withColumn("__sign", F.lit(1)).unionByName(
        _comparable(right).withColumn("__sign", F.lit(-1))
    )
    balance = signed.groupBy(*cols).agg(F.sum("__sign").alias("__d")).where(F.col("__d") != 0)
    side = F.when(F.col("__d") > 0, F.lit("left")).otherwise(F.lit("right"))
    return balance.select(side.alias("side"), *cols, F.abs("__d").cast("bigint").alias("surplus"))


def same_schema(left: StructType, right: StructType, *, check_nullable: bool = False) -> bool:
    """Same column names in the same order with the same types."""
    if len(left.fields) != len(right.fields):
        return False
    for lf, rf in zip(left.fields, right.fields):
        if lf.name != rf.name or not _same_type(lf.dataType, rf.dataType, check_nullable):
            return False
        if check_nullable and lf.nullable != rf.nullable:
            return False
    return True


def _same_type(a: DataType, b: DataType, check_nullable: bool) -> bool:
    """Equal types; ``simpleString`` leaves nullability out of nested types."""
    if check_nullable:
        return a == b
    return a.simpleString() == b.simpleString()


def tables_equal(left: DataFrame, right: DataFrame, *, check_nullable: bool = False) -> DataFrame:
    """One row: schema_equal, only_left, only_right, equal.

    When the schemas match, only_left and only_right sum the surplus copies
    of :func:`table_diff` per side and equal is true exactly when both are 0.
    When they differ the counts are NULL and equal is false.  Row order never
    matters.
    """
    spark = left.sparkSession
    if not same_schema(left.schema, right.schema, check_nullable=check_nullable):
        return spark.createDataFrame(
            [(False, None, None, False)],
            "schema_equal boolean, only_left bigint, only_right bigint, equal boolean",
        )
    diff = table_diff(left, right)
    def surplus_of(side: str):
        total = F.sum(F.when(F.col("side") == side, F.col("surplus")))
        return F.coalesce(total, F.lit(0)).cast("bigint")

    totals = diff.agg(surplus_of("left").alias("only_left"), surplus_of("right").alias("only_right"))
    return totals.select(
        F.lit(True).alias("schema_equal"),
        "only_left",
        "only_right",
        ((F.col("only_left") == 0) & (F.col("only_right") == 0)).alias("equal"),
    )
