"""Writing reports as CSV files that can be handed out, and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV dialect: a header line; fields holding quotes, commas or line breaks
# are quoted, with quotes doubled inside.  An empty string is written as ""
# and a NULL as nothing at all, so the two stay apart.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
}
_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "emptyValue": '""',
    "nullValue": "",
    # The writer trims values by default; report keys stay verbatim.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On reading, only an unquoted empty field is NULL: the NULL marker is a
# character that never stands alone in a report field, while "" reads as
# the empty string.
_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_report(
    report: DataFrame,
    path: str,
    *,
    order_by: Sequence[str] = (),
    single_file: bool = True,
) -> None:
    """Write ``report`` as CSV with a header into ``path``, replacing what the
    folder held.

    With ``single_file`` the rows are brought into one partition by a shuffle
    (not ``coalesce``), so the stages that build the report keep their
    parallelism; the rows are then sorted inside that partition.  A report is
    small by nature (top-N per day), which is what makes one file safe.  An
    empty report still yields one file holding only the header.
    """
    frame = report
    if single_file:
        frame = frame.repartition(1)
    if order_by:
        frame = frame.sortWithinPartitions(*order_by)
    frame.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_csv_report` with its header."""
    return (
        spark.read.options(**_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def csv_part_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the CSV data files in a report folder."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(jvm_path)
        if status.getPath().getName().endswith(".csv")
    )

