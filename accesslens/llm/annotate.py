"""Adding a column that Python computes from texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType, _parse_datatype_string


def annotate(
    frame: DataFrame, name: str, kind: str, compute: Callable[..., pa.Array], *inputs: Column
) -> DataFrame:
    """``frame`` with a column ``name`` of type ``kind``: ``compute`` gets one
    Arrow array per input column and returns as many values.

    Rows stay in their partitions, so nothing is shuffled, and the other
    columns pass through unchanged.  Select the columns that are needed first.
    """
    width = len(frame.columns)
    schema = StructType([*frame.schema.fields, StructField(name, _parse_datatype_string(kind))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            found = compute(*columns[width:])
            yield pa.RecordBatch.from_arrays([*columns[:width], found], schema.names)

    given = [column.alias(f"_input{at}") for at, column in enumerate(inputs)]
    return frame.select("*", *given).mapInArrow(add, schema)
