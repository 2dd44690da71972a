"""Adding computed columns to DataFrames with Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def append_column(
    docs: DataFrame, source: str, into: str, kind: T.DataType, compute: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Add a column computed from another one, batch by batch; a column of that name is replaced."""
    rest = docs.drop(into) if into != source else docs
    schema = T.StructType([*rest.schema.fields, T.StructField(into, kind)])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = compute(part.column(part.schema.get_field_index(source)))
            yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, into])

    return rest.mapInArrow(batches, schema)
