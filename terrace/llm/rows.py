"""Helpers for building Arrow record batches from functions that process one large row at a time."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from terrace.llm.arrays import sizes_to_offsets, to_list_array

_BATCH_BYTES = 2**23
_SMALL_VALUE_BYTES = 64


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of a few megabytes each."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(map(_estimate_bytes, row))
        if buffer_bytes >= _BATCH_BYTES:
            yield _to_record_batch(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, passing each row's values as Arrow scalars."""
    schema = arrow_schema(output_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in zip(*batch.columns))
        return batch_rows(
            (result for row in input_rows for result in func(*row)), schema
        )

    return df.mapInArrow(map_batches, output_ddl)


def _estimate_bytes(value: object) -> int:
    return (
        len(value)
        if isinstance(value, bytes)
        else getattr(value, "nbytes", _SMALL_VALUE_BYTES)
    )


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(_to_arrow_array, zip(*rows), schema.types)), schema)


def _to_arrow_array(values: tuple, kind: pa.DataType) -> pa.Array:
    if not pa.types.is_list(kind):
        return pa.array(values, kind)
    items = pa.concat_arrays(
        [pa.array(value).cast(kind.value_type) for value in values]
    )
    return to_list_array(
        items, sizes_to_offsets([len(value) for value in values])
    ).cast(kind)
