"""Gram matrix of a tall-and-skinny DataFrame, aggregated across partitions."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from terrace.llm.arrays import to_list_array, from_list_array

_MATRIX_ROW_SCHEMA = "index bigint, values array<double>"


def compute_gram_matrix(
    df: DataFrame,
    to_design_matrix: Callable[[pa.RecordBatch], np.ndarray],
    n_features: int,
) -> np.ndarray:
    """Compute `X.T @ X`, where `to_design_matrix` converts each batch of `df` into rows of `X`.

    Per-partition matrices are summed by row index on the executors, so only one matrix is
    collected to the driver. Empty input returns a zero matrix.
    """

    def to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        values = to_list_array(
            matrix[nonzero_rows].ravel(), np.arange(len(nonzero_rows) + 1) * n_features
        )
        return pa.record_batch({"index": nonzero_rows, "values": values})

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_features, n_features))
        for batch in batches:
            values, _ = from_list_array(batch["values"])
            np.add.at(
                total, batch["index"].to_numpy(), values.reshape(len(batch), n_features)
            )
        return total

    def compute_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = (block.T @ block for block in map(to_design_matrix, batches))
        yield to_record_batch(sum(products, np.zeros((n_features, n_features))))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_batches(batches))

    partials = df.mapInArrow(compute_partial, _MATRIX_ROW_SCHEMA).repartition("index")
    return sum_batches(
        partials.mapInArrow(merge_partials, _MATRIX_ROW_SCHEMA).toArrow().to_batches()
    )
