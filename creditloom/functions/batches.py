"""Helpers for processing Arrow batches with NumPy in Spark tasks.

Pass wide numeric data to Python as a single array column, never as a struct or separate columns: Spark's Arrow writer
has a per-column, per-row overhead that would be three times the cost of scoring.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert arrays of doubles to a contiguous matrix of shape ``(width, len(vectors))``; nulls become NaN."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat.reshape(len(vectors), width).T)


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``batch_fn`` returns for each batch, first per partition, then globally."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "slot": np.arange(size),
                "term": sum(map(batch_fn, batches), np.zeros(size)),
            }
        )

    sums = dict(
        df.mapInArrow(sum_partition, "slot bigint, term double")
        .groupBy("slot")
        .sum("term")
        .collect()
    )
    return np.array([sums.get(slot, 0.0) for slot in range(size)])


def is_first_in_batch(id_column: str) -> Column:
    """Flag the first row for each id in every Arrow batch, to reduce heavy duplication before a shuffle."""

    @F.arrow_udf("boolean")
    def first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), dtype=bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    return first_in_batch.asNondeterministic()(id_column)
