"""Pearson correlation for all column pairs, using pairwise-complete observations.

A thousand pairs would need thousands of SQL aggregates, and MLlib's correlation does not support pairwise deletion
of missing values. Instead, each partition is reduced to one set of centred sums per pair with a few matrix products,
and Spark merges these partial aggregates. The input is scanned once and its rows are never shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.functions.batches import as_matrix

HIGH_CORRELATION = 0.8

_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum of squares below this fraction of the raw sum has lost too much precision to be used.
_CANCELLATION_TOLERANCE = 1e-4


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``correlation`` (null if either column is constant) per pair ``feature_a`` <= ``feature_b``."""
    names = sorted(columns)
    vectors = df.selectExpr(f"{sql.as_double_array(names)} AS numbers")
    partial_moments = vectors.mapInArrow(
        lambda batches: _partition_moments(batches, len(names)), _MOMENTS_SCHEMA
    )
    # Shift the means by the smallest partition mean so that a constant column has exactly zero variance.
    shifted = partial_moments.withColumns(
        {
            "shift_a": _offset_from_min_mean("mean_a"),
            "shift_b": _offset_from_min_mean("mean_b"),
        }
    )
    squares_a = _pooled_centred_sum("squares_a", "shift_a", "shift_a")
    squares_b = _pooled_centred_sum("squares_b", "shift_b", "shift_b")
    pearson = (
        _pooled_centred_sum("products", "shift_a", "shift_b")
        / F.sqrt(squares_a)
        / F.sqrt(squares_b)
    )
    coefficient = F.when(F.col("a") == F.col("b"), 1.0).otherwise(
        F.greatest(F.least(pearson, F.lit(1)), F.lit(-1))
    )
    names_array = F.expr(sql.literal(names)).cast("array<string>")
    pairs = shifted.groupBy("a", "b").agg(
        names_array[F.col("a")].alias("feature_a"),
        names_array[F.col("b")].alias("feature_b"),
        F.sum("n").alias("n"),
        F.when((squares_a > 0) & (squares_b > 0), coefficient).alias("correlation"),
    )
    return pairs.drop("a", "b")


def filter_correlated_pairs(
    pairs: DataFrame, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Return the pairs of distinct columns whose absolute correlation exceeds ``threshold``."""
    return pairs.filter(
        (F.col("feature_a") != F.col("feature_b")) & (F.abs("correlation") > threshold)
    )


def group_connected_columns(
    columns: Sequence[str], edges: Iterable[tuple[str, str]]
) -> dict[str, list[str]]:
    """Map each column to its connected component, with members ordered as in ``columns``."""
    components = {column: {column} for column in columns}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {
        column: sorted(members, key=columns.index)
        for column, members in components.items()
    }


def _offset_from_min_mean(mean_col: str) -> Column:
    """Return a partition's mean minus the smallest partition mean for the same column pair."""
    return F.col(mean_col) - F.min(F.when(F.col("n") > 0, F.col(mean_col))).over(
        Window.partitionBy("a", "b")
    )


def _pooled_centred_sum(
    within_sum_col: str, x_mean_col: str, y_mean_col: str
) -> Column:
    """Compute the overall centred sum by adding the within-partition and between-partition terms."""
    n = F.col("n")
    x = F.col(x_mean_col)
    y = F.col(y_mean_col)
    return F.sum(F.col(within_sum_col) + n * x * y) - F.try_divide(
        F.sum(n * x) * F.sum(n * y), F.sum(n)
    )


def _partition_moments(
    batches: Iterator[pa.RecordBatch], num_columns: int
) -> Iterator[pa.RecordBatch]:
    blocks = (as_matrix(batch["numbers"], num_columns) for batch in batches)
    moments = (_block_moments(block) for block in blocks if block.size)
    first = next(moments, None)
    if first is None:
        return
    n, mean, squares, products = reduce(_merge_moments, moments, first)
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(n)))
    values = [
        a,
        b,
        n[a, b].astype(np.int64),
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    ]
    yield pa.record_batch(
        values, names=[field.split()[0] for field in _MOMENTS_SCHEMA.split(",")]
    )


def _block_moments(block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the pairwise moment matrices for one block.

    Entry [a, b] covers the rows where both columns are present. The matrices hold the count, the mean of a,
    the centred sum of squares of a, and the centred sum of cross-products of a and b.
    """
    present = ~np.isnan(block)
    mask = present.astype(np.float64)
    centre = np.nansum(block, axis=1, keepdims=True) / np.maximum(
        mask.sum(axis=1, keepdims=True), 1
    )
    centred = np.where(present, block - centre, 0.0)
    n = mask @ mask.T
    sums = centred @ mask.T
    raw_squares = centred**2 @ mask.T
    offset = sums / np.maximum(n, 1)
    mean = centre + offset
    squares = raw_squares - sums * offset
    products = centred @ centred.T - sums * offset.T
    # Recompute pairs affected by catastrophic cancellation, where a column is nearly constant on the shared rows.
    for a, b in zip(*np.nonzero(squares < _CANCELLATION_TOLERANCE * raw_squares)):
        x, y = block[[a, b]][:, present[a] & present[b]]
        mean[a, b] = x[0] + (x - x[0]).mean()
        deviations = x - mean[a, b]
        squares[a, b] = deviations @ deviations
        products[a, b] = products[b, a] = deviations @ (y - y.mean())
    return n, mean, squares, products


def _merge_moments(
    one: tuple[np.ndarray, ...], other: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge the moments of two blocks using the pairwise update of Chan, Golub and LeVeque."""
    (n1, mean1, squares1, products1), (n2, mean2, squares2, products2) = one, other
    weight = n2 / np.maximum(n1 + n2, 1)
    delta = mean2 - mean1
    mean = np.where(n1 > 0, mean1 + delta * weight, mean2)
    return (
        n1 + n2,
        mean,
        squares1 + squares2 + n1 * weight * delta**2,
        products1 + products2 + n1 * weight * delta * delta.T,
    )
