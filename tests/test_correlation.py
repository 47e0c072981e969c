"""Tests for pairwise correlations against exact rational arithmetic, on inputs where naive sums lose precision."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from creditloom.operators.correlation import (
    group_connected_columns,
    pairwise_correlations,
)


def exact_correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    pairs = [(Fraction(a), Fraction(b)) for a, b in zip(x, y) if not math.isnan(a + b)]

    def scaled_covariance(i: int, j: int) -> Fraction:
        return len(pairs) * sum(p[i] * p[j] for p in pairs) - sum(
            p[i] for p in pairs
        ) * sum(p[j] for p in pairs)

    variance_product = scaled_covariance(0, 0) * scaled_covariance(1, 1)
    return len(pairs), (
        float(scaled_covariance(0, 1)) / math.sqrt(variance_product)
        if variance_product
        else None
    )


def test_correlations_handle_large_offsets_outliers_and_pairwise_constant_columns(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng, n = np.random.default_rng(0), 400
    base = rng.normal(size=n)
    is_even = np.arange(n) % 2 == 0
    columns = {
        "base": base,
        "far_from_zero": 1e6 + base + rng.normal(size=n),
        "constant": np.full(n, 0.1),
        "on_even_rows": np.where(is_even, -base, np.nan),
        "on_odd_rows": np.where(is_even, np.nan, base),
        "constant_on_even_rows": np.where(is_even, 0.3, base),
        "huge_on_odd_rows": np.where(is_even, base, 1e12),
    }
    actual_rows = pairwise_correlations(
        spark.createDataFrame(pa.table(columns)).repartition(3), list(columns)
    ).collect()
    assert len(actual_rows) == len(columns) * (len(columns) + 1) // 2
    for a, b, count, correlation in actual_rows:
        assert (count, correlation) == pytest.approx(
            exact_correlation(columns[a], columns[b]), abs=1e-10
        ), (a, b)


def test_groups_transitively_connected_columns():
    groups = group_connected_columns(
        ["z", "y", "x", "w", "v"], [("w", "x"), ("z", "v"), ("v", "w")]
    )
    assert groups["x"] == ["z", "x", "w", "v"] and groups["y"] == ["y"]
