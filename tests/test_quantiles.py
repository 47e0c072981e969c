"""Tests for exact quantiles and the clipping bounds derived from them, using NumPy as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from creditloom.operators.fitting import fit_preparation
from creditloom.operators.quantiles import (
    SUBDIVISIONS,
    exact_quantiles,
    order_statistics,
)
from creditloom.operators.recipes import Recipe
from creditloom.sources.tables import create_small_dataframe

PROBABILITIES = (0, 0.01, 0.25, 0.5, 0.99, 1)


@pytest.mark.parametrize("subdivisions", [SUBDIVISIONS, 16])
def test_quantiles_match_numpy_on_edge_case_distributions(spark, subdivisions):
    rng, n = np.random.default_rng(0), 3000
    columns = {
        "heavy_tail": rng.pareto(0.3, n),
        "one_value_is_a_third": np.where(
            rng.random(n) < 1 / 3, 0.25, rng.normal(size=n)
        ),
        "nearly_equal": 1e9 + rng.random(n) * 1e-3,
        "every_magnitude": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-320, 307, n),
        "signed_zeros": rng.choice([-0.0, 0.0, 1.0], n),
        "mostly_missing": np.where(rng.random(n) < 0.99, np.nan, rng.random(n)),
    }
    df = spark.createDataFrame(pa.table(columns))
    stats = order_statistics(
        df, list(columns), PROBABILITIES, subdivisions=subdivisions
    )
    for name, values in columns.items():
        quantiles = [stats[name].quantile(p) for p in PROBABILITIES]
        np.testing.assert_allclose(
            quantiles, np.nanquantile(values, PROBABILITIES), rtol=1e-12, err_msg=name
        )


def test_median_of_even_count_single_value_and_all_null_columns(spark):
    df = create_small_dataframe(
        spark,
        [(i, 7 if i == 1 else None, None) for i in range(1, 5)],
        "even int, one int, none double",
    )
    assert exact_quantiles(df, df.columns, [0.5]) == {
        "even": [2.5],
        "one": [7.0],
        "none": [None],
    }


@pytest.mark.parametrize("quantiles", [(0.01, 0.99), (0.3, 0.6)])
def test_clipping_bounds_match_quantiles_of_imputed_column(spark, quantiles):
    rng, n = np.random.default_rng(1), 24
    pdf = pd.DataFrame(
        {
            f"misses_{n_missing}": rng.integers(0, 30, n).astype(float)
            for n_missing in range(n)
        }
    )
    for n_missing, name in enumerate(pdf):
        pdf.loc[: n_missing - 1, name] = np.nan
    recipe = Recipe(max_missing_ratio=1, clipped=tuple(pdf), clip_quantiles=quantiles)
    features = fit_preparation(spark.createDataFrame(pa.table(pdf)), recipe).features
    expected_bounds = pdf.fillna(pdf.median()).quantile(quantiles)
    np.testing.assert_allclose(
        [feature.fill_value for feature in features], pdf.median()
    )
    np.testing.assert_allclose(
        [(feature.lower_limit, feature.upper_limit) for feature in features],
        expected_bounds.T,
    )


def test_join_does_not_fan_out_when_many_ranks_are_requested(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=5000)
    ranks = range(0, 5000, 80)
    df = spark.createDataFrame(pa.table({"x": values}))
    original_join, joined_dfs = type(df).join, []
    monkeypatch.setattr(
        type(df),
        "join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    stats = order_statistics(df, ["x"], ranks={"x": ranks})["x"]
    assert stats.at_rank == dict(zip(ranks, np.sort(values)[ranks]))
    assert 0 < max(joined_df.count() for joined_df in joined_dfs) <= len(values)
