"""Tests that chaining the individual cleaning steps matches the output of a fitted recipe."""

import pytest
from pyspark.sql import DataFrame

from creditloom.operators import cleaning
from creditloom.operators.columns import text_columns
from creditloom.operators.features import with_ratios
from creditloom.operators.fitting import fit_preparation
from creditloom.operators.preparation import Preparation
from creditloom.operators.recipes import (
    ALL_FREQUENCY,
    FIXED_ORDINAL,
    SORTED_ORDINAL,
    Recipe,
    VarianceFilter,
)
from creditloom.sources.tables import read_loans, create_small_dataframe
from tests.support.compare import assert_same_table

NUMERIC_COLUMNS = (
    "loan_amnt",
    "annual_inc",
    "installment",
    "bc_util",
    "policy_code",
    "settlement_amount",
    "recoveries",
)
STRING_COLUMNS = (
    "term",
    "grade",
    "sub_grade",
    "emp_length",
    "emp_title",
    "purpose",
    "loan_desc",
)


def apply_recipe_stepwise(loans_df: DataFrame, recipe: Recipe) -> DataFrame:
    dense_df = cleaning.drop_sparse_columns(
        cleaning.drop_outcome_columns(with_ratios(loans_df, recipe.ratios))
    )
    ordinal_df = (
        dense_df.transform(cleaning.impute, dense_df.columns[1:])
        .transform(cleaning.winsorize, recipe.clipped[:2])
        .drop("n_filled", "n_clipped")
        .transform(cleaning.rank_encode, recipe.ranked, "loan_id")
        .transform(cleaning.scale_encode, recipe.scales)
    )
    encoded_df = cleaning.frequency_encode(
        ordinal_df, text_columns(ordinal_df), "loan_id"
    )
    return (
        cleaning.drop_flat_columns(encoded_df, recipe.variance_filter)
        if recipe.variance_filter
        else encoded_df
    )


@pytest.mark.parametrize("recipe", [SORTED_ORDINAL, FIXED_ORDINAL, ALL_FREQUENCY])
def test_chained_steps_match_fitted_recipe(spark, odd_dir, recipe):
    loans_df = read_loans(spark, odd_dir).select(
        "loan_id", *NUMERIC_COLUMNS, *STRING_COLUMNS
    )
    prepared_df = fit_preparation(loans_df, recipe).transform(loans_df, ["loan_id"])
    assert_same_table(
        apply_recipe_stepwise(loans_df, recipe).toArrow(), prepared_df.toArrow()
    )


def test_population_and_sample_variance_filters_differ_at_threshold():
    assert VarianceFilter("population", 0.25).drops("x", 0.25, 2)
    assert not VarianceFilter("sample", 0.5).drops("x", 0.25, 2)
    assert not VarianceFilter("sample").drops("x", 0.0, 1)
    assert not VarianceFilter("population", protected=("x",)).drops("x", 0.0, 2)


def test_saved_preparation_encodes_unseen_ordinal_levels_and_categories(
    spark, tmp_path
):
    schema = "loan_id bigint, grade string, purpose string"
    train_df = create_small_dataframe(
        spark,
        [(1, "B", "car"), (2, "B", "car"), (3, "A", "house"), (4, None, None)],
        schema,
    )
    fit_preparation(train_df, FIXED_ORDINAL).save(str(tmp_path))
    new_df = create_small_dataframe(
        spark, [(5, "G", "house"), (6, "?", "boat"), (7, None, None)], schema
    )
    prepared_df = Preparation.load(spark, str(tmp_path)).transform(new_df, ["loan_id"])
    assert prepared_df.collect() == [(5, 7.0, 0.25), (6, 4.0, 0.75), (7, 2.0, 0.75)]
