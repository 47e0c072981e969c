"""Boundary tests for the credit policy rules."""

import math

import pytest
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError, MissingColumnError
from creditloom.functions import credit
from creditloom.models.trees import Tree
from creditloom.operators.features import with_label, with_ratios
from creditloom.plans.applications import score_applications
from creditloom.sources.tables import create_small_dataframe
from tests.support.tables import add_file, make_timestamp


def test_boundary_probability_gets_higher_risk_class(spark):
    pd = F.col("pd")
    df = create_small_dataframe(
        spark, [(0.0999,), (0.10,), (0.20,), (0.35,), (0.5,), (0.5001,)], "pd double"
    )
    decisions_df = df.select(
        credit.risk_class(pd), credit.decision(pd), credit.predicted_default(pd)
    )
    assert decisions_df.collect() == [
        ("Low", "Approved", 0),
        ("Medium", "Approved", 0),
        ("High", "Rejected", 0),
        ("Critical", "Rejected", 0),
        ("Critical", "Rejected", 0),
        ("Critical", "Rejected", 1),
    ]


@pytest.mark.parametrize("threshold", [0.049, 0.51, math.nan])
def test_rejects_threshold_outside_policy_range(threshold):
    with pytest.raises(InvalidSettingError, match="between 0.05 and 0.5"):
        credit.check_threshold(threshold)


def test_statuses_match_exactly(spark):
    statuses = [
        "Charged Off",
        "charged off",
        "Default ",
        "Late (16-30 days)",
        "Current",
        None,
    ]
    df = create_small_dataframe(spark, zip(statuses), "loan_status string")
    labels_df = df.select(credit.is_default(), credit.is_bad())
    assert labels_df.collect() == [(1, 1), (0, 0), (0, 0), (0, 1), (0, 0), (0, 0)]


def test_with_label_preserves_existing_label_and_otherwise_requires_status(spark):
    loans_df = create_small_dataframe(
        spark, [("Current", 1)], "loan_status string, is_default int"
    )
    assert with_label(loans_df).first().is_default == 1
    with pytest.raises(MissingColumnError, match="loan_status"):
        with_label(spark.range(1))


def test_ratio_requires_input_columns_and_nonzero_denominator(spark):
    loans_df = create_small_dataframe(
        spark,
        [(50.0, 0.0), (50.0, -0.00001), (math.nan, 1.0)],
        "annual_inc double, loan_amnt double",
    )
    ratios_df = with_ratios(loans_df).drop(*loans_df.columns)
    assert ratios_df.columns == ["income_to_loan_ratio"]
    assert ratios_df.collect() == [(pytest.approx(5e6),), (None,), (None,)]


def test_computes_amortized_installment(spark):
    cases = [
        (12.0, 3321.43),
        (0.0, 2777.78),
        (1e-15, 2777.78),
        (-1.0, None),
        (None, None),
    ]
    df = create_small_dataframe(spark, cases, "rate double, expected double")
    installments_df = df.select(
        "rate", credit.amortized_installment(F.lit(100_000.0), F.col("rate"), F.lit(36))
    )
    assert installments_df.collect() == cases


def test_application_score_matches_manual_calculation(spark, tmp_path):
    features = [
        {
            "feature": "loan_amnt",
            "kind": "number",
            "fill_value": 0.0,
            "upper_limit": 14_000.0,
        },
        {"feature": "income_to_loan_ratio", "kind": "number", "fill_value": 9.0},
        {
            "feature": "sub_grade",
            "kind": "text",
            "fill_value": 0.0,
            "default_category": "C1",
        },
    ]
    # INR 1,200,000 converts to USD 14,458 and is clipped to 14,000; the ratio stays 1.25; B4 falls back to C1.
    stumps = [
        ("loan_amnt", 14_000.0, -1.0, 9.0),
        ("income_to_loan_ratio", 1.26, -0.5, 9.0),
        ("sub_grade", 0.1, 9.0, 0.25),
    ]
    trees = [
        Tree(
            tree_id, [feature], [threshold], [1.0], [-1], [-2], leaf_values, [1, 1]
        )._asdict()
        for tree_id, (feature, threshold, *leaf_values) in enumerate(stumps)
    ]
    application = {
        "loan_amnt_inr": 1_200_000.0,
        "annual_inc_inr": 1_500_000.0,
        "sub_grade": "B4",
    }
    add_file(
        tmp_path,
        "model_features",
        [row | {"feature_index": index} for index, row in enumerate(features)],
    )
    add_file(
        tmp_path,
        "model_categories",
        [{"feature": "sub_grade", "category": "C1", "frequency": 0.2}],
    )
    add_file(tmp_path, "model_trees", trees)
    add_file(
        tmp_path,
        "applications",
        [
            application
            | {
                "submission_id": 1,
                "application_id": 1,
                "received_at": make_timestamp(0),
            }
        ],
    )

    pd = 1 / (1 + math.exp(1.25))
    expected = (1, 1, pytest.approx(pd), pytest.approx(pd * 600_000))
    assert score_applications(spark, str(tmp_path)).collect() == [
        (*expected, "Rejected", "High")
    ]
    assert score_applications(spark, str(tmp_path), threshold=0.25).collect() == [
        (*expected, "Approved", "High")
    ]
