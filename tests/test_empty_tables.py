"""Tests that reports return the expected rows when the loan and application tables are empty."""

import pytest

from creditloom.cli import discover_jobs
from tests.support.odd_tables import write_edge_case_model
from tests.support.tables import add_file

EXPECTED_ROW_COUNTS = {
    "profile_loan_table": 72,
    "infer_csv_column_types": 72,
    "income_outlier_summary": 1,
    "approx_category_cardinality": 24,
    "classification_report": 5,
    "threshold_backtest": 46,
    "approval_threshold_sweep": 46,
    "model_input_audit": 28,
    "application_drift_report": 0,
    "default_rate_by_any_column": 0,
    "portfolio_insights_report": 0,
    "numeric_histograms": 0,
    "correlation_matrix": 0,
    "stratified_subsample": 0,
    "early_stopping_replay": 0,
    "prepare_with_training_fit": 0,
    "stream_latest_decisions": 0,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_model(data_dir)
    for table in ("loans", "loan_csv_records", "applications"):
        add_file(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize(("name", "n_rows"), EXPECTED_ROW_COUNTS.items())
def test_row_count_on_empty_input(spark, empty_dir, name, n_rows):
    assert len(discover_jobs()[name](spark, empty_dir).collect()) == n_rows


def test_both_targets_are_reported_with_null_auc(spark, empty_dir):
    rows = discover_jobs()["approx_ranking_metrics"](spark, empty_dir).collect()
    assert sorted(rows) == [("broad", 0, 0, None, None), ("strict", 0, 0, None, None)]


def test_unused_feature_has_zero_contribution(spark, empty_dir):
    ranking_df = discover_jobs()["global_contribution_ranking"](spark, empty_dir).drop(
        "position"
    )
    assert ranking_df.filter("feature = 'tax_liens'").collect() == [
        ("tax_liens", 0, 0, 0)
    ]
