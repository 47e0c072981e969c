"""Tests for the tables that jobs write and the errors they raise when an input is missing."""

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from creditloom.errors import MissingColumnError, MissingInputError
from creditloom.operators.preparation import read_categories
from creditloom.operators.processed import read_processed
from creditloom.plans import (
    applications,
    evaluation,
    explanations,
    ingestion,
    portfolio,
    preparation,
    profiling,
    reports,
)
from creditloom.sources.schemas import LOAN_COLUMNS
from creditloom.sources.storage import read_table
from creditloom.sources.tables import read_loans
from creditloom.streaming import decisions
from tests.support.compare import assert_same_table
from tests.support.tables import add_file, make_record, record_text


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_history_append_is_idempotent_and_writes_all_columns(spark, odd_dir, tmp_path):
    counts = [
        ingestion.append_exports_to_book(spark, odd_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    history_df = read_table(spark, f"{tmp_path}/history")
    assert counts == [history_df.count()] * 2
    assert LOAN_COLUMNS.items() <= dict(history_df.dtypes).items()


def test_upsert_handles_replayed_and_out_of_order_exports(spark, tmp_path):
    add_file(
        tmp_path,
        "loans",
        [{"loan_id": 1, "grade": "A", "dti": 5.0}, {"loan_id": 2, "grade": "A"}],
    )
    older_records = [
        make_record(1, record_text(loan_id=1, grade="B", dti=6)),
        make_record(2, record_text(loan_id=3, grade="B")),
    ]
    add_file(
        tmp_path / "older",
        "loan_csv_records",
        [*older_records, make_record(3, "Total: 2")],
    )
    add_file(
        tmp_path / "newer",
        "loan_csv_records",
        [make_record(0, record_text(loan_id=1, grade="C"), hours=1)],
    )
    book_path = f"{tmp_path}/loans.parquet"
    for export in ("newer", "older", "older"):
        ingestion.upsert_loan_book(
            spark, f"{tmp_path}/{export}", f"{tmp_path}/out", book_path
        )
        book_path = f"{tmp_path}/out/loans.parquet"
    book_df = read_table(spark, book_path)
    assert LOAN_COLUMNS.items() <= dict(book_df.dtypes).items()
    rows = sorted(book_df.select("loan_id", "grade", "dti").collect())
    assert rows == [(1, "C", None), (2, "A", None), (3, "B", None)]
    quarantine_df = read_table(spark, f"{tmp_path}/out/quarantine").select(
        "record_text", "reject_reason"
    )
    assert quarantine_df.collect() == [("Total: 2", "malformed")]


def test_downcasting_preserves_integers_strings_and_nulls(spark, odd_dir, tmp_path):
    report_df = ingestion.narrow_column_types(spark, odd_dir, str(tmp_path))
    target_types = dict(report_df.select("column_name", "narrow_type").collect())
    downcast_df = read_loans(spark, str(tmp_path))
    assert target_types.items() <= dict(downcast_df.dtypes).items()
    assert (target_types["open_acc"], target_types["total_acc"]) == (
        "tinyint",
        "smallint",
    )
    assert (target_types["dti"], target_types["recoveries"]) == ("float", "double")
    exprs = [
        f"{c} IS NULL AS {c}" if dtype == "double" else f"{dtype}({c}) AS {c}"
        for c, dtype in LOAN_COLUMNS.items()
    ]
    assert_same_rows(
        downcast_df.selectExpr(*exprs), read_loans(spark, odd_dir).selectExpr(*exprs)
    )


def test_screening_writes_usable_columns_for_unlabeled_loans(spark, odd_dir, tmp_path):
    columns = [
        "loan_id",
        "grade",
        "loan_desc",
        "bc_util",
        "settlement_amount",
        "recoveries",
    ]
    read_loans(spark, odd_dir).select(*columns).write.parquet(
        f"{tmp_path}/loans.parquet"
    )
    preparation.screen_columns(spark, str(tmp_path), f"{tmp_path}/out")
    screened_df = read_loans(spark, f"{tmp_path}/out")
    assert (screened_df.columns, screened_df.count()) == (
        ["loan_id", "grade", "bc_util"],
        300,
    )
    with pytest.raises(MissingColumnError, match="loan_status"):
        preparation.prepare_loans_sorted_ordinal(spark, str(tmp_path))


def test_processed_table_excludes_dropped_columns_and_feeds_dashboard(
    spark, odd_dir, tmp_path
):
    prepared_pdf = preparation.prepare_loans_sorted_ordinal(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    assert read_processed(spark, str(tmp_path)).rows.columns == list(
        prepared_pdf.dropna(axis="columns")
    )
    report_df = reports.portfolio_insights_report(
        spark, "unused", processed=str(tmp_path)
    )
    assert_same_rows(report_df, reports.portfolio_insights_report(spark, odd_dir))


@pytest.mark.parametrize(
    "prepare",
    [preparation.prepare_loans_fixed_ordinal, preparation.prepare_loans_all_frequency],
)
def test_dashboard_distinguishes_grades_with_same_encoded_value(
    spark, tmp_path, prepare
):
    grades = [*"AAABBBDDDDd", None]
    loans = [
        {"loan_id": i, "grade": grade, "annual_inc": 1000.0 * i}
        for i, grade in enumerate(grades)
    ]
    add_file(tmp_path, "loans", [loans[0] | {"loan_status": "Default"}, *loans[1:]])
    prepare(spark, str(tmp_path), f"{tmp_path}/table")
    report_df = reports.portfolio_insights_report(
        spark, "unused", f"{tmp_path}/table"
    ).where("section = 'grade'")
    actual = sorted(report_df.select("item", "n", "default_pct").collect())
    assert actual == [("A", 3, 100 / 3), ("B", 3, 0), ("D", 5, 0), ("d", 1, 0)]


def test_upsert_metadata_columns_are_excluded_from_features(spark, odd_dir, tmp_path):
    ingestion.upsert_loan_book(spark, odd_dir, str(tmp_path))
    for job in (
        preparation.screen_columns,
        preparation.category_frequency_maps,
        profiling.redundant_feature_groups,
    ):
        assert {row[0] for row in job(spark, str(tmp_path)).collect()} <= set(
            LOAN_COLUMNS
        )


def test_saved_preprocessing_is_applied_without_loan_book(spark, odd_dir, tmp_path):
    params_df = preparation.fit_serving_preparation(spark, odd_dir, f"{tmp_path}/saved")
    params_pdf = params_df.toPandas().set_index("feature")
    add_file(
        tmp_path,
        "loan_csv_records",
        [make_record(1, record_text(loan_id=1, annual_inc=10**12))],
    )
    (loan,) = preparation.prepare_new_loans(
        spark, str(tmp_path), f"{tmp_path}/saved"
    ).collect()
    assert (loan.annual_inc, loan.dti) == (
        params_pdf.upper_limit["annual_inc"],
        params_pdf["median"]["dti"],
    )


def test_frequency_maps_load_as_bundle_category_table(spark, odd_dir, tmp_path):
    frequencies_df = preparation.category_frequency_maps(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        read_categories(spark, str(tmp_path)),
        frequencies_df.select("feature", "category", "frequency"),
    )


def test_imputation_matches_pandas(spark, odd_dir):
    imputed_pdf = (
        preparation.impute_missing_values(spark, odd_dir)
        .toPandas()
        .set_index("loan_id")
        .sort_index()
    )
    raw_pdf = (
        pd.read_parquet(f"{odd_dir}/loans.parquet")
        .set_index("loan_id")
        .sort_index()[imputed_pdf.columns[:-1]]
    )
    modes = raw_pdf.select_dtypes(object).mode().iloc[0].fillna("Unknown")
    expected_pdf = raw_pdf.fillna(
        raw_pdf.median(numeric_only=True).to_dict() | modes.to_dict()
    )
    expected_pdf["n_filled"] = expected_pdf.count(axis="columns") - raw_pdf.count(
        axis="columns"
    )
    pd.testing.assert_frame_equal(imputed_pdf, expected_pdf, check_dtype=False)


def test_validation_writes_deduplicated_submissions_with_failed_fields(
    spark, odd_dir, tmp_path
):
    validation_pdf = applications.validate_applications(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    stored_pdf = read_table(spark, f"{tmp_path}/submissions").toPandas()
    assert stored_pdf.submission_id.is_unique and "loan_amnt_inr" in stored_pdf
    assert set(stored_pdf.submission_id[stored_pdf.status == "valid"]) == set(
        validation_pdf.submission_id[validation_pdf.is_valid]
    )
    assert list(stored_pdf.status == "quarantined") == list(
        stored_pdf.failed_fields != ""
    )


@pytest.mark.parametrize(
    "job",
    [
        applications.score_applications,
        portfolio.score_loan_book,
        evaluation.model_diagnostics_report,
        explanations.explain_application_decisions,
        decisions.stream_score_applications,
    ],
)
def test_missing_model_bundle_raises_descriptive_error(spark, odd_dir, tmp_path, job):
    with pytest.raises(MissingInputError, match="no model bundle at"):
        job(spark, odd_dir, bundle=f"{tmp_path}/absent")
