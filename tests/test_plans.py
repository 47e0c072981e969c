"""Tests for the physical plan properties that determine whether a job scales."""

import re
from functools import partial

import pytest

from creditloom.models.scoring import score_book
from creditloom.operators import book, ordering
from creditloom.operators.codebook import Codebook
from creditloom.operators.sampling import split_exactly
from creditloom.plans import (
    evaluation,
    explanations,
    ingestion,
    portfolio,
    preparation,
    profiling,
    reports,
)
from creditloom.sources import storage
from creditloom.sources.csv_exports import select_accepted_loans, parse_records
from creditloom.sources.tables import read_export_records, read_loans
from creditloom.statements import load_job_sql
from tests.support.compare import assert_same_table, run_sql
from tests.support.odd_tables import write_edge_case_model
from tests.support.plans import plan_of
from tests.support.tables import add_file


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (reports.grade_risk_gap_report, {"grade", "loan_status"}),
        (
            reports.default_rate_by_segment,
            {"grade", "term", "home_ownership", "purpose", "loan_status"},
        ),
        (
            profiling.top_categories,
            {"grade", "purpose", "home_ownership", "emp_length"},
        ),
    ],
)
def test_report_uses_single_scan_with_column_pruning(spark, small_dir, job, columns):
    assert extract_scanned_columns(plan_of(job(spark, small_dir))) == [columns]


def test_loan_scoring_avoids_shuffle_and_prunes_free_text_columns(spark, small_dir):
    plan = plan_of(
        score_book(spark, small_dir).filter("pd > 0.2").select("loan_id", "pd")
    )
    (columns,) = (
        columns for columns in extract_scanned_columns(plan) if "loan_id" in columns
    )
    assert "Exchange" not in extract_operators(plan)
    assert extract_operators(plan).count("ArrowEvalPython") == 1
    assert not columns & {"loan_desc", "emp_title", "listing_url"}


def test_exact_split_does_not_shuffle_loans(spark, small_dir):
    assert "Exchange" not in extract_operators(
        plan_of(split_exactly(read_loans(spark, small_dir)))
    )


def test_explanations_shuffle_only_to_deduplicate(spark, small_dir):
    operators = extract_operators(
        plan_of(explanations.explain_application_decisions(spark, small_dir))
    )
    assert operators.count("Exchange") == 1 and "Window" not in operators


def test_filter_does_not_reparse_records(spark, small_dir):
    loans_df = select_accepted_loans(
        parse_records(read_export_records(spark, small_dir))
    ).filter("loan_amnt > 0 AND dti < 9")
    assert plan_of(loans_df).count("regexp_extract_all") == 1


def test_extract_pushes_down_max_id_filter(spark, small_dir, monkeypatch):
    # Disable materialization so that the returned plan includes the scan of the loans table.
    monkeypatch.setattr(ordering, "materialize", lambda df: df)
    assert "LessThanOrEqual(loan_id" in plan_of(
        ingestion.first_loans_extract(spark, small_dir, size=10)
    )


def test_segment_ranking_bounds_partition_size(
    spark, small_dir, configure, monkeypatch
):
    max_sizes = []
    ranking_metrics = evaluation.ranking_metrics
    materialize = ordering.materialize

    def record_max_size(df, partition_expr):
        max_sizes.append(
            df.selectExpr(f"{partition_expr} AS task")
            .groupBy("task")
            .count()
            .agg({"count": "max"})
            .first()[0]
        )
        return df

    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"})
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(
        evaluation,
        "ranking_metrics",
        lambda df, by: ranking_metrics(record_max_size(df, "spark_partition_id()"), by),
    )
    monkeypatch.setattr(
        ordering, "materialize", lambda df: record_max_size(materialize(df), "slice")
    )
    job = evaluation.segment_ranking_metrics
    original_conf = spark.conf.getAll
    assert_same_table(
        job(spark, small_dir).toArrow(), run_sql(load_job_sql(job), small_dir)
    )
    max_input_rows, max_slice_rows = max_sizes
    assert max_input_rows <= 400 and max_slice_rows <= 400
    assert spark.conf.getAll == original_conf


def test_skewed_score_is_spread_across_small_partitions(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 500)
    scores_df = spark.range(3000).selectExpr("IF(id % 3 = 0, 0, id) AS score")
    with storage.in_small_tasks(scores_df, "score", fan_out=5) as df:
        sizes = dict(
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        ).values()
    assert df.columns == ["score"] and sum(sizes) == 3000 and max(sizes) <= 200


def test_segment_metrics_preserve_duplicates_and_ties_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 1)
    good_loan = {"loan_id": 1, "emp_title": ""}
    bad_loan = {"loan_id": 2, "emp_title": "", "loan_status": "Charged Off"}
    write_edge_case_model(tmp_path)
    for loans, expected in (
        ([{"loan_id": 3}], []),
        (
            [good_loan, good_loan, bad_loan, good_loan],
            [("emp_title", "", 4, 1, 0.5, 0.25)],
        ),
    ):
        add_file(tmp_path, "loans", loans)
        assert (
            evaluation.segment_ranking_metrics(spark, str(tmp_path)).collect()
            == expected
        )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_loans_fixed_ordinal,
        portfolio.score_loan_book,
        evaluation.segment_ranking_metrics,
        ingestion.upsert_loan_book,
    ],
)
def test_results_match_sql_when_broadcast_limits_are_exceeded(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(
        Codebook, "measure", partial(Codebook.measure, broadcast_bytes=2000)
    )
    monkeypatch.setattr(book, "BROADCAST_IDS", 0)
    assert_same_table(
        job(spark, odd_dir).toArrow(), run_sql(load_job_sql(job), odd_dir)
    )
