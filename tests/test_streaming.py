"""Streaming jobs match the batch results regardless of micro-batch boundaries, failures and restarts."""

import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData
from pyspark.sql.types import StructType

from creditloom.plans import applications, explanations, ingestion
from creditloom.sources.schemas import LOAN_COLUMNS
from creditloom.sources.storage import read_table
from creditloom.sources.tables import create_small_dataframe
from creditloom.statements import load_job_sql
from creditloom.streaming import book, decisions
from creditloom.streaming.tables import BatchTable
from tests.support.compare import assert_same_table, run_sql
from tests.support.odd_tables import write_edge_case_model
from tests.support.plans import plan_of
from tests.support.tables import add_file, make_timestamp, make_record, record_text

APPEND_JOBS = {
    decisions.stream_score_applications: "decisions",
    decisions.stream_rejection_reasons: "rejections",
}
UPSERT_JOBS = [
    (decisions.stream_latest_decisions, "applications", "current_decisions"),
    (decisions.stream_daily_decision_totals, "applications", "daily_totals"),
    (book.stream_ingest_loan_csv, "loan_csv_records", "accounts"),
    (book.stream_grade_default_rates, "loan_csv_records", "rates"),
    (book.stream_frequency_maps, "loans", "maps"),
]


class FileArrivalSimulator:
    """Set up a data directory with the edge-case model and copy in one edge-case table's files on demand."""

    def __init__(self, source_dir: str, table: str, data_dir: Path) -> None:
        self.source = Path(source_dir, f"{table}.parquet")
        self.target = data_dir / f"{table}.parquet"
        self.target.mkdir()
        for model_table in Path(source_dir).glob("model_*"):
            shutil.copytree(model_table, data_dir / model_table.name)

    def deliver(self, *part_numbers: int) -> None:
        for part_number in part_numbers:
            shutil.copy(self.source / f"part-{part_number}.parquet", self.target)


@pytest.mark.parametrize(("job", "table", "stored"), UPSERT_JOBS)
def test_crash_between_write_and_commit_does_not_double_count(
    spark, odd_dir, tmp_path, monkeypatch, job, table, stored
):
    simulator = FileArrivalSimulator(odd_dir, table, tmp_path)
    output_dir = f"{tmp_path}/out"
    original_write = BatchTable.write

    def write_then_crash(self, df, batch_id):
        original_write(self, df, batch_id)
        if batch_id == 1:
            raise OSError("made-up crash")

    simulator.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(BatchTable, "write", write_then_crash)
        job(spark, str(tmp_path), output_dir, files_per_batch=1)
    simulator.deliver(0)
    expected = run_sql(load_job_sql(job), odd_dir)
    assert_same_table(job(spark, str(tmp_path), output_dir).toArrow(), expected)
    assert_same_table(read_table(spark, f"{output_dir}/{stored}").toArrow(), expected)


def make_graded_record(
    record_id: int, loan_id: int, grade: str, hours: float, status: str = "Current"
) -> dict:
    return make_record(
        record_id, record_text(loan_id=loan_id, grade=grade, loan_status=status), hours
    )


def test_default_rates_handle_late_duplicate_and_incomplete_records(spark, tmp_path):
    initial = [
        make_graded_record(1, 1, "A", 1),
        make_graded_record(2, 2, "B", 1, "Charged Off"),
        make_graded_record(3, 3, "", 1),
        make_graded_record(4, 4, "C", 1),
    ]
    undated_record = make_graded_record(5, 5, "D", 0) | {"exported_at": None}
    updates = [
        make_graded_record(7, 1, "G", 0),
        make_graded_record(8, 2, "A", 1, ""),
        make_graded_record(9, 3, "A", 2, "Charged Off"),
        make_graded_record(10, 4, "", 2),
    ]
    final_rates = [("A", 3, 1, 1 / 3), ("D", 1, 0, 0.0)]
    for records, expected in (
        ([make_record(0, None)], []),
        (
            [*initial, initial[1]],
            [("A", 1, 0, 0.0), ("B", 1, 1, 1.0), ("C", 1, 0, 0.0)],
        ),
        ([*updates, undated_record, make_graded_record(6, 5, "E", 9)], final_rates),
        ([*initial, *updates], final_rates),
    ):
        add_file(tmp_path, "loan_csv_records", records)
        assert (
            sorted(
                book.stream_grade_default_rates(
                    spark, str(tmp_path), f"{tmp_path}/out"
                ).collect()
            )
            == expected
        )


def test_default_rates_update_without_grouped_python_udfs(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("a Python call for each group")

    for method in ("applyInPandasWithState", "applyInPandas", "applyInArrow"):
        monkeypatch.setattr(GroupedData, method, fail_if_called)
    rates_df = book.stream_grade_default_rates(
        spark, odd_dir, str(tmp_path), files_per_batch=1
    )
    assert_same_table(
        rates_df.toArrow(),
        run_sql(load_job_sql(book.stream_grade_default_rates), odd_dir),
    )


def test_small_batch_is_broadcast_to_avoid_shuffling_loan_state(
    spark, tmp_path, monkeypatch
):
    plans, original_add = [], BatchTable.add

    def capture_plan_then_add(self, deltas_df, batch_id):
        plans.append(plan_of(deltas_df))
        original_add(self, deltas_df, batch_id)

    monkeypatch.setattr(BatchTable, "add", capture_plan_then_add)
    for i in range(2):
        add_file(tmp_path, "loan_csv_records", [make_graded_record(i, 1, "A", i)])
    book.stream_grade_default_rates(
        spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1
    )
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(.*(Filter|ColumnarToRow).*\n)*.*Scan parquet",
        plans[1],
    )


def test_republished_loan_book_is_not_double_counted(spark, tmp_path):
    add_file(
        tmp_path, "loans", [{"loan_id": 1, "grade": "A"}, {"loan_id": 2, "grade": "A"}]
    )
    for loan_id, expected in ((3, {"A": 2, "B": 1}), (1, {"A": 1, "B": 2})):
        add_file(
            tmp_path,
            "loan_csv_records",
            [make_record(loan_id, record_text(loan_id=loan_id, grade="B"))],
        )
        ingestion.upsert_loan_book(spark, str(tmp_path), f"{tmp_path}/book")
        frequencies_df = book.stream_frequency_maps(
            spark, f"{tmp_path}/book", f"{tmp_path}/out"
        )
        assert (
            dict(
                frequencies_df.where("feature = 'grade'")
                .select("category", "n")
                .collect()
            )
            == expected
        )


def test_continuous_job_matches_batch_jobs_as_new_files_arrive(spark, tmp_path):
    application = {
        "application_id": 1,
        "received_at": make_timestamp(0),
        "loan_amnt_inr": 1e5,
        "int_rate": 12.0,
        "term": " 36 months",
    }
    first_batch = [
        application | {"submission_id": 1},
        application | {"submission_id": 2, "dti": 101.0, "grade": "?"},
    ]
    second_batch = [
        first_batch[0],
        application | {"submission_id": 3, "installment_inr": 9000.0, "dti": 40.0},
    ]
    write_edge_case_model(tmp_path)
    add_file(tmp_path, "applications", first_batch)
    with ThreadPoolExecutor(1) as pool:
        continuous_job = decisions.decide_applications_continuously
        future = pool.submit(
            continuous_job, spark, str(tmp_path), f"{tmp_path}/out", every_seconds=0.2
        )
        while not (spark.streams.active or future.done() and future.result()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(tmp_path / "outbox", "applications", second_batch)
            next((tmp_path / "outbox").glob("*/part-*")).rename(
                tmp_path / "applications.parquet" / "later.parquet"
            )
            # Wait twice: a trigger that listed the directory before the file arrived may report no new data.
            query.processAllAvailable()
            query.processAllAvailable()
            decisions_pdf = (
                read_table(spark, f"{tmp_path}/out/decisions")
                .toPandas()
                .set_index("submission_id")
                .sort_index()
            )
        finally:
            query.stop()
    assert future.result().count() == 3 and list(decisions_pdf.failed_fields) == [
        "",
        "dti,grade",
        "",
    ]
    assert (
        decisions_pdf.decision[2] == "Invalid"
        and decisions_pdf.loc[2, "installment_inr":].isna().all()
    )
    assert read_table(spark, f"{tmp_path}/out/quarantine").select(
        "submission_id", "dti"
    ).collect() == [(2, 101.0)]
    valid_pdf = decisions_pdf.drop(2)
    assert list(valid_pdf.installment_inr) == [3321.43, 9000.0]
    scored_pdf = (
        applications.score_applications(spark, str(tmp_path))
        .toPandas()
        .set_index("submission_id")
        .loc[[1, 3]]
    )
    pd.testing.assert_frame_equal(valid_pdf[scored_pdf.columns], scored_pdf)
    factors_pdf = (
        explanations.explain_application_decisions(spark, str(tmp_path))
        .toPandas()
        .sort_values("position")
    )
    assert list(valid_pdf.top_factors) == list(
        factors_pdf.groupby("submission_id").feature.agg(",".join)[[1, 3]]
    )


def test_ingestion_counts_reconcile_with_written_rows(spark, odd_dir, tmp_path):
    counts_pdf = book.stream_ingest_loan_csv(
        spark, odd_dir, str(tmp_path), files_per_batch=2
    ).toPandas()
    loans_df, quarantine_df = (
        read_table(spark, f"{tmp_path}/{name}") for name in ("loans", "quarantine")
    )
    assert LOAN_COLUMNS.items() <= dict(loans_df.dtypes).items()
    assert loans_df.count() == counts_pdf.n_accepted.sum()
    reasons_df = (
        quarantine_df.where("record_text IS NOT NULL").groupBy("reject_reason").count()
    )
    assert dict(reasons_df.collect()) == {
        r: counts_pdf[f"n_{r}"].sum() for r in ("malformed", "bad_number", "no_id")
    }


def test_snapshots_limit_batches_merged_on_read(spark, tmp_path):
    schema = "name string, n bigint"
    table = BatchTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(schema),
        keys=["name"],
        snapshot_every=2,
    )
    for batch_id, name in enumerate("abaa"):
        table.add(create_small_dataframe(spark, [(name, 1)], schema), batch_id)
    assert dict(read_table(spark, str(tmp_path)).collect()) == {"a": 3, "b": 1}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2
