"""Streaming jobs that incrementally process new loans and CSV exports."""

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.operators.book import EXPORT_ORDER, get_latest_records
from creditloom.operators.categories import category_counts, frequency_maps
from creditloom.operators.features import with_label
from creditloom.operators.forms import CHOICE_FIELDS
from creditloom.session import cached, run_concurrently
from creditloom.sources.csv_exports import (
    select_accepted_loans,
    summarize_files,
    parse_records,
    select_rejected_records,
)
from creditloom.sources.schemas import LABEL
from creditloom.sources.storage import (
    resolve_output_folder,
    publish_table,
    resolve_table_path,
)
from creditloom.streaming.runtime import (
    read_loan_stream,
    read_record_stream,
    run_stream,
    upsert_into_table,
)
from creditloom.streaming.tables import BatchTable

_GRADE_DELTA_SCHEMA = "grade string, total_loans bigint, defaults bigint"


def stream_ingest_loan_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Append valid records to ``loans`` and invalid ones to ``quarantine``; track per-file totals in ``accounts``."""
    output = resolve_output_folder(spark, output, "ingest")
    parsed_df = parse_records(read_record_stream(spark, data_dir, files_per_batch))
    loans_table = BatchTable(
        spark, f"{output}/loans", select_accepted_loans(parsed_df).schema
    )
    quarantine_table = BatchTable(
        spark, f"{output}/quarantine", select_rejected_records(parsed_df).schema
    )
    file_stats_table = BatchTable(
        spark,
        f"{output}/accounts",
        summarize_files(parsed_df).schema,
        keys=["file_name"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: loans_table.write(select_accepted_loans(batch_df), batch_id),
                lambda: quarantine_table.write(
                    select_rejected_records(batch_df), batch_id
                ),
                lambda: file_stats_table.add(summarize_files(batch_df), batch_id),
            )

    run_stream(
        spark, parsed_df.writeStream.foreachBatch(process_batch), output, every_seconds
    )
    return file_stats_table.read()


def stream_grade_default_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain default rates by grade in ``rates`` as exports update loan grades and statuses.

    The narrow ``counted_loans`` table tracks each loan's contribution to ``grade_totals``. Each batch scans it once
    for its loan IDs. A newer record retracts the previous contribution; stale, late-arriving records are ignored.
    """
    output = resolve_output_folder(spark, output, "rates")
    parsed_df = parse_records(
        read_record_stream(spark, data_dir, files_per_batch), ["grade", "loan_status"]
    )
    records_df = with_label(select_accepted_loans(parsed_df)).withColumn(
        "exported_at", F.unix_micros("exported_at")
    )
    records_df = records_df.select("loan_id", *EXPORT_ORDER, "grade", LABEL)
    # Deduplicate frequently resent loans before the shuffle. This uses less memory than a partial aggregate.
    deduped_df = records_df.mapInPandas(_deduplicate_batches, records_df.schema)
    state_table = BatchTable(
        spark, f"{output}/counted_loans", records_df.schema, keys=["loan_id"]
    )
    totals_table = BatchTable(
        spark,
        f"{output}/grade_totals",
        StructType.fromDDL(_GRADE_DELTA_SCHEMA),
        keys=["grade"],
    )

    def compute_default_rates() -> DataFrame:
        return (
            totals_table.read()
            .where("total_loans > 0")
            .selectExpr("*", "defaults / total_loans AS default_rate")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_get_latest_per_loan(batch_df)) as incoming_df:
            # Materialize the cache so Spark can detect a small batch and filter the stored loans without a shuffle.
            incoming_df.count()
            existing_df = state_table.read(
                before=batch_id, among=incoming_df.select("loan_id")
            )
            with cached(_filter_newer_records(incoming_df, existing_df)) as updates_df:
                state_table.write(updates_df.drop("earlier"), batch_id)
                totals_table.add(_compute_grade_deltas(updates_df), batch_id)
        publish_table(compute_default_rates(), f"{output}/rates")

    run_stream(
        spark, deduped_df.writeStream.foreachBatch(process_batch), output, every_seconds
    )
    return compute_default_rates()


def stream_frequency_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Incrementally update the category frequency ``maps`` as loans arrive, without rereading earlier loans.

    Each batch upserts only the counts it changes. Any new loan affects every frequency and may change a mode, so
    the maps are published at the end of the run, or after every batch when running continuously.

    Counts are scoped to their source folder. A republished loan book (e.g. from ``upsert_loan_book``) may have
    changed any loan, so it is recounted from scratch.
    """
    output, book_path = resolve_output_folder(
        spark, output, "maps"
    ), resolve_table_path(spark, f"{data_dir}/loans.parquet", "loan book")
    state_dir = f"{output}/source-{hashlib.sha256(book_path.encode()).hexdigest()[:16]}"
    counts_df = category_counts(
        read_loan_stream(spark, book_path, files_per_batch),
        [*CHOICE_FIELDS, "title", "emp_title"],
    )

    def publish(stored_df: DataFrame) -> DataFrame:
        return publish_table(frequency_maps(stored_df), f"{output}/maps")

    after_batch = None if every_seconds is None else publish
    return publish(
        upsert_into_table(
            counts_df,
            ["feature", "category"],
            state_dir,
            "counts",
            every_seconds,
            after_batch,
        )
    )


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.sort_values(list(EXPORT_ORDER)).drop_duplicates(
            "loan_id", keep="last"
        )


def _get_latest_per_loan(records_df: DataFrame) -> DataFrame:
    """Return the latest record per loan. Null timestamps and record IDs sort last, as in ``_deduplicate_batches``."""
    filled_df = records_df.withColumns(
        {name: F.coalesce(name, F.lit(2**63 - 1)) for name in EXPORT_ORDER}
    )
    return get_latest_records(filled_df.repartition("loan_id"))


def _filter_newer_records(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Keep incoming records that are new or supersede a stored record, attaching the latter as ``earlier``."""
    previous_df = existing_df.select(
        "loan_id", F.struct(*EXPORT_ORDER, "grade", LABEL).alias("earlier")
    )
    is_newer = F.struct(*EXPORT_ORDER) > F.struct(
        *(f"earlier.{name}" for name in EXPORT_ORDER)
    )
    return incoming_df.join(previous_df, "loan_id", "left").where(
        F.col("earlier").isNull() | is_newer
    )


def _compute_grade_deltas(updates_df: DataFrame) -> DataFrame:
    """Return signed deltas that add each record to its grade's totals and retract the ``earlier`` record."""
    deltas_expr = f"stack(2, grade, 1, {LABEL}, earlier.grade, -1, -earlier.{LABEL}) AS (grade, total_loans, defaults)"
    return updates_df.selectExpr(deltas_expr).where("grade IS NOT NULL")
