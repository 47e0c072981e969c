"""Jobs for ingesting loan data and writing the loan book."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.book import history, upsert
from creditloom.operators.columns import nan_to_null
from creditloom.operators.ordering import first_by_id
from creditloom.operators.profiling import downcast_numeric_columns
from creditloom.sources.csv_exports import (
    ACCEPTED,
    select_accepted_loans,
    infer_column_types,
    parse_records,
    select_rejected_records,
)
from creditloom.sources.csv_files import read_loan_csv
from creditloom.sources.schemas import LOAN_COLUMNS
from creditloom.sources.storage import resolve_output_folder, publish_table, read_table
from creditloom.sources.tables import read_export_records, read_loans, read_stored_book


def import_loan_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    infer_types: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Turn the book in ``loans.csv`` into ``loans.parquet``, so that ``output`` can serve other jobs as data folder.

    Known columns get their declared types, unless ``infer_types``. A book without ``loan_id`` is given ids.
    """
    declared_types = {} if infer_types else LOAN_COLUMNS
    loans = read_loan_csv(
        spark,
        f"{data_dir}/loans.csv",
        declared=declared_types,
        multiline=multiline,
        id_column="loan_id",
    )
    return publish_table(
        loans, f"{resolve_output_folder(spark, output, 'book')}/loans.parquet"
    )


def ingest_loan_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV exports with the declared schema and return each record's validation result.

    Writes ``records``, partitioned by ``verdict``, with typed loan columns and the raw text of non-accepted records.
    """
    parsed = parse_records(read_export_records(spark, data_dir))
    records = parsed.withColumn(
        "record_text", F.when(F.col("verdict") != ACCEPTED, F.col("record_text"))
    )
    return publish_table(
        records,
        f"{resolve_output_folder(spark, output, 'ingest')}/records",
        ["verdict"],
    ).select(
        "record_id",
        "file_name",
        "verdict",
        "loan_id",
        "loan_amnt",
        "int_rate",
        "open_acc",
        "emp_title",
        "loan_status",
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from the full export, for use when no schema is declared."""
    return infer_column_types(read_export_records(spark, data_dir))


def append_exports_to_book(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the loan book and all accepted export records to ``history``, preserving every version of each loan.

    Reruns overwrite the table, so the job is idempotent.
    """
    exported = select_accepted_loans(
        parse_records(read_export_records(spark, data_dir))
    )
    path = f"{resolve_output_folder(spark, output, 'history')}/history"
    output_columns = (
        "loan_id",
        "loan_amnt",
        "term",
        "annual_inc",
        "open_acc",
        "loan_status",
        "total_pymnt",
    )
    published = publish_table(history(read_loans(spark, data_dir), exported), path)
    return published.select("source", "source_id", "exported_at", *output_columns)


def upsert_loan_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    book: str | None = None,
) -> DataFrame:
    """Write ``loans.parquet``, brought up to date from the exports, and ``quarantine`` with the rejected records.

    ``book`` names the table to start from instead of the data folder's; it may be the one being replaced.
    """
    output = resolve_output_folder(spark, output, "book")
    existing = (
        read_table(spark, book, what="loan book")
        if book
        else read_stored_book(spark, data_dir)
    )
    records = read_export_records(spark, data_dir)
    publish_table(
        select_rejected_records(parse_records(records, columns=())),
        f"{output}/quarantine",
    )
    updated = publish_table(
        upsert(existing, select_accepted_loans(parse_records(records))),
        f"{output}/loans.parquet",
    )
    output_columns = (
        "member_id",
        "loan_amnt",
        "grade",
        "annual_inc",
        "loan_status",
        "out_prncp",
        "total_pymnt",
    )
    return updated.select("loan_id", "action", "record_id", *output_columns)


def narrow_column_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``loans.parquet`` with each number in the smallest type that holds it, and report the types chosen."""
    downcast_df, report = downcast_numeric_columns(read_stored_book(spark, data_dir))
    publish_table(
        downcast_df, f"{resolve_output_folder(spark, output, 'narrowed')}/loans.parquet"
    )
    return report


def first_loans_extract(
    spark: SparkSession, data_dir: str, size: int = 100_000
) -> DataFrame:
    """Return the ``size`` loans with the lowest ids, as a preview that is independent of file order."""
    output_columns = ("loan_amnt", "annual_inc", "dti", "grade", "loan_status")
    loans = nan_to_null(read_loans(spark, data_dir).select("loan_id", *output_columns))
    return first_by_id(loans, "loan_id", size).select(
        "loan_id", "position", *output_columns
    )
