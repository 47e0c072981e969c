"""Readers for the tables in a data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources.schemas import (
    APPLICATION_SCHEMA,
    BOOKKEEPING_COLUMNS,
    RECORD_SCHEMA,
)
from creditloom.sources.storage import read_table


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book with its stored schema, dropping the metadata columns added by upserts."""
    return read_stored_book(spark, data_dir).drop(*BOOKKEEPING_COLUMNS)


def read_stored_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan book including any metadata columns, for jobs that rewrite it."""
    return read_table(spark, f"{data_dir}/loans.parquet", what="loan book")


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV export records."""
    return read_table(
        spark,
        f"{data_dir}/loan_csv_records.parquet",
        RECORD_SCHEMA,
        "table of CSV records",
    )


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all submitted forms, including redeliveries. Rows with the same ``submission_id`` are duplicates."""
    return read_table(
        spark,
        f"{data_dir}/applications.parquet",
        APPLICATION_SCHEMA,
        "table of applications",
    )


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read submitted forms, deduplicated by ``submission_id``. Map-side deduplication runs before the shuffle."""
    return read_applications(spark, data_dir).dropDuplicates(["submission_id"])


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
