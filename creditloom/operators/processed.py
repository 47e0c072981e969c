"""Read and write the processed table: preprocessed loans stored with their fitted ``Preparation``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import require_columns
from creditloom.operators.categories import outcome_counts
from creditloom.operators.features import with_label
from creditloom.operators.fitting import fit_preparation
from creditloom.operators.preparation import Preparation
from creditloom.operators.recipes import Recipe
from creditloom.operators.sampling import TRAIN
from creditloom.session import run_concurrently
from creditloom.sources.schemas import LABEL
from creditloom.sources.storage import (
    new_version,
    read_table,
    resolve_table_path,
    write_table,
)

ROWS_TABLE = "prepared_loans.parquet"
GRADES_TABLE = "grade_outcomes.parquet"


class ProcessedDataset(NamedTuple):
    """Stored ``rows`` (id, label and one double per feature) and the ``preparation`` that produced them."""

    rows: DataFrame
    preparation: Preparation


def write_processed(loans: DataFrame, recipe: Recipe, path: str) -> ProcessedDataset:
    """Fit ``recipe``, publish the preprocessed loans at ``path`` and return them as read back from storage.

    If there is a ``split`` column, the recipe is fitted on the training split only and the output is partitioned
    by split. Loan and default counts per grade are also written, since encoded grades cannot be reliably decoded.
    """
    loans = with_label(loans)
    partition_cols = ["split"] if "split" in loans.columns else []
    preparation = fit_preparation(
        loans.filter(F.col("split") == TRAIN) if partition_cols else loans, recipe
    )
    prepared_df = preparation.transform(loans, ["loan_id", LABEL, *partition_cols])
    grade_counts_df = outcome_counts(
        loans, [column for column in loans.columns if column == "grade"], F.col(LABEL)
    )
    with new_version(loans.sparkSession, path) as folder:
        written_df, *_ = run_concurrently(
            loans.sparkSession,
            lambda: write_table(prepared_df, f"{folder}/{ROWS_TABLE}", partition_cols),
            lambda: preparation.write(folder),
            lambda: grade_counts_df.write.parquet(f"{folder}/{GRADES_TABLE}"),
        )
    return ProcessedDataset(written_df, preparation)


def read_processed(spark: SparkSession, path: str) -> ProcessedDataset:
    """Read the processed table at ``path``, raising an error if the table or its label column is missing."""
    folder = resolve_table_path(spark, path, "processed table")
    df = read_table(spark, f"{folder}/{ROWS_TABLE}", what="processed table")
    require_columns(df, LABEL)
    return ProcessedDataset(df, Preparation.load(spark, folder))


def read_grade_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``outcome_counts`` per raw grade stored with the processed table at ``path``."""
    return read_table(
        spark,
        f"{resolve_table_path(spark, path, 'processed table')}/{GRADES_TABLE}",
        what="table of grades",
    )
