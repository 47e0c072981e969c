"""Operators for merging incremental loan exports into the stored loan book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.columns import nan_to_null
from creditloom.operators.ordering import latest
from creditloom.sources.storage import materialize

# Sort columns that determine the latest record for a loan.
EXPORT_ORDER = ("exported_at", "record_id")

# Broadcast up to this many changed loan ids to avoid shuffling the loan book.
BROADCAST_IDS = 4_000_000


def get_latest_records(exports_df: DataFrame) -> DataFrame:
    """Return the latest record for each loan, regardless of file arrival order."""
    return latest(exports_df, ["loan_id"], EXPORT_ORDER)


def history(book_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Return every received version of each loan, tagged with its ``source`` and ``source_id``."""
    base_df = nan_to_null(book_df).selectExpr(
        "'book' AS source", "loan_id AS source_id", "*"
    )
    updates_df = exports_df.selectExpr(
        "'export' AS source", "record_id AS source_id", "*"
    ).drop("record_id", "file_name")
    return updates_df.unionByName(base_df, allowMissingColumns=True)


def upsert(book_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Upsert exported loans into the loan book, recording the ``action`` taken on each row.

    Each output row retains its source record's version. When the result is reused as the loan book, older records
    cannot overwrite newer ones, so exports can be applied idempotently and in any order.
    """
    if "record_id" not in book_df.columns:
        book_df = book_df.selectExpr(
            "*", "bigint(NULL) AS record_id", "timestamp(NULL) AS exported_at"
        )
    version = F.struct(*EXPORT_ORDER)
    current_versions_df = book_df.select("loan_id", version.alias("held"))
    changes_df = materialize(
        get_latest_records(exports_df.drop("file_name"))
        .join(current_versions_df, "loan_id", "left")
        .filter(F.col("held").isNull() | (F.col("held") <= version))
        .withColumn("action", F.expr("IF(held IS NULL, 'inserted', 'updated')"))
        .drop("held")
    )
    changed_ids_df = changes_df.select("loan_id")
    if changed_ids_df.count() <= BROADCAST_IDS:
        changed_ids_df = F.broadcast(changed_ids_df)
    unchanged_df = (
        nan_to_null(book_df)
        .join(changed_ids_df, "loan_id", "left_anti")
        .withColumn("action", F.lit("kept"))
    )
    return unchanged_df.unionByName(changes_df, allowMissingColumns=True)
