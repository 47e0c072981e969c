"""Value counts for any number of categorical columns, using one scan and one pre-aggregated shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.columns import melt_text
from creditloom.operators.ordering import position

UNKNOWN = "Unknown"


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per ``feature`` and ``category``. Missing values fall under the null category."""
    return (
        melt_text(df, columns)
        .groupBy("feature", "category")
        .agg(F.expr("count(*) AS n"))
    )


def outcome_counts(df: DataFrame, columns: Sequence[str], label: Column) -> DataFrame:
    """Return ``category_counts`` plus ``positives``, the number of rows with a ``label`` of 1."""
    melted_df = melt_text(df.withColumn("label", label), columns, keep=["label"])
    return melted_df.groupBy("feature", "category").agg(
        F.expr("count(*) AS n"), F.expr("sum(label) AS positives")
    )


def share(count_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return ``count_col`` as a fraction of its total within each window partition of a report."""
    return F.try_divide(
        F.col(count_col), F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def category_ordinal() -> Column:
    """Return each category's zero-based ordinal within its feature's counts. Intended for grades, not free text."""
    return (position("category", within=["feature"]) - 1).cast("double")


def most_frequent(counts_df: DataFrame, k: int) -> DataFrame:
    """Return each feature's ``k`` most frequent categories. Spark also applies the rank limit before the shuffle."""
    ranked_df = counts_df.filter("category IS NOT NULL").withColumn(
        "position", position(F.desc("n"), "category", within=["feature"])
    )
    return ranked_df.filter(F.col("position") <= k)


def modes(counts_df: DataFrame) -> DataFrame:
    """Return each feature's ``mode`` (smallest on ties, null if all are missing), ``n_missing`` and ``n_rows``."""
    return counts_df.groupBy("feature").agg(
        F.expr(
            "min(IF(category IS NULL, NULL, struct(-n, category))).category AS mode"
        ),
        F.expr("sum(IF(category IS NULL, n, 0)) AS n_missing"),
        F.expr("sum(n) AS n_rows"),
    )


def frequency_maps(counts_df: DataFrame) -> DataFrame:
    """Return each category's ``n``, ``frequency`` and ``is_mode`` after imputing missing values with the mode.

    An all-null feature gets the single category "Unknown".
    """
    # The broadcast side has one row per feature.
    joined_df = counts_df.join(F.broadcast(modes(counts_df)), "feature").filter(
        "category IS NOT NULL OR mode IS NULL"
    )
    imputed_count_sql = "n + IF(category = mode, n_missing, 0)"
    return joined_df.selectExpr(
        "feature",
        f"coalesce(category, '{UNKNOWN}') AS category",
        f"{imputed_count_sql} AS n",
        f"({imputed_count_sql}) / n_rows AS frequency",
        "category <=> mode AS is_mode",
    )
