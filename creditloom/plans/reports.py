"""Loan default reports by status, grade and segment."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from creditloom.errors import MissingColumnError, require_columns
from creditloom.functions import credit, sql
from creditloom.operators.categories import UNKNOWN, modes, outcome_counts, share
from creditloom.operators.distributions import histograms
from creditloom.operators.features import with_label
from creditloom.operators.ordering import position
from creditloom.operators.processed import (
    read_grade_outcomes,
    read_processed,
    write_processed,
)
from creditloom.operators.recipes import SORTED_ORDINAL
from creditloom.sources.schemas import ID_COLUMNS, LABEL, OUTCOME_COLUMNS
from creditloom.sources.storage import resolve_output_folder, resolve_table_path
from creditloom.sources.tables import read_loans

# Upper bound of the dashboard's income chart, in dollars.
CHARTED_INCOME_LIMIT = 270_000


def loan_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loans by status and flag the statuses that are positive under the strict and broad labels."""
    loans = read_loans(spark, data_dir).filter("loan_status IS NOT NULL")
    status_counts = loans.groupBy("loan_status").agg(F.count("*").alias("n_loans"))
    return status_counts.withColumns(
        {
            "pct": 100 * share("n_loans"),
            "is_default": credit.is_default(),
            "is_bad": credit.is_bad(),
            "position": position(F.desc("n_loans"), "loan_status"),
        }
    )


def grade_risk_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's default rate and its ratio to the default rate of grade A."""
    loans = with_label(read_loans(spark, data_dir))
    grade_stats = loans.groupBy("grade").agg(
        F.count("*").alias("total_loans"),
        F.sum(LABEL).alias("defaults"),
        F.avg(LABEL).alias("default_rate"),
    )
    grade_ratios = grade_stats.selectExpr(
        "*",
        "try_divide(default_rate, max(IF(grade = 'A', default_rate, NULL)) OVER ()) AS ratio_to_a",
        "sum(defaults) OVER () / sum(total_loans) OVER () AS overall_rate",
    )
    return grade_ratios.filter("grade IS NOT NULL")


def default_rate_by_segment(
    spark: SparkSession, data_dir: str, min_loans: int = 1000
) -> DataFrame:
    """Compute broad-label default rates by grade, term, home ownership and purpose.

    Segments with fewer than ``min_loans`` loans get a null rate, as it would be unreliable. Grades keep their natural
    order, and the other categories are ranked by descending default rate.
    """
    features = ["grade", "term", "home_ownership", "purpose"]
    segments = outcome_counts(
        read_loans(spark, data_dir), features, credit.is_bad()
    ).filter("category IS NOT NULL")
    default_rates = segments.selectExpr(
        "feature",
        "category",
        "n AS n_loans",
        "positives AS n_bad",
        f"IF(n >= {min_loans}, 100 * positives / n, NULL) AS default_pct",
    )
    has_rate = F.col("default_pct").isNotNull()
    risk_order = F.expr("IF(feature = 'grade', 0, default_pct)").desc()
    rank = position(has_rate.desc(), risk_order, "category", within=["feature"])
    return default_rates.withColumn("position", F.when(has_rate, rank))


def default_rate_by_any_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    min_loans: int = 1000,
) -> DataFrame:
    """Compute broad-label default rates for each value of ``columns`` that has at least ``min_loans`` loans.

    ``columns`` defaults to all string and integer columns except IDs and outcomes. Grades and sub-grades keep their
    natural order, and other values are ranked by descending default rate.
    """
    loans = read_loans(spark, data_dir)
    if columns is None:
        feature_schema = loans.drop(*ID_COLUMNS, *OUTCOME_COLUMNS, LABEL).schema
        columns = [
            field.name
            for field in feature_schema
            if isinstance(field.dataType, StringType | IntegralType)
        ]
    require_columns(loans, *columns)
    cast_loans = loans.withColumns(
        {column: F.col(sql.quoted(column)).cast("string") for column in columns}
    )
    segments = outcome_counts(cast_loans, columns, credit.is_bad()).filter(
        f"category IS NOT NULL AND n >= {min_loans}"
    )
    default_rates = segments.selectExpr(
        "feature",
        "category",
        "n AS n_loans",
        "positives AS n_bad",
        "100 * positives / n AS default_pct",
    )
    risk_order = F.expr("IF(feature IN ('grade', 'sub_grade'), 0, default_pct)").desc()
    return default_rates.withColumn(
        "position", position(risk_order, "category", within=["feature"])
    )


def key_driver_report(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Summarize statuses, class balance, three key predictors and default rate by grade ahead of training."""
    loans = with_label(read_loans(spark, data_dir))
    labelled = loans.selectExpr(
        "loan_status AS status", f"string({LABEL}) AS target", "grade", LABEL
    )
    categories = outcome_counts(
        labelled, ["status", "target", "grade"], F.col(LABEL)
    ).filter("category IS NOT NULL")
    bin_counts = histograms(loans, ["loan_amnt", "annual_inc", "dti"], bins).selectExpr(
        "feature", "string(bin)", "n", "0"
    )
    ratio = F.when(
        F.col("feature") == "grade", F.col("positives") / F.col("n")
    ).otherwise(share("n", ["feature"]))
    return categories.union(bin_counts).select(
        F.col("feature").alias("section"),
        F.col("category").alias("item"),
        "n",
        (100 * ratio).alias("pct"),
    )


def portfolio_insights_report(
    spark: SparkSession,
    data_dir: str,
    processed: str | None = None,
    output: str | None = None,
    bins: int = 50,
) -> DataFrame:
    """Compute the dashboard's historical metrics: default rate by grade and the income distribution in rupees.

    ``processed`` is the path of a table written by any preprocessing job. If omitted, the two columns that the report
    needs are first processed and written to ``output``, with the missing-value and variance filters disabled.
    """
    if processed is None:
        loans = with_label(read_loans(spark, data_dir)).select(
            "loan_id", LABEL, "grade", "annual_inc"
        )
        output = resolve_output_folder(spark, output, "dashboard")
        write_processed(
            loans,
            replace(SORTED_ORDINAL, max_missing_ratio=1.0, variance_filter=None),
            output,
        )
    table_path = resolve_table_path(spark, processed or output, "processed table")
    processed_loans = read_processed(spark, table_path).rows
    outcomes = read_grade_outcomes(spark, table_path)
    if "annual_inc" not in processed_loans.columns:
        if processed:
            raise MissingColumnError(
                f"the recipe of the table at {processed} has dropped annual_inc"
            )
        processed_loans = processed_loans.withColumn(
            "annual_inc", F.lit(None).cast("double")
        )

    # The mode lookup is a single row, so it is safe to broadcast.
    outcomes_with_mode = outcomes.join(F.broadcast(modes(outcomes)), "feature")
    imputed_grade = F.coalesce("category", "mode", F.lit(UNKNOWN)).alias("item")
    grades = outcomes_with_mode.groupBy(
        F.col("feature").alias("section"), imputed_grade
    )
    grades = grades.agg(
        F.sum("n").alias("n"),
        (100 * F.sum("positives") / F.sum("n")).alias("default_pct"),
    )
    income_bins = histograms(
        processed_loans.filter(F.col("annual_inc") <= CHARTED_INCOME_LIMIT),
        ["annual_inc"],
        bins,
    ).select(
        F.lit("income").alias("section"),
        F.col("bin").cast("string").alias("item"),
        "n",
        credit.to_rupees(F.col("lower_edge")).alias("lower_inr"),
        credit.to_rupees(F.col("upper_edge")).alias("upper_inr"),
    )
    return grades.unionByName(income_bins, allowMissingColumns=True)
