"""Data profiling jobs for the raw loan table: missing values, distributions, outliers and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit, sql
from creditloom.operators.categories import category_counts, most_frequent
from creditloom.operators.columns import numeric_columns, text_columns
from creditloom.operators.correlation import (
    HIGH_CORRELATION,
    group_connected_columns,
    pairwise_correlations,
    filter_correlated_pairs,
)
from creditloom.operators.distributions import (
    box_plots,
    histograms,
    kernel_densities,
    summarize_upper_outliers,
)
from creditloom.operators.ordering import position
from creditloom.operators.profiling import describe, top_missing_columns
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.sketches import (
    estimate_distinct,
    estimate_frequent,
    estimate_quantiles,
)
from creditloom.sources.schemas import ID_COLUMNS, OUTCOME_COLUMNS
from creditloom.sources.tables import read_loans, create_small_dataframe

CHARTED_NUMERIC_COLUMNS = ("loan_amnt", "int_rate", "installment", "dti")


def profile_loan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's type and missing values, with summary statistics and exact quartiles if numeric."""
    return describe(read_loans(spark, data_dir), unmeasured=ID_COLUMNS)


def missing_value_ranking(
    spark: SparkSession, data_dir: str, top: int = 50
) -> DataFrame:
    """Return the columns with the most missing values, which are the first candidates for dropping."""
    return top_missing_columns(read_loans(spark, data_dir), top)


def top_categories(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the most frequent values of the main categorical borrower and loan columns."""
    counts = category_counts(
        read_loans(spark, data_dir),
        ["grade", "purpose", "home_ownership", "emp_length"],
    )
    return most_frequent(counts, top).withColumnRenamed("n", "n_loans")


def numeric_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of loan amount, interest rate, installment and debt-to-income ratio."""
    bin_counts = histograms(read_loans(spark, data_dir), CHARTED_NUMERIC_COLUMNS, bins)
    return bin_counts.filter("bin = 0 OR NOT is_constant").drop("is_constant")


def compute_density_curves(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates of the key numeric columns, to overlay on their histograms."""
    return kernel_densities(
        read_loans(spark, data_dir), [*CHARTED_NUMERIC_COLUMNS, "annual_inc"], points
    )


def income_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the upper-tail income outliers that motivate clipping income before training."""
    return summarize_upper_outliers(
        read_loans(spark, data_dir), "annual_inc"
    ).withColumnRenamed("max_value", "max_income")


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of amount, rate, income and debt-to-income ratio for all, good and bad loans.

    The good and bad income segments exclude the top 1% of incomes, which would flatten both boxes.
    """
    loans = read_loans(spark, data_dir).withColumn("is_bad", credit.is_bad())
    (income_p99,) = exact_quantiles(loans, ["annual_inc"], [0.99])["annual_inc"]
    segment_exprs = []
    for feature in ("loan_amnt", "int_rate", "annual_inc", "dti"):
        outlier_filter = (
            f"annual_inc < {sql.literal(income_p99)}"
            if feature == "annual_inc"
            else "true"
        )
        segments = {
            "all": "true",
            "good": f"is_bad = 0 AND {outlier_filter}",
            "bad": f"is_bad = 1 AND {outlier_filter}",
        }
        segment_exprs += [
            f"IF({predicate}, {feature}, NULL) AS `{feature} {name}`"
            for name, predicate in segments.items()
        ]
    segment_values = loans.selectExpr(*segment_exprs)
    return box_plots(segment_values, segment_values.columns).selectExpr(
        "split_part(feature, ' ', 1) AS feature",
        "split_part(feature, ' ', 2) AS segment",
        "* EXCEPT (feature)",
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each ordered pair of non-empty numeric columns, using pairwise-complete rows."""
    loans = read_loans(spark, data_dir)
    pairs = pairwise_correlations(loans, numeric_columns(loans, ID_COLUMNS))
    symmetric_pairs = pairs.selectExpr(
        "explode(array_distinct(array(array(feature_a, feature_b), array(feature_b, feature_a)))) AS pair",
        "n",
        "correlation",
    ).selectExpr("pair[0] AS feature_a", "pair[1] AS feature_b", "n", "correlation")
    has_values = "least(max(n) OVER (PARTITION BY feature_a), max(n) OVER (PARTITION BY feature_b)) > 0"
    return (
        symmetric_pairs.selectExpr("*", f"{has_values} AS has_values")
        .filter("has_values")
        .drop("has_values")
    )


def high_correlation_pairs(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Rank the pairs of numeric columns that are correlated enough to make one of the two redundant."""
    loans = read_loans(spark, data_dir)
    pairs = filter_correlated_pairs(
        pairwise_correlations(loans, numeric_columns(loans, ID_COLUMNS)), threshold
    )
    return pairs.withColumn(
        "position", position(F.round("correlation", 9).desc(), "feature_a", "feature_b")
    )


def redundant_feature_groups(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_CORRELATION
) -> DataFrame:
    """Group highly correlated numeric features into connected components and flag the first of each to keep."""
    loans = read_loans(spark, data_dir)
    features = numeric_columns(loans, ID_COLUMNS + OUTCOME_COLUMNS)
    edges = filter_correlated_pairs(
        pairwise_correlations(loans, features), threshold
    ).select("feature_a", "feature_b")
    groups = group_connected_columns(features, edges.collect())
    return create_small_dataframe(
        spark,
        [
            (feature, group[0], len(group), feature == group[0])
            for feature, group in groups.items()
        ],
        "feature string, representative string, group_size int, keep boolean",
    )


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians, quartiles and clipping bounds of numeric columns in one scan, within 0.1% rank error."""
    loans = read_loans(spark, data_dir)
    return estimate_quantiles(
        loans, numeric_columns(loans, ID_COLUMNS), (1, 25, 50, 75, 99)
    )


def approx_frequent_categories(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent job titles, loan titles and ZIP codes without counting every rare value."""
    frequent_items = estimate_frequent(
        read_loans(spark, data_dir), ["emp_title", "title", "zip_code"], min_share
    )
    return frequent_items.withColumnRenamed("estimate", "estimated_loans")


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, which determines the size of its frequency map."""
    loans = read_loans(spark, data_dir)
    return estimate_distinct(loans, text_columns(loans))
