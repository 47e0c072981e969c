"""Reproducible splits and samples of the loan table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit, sql
from creditloom.models.dataset import weigh_classes
from creditloom.operators.columns import nan_to_null
from creditloom.operators.features import with_label
from creditloom.operators.profiling import top_missing_columns
from creditloom.operators.sampling import (
    SEED,
    sample,
    split_approximately,
    split_exactly,
    draw_stratified_samples,
    compute_training_class_counts,
)
from creditloom.sources.schemas import LABEL
from creditloom.sources.tables import read_loans, create_small_dataframe


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split each class 60/20/20 with exact counts, so that experiments are comparable across clusters."""
    return split_exactly(_read_labels(spark, data_dir), seed=seed)


def approx_stratified_split(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Split each class 60/20/20 to within about 0.01%, using a single counting pass."""
    return split_approximately(_read_labels(spark, data_dir), seed=seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set's class distribution and the class weights for the baseline and boosting models."""
    return create_small_dataframe(
        spark,
        weigh_classes(compute_training_class_counts(read_loans(spark, data_dir))),
        f"{LABEL} int, n bigint, share double, balanced_weight double, boosting_weight double",
    )


def stratified_subsample(
    spark: SparkSession,
    data_dir: str,
    baseline_size: int = 200_000,
    trial_size: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Draw two nested samples stratified by label: one for baseline models and one for quick trials."""
    samples = draw_stratified_samples(
        _read_labels(spark, data_dir), [baseline_size, trial_size], seed
    )
    return samples.selectExpr(
        "sample_size", "loan_id", LABEL, "draw_position AS class_position"
    )


def dashboard_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 20_000,
    scatter_size: int = 2_000,
    seed: int = SEED,
) -> DataFrame:
    """Sample loans for the dashboard and flag the first ``scatter_size`` for its scatter plot."""
    display_columns = (LABEL, "grade", "int_rate", "dti")
    loans = nan_to_null(
        with_label(read_loans(spark, data_dir)).select(
            "loan_id", *display_columns, "annual_inc"
        )
    )
    return sample(loans, size, seed).select(
        "loan_id",
        (F.col("draw_position") <= scatter_size).alias("in_scatter"),
        *display_columns,
        credit.to_rupees(F.col("annual_inc")).alias("annual_inc_inr"),
    )


def sample_missingness(
    spark: SparkSession,
    data_dir: str,
    size: int = 100_000,
    columns: int = 30,
    seed: int = SEED,
) -> DataFrame:
    """Return each sampled loan's missingness pattern over the sparsest columns (1 = missing, 0 = present)."""
    loans = read_loans(spark, data_dir)
    types = dict(loans.dtypes)
    sparse_columns = [
        row.column_name
        for row in top_missing_columns(loans, columns).orderBy("position").collect()
    ]
    null_flags = ", ".join(
        f"IF({sql.value_or_null(name, types[name])} IS NULL, '1', '0')"
        for name in sparse_columns
    )
    sampled_loans = sample(
        loans.selectExpr("loan_id", f"concat({null_flags}) AS pattern"), size, seed
    )
    return sampled_loans.selectExpr(
        "loan_id", "pattern", "length(replace(pattern, '0')) AS n_missing"
    )


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(read_loans(spark, data_dir)).select("loan_id", LABEL)
