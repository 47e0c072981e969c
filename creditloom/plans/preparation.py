"""Preprocessing jobs that transform the raw loan book into model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import require_columns
from creditloom.functions import credit, sql
from creditloom.operators.categories import category_counts, frequency_maps
from creditloom.operators.cleaning import (
    drop_outcome_columns,
    frequency_encode,
    impute,
    rank_encode,
    scale_encode,
    winsorize,
)
from creditloom.operators.columns import numeric_columns, text_columns
from creditloom.operators.features import RATIOS, with_label, with_ratios
from creditloom.operators.fitting import candidate_features, fit_preparation
from creditloom.operators.forms import ASSUMED_TEXT, submissions_to_loans
from creditloom.operators.preparation import (
    CATEGORIES_TABLE,
    Preparation,
    read_features,
)
from creditloom.operators.processed import write_processed
from creditloom.operators.profiling import (
    MAX_MISSING_RATIO,
    MIN_VARIANCE,
    classify_columns,
    moments,
)
from creditloom.operators.recipes import (
    ALL_FREQUENCY,
    CLIPPED_COLUMNS,
    FIXED_ORDINAL,
    FIXED_ORDINAL_MAPPINGS,
    SORTED_ORDINAL,
    Recipe,
    get_recipe,
)
from creditloom.operators.sampling import TRAIN, split_exactly
from creditloom.sources.csv_exports import select_accepted_loans, parse_records
from creditloom.sources.schemas import ID_COLUMNS, LABEL, OUTCOME_COLUMNS
from creditloom.sources.storage import (
    resolve_output_folder,
    publish_table,
    resolve_table_path,
)
from creditloom.sources.tables import read_export_records, read_loans, read_submissions


def screen_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_missing_ratio: float = MAX_MISSING_RATIO,
) -> DataFrame:
    """Classify columns as usable features, sources of target leakage, empty or sparse.

    Writes the results to ``verdicts``, and only the id and usable columns to ``loans.parquet``.
    """
    output = resolve_output_folder(spark, output, "screened")
    loans = read_loans(spark, data_dir)
    report = publish_table(
        classify_columns(loans, max_missing_ratio), f"{output}/verdicts"
    )
    columns_to_drop = [
        row.column_name
        for row in report.filter("verdict NOT IN ('id', 'keep')").collect()
    ]
    publish_table(loans.drop(*columns_to_drop), f"{output}/loans.parquet")
    return report


def low_variance_screen(
    spark: SparkSession, data_dir: str, min_variance: float = MIN_VARIANCE
) -> DataFrame:
    """Flag near-constant raw numeric columns, separately by population variance and sample variance."""
    loans = read_loans(spark, data_dir)
    return moments(loans, numeric_columns(loans, ID_COLUMNS)).selectExpr(
        "column_name",
        "n",
        "population_variance",
        "sample_variance",
        f"(population_variance <= {sql.literal(min_variance)}) IS TRUE AS drop_population",
        f"(sample_variance < {sql.literal(min_variance)}) IS TRUE AS drop_sample",
    )


def label_and_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's strict and broad labels, plus the affordability ratios whose input columns are present."""
    loans = with_ratios(with_label(read_loans(spark, data_dir)))
    is_bad = (
        F.greatest(credit.is_bad(), LABEL)
        if "loan_status" in loans.columns
        else F.col(LABEL)
    )
    return loans.select(
        "loan_id",
        LABEL,
        is_bad.alias("is_bad"),
        *(name for name in RATIOS if name in loans.columns),
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute features with the median or mode, leaving strings unencoded, and count each loan's missing values."""
    loans = drop_outcome_columns(read_loans(spark, data_dir)).drop("member_id")
    return impute(loans, [column for column in loans.columns if column != "loan_id"])


def winsorize_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip income, loan amount and debt ratio to their 1st and 99th percentiles to limit the influence of outliers."""
    return winsorize(
        read_loans(spark, data_dir).select("loan_id", *CLIPPED_COLUMNS), CLIPPED_COLUMNS
    )


def frequency_encode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the job title, loan title, ZIP code and description columns."""
    columns = ("emp_title", "title", "zip_code", "loan_desc")
    encoded = frequency_encode(
        read_loans(spark, data_dir).select("loan_id", *columns), columns, "loan_id"
    )
    return encoded.withColumnsRenamed({column: f"{column}_freq" for column in columns})


def ordinal_encode_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode grades by their rank in the loan book, and grades and employment length by fixed mappings."""
    loans = read_loans(spark, data_dir).selectExpr(
        "loan_id",
        "grade AS grade_rank",
        "sub_grade AS sub_grade_rank",
        *FIXED_ORDINAL_MAPPINGS,
    )
    encoded = scale_encode(
        rank_encode(loans, ["grade_rank", "sub_grade_rank"], "loan_id")
    )
    return encoded.withColumnsRenamed(
        {column: f"{column}_step" for column in FIXED_ORDINAL_MAPPINGS}
    )


def category_frequency_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write category frequencies for each string feature, with the mode used as the fallback for unseen categories.

    The table has the same name and schema as a bundle's category table.
    """
    loans = read_loans(spark, data_dir)
    frequencies = frequency_maps(
        category_counts(loans, text_columns(loans, OUTCOME_COLUMNS))
    )
    return publish_table(
        frequencies,
        f"{resolve_output_folder(spark, output, 'maps')}/{CATEGORIES_TABLE}",
    )


def prepare_loans_sorted_ordinal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the processed table: rank-encode grades, frequency-encode other strings and drop low-variance features."""
    return _prepare(read_loans(spark, data_dir), SORTED_ORDINAL, output)


def prepare_loans_fixed_ordinal(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the processed table with fixed grade and employment mappings, both ratios and no variance filter."""
    return _prepare(read_loans(spark, data_dir), FIXED_ORDINAL, output)


def prepare_loans_all_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the processed table with all strings frequency-encoded; form choice fields skip the variance filter."""
    return _prepare(read_loans(spark, data_dir), ALL_FREQUENCY, output)


def prepare_with_training_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recipe: str = "sorted_ordinal",
) -> DataFrame:
    """Write preprocessed train, validation and test sets, fitting only on the training set to avoid data leakage.

    ``recipe`` is "sorted_ordinal", "fixed_ordinal" or "all_frequency".
    """
    return _prepare(
        split_exactly(read_loans(spark, data_dir)), get_recipe(recipe), output
    )


def fit_serving_preparation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``Preparation`` on the training set; return its feature indices, fill values and clip bounds."""
    output = resolve_output_folder(spark, output, "preparation")
    training = split_exactly(read_loans(spark, data_dir)).filter(
        F.col("split") == TRAIN
    )
    fit_preparation(training, ALL_FREQUENCY).save(output)
    features = read_features(spark, resolve_table_path(spark, output))
    return features.selectExpr(
        "feature", "feature_index", "fill_value AS median", "lower_limit", "upper_limit"
    )


def prepare_new_loans(
    spark: SparkSession, data_dir: str, preparation: str | None = None
) -> DataFrame:
    """Apply a saved ``Preparation`` to the exported loans without refitting.

    ``preparation`` is the path to a saved ``Preparation`` or processed table. If omitted, a new ``Preparation``
    is first fitted on the loan book and saved.
    """
    if preparation is None:
        preparation = resolve_output_folder(spark, None, "preparation")
        fit_preparation(read_loans(spark, data_dir), ALL_FREQUENCY).save(preparation)
    exported = with_label(
        select_accepted_loans(parse_records(read_export_records(spark, data_dir)))
    )
    passthrough_columns = ["record_id", "loan_id", LABEL]
    prepared = Preparation.load(spark, preparation).transform(
        exported, passthrough_columns
    )
    return _pad_dropped_features(prepared, passthrough_columns, exported, ALL_FREQUENCY)


def encode_applications_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode applications for the fixed-ordinal model using a ``Preparation`` fitted on the loan book."""
    loans = read_loans(spark, data_dir)
    passthrough_columns = ["submission_id"]
    submissions = submissions_to_loans(read_submissions(spark, data_dir))
    encoded = fit_preparation(loans, FIXED_ORDINAL).transform(
        submissions, passthrough_columns, ASSUMED_TEXT
    )
    return _pad_dropped_features(encoded, passthrough_columns, loans, FIXED_ORDINAL)


def _prepare(loans: DataFrame, recipe: Recipe, output: str | None) -> DataFrame:
    require_columns(loans, "loan_status")
    prepared_df, preparation = write_processed(
        loans, recipe, resolve_output_folder(loans.sparkSession, output, "processed")
    )
    return _pad_dropped_features(
        prepared_df,
        [column for column in prepared_df.columns if column not in preparation.names],
        loans,
        recipe,
    )


def _pad_dropped_features(
    prepared_df: DataFrame, keep: Sequence[str], raw_df: DataFrame, recipe: Recipe
) -> DataFrame:
    """Add dropped features back as null columns so that the output schema does not depend on the data."""
    feature_exprs = [
        (
            sql.quoted(name)
            if name in prepared_df.columns
            else f"double(NULL) AS {sql.quoted(name)}"
        )
        for name in candidate_features(raw_df, recipe).columns
    ]
    return prepared_df.selectExpr(*keep, *feature_exprs)
