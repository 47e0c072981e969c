"""Jobs for loan application validation, installment quotes and credit decisions.

``bundle`` is the path to a published model bundle. If omitted, the model tables in ``data_dir`` are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit
from creditloom.models.bundle import Bundle
from creditloom.models.calibration import Calibration
from creditloom.models.scoring import (
    LABELLED_SCORE,
    decisions,
    score_submissions,
    score_book,
)
from creditloom.operators.audit import trace_inputs
from creditloom.operators.forms import (
    ASSUMED_TEXT,
    submissions_to_loans,
    choice_lists,
    installment_or_quote,
    installment_quote,
    with_failed_fields,
)
from creditloom.operators.metrics import approval_totals
from creditloom.operators.ordering import latest
from creditloom.operators.preparation import Preparation, read_categories, read_features
from creditloom.sources.storage import (
    resolve_output_folder,
    publish_table,
    resolve_table_path,
)
from creditloom.sources.tables import read_applications, read_loans, read_submissions


def form_category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form's sorted category options from the loan book, including the sub-grades for each grade."""
    return choice_lists(read_loans(spark, data_dir))


def validate_applications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Validate each submission against the form's allowed ranges and the model's known categories.

    Writes ``submissions``, partitioned by ``status`` ("valid" or "quarantined"), including any failed fields.
    """
    categories = read_categories(
        spark, resolve_table_path(spark, bundle or data_dir, "model bundle")
    )
    validated = with_failed_fields(
        read_submissions(spark, data_dir), categories
    ).selectExpr(
        "* EXCEPT (failed)",
        "cardinality(failed) AS n_failed",
        "array_join(failed, ',') AS failed_fields",
        "IF(cardinality(failed) = 0, 'valid', 'quarantined') AS status",
    )
    published = publish_table(
        validated,
        f"{resolve_output_folder(spark, output, 'validated')}/submissions",
        ["status"],
    )
    return published.selectExpr(
        "submission_id", "status = 'valid' AS is_valid", "n_failed", "failed_fields"
    )


def quote_installments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly quote in INR and the installment in USD, using the quote if no installment was submitted."""
    return read_submissions(spark, data_dir).select(
        "submission_id",
        credit.term_months(F.col("term")).alias("term_months"),
        installment_quote().alias("quote_inr"),
        credit.to_dollars(installment_or_quote()).alias("installment_usd"),
    )


def score_applications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
) -> DataFrame:
    """Write ``decisions`` with each submission's probability of default, expected loss, approval and risk class."""
    scored = score_submissions(
        read_applications(spark, data_dir), Bundle.load(spark, bundle or data_dir)
    )
    # Deduplicate after scoring: duplicates score identically, and narrow rows are much cheaper to shuffle.
    decisions_df = decisions(scored.dropDuplicates(["submission_id"]), threshold)
    return publish_table(
        decisions_df, f"{resolve_output_folder(spark, output, 'decisions')}/decisions"
    )


def calibrate_expected_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    calibration: str | None = None,
) -> DataFrame:
    """Calibrate each submission's PD to the loan book's observed default rates and compute its expected loss.

    A class-weighted model ranks well but overestimates risk. If ``calibration`` points to a saved calibration, the
    loan book is not read. Otherwise, one is fitted on the loan book and saved as ``calibration`` under ``output``.
    """
    model = Bundle.load(spark, bundle or data_dir)
    if calibration is None:
        calibration = (
            f"{resolve_output_folder(spark, output, 'calibrated')}/calibration"
        )
        Calibration.fit(
            score_book(spark, data_dir, bundle).selectExpr(*LABELLED_SCORE)
        ).save(spark, calibration)
    scored = score_submissions(read_submissions(spark, data_dir), model)
    calibrated = scored.withColumn(
        "calibrated_pd", Calibration.load(spark, calibration).rate_at("pd")
    )
    loss = credit.expected_loss(F.col("calibrated_pd"), credit.number("loan_amnt_inr"))
    return calibrated.select(
        "submission_id", "pd", "calibrated_pd", loss.alias("expected_loss_inr")
    )


def approval_threshold_sweep(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Total the approvals, amount and expected loss per allowed threshold from each application's latest submission."""
    scored = score_submissions(
        read_applications(spark, data_dir), Bundle.load(spark, bundle or data_dir)
    )
    order_by = ["submitted_at", "submission_id"]
    latest_submissions = latest(
        scored.select("application_id", *order_by, "pd", "loan_amnt_inr"),
        ["application_id"],
        order_by,
    )
    amount = credit.amount_or_zero("loan_amnt_inr")
    measures = {
        "n": F.lit(1),
        "amount": amount,
        "loss": credit.expected_loss(F.col("pd"), amount),
    }
    return approval_totals(latest_submissions, measures).selectExpr(
        "threshold_pct",
        "n AS n_approved",
        "all_n - n AS n_rejected",
        "try_divide(n, all_n) AS approval_rate",
        "amount AS approved_amount_inr",
        "loss AS expected_loss_inr",
    )


def application_feature_vectors(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Return each submission's exact feature values and whether each was provided, imputed, clipped or assumed."""
    bundle_path = resolve_table_path(spark, bundle or data_dir, "model bundle")
    submissions = submissions_to_loans(read_submissions(spark, data_dir))
    traced = trace_inputs(
        submissions, Preparation.load(spark, bundle_path), "submission_id", ASSUMED_TEXT
    )
    indexed = traced.join(
        read_features(spark, bundle_path).select("feature", "feature_index"), "feature"
    )
    return indexed.select(
        "submission_id", "feature", "feature_index", "value", "origin"
    )
