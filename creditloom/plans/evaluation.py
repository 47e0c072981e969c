"""Jobs for model evaluation and diagnostics on the loan book.

``bundle`` is the path to a published model bundle. If omitted, the model tables in ``data_dir`` are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit, sql
from creditloom.models.boosting import STANDARD_BOOSTING, early_stop
from creditloom.models.bundle import Bundle
from creditloom.models.scoring import (
    LABELLED_SCORE,
    score_loans,
    score_submissions,
    score_book,
)
from creditloom.operators.audit import audit_inputs
from creditloom.operators.columns import melt_numbers, melt_text, numeric_columns
from creditloom.operators.drift import population_stability
from creditloom.operators.features import with_label
from creditloom.operators.forms import ASSUMED_TEXT, submissions_to_loans
from creditloom.operators.metrics import (
    class_report,
    curve_points,
    estimate_ranking_metrics,
    ranking_metrics,
)
from creditloom.operators.ordering import top_k
from creditloom.operators.preparation import TEXT, Preparation
from creditloom.sources.schemas import ID_COLUMNS, LABEL, OUTCOME_COLUMNS
from creditloom.sources.storage import in_small_tasks, materialize
from creditloom.sources.tables import (
    read_loans,
    read_submissions,
    create_small_dataframe,
)


def model_diagnostics_report(
    spark: SparkSession, data_dir: str, bundle: str | None = None, top: int = 10
) -> DataFrame:
    """Report the model's ranking metrics on the loan book and its top features by split count.

    Metrics are optimistic if the model was trained on this data; see ``bundle_metrics_report`` for holdout metrics.
    """
    model = Bundle.load(spark, bundle or data_dir)
    scored = score_loans(with_label(read_loans(spark, data_dir)), model).selectExpr(
        *LABELLED_SCORE
    )
    metric_pairs = "'roc_auc', roc_auc, 'pr_auc', pr_auc, 'f1', f1, 'default_rate', try_divide(n_positive, n)"
    metrics = ranking_metrics(scored).selectExpr(
        "'metric' AS section", f"stack(4, {metric_pairs}) AS (item, value)"
    )
    importance = top_k(
        model.importance(spark), top, F.desc("split_count"), "feature"
    ).selectExpr(
        "'importance' AS section",
        "feature AS item",
        "double(split_count) AS value",
        "total_gain",
        "position",
    )
    return metrics.unionByName(importance, allowMissingColumns=True)


def classification_report(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Report per-class precision, recall and F1, plus accuracy and averages, predicting default when PD exceeds 0.5."""
    return class_report(score_book(spark, data_dir, bundle).selectExpr(*LABELLED_SCORE))


def ranking_curve_points(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Return the full ROC and precision-recall curves, with one point per distinct PD truncated to eight decimals."""
    scored = score_book(spark, data_dir, bundle).selectExpr(
        f"{LABEL} AS label", "floor(pd * 100000000) AS score"
    )
    return curve_points(scored).withColumnRenamed("n", "n_loans")


def approx_ranking_metrics(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and average precision within 0.005 for both labels, without sorting the scores."""
    labels = (F.col(LABEL).alias("strict"), credit.is_bad().alias("broad"))
    scored = score_book(spark, data_dir, bundle).select(
        F.col("pd").alias("score"), *labels
    )
    estimates = estimate_ranking_metrics(
        scored, ["strict", "broad"], roc_error=0.002, pr_error=0.005
    )
    return estimates.withColumnRenamed("n", "n_loans")


def segment_ranking_metrics(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Compute exact ranking metrics per segment, including each job title, to find where the model underperforms."""
    features = ["grade", "term", "home_ownership", "purpose", "emp_title"]
    scored = score_book(spark, data_dir, bundle).selectExpr(*features, *LABELLED_SCORE)
    # Partition by score so ties aggregate within one task. Most scores are unique, so nearly all rows reach the sort.
    with in_small_tasks(scored, "score", fan_out=len(features)) as scored:
        segment_scores = melt_text(scored, features, keep=["label", "score"]).filter(
            "category IS NOT NULL"
        )
        metrics = ranking_metrics(segment_scores, ["feature", "category"]).selectExpr(
            "feature",
            "category",
            "n AS n_loans",
            "n_positive AS n_defaults",
            "roc_auc",
            "pr_auc",
        )
        return materialize(metrics)


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's univariate AUC for default; an unusually strong result suggests target leakage."""
    loans = with_label(read_loans(spark, data_dir))
    features = numeric_columns(loans, (*ID_COLUMNS, LABEL))
    values = melt_numbers(
        loans, features, keep=[f"{LABEL} AS label"]
    ).withColumnRenamed("value", "score")
    features_df = create_small_dataframe(
        spark, enumerate(features), "slot int, feature string"
    )
    return features_df.join(
        ranking_metrics(values, ["slot"]), "slot", "left"
    ).selectExpr(
        "feature",
        f"{sql.is_in('feature', OUTCOME_COLUMNS)} AS is_outcome",
        "coalesce(n, 0) AS n_loans",
        "coalesce(n_positive, 0) AS n_defaults",
        "roc_auc",
        "pr_auc",
    )


def early_stopping_replay(
    spark: SparkSession,
    data_dir: str,
    bundle: str | None = None,
    patience: int = STANDARD_BOOSTING.patience,
) -> DataFrame:
    """Report log loss on the current loan book after each boosting round, and where early stopping would trigger."""
    model = Bundle.load(spark, bundle or data_dir)
    loans = model.preparation.with_features(
        with_label(read_loans(spark, data_dir)), "loan_id"
    )
    losses = model.ensemble.staged_log_loss(loans, LABEL, weight=F.lit(1.0))
    stop = early_stop(losses, patience)
    return create_small_dataframe(
        spark,
        [
            (round_num, loss, round_num <= stop.last, round_num == stop.best)
            for round_num, loss in enumerate(losses, 1)
        ],
        "round int, log_loss double, was_run boolean, is_best boolean",
    )


def model_input_audit(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Report how often each model input is absent, missing, unknown or out of bounds in loans and applications."""
    preparation = Preparation.load(spark, bundle or data_dir)
    loan_audit = audit_inputs(read_loans(spark, data_dir), preparation)
    application_audit = audit_inputs(
        submissions_to_loans(read_submissions(spark, data_dir)),
        preparation,
        ASSUMED_TEXT,
    )
    return loan_audit.selectExpr("'loans' AS source", "*").union(
        application_audit.selectExpr("'applications'", "*")
    )


def application_drift_report(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Report feature and PD drift between the loan book and applications; ``psi`` above 0.25 indicates major drift."""
    model = Bundle.load(spark, bundle or data_dir)
    feature_names = model.preparation.names
    columns = [
        *(
            f"features[{index}] AS {sql.quoted(name)}"
            for index, name in enumerate(feature_names)
        ),
        "pd",
    ]
    # Materialize the baseline because computing its deciles takes several scans.
    baseline = materialize(
        score_loans(read_loans(spark, data_dir), model).selectExpr(*columns)
    )
    applications = score_submissions(
        read_submissions(spark, data_dir), model
    ).selectExpr(*columns)
    categorical_features = [
        feature.name for feature in model.preparation.features if feature.kind == TEXT
    ]
    drift = population_stability(
        baseline, applications, [*feature_names, "pd"], discrete=categorical_features
    )
    return drift.withColumnsRenamed(
        {"base_mean": "book_mean", "current_mean": "application_mean"}
    )
