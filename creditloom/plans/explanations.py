"""Jobs that explain model scores using exact Shapley contributions in log-odds.

``bundle`` is the path to a published model bundle. If omitted, the model tables in ``data_dir`` are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit, sql
from creditloom.models.bundle import Bundle
from creditloom.models.scoring import (
    explode_contributions,
    explain_rejections,
    score_loans,
    score_submissions,
    top_factors,
    with_contributions,
)
from creditloom.operators.categories import share
from creditloom.operators.ordering import position
from creditloom.sources.tables import read_loans, read_submissions


def compute_application_contributions(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Decompose each submission's margin into the base value and per-feature contributions for auditing."""
    model = Bundle.load(spark, bundle or data_dir)
    scored = score_submissions(read_submissions(spark, data_dir), model)
    contributions = explode_contributions(
        scored, model, keep=["submission_id", "margin"]
    )
    return contributions.select(
        "submission_id", "feature", "contribution", "base_value", "margin"
    )


def explain_application_decisions(
    spark: SparkSession, data_dir: str, bundle: str | None = None, top: int = 10
) -> DataFrame:
    """Return each submission's top features by absolute contribution, with risk direction and a display label."""
    model = Bundle.load(spark, bundle or data_dir)
    explained = with_contributions(
        score_submissions(read_submissions(spark, data_dir), model), model
    )
    factors = explained.select(
        "submission_id", F.posexplode(top_factors(model, top, by_size=True))
    )
    labels = {name: credit.feature_label(name) for name in model.preparation.names}
    return factors.selectExpr(
        "submission_id",
        "pos + 1 AS position",
        "col.feature",
        f"{sql.lookup(labels, 'col.feature', 'string')} AS label",
        "col.contribution",
        "IF(col.contribution >= 0, 'Increases Risk', 'Reduces Risk') AS direction",
    )


def application_waterfalls(
    spark: SparkSession, data_dir: str, bundle: str | None = None, top: int = 9
) -> DataFrame:
    """Return waterfall chart bars that run from the base value to each submission's margin.

    Bar 1 is the largest absolute contribution and ends at the margin. The last bar has a null feature, aggregates
    all features outside the ``top`` ones and starts at the base value.
    """
    model = Bundle.load(spark, bundle or data_dir)
    explained = with_contributions(
        score_submissions(read_submissions(spark, data_dir), model), model
    )
    factors = explained.select(
        "submission_id",
        "margin",
        top_factors(model, top, by_size=True).alias("factors"),
    )
    bars = factors.selectExpr(
        "*", "posexplode(array_append(factors.feature, NULL)) AS (place, feature)"
    ).selectExpr(
        "*",
        "margin - aggregate(slice(factors.contribution, 1, place), 0D, (total, part) -> total + part) AS bar_end",
    )
    remainder = f"bar_end - {sql.literal(model.ensemble.base_value)}"
    return bars.selectExpr(
        "*", f"coalesce(get(factors, place).contribution, {remainder}) AS contribution"
    ).selectExpr(
        "submission_id",
        "place + 1 AS position",
        "feature",
        "contribution",
        "bar_end - contribution AS bar_start",
        "bar_end",
    )


def rejection_reason_summary(
    spark: SparkSession,
    data_dir: str,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
) -> DataFrame:
    """Summarize rejection counts and rejected loan amounts by the feature that was the primary rejection reason."""
    model = Bundle.load(spark, bundle or data_dir)
    rejected = explain_rejections(
        score_submissions(read_submissions(spark, data_dir), model), model, threshold, 1
    )
    by_reason = rejected.groupBy(F.expr("reasons[0].feature AS feature")).agg(
        F.count("*").alias("n_rejections"),
        F.expr("avg(reasons[0].contribution) AS mean_contribution"),
        F.sum(credit.amount_or_zero("loan_amnt_inr")).alias("amount_inr"),
    )
    return by_reason.select(
        "feature",
        "n_rejections",
        share("n_rejections").alias("share"),
        "mean_contribution",
        "amount_inr",
    )


def global_contribution_ranking(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution across the loan book.

    Split counts alone are biased toward high-cardinality features.
    """
    model = Bundle.load(spark, bundle or data_dir)
    contributions = explode_contributions(
        score_loans(read_loans(spark, data_dir), model), model
    )
    means = contributions.groupBy("feature").agg(
        F.expr("avg(abs(contribution)) AS mean_abs_contribution"),
        F.expr("avg(contribution) AS mean_contribution"),
    )
    importance = model.importance(spark).join(means, "feature", "left").fillna(0)
    return importance.select(
        "feature",
        "mean_abs_contribution",
        "mean_contribution",
        "split_count",
        position(F.desc("mean_abs_contribution"), "feature").alias("position"),
    )
