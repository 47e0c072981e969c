"""Batch and streaming scoring and explanations for loans and applications using a model bundle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit, sql
from creditloom.models import shapley
from creditloom.models.bundle import Bundle
from creditloom.models.trees import Ensemble
from creditloom.operators.features import with_label
from creditloom.operators.forms import ASSUMED_TEXT, submissions_to_loans
from creditloom.sources.schemas import LABEL
from creditloom.sources.tables import read_loans

# Select expressions that map scored loans to the columns expected by the metrics.
LABELLED_SCORE = (f"{LABEL} AS label", "pd AS score")


def with_pd(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add ``margin`` and ``pd`` (probability of default) to a DataFrame with a ``features`` column."""
    return df.withColumn("margin", ensemble.margin()).withColumn(
        "pd", credit.probability(F.col("margin"))
    )


def score_loans(loans_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``features``, ``margin`` and ``pd`` to raw loans."""
    return with_pd(
        bundle.preparation.with_features(loans_df, "loan_id"), bundle.ensemble
    )


def score_book(
    spark: SparkSession, data_dir: str, bundle_path: str | None = None
) -> DataFrame:
    """Label and score the loan book in ``data_dir`` with the bundle at ``bundle_path`` (default: ``data_dir``)."""
    return score_loans(
        with_label(read_loans(spark, data_dir)),
        Bundle.load(spark, bundle_path or data_dir),
    )


def score_submissions(submissions_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``features``, ``margin`` and ``pd`` to submitted forms."""
    features_df = bundle.preparation.with_features(
        submissions_to_loans(submissions_df), "submission_id", ASSUMED_TEXT
    )
    return with_pd(features_df, bundle.ensemble)


def decisions(
    df: DataFrame,
    threshold: float = credit.APPROVAL_THRESHOLD,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the expected loss in rupees, decision and risk class for each scored submission."""
    pd = F.col("pd")
    return df.select(
        "submission_id",
        "application_id",
        *keep,
        pd,
        credit.expected_loss(pd, credit.number("loan_amnt_inr")).alias(
            "expected_loss_inr"
        ),
        credit.decision(pd, threshold).alias("decision"),
        credit.risk_class(pd).alias("risk_class"),
    )


def with_contributions(scored_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add ``contributions``: each feature's Shapley contribution to the log-odds, in bundle feature order."""
    return scored_df.withColumn("contributions", shapley.contributions(bundle.ensemble))


def explode_contributions(
    df: DataFrame, bundle: Bundle, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per scored row and ``feature``, with its ``contribution`` and the model's ``base_value``."""
    exploded_df = with_contributions(df, bundle).selectExpr(
        *keep, "posexplode(contributions) AS (slot, contribution)"
    )
    return exploded_df.selectExpr(
        *keep,
        f"{sql.literal(bundle.preparation.names)}[slot] AS feature",
        "contribution",
        f"{sql.literal(bundle.ensemble.base_value)} AS base_value",
    )


def top_factors(bundle: Bundle, k: int, by_size: bool) -> Column:
    """Return each row's top ``k`` ``contributions`` as (rank, feature, contribution) structs.

    Contributions are ranked by absolute value if ``by_size`` is set, otherwise by signed value, with ties broken by
    feature name. Sorting within each row's array avoids an explode and a shuffle.
    """
    sort_keys = f"transform(contributions, contribution -> -{'abs' if by_size else ''}(contribution))"
    factors = f"sort_array(arrays_zip({sort_keys}, {sql.literal(bundle.preparation.names)}, contributions))"
    return F.expr(f"slice({factors}, 1, {k})").cast(
        "array<struct<rank double, feature string, contribution double>>"
    )


def explain_rejections(
    scored_df: DataFrame, bundle: Bundle, threshold: float, reasons: int
) -> DataFrame:
    """Filter to rejected rows and add a ``reasons`` column with their largest signed contributions."""
    rejected_df = scored_df.filter(~credit.is_approved(F.col("pd"), threshold))
    return with_contributions(rejected_df, bundle).withColumn(
        "reasons", top_factors(bundle, reasons, by_size=False)
    )
