"""Jobs that measure portfolio risk from model scores.

``bundle`` is the path to a published model bundle. If omitted, the model tables in ``data_dir`` are used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit
from creditloom.models.scoring import score_book
from creditloom.operators.categories import UNKNOWN
from creditloom.operators.metrics import approval_totals
from creditloom.operators.ordering import top_k
from creditloom.sources.schemas import LABEL
from creditloom.sources.storage import resolve_output_folder, publish_table


def score_loan_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Write ``scores`` with each loan's probability of default, predicted label, risk class and expected loss."""
    pd = F.col("pd")
    scores = score_book(spark, data_dir, bundle).select(
        "loan_id",
        LABEL,
        pd,
        credit.predicted_default(pd).alias("predicted"),
        credit.risk_class(pd).alias("risk_class"),
        credit.expected_loss(pd, credit.number("loan_amnt")).alias("expected_loss"),
    )
    return publish_table(
        scores, f"{resolve_output_folder(spark, output, 'scores')}/scores"
    )


def portfolio_expected_loss(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Aggregate exposure, expected loss, and predicted and observed default rates by grade and risk class."""
    pd = F.col("pd")
    amount = credit.amount_or_zero("loan_amnt")
    by_segment = score_book(spark, data_dir, bundle).groupBy(
        F.coalesce("grade", F.lit(UNKNOWN)).alias("grade"),
        credit.risk_class(pd).alias("risk_class"),
    )
    return by_segment.agg(
        F.count("*").alias("n_loans"),
        F.avg(pd).alias("mean_pd"),
        F.avg(LABEL).alias("default_rate"),
        F.sum(amount).alias("exposure"),
        F.sum(credit.expected_loss(pd, amount)).alias("expected_loss"),
    )


def borrower_loss_ranking(
    spark: SparkSession, data_dir: str, bundle: str | None = None, top: int = 100
) -> DataFrame:
    """Return the top borrowers by expected loss, with their share of the portfolio total and their riskiest loan."""
    scored = score_book(spark, data_dir, bundle)
    amount = credit.amount_or_zero("loan_amnt")
    # The rollup computes the grand total in the same pass. That row sorts first so the limit does not drop it.
    borrower_totals = scored.rollup("member_id").agg(
        F.expr("grouping(member_id) = 1 AS is_total"),
        F.count("*").alias("n_loans"),
        F.sum(amount).alias("exposure"),
        F.sum(credit.expected_loss(F.col("pd"), amount)).alias("expected_loss"),
        F.expr("min(struct(-pd, loan_id)).loan_id AS riskiest_loan_id"),
    )
    filtered_totals = borrower_totals.filter("is_total OR member_id IS NOT NULL")
    top_borrowers = top_k(
        filtered_totals,
        top + 1,
        F.desc("is_total"),
        F.desc("expected_loss"),
        "member_id",
    )
    ranking = top_borrowers.selectExpr(
        "member_id",
        "position - 1 AS position",
        "n_loans",
        "exposure",
        "expected_loss",
        "try_divide(expected_loss, max(IF(is_total, expected_loss, NULL)) OVER ()) AS loss_share",
        "riskiest_loan_id",
    )
    return ranking.filter("position > 0")


def threshold_backtest(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Backtest each allowed threshold, counting the good and defaulted loans it would have approved or rejected."""
    defaulted = F.col(LABEL)
    amount = credit.amount_or_zero("loan_amnt")
    measures = {
        "good": 1 - defaulted,
        "defaults": defaulted,
        "expected_loss": credit.expected_loss(F.col("pd"), amount),
        "default_loss": credit.expected_loss(defaulted, amount),
    }
    return approval_totals(score_book(spark, data_dir, bundle), measures).selectExpr(
        "threshold_pct",
        "good AS approved_good",
        "defaults AS approved_defaults",
        "all_good - good AS rejected_good",
        "all_defaults - defaults AS rejected_defaults",
        "try_divide(defaults, good + defaults) AS approved_default_rate",
        "expected_loss",
        "default_loss",
    )
