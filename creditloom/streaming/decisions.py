"""Streaming jobs that score incoming applications and make credit decisions.

``bundle`` is the path to a published model bundle. It defaults to the model tables in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import credit
from creditloom.models.bundle import Bundle
from creditloom.models.scoring import (
    decisions,
    explain_rejections,
    score_submissions,
    top_factors,
    with_contributions,
)
from creditloom.operators.forms import installment_or_quote, with_failed_fields
from creditloom.session import cached
from creditloom.sources.storage import resolve_output_folder
from creditloom.streaming.runtime import (
    append_to_table,
    run_stream,
    read_submission_stream,
    upsert_into_table,
)
from creditloom.streaming.tables import BatchTable


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Score each new submission and append its decision to ``decisions`` exactly once."""
    model = Bundle.load(spark, bundle or data_dir)
    scored_df = score_submissions(
        read_submission_stream(spark, data_dir, files_per_batch), model
    )
    decisions_df = decisions(scored_df, threshold)
    return append_to_table(
        decisions_df,
        resolve_output_folder(spark, output, "decisions"),
        "decisions",
        every_seconds,
    )


def decide_applications_continuously(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Validate each new submission, quote any missing installment, and record a decision with its top ten factors.

    Each submission is appended to ``decisions`` once. Those that fail validation are marked "Invalid", are not
    scored, and are written to ``quarantine`` as submitted. Set ``every_seconds`` to run continuously.
    """
    credit.check_threshold(threshold)
    output = resolve_output_folder(spark, output, "decisions")
    model = Bundle.load(spark, bundle or data_dir)
    validated_df = with_failed_fields(
        read_submission_stream(spark, data_dir, files_per_batch),
        model.preparation.codebook.table,
    )
    validated_df = validated_df.selectExpr(
        "* EXCEPT (failed)", "array_join(failed, ',') AS failed_fields"
    )
    common_cols = ("submission_id", "application_id", "failed_fields")

    def build_decisions(forms_df: DataFrame) -> DataFrame:
        quoted_df = forms_df.filter("failed_fields = ''").withColumn(
            "installment_inr", installment_or_quote()
        )
        explained_df = with_contributions(
            score_submissions(quoted_df, model), model
        ).withColumn(
            "top_factors",
            F.array_join(top_factors(model, 10, by_size=True)["feature"], ","),
        )
        valid_df = decisions(
            explained_df,
            threshold,
            keep=["failed_fields", "installment_inr", "top_factors"],
        ).select(
            *common_cols,
            "decision",
            "installment_inr",
            "pd",
            "expected_loss_inr",
            "risk_class",
            "top_factors",
        )
        invalid_df = forms_df.filter("failed_fields <> ''").selectExpr(
            *common_cols, "'Invalid' AS decision"
        )
        return valid_df.unionByName(invalid_df, allowMissingColumns=True)

    quarantine_table = BatchTable(spark, f"{output}/quarantine", validated_df.schema)
    decisions_table = BatchTable(
        spark,
        f"{output}/decisions",
        build_decisions(quarantine_table.read(before=0)).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine_table.write(batch_df.filter("failed_fields <> ''"), batch_id)
            decisions_table.write(build_decisions(batch_df), batch_id)

    run_stream(
        spark,
        validated_df.writeStream.foreachBatch(process_batch),
        output,
        every_seconds,
    )
    return decisions_table.read()


def stream_rejection_reasons(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Append each rejected submission to ``rejections`` with up to three features that increased its risk the most."""
    model = Bundle.load(spark, bundle or data_dir)
    scored_df = score_submissions(
        read_submission_stream(spark, data_dir, files_per_batch), model
    )
    reasons_df = explain_rejections(scored_df, model, threshold, reasons=3).selectExpr(
        "submission_id",
        "pd",
        "filter(reasons, reason -> reason.contribution > 0) AS reasons",
    )
    rejections_df = reasons_df.selectExpr(
        "submission_id",
        "pd",
        *(f"get(reasons, {i}).feature AS reason_{i + 1}" for i in range(3)),
        "get(reasons, 0).contribution AS contribution_1",
    )
    return append_to_table(
        rejections_df,
        resolve_output_folder(spark, output, "rejections"),
        "rejections",
        every_seconds,
    )


def stream_latest_decisions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Upsert the decision for each application's latest submission, by event time, into ``current_decisions``."""
    model = Bundle.load(spark, bundle or data_dir)
    scored_df = score_submissions(
        read_submission_stream(spark, data_dir, files_per_batch), model
    )
    latest_df = scored_df.groupBy("application_id").agg(
        F.expr("max(struct(submitted_at, submission_id, pd, loan_amnt_inr)) AS latest"),
        F.expr("count(*) AS n_submissions"),
    )
    decisions_df = decisions(
        latest_df.select("*", "latest.*"),
        threshold,
        keep=["submitted_at", "n_submissions"],
    ).select(
        "application_id",
        "submission_id",
        "submitted_at",
        "n_submissions",
        "pd",
        "decision",
        "expected_loss_inr",
    )
    output = resolve_output_folder(spark, output, "latest")
    return upsert_into_table(
        decisions_df, ["application_id"], output, "current_decisions", every_seconds
    )


def stream_daily_decision_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float = credit.APPROVAL_THRESHOLD,
    files_per_batch: int | None = None,
    every_seconds: float | None = None,
) -> DataFrame:
    """Maintain ``daily_totals`` of counts, amounts and expected loss by event date and risk class, including late rows."""
    model = Bundle.load(spark, bundle or data_dir)
    scored_df = score_submissions(
        read_submission_stream(spark, data_dir, files_per_batch), model
    )
    default_prob = F.col("pd")
    amount = credit.amount_or_zero("loan_amnt_inr")
    totals_df = scored_df.groupBy(
        credit.utc_day(F.coalesce("submitted_at", "received_at")).alias("day"),
        credit.risk_class(default_prob).alias("risk_class"),
    ).agg(
        F.count("*").alias("n_submissions"),
        F.count_if(credit.is_approved(default_prob, threshold)).alias("n_approved"),
        F.avg(default_prob).alias("mean_pd"),
        F.sum(amount).alias("amount_inr"),
        F.sum(credit.expected_loss(default_prob, amount)).alias("expected_loss_inr"),
    )
    output = resolve_output_folder(spark, output, "totals")
    return upsert_into_table(
        totals_df, ["day", "risk_class"], output, "daily_totals", every_seconds
    )
