"""Tests for ranking metrics and per-threshold totals against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.operators.metrics import (
    approval_totals,
    class_report,
    estimate_ranking_metrics,
    ranking_metrics,
)
from creditloom.sources.tables import create_small_dataframe
from tests.support.compare import average_precision, roc_auc


@pytest.mark.usefixtures("many_tasks")
def test_ranking_metrics_handle_groups_spanning_partitions(spark):
    rng, n = np.random.default_rng(0), 3000
    labels = rng.integers(0, 2, n)
    groups = np.where(
        rng.random(n) < 0.7,
        rng.choice(["10", "25"], n),
        rng.integers(0, 30, n).astype(str),
    )
    scored_pdf = pd.DataFrame(
        {"segment": groups, "label": labels, "score": np.round(rng.normal(labels), 2)}
    )
    metrics_pdf = (
        ranking_metrics(spark.createDataFrame(pa.table(scored_pdf)), ["segment"])
        .toPandas()
        .set_index("segment")
    )
    for segment, rows in scored_pdf.groupby("segment"):
        expected = [
            len(rows),
            roc_auc(rows.label, rows.score),
            average_precision(rows.label, rows.score),
        ]
        assert list(
            metrics_pdf.loc[segment, ["n", "roc_auc", "pr_auc"]]
        ) == pytest.approx(expected, rel=1e-12)


def test_ranking_metrics_handle_tied_scores_and_single_class_groups(spark):
    rows = [("tied", 1, 0.3), ("tied", 0, 0.3), ("zeros", 1, 0.0), ("zeros", 0, -0.0)]
    rows += [("bad", 1, 0.9), ("good", 0, 0.1)]
    metrics_df = ranking_metrics(
        create_small_dataframe(spark, rows, "segment string, label int, score double"),
        ["segment"],
    )
    assert sorted(
        metrics_df.select("segment", "roc_auc", "pr_auc", "f1").collect()
    ) == [
        ("bad", None, None, 1.0),
        ("good", None, None, 0.0),
        ("tied", 0.5, 0.5, 0.0),
        ("zeros", 0.5, 0.5, 0.0),
    ]


def test_bins_are_subdivided_to_meet_error_bounds(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    scores = np.where(
        rng.random(3000) < 0.3, 0.3, 0.3 + rng.normal(labels) ** 3 * 1e-12
    )
    scored_df = spark.createDataFrame(
        pa.table({"score": scores, "bad": labels, "none": labels * 0})
    )
    bad_metrics, none_metrics = sorted(
        estimate_ranking_metrics(
            scored_df, ["bad", "none"], roc_error=0.002, pr_error=0.005
        ).collect()
    )
    assert bad_metrics.roc_auc == pytest.approx(roc_auc(labels, scores), abs=0.002)
    assert bad_metrics.pr_auc == pytest.approx(
        average_precision(labels, scores), abs=0.005
    )
    assert none_metrics == ("none", 3000, 0, None, None)


def test_class_with_no_predictions_has_zero_metrics(spark):
    report_df = class_report(
        create_small_dataframe(spark, [(0, 0.1), (1, 0.5)], "label int, score double")
    )
    assert report_df.where("label = '1'").collect() == [("1", 0.0, 0.0, 0.0, 1)]


def test_score_equal_to_threshold_is_not_approved(spark):
    boundary_scores = [percent / 100 for percent in range(101)]
    scores = boundary_scores + [
        math.nextafter(score, direction)
        for score in boundary_scores
        for direction in (0, 1)
    ]
    totals_df = approval_totals(
        create_small_dataframe(spark, zip(scores), "pd double"), {"n": F.lit(1)}
    )
    expected = [
        (percent, sum(score < percent / 100 for score in scores), len(scores))
        for percent in range(5, 51)
    ]
    assert sorted(totals_df.collect()) == expected
