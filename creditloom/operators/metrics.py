"""Binary classification metrics for default prediction. Inputs have a ``label`` (0 or 1) and a ``score``."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.credit import THRESHOLD_PERCENTS, predicted_default
from creditloom.operators.ordering import Ranges
from creditloom.sources.storage import materialize
from creditloom.sources.tables import create_small_dataframe

# Maps each class count column to the label it counts.
_CLASSES = {"positives": 1, "negatives": 0}

# Both the maximum number of bins split in a refinement pass and the number of sub-bins per split.
_SUBDIVISIONS = 128


def ranking_metrics(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``n_positive``, exact ``roc_auc`` and ``pr_auc``, and ``f1`` for each group, of any size.

    Both AUCs are null unless both classes are present. An undefined F1 is reported as 0.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    predicted = predicted_default(F.col("score"))
    f1 = _f1(
        F.sum(predicted * positives),
        F.sum(predicted * (positives + negatives)),
        F.sum(positives),
    )
    cumulative_df = _counts_by_score(scored, groups).running_totals(list(_CLASSES))
    return cumulative_df.groupBy(*groups).agg(*_auc_aggregates(), f1.alias("f1"))


def estimate_ranking_metrics(
    scored: DataFrame,
    targets: Sequence[str],
    roc_error: float,
    pr_error: float,
    num_bins: int = 8192,
) -> DataFrame:
    """Approximate ROC-AUC and PR-AUC for each label column in ``targets`` from binned probabilities.

    Binning loses the order within a bin, so a worst-case error bound is computed for each AUC. The bins that
    contribute the most error are subdivided and the materialized scores recounted until the bounds are within
    ``roc_error`` and ``pr_error``.
    """
    spark = scored.sparkSession
    scored = materialize(scored.select("score", *targets))
    edges = {-np.inf, *np.linspace(0, 1, num_bins + 1).tolist(), np.inf}
    labels = F.explode(
        F.map_from_arrays(F.lit(list(targets)), F.array(*targets))
    ).alias("target", "label")
    running_window = (
        Window.partitionBy("target")
        .orderBy(F.desc("bin"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    roc_bound, pr_bound = _binning_error_bounds(Window.partitionBy("target"))
    while True:
        bins_df = materialize(
            Bucketizer(splits=sorted(edges), inputCol="score", outputCol="bin")
            .transform(scored)
            .select("score", F.col("bin").cast("int").alias("bin"), labels)
            .groupBy("target", "bin")
            .agg(
                *_class_counts(),
                F.min("score").alias("low"),
                F.max("score").alias("high"),
            )
            .withColumns(
                {
                    f"running_{name}": F.sum(name).over(running_window)
                    for name in _CLASSES
                }
            )
            .withColumn("blame", F.greatest(roc_bound / roc_error, pr_bound / pr_error))
        )
        if (
            bins_df.groupBy("target")
            .agg(F.sum("blame").alias("blame"))
            .filter("blame > 1")
            .isEmpty()
        ):
            targets_df = create_small_dataframe(spark, zip(targets), "target string")
            return (
                targets_df.join(bins_df, "target", "left")
                .groupBy("target")
                .agg(*_auc_aggregates())
            )
        for bin_row in (
            bins_df.filter("blame > 0").orderBy(F.desc("blame")).take(_SUBDIVISIONS)
        ):
            edges.update(
                np.linspace(bin_row.low, bin_row.high, _SUBDIVISIONS + 1).tolist()
            )


def curve_points(scored: DataFrame) -> DataFrame:
    """Return the ROC and precision-recall curves, with one point per distinct score."""
    score_counts = _counts_by_score(scored, [])
    positives, negatives = score_counts.rows.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    return score_counts.running_totals(list(_CLASSES)).select(
        "score",
        (F.col("positives") + F.col("negatives")).alias("n"),
        F.col("running_positives").alias("true_positives"),
        F.col("running_negatives").alias("false_positives"),
        _cumulative_precision().alias("precision"),
        F.try_divide("running_positives", F.lit(positives)).alias("recall"),
        F.try_divide("running_negatives", F.lit(negatives)).alias(
            "false_positive_rate"
        ),
    )


def class_report(scored: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their macro and weighted averages, and accuracy.

    Undefined metrics are reported as 0.
    """
    label = F.col("label")
    predicted = predicted_default(F.col("score"))
    n = F.count("*")

    def compute_class_metrics(class_label: int) -> list[Column]:
        n_predicted = F.count_if(predicted == class_label)
        support = F.count_if(label == class_label)
        tp = F.count_if((predicted == class_label) & (label == class_label))
        return [
            _safe_divide(tp, n_predicted),
            _safe_divide(tp, support),
            _f1(tp, n_predicted, support),
            support,
        ]

    def build_row(name: str, *metrics: Column) -> Column:
        columns = zip(
            (F.lit(name), *metrics), ("label", "precision", "recall", "f1", "support")
        )
        return F.struct(*(value.alias(column) for value, column in columns))

    (*neg, n_neg), (*pos, n_pos), null = (
        compute_class_metrics(0),
        compute_class_metrics(1),
        F.lit(None).cast("double"),
    )
    report_rows = F.array(
        build_row("0", *neg, n_neg),
        build_row("1", *pos, n_pos),
        build_row(
            "accuracy", null, null, _safe_divide(F.count_if(predicted == label), n), n
        ),
        build_row("macro avg", *((x + y) / 2 for x, y in zip(neg, pos)), n),
        build_row(
            "weighted avg",
            *(_safe_divide(x * n_neg + y * n_pos, n) for x, y in zip(neg, pos)),
            n,
        ),
    )
    return (
        scored.groupBy(*groups)
        .agg(report_rows.alias("lines"))
        .select(*groups, F.inline("lines"))
    )


def approval_totals(scored: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """For each allowed ``threshold_pct``, sum each measure over rows with ``pd`` below it and over all rows.

    Each row is assigned only to the lowest threshold that approves it, then a running total is taken over the
    small aggregated result. The output columns are ``<measure>`` and ``all_<measure>``.
    """
    min_pct = THRESHOLD_PERCENTS[0]
    overflow_pct = THRESHOLD_PERCENTS[-1] + 1
    # Multiplying by 100 may round a pd across a threshold, so check the nearest one with the approval rule itself.
    nearest_pct = F.rint(F.col("pd") * 100).cast("int")
    first_approving_pct = F.when(
        F.col("pd") < nearest_pct / 100, nearest_pct
    ).otherwise(nearest_pct + 1)
    binned_df = scored.select(
        F.greatest(first_approving_pct, F.lit(min_pct)).alias("threshold_pct"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    thresholds_df = scored.sparkSession.range(min_pct, overflow_pct, numPartitions=1)
    totals_df = (
        binned_df.union(
            thresholds_df.select(F.col("id").cast("int"), *(F.lit(0) for _ in measures))
        )
        .groupBy("threshold_pct")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    cumulative_df = totals_df.select(
        "threshold_pct",
        *(
            F.sum(name).over(Window.orderBy("threshold_pct")).alias(name)
            for name in measures
        ),
        *(
            F.sum(name).over(Window.partitionBy()).alias(f"all_{name}")
            for name in measures
        ),
    )
    return cumulative_df.filter(F.col("threshold_pct") < overflow_pct)


def _counts_by_score(scored: DataFrame, groups: Sequence[str]) -> Ranges:
    """Count ``positives`` and ``negatives`` per distinct score, range-partitioned by group and descending score."""
    return Ranges.cut(
        scored.groupBy(*groups, "score").agg(*_class_counts()), groups, F.desc("score")
    )


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == label).alias(name)
        for name, label in _CLASSES.items()
    ]


def _auc_aggregates() -> list[Column]:
    """Build the count and AUC aggregates over per-score or per-bin class counts.

    Average precision is not interpolated, since that would overstate model performance.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    concordant_pairs = F.sum(negatives * (F.col("running_positives") - positives / 2))
    return [
        F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("n"),
        F.coalesce(F.sum(positives), F.lit(0)).alias("n_positive"),
        F.try_divide(concordant_pairs, _pair_count()).alias("roc_auc"),
        F.when(
            _pair_count() > 0,
            F.sum(positives * _cumulative_precision()) / F.sum(positives),
        ).alias("pr_auc"),
    ]


def _binning_error_bounds(window: WindowSpec) -> tuple[Column, Column]:
    """Return upper bounds on the ROC-AUC and average precision error caused by the unknown order within a bin."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    weight = F.when(
        F.col("low") < F.col("high"),
        _safe_divide(positives, F.sum(positives).over(window)),
    )
    # Precision at a positive is highest if it ranks after only the bin's positives, lowest if after only its negatives.
    max_precision = F.try_divide(
        true_positives, true_positives + false_positives - negatives
    )
    min_true_positives = true_positives - positives + 1
    min_precision = min_true_positives / (min_true_positives + false_positives)
    return _safe_divide(
        weight * negatives / 2, F.sum(negatives).over(window)
    ), weight * (max_precision - min_precision)


def _pair_count() -> Column:
    """Count positive-negative pairs, as a double to avoid bigint overflow."""
    return F.sum("positives").cast("double") * F.sum("negatives")


def _cumulative_precision() -> Column:
    return F.col("running_positives") / (
        F.col("running_positives") + F.col("running_negatives")
    )


def _f1(true_positives: Column, n_predicted: Column, support: Column) -> Column:
    return _safe_divide(2 * true_positives, n_predicted + support)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
