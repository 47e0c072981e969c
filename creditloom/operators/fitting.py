"""Fit a preprocessing recipe to a loan dataset.

A recipe's steps depend on each other, but running them sequentially would scan the data once per step and join
string columns that are later dropped. Instead, statistics for later steps are derived from those of the raw
values: clipping bounds from order statistics, and a text feature's codes, median and variance from category counts.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.categories import category_counts, modes, category_ordinal
from creditloom.operators.codebook import Codebook
from creditloom.operators.columns import numeric_columns, text_columns
from creditloom.operators.features import with_ratios
from creditloom.operators.preparation import NUMBER, TEXT, Feature, Preparation
from creditloom.operators.profiling import moments
from creditloom.operators.quantiles import (
    OrderStatistics,
    interpolate,
    order_statistics,
)
from creditloom.operators.recipes import Recipe, OrdinalMapping
from creditloom.session import run_concurrently
from creditloom.sources.schemas import (
    BOOKKEEPING_COLUMNS,
    ID_COLUMNS,
    LABEL,
    OUTCOME_COLUMNS,
)
from creditloom.sources.storage import materialize
from creditloom.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)


def candidate_features(loans: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the raw candidate features: add the recipe's ratios and drop ID, outcome and metadata columns."""
    return with_ratios(loans, recipe.ratios).drop(
        *ID_COLUMNS, *OUTCOME_COLUMNS, *BOOKKEEPING_COLUMNS, LABEL, "split"
    )


def fit_preparation(loans: DataFrame, recipe: Recipe) -> Preparation:
    """Fit ``recipe`` on ``loans``. Pass only the training set to avoid leaking holdout data into the statistics."""
    candidates = candidate_features(loans, recipe)
    text_cols = text_columns(candidates)
    # Find sparse string columns first to avoid shuffling long descriptions that would be dropped anyway.
    row_count, *non_null_counts = candidates.selectExpr(
        "count(*)", *(f"count({sql.quoted(column)})" for column in text_cols)
    ).first()
    dense_text_cols = [
        column
        for column, n in zip(text_cols, non_null_counts)
        if not recipe.is_sparse(n, row_count)
    ]
    numeric_features, text_preparation = run_concurrently(
        loans.sparkSession,
        lambda: _fit_numeric_features(candidates, row_count, recipe),
        lambda: _fit_text_features(candidates, dense_text_cols, row_count, recipe),
    )
    fitted = {
        feature.name: feature
        for feature in (*numeric_features, *text_preparation.features)
    }
    dropped = [column for column in candidates.columns if column not in fitted]
    log.info(
        "fitted %d features on %d loans, and dropped %s",
        len(fitted),
        row_count,
        ", ".join(dropped) or "none",
    )
    return replace(
        text_preparation,
        features=tuple(
            fitted[column] for column in candidates.columns if column in fitted
        ),
    )


def _fit_numeric_features(
    loans: DataFrame, row_count: int, recipe: Recipe
) -> list[Feature]:
    # Imputed medians sort into the middle, so each original value keeps its rank from either the bottom or the top.
    positions = [quantile * (row_count - 1) for quantile in recipe.clip_quantiles]
    ascending_ranks = [
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    ]
    clip_ranks = dict.fromkeys(
        recipe.clipped, ascending_ranks + [rank - row_count for rank in ascending_ranks]
    )
    features = []
    for column, raw_stats in order_statistics(
        loans, numeric_columns(loans), [0.5], clip_ranks
    ).items():
        if not recipe.is_sparse(raw_stats.n, row_count):
            bounds = [
                _imputed_quantile(raw_stats, row_count, q)
                for q in recipe.clip_quantiles
                if column in recipe.clipped
            ]
            features.append(Feature(column, NUMBER, raw_stats.quantile(0.5), *bounds))
    if not (recipe.variance_filter and features):
        return features
    cleaned = loans.selectExpr(
        *(f"{feature.cleaned()} AS {sql.quoted(feature.name)}" for feature in features)
    )
    variances = dict(
        moments(cleaned, cleaned.columns)
        .select("column_name", "population_variance")
        .collect()
    )
    return [
        feature
        for feature in features
        if not recipe.is_flat(feature.name, variances[feature.name], row_count)
    ]


def _imputed_quantile(
    raw_stats: OrderStatistics, row_count: int, probability: float
) -> float:
    """Compute a quantile over the column's ``row_count`` values after median imputation."""
    median = raw_stats.quantile(0.5)
    n_imputed = row_count - raw_stats.n

    def value_at(rank: int) -> float:
        if rank < raw_stats.n and raw_stats.at_rank[rank] < median:
            return raw_stats.at_rank[rank]
        return (
            max(median, raw_stats.at_rank[rank - n_imputed])
            if rank >= n_imputed
            else median
        )

    return interpolate(value_at, row_count, probability)


def _fit_text_features(
    loans: DataFrame, columns: Sequence[str], row_count: int, recipe: Recipe
) -> Preparation:
    counts = materialize(category_counts(loans, columns))
    feature_modes = {row.feature: row for row in modes(counts).collect()}
    codes = _category_codes(counts, feature_modes, row_count, recipe)
    summaries, codebook = run_concurrently(
        loans.sparkSession,
        _code_summaries(codes, row_count).collect,
        lambda: Codebook.measure(codes),
    )
    selected_summaries = [
        row
        for row in summaries
        if not recipe.is_flat(row.feature, row.variance, row_count)
    ]
    features = tuple(
        Feature(
            row.feature,
            TEXT,
            row.median,
            default_category=feature_modes[row.feature].mode,
            unseen_value=(
                float(recipe.scales[row.feature].otherwise)
                if row.feature in recipe.scales
                else None
            ),
        )
        for row in selected_summaries
    )
    default_codes = {row.feature: row.mode_code for row in selected_summaries}
    return Preparation(
        features, codebook.restricted_to(list(default_codes)), default_codes
    )


def _category_codes(
    counts: DataFrame, feature_modes: Mapping[str, Row], row_count: int, recipe: Recipe
) -> DataFrame:
    """Return each category's post-imputation count ``n``, ``is_mode`` flag and ``code`` under the recipe's encoding."""
    mode = sql.lookup(
        {name: row.mode for name, row in feature_modes.items()}, "feature", "string"
    )
    n_missing = sql.lookup(
        {name: row.n_missing for name, row in feature_modes.items()},
        "feature",
        "bigint",
    )
    imputed_counts = counts.filter("category IS NOT NULL").selectExpr(
        "feature",
        "category",
        f"n + IF(category = {mode}, {n_missing}, 0) AS n",
        f"category = {mode} AS is_mode",
    )
    is_ranked = sql.is_in("feature", recipe.ranked)
    has_mapping = sql.is_in("feature", recipe.scales)
    codes = imputed_counts.filter(f"NOT ({is_ranked} OR {has_mapping})").withColumn(
        "code", F.col("n") / row_count
    )
    if recipe.ranked:
        codes = codes.union(
            imputed_counts.filter(is_ranked).withColumn("code", category_ordinal())
        )
    if mappings := {
        name: mapping
        for name, mapping in recipe.scales.items()
        if name in feature_modes
    }:
        codes = codes.union(
            _ordinal_codes(imputed_counts.filter(has_mapping), mappings)
        )
    return codes


def _ordinal_codes(
    counts: DataFrame, mappings: Mapping[str, OrdinalMapping]
) -> DataFrame:
    """Ordinal-encode the observed categories, and add any mapped categories that are absent from the data."""
    level_rows = [
        (name, category, 0, False)
        for name, mapping in mappings.items()
        for category in mapping.steps
    ]
    all_levels = create_small_dataframe(
        counts.sparkSession,
        level_rows,
        "feature string, category string, n bigint, is_mode boolean",
    )
    by_category = counts.union(all_levels).groupBy("feature", "category")
    cases = " ".join(
        f"WHEN {sql.literal(name)} THEN {mapping.step_of('category')}"
        for name, mapping in mappings.items()
    )
    return by_category.agg(
        F.expr("sum(n) AS n"), F.expr("max(is_mode) AS is_mode")
    ).selectExpr("*", f"CASE feature {cases} END AS code")


def _code_summaries(codes: DataFrame, row_count: int) -> DataFrame:
    """Compute each feature's ``median``, population ``variance`` and ``mode_code`` after encoding.

    Categories with equal counts share a frequency, so even free text has at most sqrt(2 * row_count) distinct codes.
    """
    n = F.col("n")
    code = F.col("code")
    window = Window.partitionBy("feature")
    code_counts = codes.groupBy("feature", "code").agg(
        F.sum(n).alias("n"), F.max("is_mode").alias("is_mode")
    )
    cumulative = code_counts.withColumns(
        {
            "up_to": F.sum(n).over(window.orderBy(code)),
            "deviation": code - F.sum(n * code).over(window) / row_count,
        }
    )
    lower, upper = (
        F.min(F.when(F.col("up_to") > rank, code))
        for rank in ((row_count - 1) // 2, row_count // 2)
    )
    return cumulative.groupBy("feature").agg(
        ((lower + upper) / 2).alias("median"),
        (F.sum(n * F.col("deviation") ** 2) / row_count).alias("variance"),
        F.max(F.when(F.col("is_mode"), code)).alias("mode_code"),
    )
