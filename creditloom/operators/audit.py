"""Model input auditing: which values were provided and which were imputed, clipped or defaulted in preprocessing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.categories import category_counts
from creditloom.operators.codebook import code_column
from creditloom.operators.columns import melt_numbers, slot_name_sql
from creditloom.operators.preparation import NUMBER, Feature, Preparation


def trace_inputs(
    df: DataFrame,
    preparation: Preparation,
    id_col: str,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per id and ``feature``, with the model's input ``value`` and its ``origin``.

    The origin is "absent" (missing column), "filled" (imputed), "unseen" (unknown category), "clipped" or "given".
    """
    features = preparation.features
    inputs_df = preparation.with_inputs(df, id_col, defaults)
    has_column = [feature.name in inputs_df.columns for feature in features]
    raw_sql = ", ".join(
        _raw_value_sql(feature) if present else "double(NULL)"
        for feature, present in zip(features, has_column)
    )
    origin_sql = f"""CASE
        WHEN NOT {sql.literal(has_column)}[slot] THEN 'absent'
        WHEN value IS NULL THEN 'filled'
        WHEN isnan(value) THEN 'unseen'
        WHEN {" OR ".join(_limit_checks_sql(features))} THEN 'clipped'
        ELSE 'given' END"""
    return (
        inputs_df.selectExpr(
            id_col, preparation.vector_of(inputs_df), f"array({raw_sql}) AS raw"
        )
        .selectExpr(id_col, "features", "posexplode(raw) AS (slot, value)")
        .selectExpr(
            id_col,
            f"{slot_name_sql(preparation.names)} AS feature",
            "features[slot] AS value",
            f"{origin_sql} AS origin",
        )
    )


def audit_inputs(
    df: DataFrame, preparation: Preparation, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Count absent, missing, unseen and out-of-range values, and distinct unseen categories, per feature.

    Categories are aggregated before the codebook lookup to avoid a row-level join.
    """
    inputs_df = preparation.with_raw_inputs(df, defaults)
    n_rows = df.count()
    present = [
        feature for feature in preparation.features if feature.name in inputs_df.columns
    ]
    numeric_df = _count_numeric_inputs(
        inputs_df, [feature for feature in present if feature.kind == NUMBER]
    )
    text_df = _count_text_inputs(
        inputs_df,
        [feature.name for feature in present if feature.kind != NUMBER],
        preparation,
    )
    counts_df = numeric_df.unionByName(text_df, allowMissingColumns=True)
    n_provided_sql = f"IF({sql.is_in('feature', (feature.name for feature in present))}, {n_rows}L, 0L)"
    audit_df = (
        preparation.describe()
        .select("feature")
        .join(counts_df, "feature", "left")
        .fillna(0)
    )
    return audit_df.selectExpr(
        "feature",
        f"{n_rows}L AS n_rows",
        f"{n_rows} - {n_provided_sql} AS n_absent",
        f"{n_provided_sql} - n_present AS n_missing",
        "n_unseen",
        "n_unseen_values",
        "n_below",
        "n_above",
    )


def _raw_value_sql(feature: Feature) -> str:
    """Build SQL for an input before imputation and clipping. Categories map to their code, or NaN if unseen."""
    if feature.kind == NUMBER:
        return sql.as_double(feature.name)
    code_sql = f"coalesce({sql.quoted(code_column(feature.name))}, double('NaN'))"
    return f"IF({sql.quoted(feature.name)} IS NULL, NULL, {code_sql})"


def _limit_checks_sql(features: Sequence[Feature]) -> tuple[str, str]:
    """Build SQL predicates for ``value`` being below and above the limits of the feature at index ``slot``."""
    lower = [feature.lower_limit for feature in features]
    upper = [feature.upper_limit for feature in features]
    return f"value < {sql.literal(lower)}[slot]", f"value > {sql.literal(upper)}[slot]"


def _count_numeric_inputs(
    inputs_df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    names, (is_below, is_above) = [
        feature.name for feature in features
    ], _limit_checks_sql(features)
    by_slot = melt_numbers(inputs_df, names).groupBy("slot")
    counts_df = by_slot.agg(
        F.expr("count(*) AS n_present"),
        F.expr(f"count_if({is_below}) AS n_below"),
        F.expr(f"count_if({is_above}) AS n_above"),
    )
    return counts_df.selectExpr(f"{slot_name_sql(names)} AS feature", "* EXCEPT (slot)")


def _count_text_inputs(
    inputs_df: DataFrame, names: Sequence[str], preparation: Preparation
) -> DataFrame:
    counts_df = category_counts(inputs_df, names).filter("category IS NOT NULL")
    codebook_df = preparation.codebook.table.select("feature", "category", "code")
    joined_df = counts_df.join(codebook_df, ["feature", "category"], "left")
    return joined_df.groupBy("feature").agg(
        F.expr("sum(n) AS n_present"),
        F.expr("sum(IF(code IS NULL, n, 0)) AS n_unseen"),
        F.expr("count_if(code IS NULL) AS n_unseen_values"),
    )
