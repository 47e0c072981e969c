"""Standalone cleaning steps that fit and transform the same DataFrame, for use with ``DataFrame.transform``.

``fitting.fit_preparation`` is equivalent to the full chain, needs fewer scans, and can be applied to other DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.functions import sql
from creditloom.operators.categories import (
    UNKNOWN,
    category_counts,
    modes,
    category_ordinal,
)
from creditloom.operators.codebook import Codebook, code_column
from creditloom.operators.columns import numeric_columns, text_columns
from creditloom.operators.profiling import (
    MAX_MISSING_RATIO,
    moments,
    profile_completeness,
)
from creditloom.operators.quantiles import exact_quantiles
from creditloom.operators.recipes import (
    CLIP_QUANTILES,
    FIXED_ORDINAL_MAPPINGS,
    OrdinalMapping,
    VarianceFilter,
)
from creditloom.session import run_concurrently
from creditloom.sources.schemas import ID_COLUMNS, LABEL, OUTCOME_COLUMNS
from creditloom.sources.storage import materialize


def drop_outcome_columns(df: DataFrame) -> DataFrame:
    """Drop any columns that are only known after loan origination. Derive the label before calling this."""
    return df.drop(*OUTCOME_COLUMNS)


def drop_sparse_columns(
    df: DataFrame, max_missing_ratio: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Drop columns that are entirely missing or whose missing ratio exceeds ``max_missing_ratio``."""
    sparse = profile_completeness(df).filter(
        (F.col("n_present") == 0) | (F.col("missing_ratio") > max_missing_ratio)
    )
    return df.drop(*(row.column_name for row in sparse.collect()))


def drop_flat_columns(df: DataFrame, variance_filter: VarianceFilter) -> DataFrame:
    """Drop low-variance numeric columns. ID columns and the label are always kept."""
    stats = (
        moments(df, numeric_columns(df, (*ID_COLUMNS, LABEL))).filter("n > 0").collect()
    )
    return df.drop(
        *(
            c.column_name
            for c in stats
            if variance_filter.drops(c.column_name, c.population_variance, c.n)
        )
    )


def impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in ``columns`` and record the number imputed per row in ``n_filled``.

    Numeric columns are cast to double and filled with their exact median. String columns are filled with their
    mode, or "Unknown" if entirely null. A numeric column with no values stays null.
    """
    selected = df.selectExpr(*map(sql.quoted, columns))
    medians, mode_rows = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(selected, numeric_columns(selected), [0.5]),
        modes(category_counts(selected, text_columns(selected))).collect,
    )
    fills = {
        column: (sql.as_double(column), median) for column, (median,) in medians.items()
    }
    fills |= {
        row.feature: (
            sql.quoted(row.feature),
            UNKNOWN if row.mode is None else row.mode,
        )
        for row in mode_rows
    }
    null_conditions = [
        f"{expr} IS NULL" for expr, fill in fills.values() if fill is not None
    ]
    imputed_exprs = {
        column: f"coalesce({expr}, {sql.literal(fill)})"
        for column, (expr, fill) in fills.items()
    }
    return _replace(df, imputed_exprs | {"n_filled": _count_true_sql(null_conditions)})


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: tuple[float, float] = CLIP_QUANTILES,
) -> DataFrame:
    """Clip ``columns`` to two exact quantiles and record the number of clipped values per row in ``n_clipped``."""
    bounds = exact_quantiles(df, columns, quantiles)
    clipped_exprs = {
        column: sql.clip(sql.as_double(column), *bounds[column]) for column in columns
    }
    clip_conditions = [
        f"{expr} <> {sql.as_double(column)}" for column, expr in clipped_exprs.items()
    ]
    return _replace(df, clipped_exprs | {"n_clipped": _count_true_sql(clip_conditions)})


def frequency_encode(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Encode each category as its relative frequency among the column's non-null values. Nulls are preserved."""
    # Most free-text values occur only once, so omit them from the lookup table and default unmatched counts to 1.
    counts = materialize(
        category_counts(df, columns).filter("n > 1 OR category IS NULL")
    )
    repeated = counts.filter("category IS NOT NULL").selectExpr(
        "feature", "category", "double(n) AS code"
    )
    row_count, null_counts, codebook = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: dict(
            counts.filter("category IS NULL").select("feature", "n").collect()
        ),
        lambda: Codebook.measure(repeated),
    )
    frequency_exprs = {
        column: f"IF({sql.quoted(column)} IS NULL, NULL, "
        f"try_divide(coalesce({sql.quoted(code_column(column))}, 1), {row_count - null_counts.get(column, 0)}))"
        for column in columns
    }
    return _replace(codebook.attach(df, columns, row_id), frequency_exprs).selectExpr(
        *map(sql.quoted, df.columns)
    )


def rank_encode(
    df: DataFrame, columns: Sequence[str], row_id: str, most_categories: int = 1_000_000
) -> DataFrame:
    """Encode each category as its zero-based index in the column's sorted distinct values. Nulls are preserved."""
    categories = materialize(
        category_counts(df, columns).filter("category IS NOT NULL")
    )
    if categories.count() > most_categories:
        raise InvalidSettingError(
            f"one task ranks at most {most_categories} values; encode free text by frequency"
        )
    codebook = Codebook.measure(
        materialize(categories.withColumn("code", category_ordinal()))
    )
    rank_exprs = {column: sql.quoted(code_column(column)) for column in columns}
    return _replace(codebook.attach(df, columns, row_id), rank_exprs).selectExpr(
        *map(sql.quoted, df.columns)
    )


def scale_encode(
    df: DataFrame, scales: Mapping[str, OrdinalMapping] = FIXED_ORDINAL_MAPPINGS
) -> DataFrame:
    """Ordinal-encode each column that has a mapping in ``scales``. Nulls are treated as unmapped categories."""
    return _replace(
        df,
        {
            name: scales[name].step_of(sql.quoted(name))
            for name in df.columns
            if name in scales
        },
    )


def _count_true_sql(conditions: Sequence[str]) -> str:
    return " + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0"


def _replace(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    exprs = {column: sql.quoted(column) for column in df.columns} | exprs
    return df.selectExpr(
        *(f"{expr} AS {sql.quoted(column)}" for column, expr in exprs.items())
    )
