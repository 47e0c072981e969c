"""Column profiling for wide tables, with column selection and downcasting based on the results."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.columns import melt_numbers, numeric_columns
from creditloom.operators.ordering import top_k
from creditloom.operators.quantiles import exact_quantiles
from creditloom.sources.schemas import ID_COLUMNS, OUTCOME_COLUMNS
from creditloom.sources.tables import create_small_dataframe

MAX_MISSING_RATIO = 0.5
MIN_VARIANCE = 0.01

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_FLOAT_MAX = 3.4028234663852886e38


def profile_completeness(df: DataFrame, unread: Collection[str] = ()) -> DataFrame:
    """Compute completeness statistics, with one row per input column.

    Returns ``column_name``, ``position``, ``data_type``, ``n_rows``, ``n_present`` and ``missing_ratio``. The last
    two are null for the columns in ``unread``, which are not scanned.
    """
    count_exprs = ", ".join(
        "NULL" if name in unread else f"count({sql.value_or_null(name, dtype)})"
        for name, dtype in df.dtypes
    )
    names, dtypes = zip(*df.dtypes)
    return (
        df.selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (slot, n_present)")
        .selectExpr(
            f"{sql.literal(names)}[slot] AS column_name",
            "slot + 1 AS position",
            f"{sql.literal(dtypes)}[slot] AS data_type",
            "n_rows",
            "n_present",
            "try_divide(n_rows - n_present, n_rows) AS missing_ratio",
        )
    )


def top_missing_columns(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` columns with the most missing values, excluding complete columns."""
    incomplete_df = profile_completeness(df).filter("n_present < n_rows")
    missing_df = incomplete_df.selectExpr(
        "column_name",
        "n_rows - n_present AS n_missing",
        "100 * missing_ratio AS missing_pct",
    )
    return top_k(missing_df, k, F.desc("n_missing"), "column_name")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population and sample variance, min and max, with one row per numeric column."""
    stats_df = (
        melt_numbers(df, columns)
        .groupBy("slot")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr(
                "IF(min(value) = max(value), 0D, var_pop(value)) AS population_variance"
            ),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return names_df.join(stats_df, "slot", "left").selectExpr(
        "column_name",
        "coalesce(n, 0) AS n",
        "mean",
        "population_variance",
        "try_divide(population_variance * n, n - 1) AS sample_variance",
        "min_value",
        "max_value",
    )


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the min and max of each column, omitting columns with no values."""
    min_max_rows = (
        melt_numbers(df, columns)
        .groupBy("slot")
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    return {columns[index]: (low, high) for index, low, high in sorted(min_max_rows)}


def describe(df: DataFrame, unmeasured: Collection[str] = ()) -> DataFrame:
    """Summarize the data type and missing values of every column.

    Numeric columns not listed in ``unmeasured`` also get moments and exact quartiles.
    """
    numeric_cols = numeric_columns(df, unmeasured)
    quartiles_df = create_small_dataframe(
        df.sparkSession,
        [
            (column, *values)
            for column, values in exact_quantiles(
                df, numeric_cols, (0.25, 0.5, 0.75)
            ).items()
        ],
        "column_name string, q25 double, median double, q75 double",
    )
    stats_df = moments(df, numeric_cols).join(quartiles_df, "column_name")
    profile_df = profile_completeness(df, unread=numeric_cols).join(
        stats_df, "column_name", "left"
    )
    return profile_df.selectExpr(
        "column_name",
        "position",
        "data_type",
        "n_rows",
        "coalesce(n_present, n) AS n_present",
        "100 * try_divide(n_rows - coalesce(n_present, n), n_rows) AS missing_pct",
        "mean",
        "sqrt(sample_variance) AS std",
        "min_value",
        "q25",
        "median",
        "q75",
        "max_value",
    )


def classify_columns(
    df: DataFrame, max_missing_ratio: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Classify each column for feature selection as "id", "leakage", "all_null", "sparse" or "keep"."""
    name = F.col("column_name")
    classification = (
        F.when(name.isin(*ID_COLUMNS), "id")
        .when(name.isin(*OUTCOME_COLUMNS), "leakage")
        .when(F.col("n_present") == 0, "all_null")
        .when(F.col("missing_ratio") > max_missing_ratio, "sparse")
        .otherwise("keep")
    )
    kind = F.expr("IF(data_type = 'string', 'text', 'number') AS kind")
    return profile_completeness(df).select(
        name, kind, "missing_ratio", classification.alias("verdict")
    )


def narrowest_type(source_type: str, low: float | None, high: float | None) -> str:
    """Return the smallest type in the same numeric family whose range strictly contains ``low`` and ``high``."""
    if low is None:
        return source_type
    if source_type in _INTEGER_BITS:
        matches = (
            t
            for t, bits in _INTEGER_BITS.items()
            if -(2 ** (bits - 1)) < low and high < 2 ** (bits - 1) - 1
        )
        return next(matches, "bigint")
    return (
        "float"
        if source_type == "double" and -_FLOAT_MAX < low and high < _FLOAT_MAX
        else source_type
    )


def downcast_numeric_columns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast numeric columns to their narrowest types. Return the result and a report with one row per numeric column."""
    dtypes = dict(df.dtypes)
    numeric_cols = numeric_columns(df)
    ranges = value_ranges(df, numeric_cols)
    report = []
    for column in numeric_cols:
        low, high = ranges.get(column, (None, None))
        report.append(
            (
                column,
                dtypes[column],
                low,
                high,
                narrowest_type(dtypes[column], low, high),
            )
        )
    dtypes.update((column, target_type) for column, *_, target_type in report)
    downcast_df = df.selectExpr(
        *(
            f"CAST({sql.quoted(c)} AS {dtype}) AS {sql.quoted(c)}"
            for c, dtype in dtypes.items()
        )
    )
    schema = "column_name string, source_type string, min_value double, max_value double, narrow_type string"
    return downcast_df, create_small_dataframe(df.sparkSession, report, schema)
