"""Select columns by type, and unpivot columns to long format so that one aggregation covers them all."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from creditloom.functions import sql


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return df.selectExpr(
        *(
            f"{sql.value_or_null(name, dtype)} AS {sql.quoted(name)}"
            for name, dtype in df.dtypes
        )
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``slot`` (index in ``columns``) and ``value`` (double), dropping nulls and NaNs."""
    melted = df.selectExpr(
        *keep, f"posexplode({sql.as_double_array(columns)}) AS (slot, value)"
    )
    return melted.filter("value IS NOT NULL AND NOT isnan(value)")


def slot_name_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps the ``slot`` index to its column name."""
    return f"CAST({sql.literal(columns)}[slot] AS STRING)"


def melt_text(
    df: DataFrame, columns: Sequence[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot string columns to ``feature`` (column name) and ``category`` (value), keeping nulls."""
    columns_sql = ", ".join(map(sql.quoted, columns))
    output_exprs = [f"{slot_name_sql(columns)} AS feature", "category"]
    melted = df.selectExpr(
        *keep,
        f"posexplode(CAST(array({columns_sql}) AS ARRAY<STRING>)) AS (slot, category)",
    )
    return melted.selectExpr(*keep, *output_exprs)
