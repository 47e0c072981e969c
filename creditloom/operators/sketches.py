"""Single-pass estimates using mergeable sketches, for loan books too large to profile exactly.

Sketches are bounded in size, so each task's shuffle output stays bounded regardless of its input size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.columns import melt_numbers, melt_text
from creditloom.sources.tables import create_small_dataframe


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    sketch_size: int = 10_000,
) -> DataFrame:
    """Return a KLL quantile ``estimate`` per column and ``pct``, with each column's exact value count ``n``.

    At the default sketch size, the rank standard error is about 0.01% of n, so a 0.1% tolerance is about eight
    standard errors.
    """
    probabilities = sql.literal([percentile / 100 for percentile in percentiles])
    quantiles_expr = f"kll_sketch_get_quantile_double(kll_sketch_agg_double(value, {sketch_size}), {probabilities}) AS estimates"
    estimates = (
        melt_numbers(df, columns)
        .groupBy("slot")
        .agg(F.expr("count(*) AS n"), F.expr(quantiles_expr))
    )
    columns_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return (
        columns_df.join(estimates, "slot", "left")
        .selectExpr("*", f"posexplode({sql.literal(percentiles)}) AS (place, pct)")
        .selectExpr(
            "column_name", "pct", "coalesce(n, 0) AS n", "estimates[place] AS estimate"
        )
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Estimate each string column's distinct count with HyperLogLog (standard error below 1% at default precision)."""
    # Hash the values first: the sketch ignores empty strings, but they count as a distinct value here.
    sketch = F.hll_sketch_agg(F.xxhash64("category"), precision)
    by_column = (
        melt_text(df, columns)
        .filter("category IS NOT NULL")
        .groupBy(F.col("feature").alias("column_name"))
    )
    estimates = by_column.agg(
        F.count("*").alias("n_present"),
        F.hll_sketch_estimate(sketch).alias("estimated_distinct"),
    )
    columns_df = create_small_dataframe(
        df.sparkSession, zip(columns), "column_name string"
    )
    return columns_df.join(estimates, "column_name", "left").fillna(0)


def estimate_frequent(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the frequent categories of each column with their estimated counts.

    Includes every category with at least ``min_share`` of the non-null values, and none with less than half that.
    The frequent-items sketch is sized to keep the frequency error below ``min_share / 5``.
    """
    k = round(2 / min_share)
    max_items_tracked = round(20 / min_share)
    estimates = (
        melt_text(df, columns)
        .filter("category IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS n_present"),
            F.expr(f"approx_top_k(category, {k}, {max_items_tracked}) AS items"),
        )
    )
    items = estimates.selectExpr(
        "feature", "inline(items) AS (category, estimate)", "n_present"
    )
    return items.filter(F.col("estimate") >= 0.75 * min_share * F.col("n_present"))
