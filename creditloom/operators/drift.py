"""Measure drift between two datasets using the population stability index (PSI)."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.columns import melt_numbers, slot_name_sql
from creditloom.operators.quantiles import order_statistics
from creditloom.sources.tables import create_small_dataframe


def population_stability(
    base: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    discrete: Collection[str] = (),
    bins: int = 10,
) -> DataFrame:
    """Compute ``base_mean``, ``current_mean``, ``n_bins`` and ``psi`` for each ``feature``.

    ``discrete`` columns get one bin per value. Other columns are binned at the exact quantiles of ``base``, with
    inclusive upper edges. Bin counts in both datasets are smoothed by adding 0.5 so that empty bins have a non-zero
    proportion. Returns no rows if either input is empty.
    """
    base_count = base.count()
    continuous = [column for column in columns if column not in discrete]
    ranks = [math.ceil(i * base_count / bins) - 1 for i in range(1, bins)]
    order_stats = order_statistics(
        base, continuous, ranks=dict.fromkeys(continuous, ranks)
    )
    bin_edges = {
        columns.index(column): sorted(set(order_stats[column].at_rank.values()))
        for column in continuous
    }
    bin_exprs = (
        f"IF(slot = {slot}, {' + '.join(f'int(value > {sql.literal(edge)})' for edge in edges) or 0}, NULL)"
        for slot, edges in bin_edges.items()
    )
    melted = melt_numbers(base, columns, keep=["true AS is_base"]).union(
        melt_numbers(current, columns, keep=["false"])
    )
    binned = melted.selectExpr(
        "slot",
        f"coalesce({', '.join([*bin_exprs, 'value'])}) AS bin",
        "is_base",
        "value",
    )
    all_bins = [
        (slot, float(i), None, None)
        for slot, edges in bin_edges.items()
        for i in range(len(edges) + 1)
    ]
    filters = {"base": F.col("is_base"), "current": ~F.col("is_base")}
    bin_stats = (
        binned.union(
            create_small_dataframe(
                base.sparkSession,
                all_bins,
                "slot int, bin double, is_base boolean, value double",
            )
        )
        .groupBy("slot", "bin")
        .agg(
            *(
                F.count_if(condition).alias(f"n_{name}")
                for name, condition in filters.items()
            ),
            *(
                F.sum(F.when(condition, F.col("value"))).alias(f"sum_{name}")
                for name, condition in filters.items()
            ),
        )
    )
    smoothed_counts = (F.col(f"n_{name}") + 0.5 for name in filters)
    base_fraction, current_fraction = (
        n / F.sum(n).over(Window.partitionBy("slot")) for n in smoothed_counts
    )
    return (
        bin_stats.withColumn(
            "term",
            (current_fraction - base_fraction)
            * F.log(current_fraction / base_fraction),
        )
        .groupBy(F.expr(slot_name_sql(columns)).alias("feature"))
        .agg(
            *(
                F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}")).alias(
                    f"{name}_mean"
                )
                for name in filters
            ),
            F.count("*").cast("int").alias("n_bins"),
            F.sum("term").alias("psi"),
        )
        .dropna()
    )
