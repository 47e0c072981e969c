"""Summary statistics for histograms, density curves and box plots."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.columns import melt_numbers, slot_name_sql
from creditloom.operators.profiling import moments, value_ranges
from creditloom.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
FENCE_IQRS = 1.5

# Density estimation bins values into this many cells per bandwidth, and truncates the kernel at this many
# bandwidths. The combined approximation error is less than 0.2% of the peak density.
_CELLS_PER_BANDWIDTH = 64
_KERNEL_REACH = 9


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count each column's values in ``bins`` equal-width bins from its minimum to its maximum, including empty bins.

    A constant column has all its values in bin 0 and ``is_constant`` set. A column with no values produces no rows.
    """
    ranges = value_ranges(df, columns)
    low, span = _lookup_by_slot(low for low, _ in ranges.values()), _lookup_by_slot(
        high - low for low, high in ranges.values()
    )
    bin_index = F.when(span == 0, 0).otherwise(
        F.least(F.floor((F.col("value") - low) * bins / span), F.lit(bins - 1))
    )
    counts = (
        melt_numbers(df, list(ranges))
        .select("slot", bin_index.cast("int").alias("bin"), F.lit(1).alias("n"))
        .union(_zero_count_grid(df.sparkSession, len(ranges), bins))
        .groupBy("slot", "bin")
        .agg(F.sum("n").alias("n"))
    )
    return counts.select(
        F.expr(slot_name_sql(list(ranges))).alias("feature"),
        "bin",
        (low + F.col("bin") * span / bins).alias("lower_edge"),
        (low + (F.col("bin") + 1) * span / bins).alias("upper_edge"),
        "n",
        (span == 0).alias("is_constant"),
    )


def kernel_densities(
    df: DataFrame, columns: Sequence[str], num_points: int
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on an evenly spaced grid for each non-constant column.

    Values are first binned into narrow cells, and each cell contributes only to grid points within the kernel
    cutoff, so the cost after the first aggregation is nearly independent of the row count.
    """
    stats = moments(df, columns).filter("min_value < max_value").collect()
    names = [row.column_name for row in stats]
    max_index = num_points - 1
    low = _lookup_by_slot(row.min_value for row in stats)
    value_count = _lookup_by_slot(row.n for row in stats)
    span = _lookup_by_slot(row.max_value - row.min_value for row in stats)
    bandwidth = _lookup_by_slot(
        math.sqrt(row.sample_variance) * row.n**-0.2 for row in stats
    )

    value_offset = F.col("value") - low
    cells = (
        melt_numbers(df, names)
        .groupBy(
            "slot",
            F.floor(value_offset / bandwidth * _CELLS_PER_BANDWIDTH).alias("cell"),
        )
        .agg(F.count("*").alias("n"), F.avg(value_offset).alias("centre"))
    )
    centre = F.col("centre")
    point_offset = F.col("point") * span / max_index
    cutoff = _KERNEL_REACH * bandwidth
    first_point = F.greatest(
        F.floor((centre - cutoff) / span * max_index), F.lit(0)
    ).cast("int")
    last_point = F.least(
        F.ceil((centre + cutoff) / span * max_index), F.lit(max_index)
    ).cast("int")
    masses = (
        cells.withColumn("point", F.explode(F.sequence(first_point, last_point)))
        .select(
            "slot",
            "point",
            (
                F.col("n") * F.exp(-(((point_offset - centre) / bandwidth) ** 2) / 2)
            ).alias("mass"),
        )
        .union(_zero_count_grid(df.sparkSession, len(names), num_points))
        .groupBy("slot", "point")
        .agg(F.sum("mass").alias("mass"))
    )
    return masses.select(
        F.expr(slot_name_sql(names)).alias("feature"),
        "point",
        (low + point_offset).alias("x"),
        bandwidth.alias("bandwidth"),
        (F.col("mass") / (value_count * bandwidth * math.sqrt(2 * math.pi))).alias(
            "density"
        ),
    )


def box_plots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each non-empty column."""
    quartiles = {
        name: values
        for name, values in exact_quantiles(df, columns, QUARTILES).items()
        if None not in values
    }
    q1, median, q3 = (
        _lookup_by_slot(values[i] for values in quartiles.values()) for i in range(3)
    )
    value = F.col("value")
    fence_offset = FENCE_IQRS * (q3 - q1)
    inlier = F.when(value.between(q1 - fence_offset, q3 + fence_offset), value)
    by_column = melt_numbers(df, list(quartiles)).groupBy("slot")
    return by_column.agg(
        F.expr(slot_name_sql(list(quartiles))).alias("feature"),
        F.count("*").alias("n"),
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        F.count_if(value < q1 - fence_offset).alias("n_low"),
        F.count_if(value > q3 + fence_offset).alias("n_high"),
    ).drop("slot")


def summarize_upper_outliers(df: DataFrame, column: str) -> DataFrame:
    """Summarize a column's upper outliers in one row using the IQR rule. The percentage is relative to all rows."""
    q1, q3, p99 = (
        F.lit(q).cast("double")
        for q in exact_quantiles(df, [column], (0.25, 0.75, 0.99))[column]
    )
    value = F.expr(sql.as_double(column))
    upper_fence = q3 + FENCE_IQRS * (q3 - q1)
    n_outliers = F.count_if(value > upper_fence)
    return df.agg(
        q1.alias("q1"),
        q3.alias("q3"),
        (q3 - q1).alias("iqr"),
        upper_fence.alias("upper_bound"),
        n_outliers.alias("n_outliers"),
        (100 * n_outliers / F.greatest(F.count("*"), F.lit(1))).alias("outlier_pct"),
        F.max(value).alias("max_value"),
        p99.alias("p99"),
    )


def _lookup_by_slot(constants: Iterable[float]) -> Column:
    """Look up the constant for each row's ``slot``, given one constant per melted column."""
    return F.expr(sql.literal(list(constants))).cast("array<double>")[F.col("slot")]


def _zero_count_grid(spark: SparkSession, num_slots: int, grid_size: int) -> DataFrame:
    """Generate a (slot, index, 0) row per slot and grid index so that empty bins or points appear in aggregations."""
    ids = spark.range(0, num_slots * grid_size, numPartitions=1)
    return ids.selectExpr(f"int(id DIV {grid_size})", f"int(id % {grid_size})", "0")
