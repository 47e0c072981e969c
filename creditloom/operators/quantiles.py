"""Exact quantiles for many columns, without sorting or collecting their values.

Spark's exact ``percentile`` holds every distinct value of a column in one task. This module uses iterative
histogram refinement instead. The first scan counts values in coarse bins (cells) to locate each requested rank.
Later scans subdivide only those cells, until each holds a single distinct value. Monetary amounts take two scans
and a trillion distinct doubles take three. Only cell counts are shuffled, even a heavily skewed value reduces to
one count, and the driver collects at most one row per requested rank.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.columns import melt_numbers
from creditloom.sources.tables import create_small_dataframe

SUBDIVISIONS = 65536


@dataclass
class OrderStatistics:
    """A column's value count and its values at selected 0-based ranks in ascending order."""

    n: int = 0
    at_rank: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Return the quantile at a previously requested probability, or None if the column has no values."""
        return (
            interpolate(self.at_rank.__getitem__, self.n, probability)
            if self.n
            else None
        )


class _Cell(NamedTuple):
    """A histogram bin of ``size`` values from ``low`` to ``high``. ``before`` counts the column's smaller values."""

    column: str
    low: float
    high: float
    size: int
    before: int
    ranks: list[int]


def interpolate(value_at: Callable[[int], float], n: int, probability: float) -> float:
    """Return the linearly interpolated quantile of ``n`` sorted values."""
    rank = probability * (n - 1)
    lower = value_at(math.floor(rank))
    upper = value_at(math.ceil(rank))
    return (
        lower if lower == upper else lower + (upper - lower) * (rank - math.floor(rank))
    )


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles at ``probabilities``, ignoring null and NaN."""
    stats = order_statistics(df, columns, probabilities)
    return {
        column: [stats[column].quantile(p) for p in probabilities] for column in columns
    }


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (),
    ranks: Mapping[str, Sequence[int]] | None = None,
    subdivisions: int = SUBDIVISIONS,
) -> dict[str, OrderStatistics]:
    """Find each column's values at the floor and ceiling of rank p * (n - 1) for each p in ``probabilities``.

    ``ranks`` requests additional ranks per column. Negative ranks count from the end, as in Python indexing.
    """
    stats = {column: OrderStatistics() for column in columns}
    if not columns:
        return stats
    n = F.col("n")
    quantile_ranks = F.array(
        *(
            round_fn(float(p) * (n - 1))
            for p in probabilities
            for round_fn in (F.floor, F.ceil)
        )
    )
    extra_ranks = _ranks_for_part([(ranks or {}).get(column, ()) for column in columns])
    all_ranks = F.concat(
        quantile_ranks,
        F.transform(extra_ranks, lambda r: F.when(r < 0, n + r).otherwise(r)),
    )
    cells = []
    for row in _collect_cells_with_ranks(
        melt_numbers(df, columns).withColumnRenamed("slot", "part"),
        _coarse_cell(),
        all_ranks,
    ):
        stats[columns[row.part]].n = row.n
        cells.append(
            _Cell(columns[row.part], row.low, row.high, row.size, row.before, row.ranks)
        )
    while cells:
        for cell in cells:
            if cell.low == cell.high:
                stats[cell.column].at_rank.update(dict.fromkeys(cell.ranks, cell.low))
        cells = _subdivide(
            df, [cell for cell in cells if cell.low < cell.high], subdivisions
        )
    return stats


def _subdivide(df: DataFrame, cells: list[_Cell], subdivisions: int) -> list[_Cell]:
    """Rescan only the columns of ``cells`` and return the sub-cells that contain the requested ranks."""
    if not cells:
        return []
    columns = list(dict.fromkeys(cell.column for cell in cells))
    bounds_df = create_small_dataframe(
        df.sparkSession,
        [
            (index, columns.index(cell.column), cell.low, cell.high, cell.size)
            for index, cell in enumerate(cells)
        ],
        "part int, slot int, low double, high double, size bigint",
    )
    # Each cell lies within one coarse cell. Using that as a join key avoids comparing a value to all cells of its column.
    values_df = melt_numbers(df, columns).withColumn(
        "coarse", F.xxhash64(_coarse_cell())
    )
    bounds_df = bounds_df.withColumn("coarse", F.xxhash64(_coarse_cell("low")))
    # The broadcast side has at most one row per requested rank.
    matched_df = values_df.join(F.broadcast(bounds_df), ["slot", "coarse"]).filter(
        "value >= low AND value <= high"
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    cell_key = F.when(F.col("size") <= subdivisions, value).otherwise(
        F.floor((value - low) / (high - low) * subdivisions)
    )
    relative_ranks = _ranks_for_part(
        [[rank - cell.before for rank in cell.ranks] for cell in cells]
    )
    sub_cells = []
    for row in _collect_cells_with_ranks(matched_df, cell_key, relative_ranks):
        parent = cells[row.part]
        absolute_ranks = [parent.before + rank for rank in row.ranks]
        sub_cells.append(
            _Cell(
                parent.column,
                row.low,
                row.high,
                row.size,
                parent.before + row.before,
                absolute_ranks,
            )
        )
    return sub_cells


def _coarse_cell(column: str = "value") -> Column:
    """Round a value to eight significant bits (Veltkamp splitting), scaling it down first to avoid overflow.

    This preserves order, needs no prior knowledge of the column's range and is robust to heavy tails.
    """
    scaled = F.col(column) * 2.0**-46
    product = scaled * (2.0**45 + 1)
    return F.nanvl(product - (product - scaled), column)


def _ranks_for_part(ranks: Sequence[Sequence[int]]) -> Column:
    return F.expr(sql.literal(ranks)).cast("array<array<bigint>>")[F.col("part")]


def _collect_cells_with_ranks(
    values_df: DataFrame, cell_key: Column, ranks: Column
) -> list[Row]:
    """Count values by ``part`` and ``cell_key``, and collect the cells that contain any of that part's ``ranks``."""
    # Rounded doubles have trailing zero bits and would collide in Spark's hash table. xxhash64 is one-to-one on 64 bits.
    histogram_df = values_df.groupBy("part", F.xxhash64(cell_key).alias("cell")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    size = F.col("size")
    offset = F.col("before")
    window = Window.partitionBy("part")
    offsets_df = histogram_df.withColumns(
        {
            "before": F.sum(size).over(window.orderBy("low")) - size,
            "n": F.sum(size).over(window),
        }
    )
    cells_df = offsets_df.withColumn(
        "ranks", F.filter(ranks, lambda rank: rank.between(offset, offset + size - 1))
    )
    return cells_df.filter(F.size("ranks") > 0).collect()
