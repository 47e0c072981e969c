"""Order-dependent operators that do not require a whole group to fit in one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions import sql
from creditloom.operators.quantiles import order_statistics
from creditloom.session import shuffle_partitions
from creditloom.sources.storage import materialize


@dataclass(frozen=True)
class Ranges:
    """Materialized ``rows`` in evenly sized range partitions, so that a large group spans many tasks.

    The ``slice`` column holds the partition id.
    """

    rows: DataFrame
    groups: Sequence[str]
    order: Column

    @classmethod
    def cut(cls, df: DataFrame, groups: Sequence[str], order: Column) -> "Ranges":
        """Range-partition ``df`` by ``groups`` and then by ``order``, which must be unique within a group."""
        # Materialize because Spark resamples the range bounds each time it executes the plan.
        ranged_df = materialize(
            df.repartitionByRange(*groups, order).withColumn(
                "slice", F.spark_partition_id()
            )
        )
        return cls(ranged_df, groups, order)

    def running_totals(self, count_cols: Sequence[str]) -> DataFrame:
        """Add ``running_<name>`` for each count column: its inclusive cumulative sum within the group.

        Each partition computes a local running sum, offset by the group's total from preceding partitions.
        """
        join_key = F.struct(*self.groups, "slice").alias("part")
        offset_window = (
            Window.partitionBy(*self.groups)
            .orderBy("slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets_df = (
            self.rows.groupBy(*self.groups, "slice")
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .select(
                join_key,
                *(
                    F.sum(name).over(offset_window).alias(f"carried_{name}")
                    for name in count_cols
                ),
            )
            .filter(f"carried_{count_cols[0]} IS NOT NULL")
        )
        window = (
            Window.partitionBy(*self.groups, "slice")
            .orderBy(self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        totals = [
            (F.sum(name).over(window) + F.coalesce(f"carried_{name}", F.lit(0))).alias(
                f"running_{name}"
            )
            for name in count_cols
        ]
        # Hash partitioning on so few slice ids would put several ranges in one task and leave others empty.
        df = self.rows.repartitionById(
            shuffle_partitions(self.rows.sparkSession), "slice"
        ).select("*", join_key)
        # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
        return (
            df.join(F.broadcast(offsets_df), "part", "left")
            .select(*self.rows.columns, *totals)
            .drop("slice")
        )


def position(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number. Use on aggregated rows only, as each ``within`` group runs in a single task."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order))


def top_k(df: DataFrame, k: int, *order: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order`` with their ``position``. Each task emits only its local top k."""
    return df.orderBy(*order).limit(k).withColumn("position", position(*order))


def first_by_id(df: DataFrame, id_column: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ids, with their ``position``. Ids must be unique.

    Unlike ``top_k``, this scales to large n. The cutoff id is computed first so that a filter can be pushed down
    to the Parquet scan, and the rows are then numbered across range partitions.
    """
    cutoff_id = order_statistics(df, [id_column], ranks={id_column: [n]})[
        id_column
    ].at_rank.get(n)
    if cutoff_id is not None:
        # Widen the cutoff because ids beyond 2**53 lose precision when cast to double.
        df = df.filter(
            F.col(id_column)
            <= min(int(cutoff_id + abs(cutoff_id) * 2.0**-52), 2**63 - 1)
        )
    numbered_df = Ranges.cut(
        df.withColumn("rows", F.lit(1)), [], F.col(id_column)
    ).running_totals(["rows"])
    return numbered_df.filter(F.col("running_rows") <= n).selectExpr(
        *df.columns, "int(running_rows) AS position"
    )


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    Unlike a window, an aggregate reduces a hot key to one row per task before the shuffle.
    """
    value_cols = ", ".join(
        sql.quoted(column) for column in df.columns if column not in keys
    )
    latest_row = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(order)})) AS winner"
    )
    return df.groupBy(*keys).agg(latest_row).select(*keys, "winner.*")
