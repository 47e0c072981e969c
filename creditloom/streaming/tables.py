"""A Parquet table with exactly-once micro-batch appends and upserts. Use ``read_table`` to read the full table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.sources.storage import (
    BATCH,
    BATCH_ID,
    KEY_MARK,
    SNAPSHOT,
    merge_batches,
    new_version,
    list_versions,
)


@dataclass(frozen=True)
class BatchTable:
    """An idempotent sink that publishes one folder per batch ID and skips batches replayed after a restart.

    If ``keys`` is set, rows are upserted by key. Each batch writes only its own rows, except that a full snapshot is
    written every ``snapshot_every`` batches to bound the number of folders a reader has to merge.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    snapshot_every: int = 50

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. The signature is compatible with ``foreachBatch``."""
        if batch_id in self._batches:
            # The batch is already written, but stateful operators only commit once their output is consumed.
            df.write.format("noop").mode("append").save()
            return
        df = df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        kind = BATCH
        if self.keys and self._batches and batch_id % self.snapshot_every == 0:
            df = merge_batches(df.sparkSession, self._batches, df)
            kind = SNAPSHOT
        for key in self.keys:
            df = df.withMetadata(key, KEY_MARK)
        with new_version(self.spark, self.path, batch_id, kind) as folder:
            df.write.parquet(folder)
        self._batches[batch_id] = folder

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add a batch's deltas to the running totals for each key."""
        stored_df = self.read(before=batch_id).join(
            deltas_df.select(*self.keys), list(self.keys), "left_semi"
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        self.write(
            deltas_df.unionByName(stored_df).groupBy(*self.keys).agg(*sum_exprs),
            batch_id,
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs below ``before`` and to the keys in ``among``."""
        batches = {
            number: folder
            for number, folder in self._batches.items()
            if before is None or number < before
        }
        if not batches:
            return self.spark.read.schema(self.schema).parquet()
        return merge_batches(self.spark, batches, among=among).select(
            *self.schema.names
        )

    @cached_property
    def _batches(self) -> dict[int, str]:
        """Committed folders by batch ID. The listing is cached because each table has a single writer."""
        return list_versions(self.spark, self.path, (BATCH, SNAPSHOT))
