"""Pairwise comparison of the members of arbitrarily large hash buckets.

Each bucket is split into blocks, and a pair of blocks forms a tile. Tiles are bounded in size, distributed across all
tasks, and compared within a task, so a bucket's pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import offsets_to_row_indices, row_sums
from creditloom.llm.tasks import Batches

BLOCK_ROWS = 256

_TILE = ("bucket", "low_block", "high_block")
_SLAB_ROWS = 128
_SALTS = 32
_SALT = f"int(pmod(xxhash64(id), {_SALTS}))"


class Slab(NamedTuple):
    """A submatrix of a batch's pairwise comparison matrix.

    ``rows`` and ``columns`` are both slices of the batch's rows, and ``due`` is a mask of the pairs to compare.
    """

    rows: slice
    columns: slice
    due: np.ndarray

    def pairs(self, mask: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right batch row indices of the pairs selected by both ``due`` and ``mask``."""
        left, right = np.nonzero(self.due & mask)
        return left + self.rows.start, right + self.columns.start


def salt_bitmask() -> Column:
    """Return the aggregate ``salts``: a bitmask with one bit set for each salt used by an ``id`` in the group."""
    return F.expr(f"bit_or(shiftleft(1L, {_SALT})) AS salts")


def salted_join_summary(
    members: DataFrame, summary: DataFrame, key: str = "bucket", how: str = "inner"
) -> DataFrame:
    """Join ``members`` to ``summary`` on a salted ``key``. ``summary`` has one row per key, with its ``salts`` bitmask.

    Each summary row is replicated only for the salts in use, so a skewed key is spread across many tasks at no extra
    cost for small groups.
    """
    replicated = summary.selectExpr(
        "*", f"explode(sequence(0, {_SALTS - 1})) AS salt"
    ).filter("bit_get(salts, salt) = 1")
    return (
        members.withColumn("salt", F.expr(_SALT))
        .join(replicated, [key, "salt"], how)
        .drop("salt", "salts")
    )


def drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Keep the rows whose ``bucket`` has at least two members, and add the bucket's ``size``."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"), salt_bitmask())
    return salted_join_summary(members, sizes.filter("size > 1"))


def block_count(n_members: Column, block_rows: int) -> Column:
    """Return the number of blocks needed to hold ``n_members`` rows."""
    return F.ceil(n_members / block_rows)


def compare_in_tiles(
    members: DataFrame,
    block: Column,
    blocks_met: Column,
    columns: list[str],
    compare: Callable[[pa.RecordBatch, Iterator[Slab]], Batches],
    schema: str,
) -> DataFrame:
    """Compare each member with the first ``blocks_met`` blocks of its ``bucket`` and return the output of ``compare``.

    ``compare`` receives the ``columns`` of a batch of complete tiles, and slabs that mark each candidate pair once.
    """
    replicated = members.select(
        "bucket",
        *columns,
        block.alias("own"),
        F.explode(F.sequence(F.lit(0), blocks_met - 1)),
    )
    tiles = replicated.selectExpr(
        "bucket",
        "least(own, col) AS low_block",
        "greatest(own, col) AS high_block",
        "own > col AS is_high",
        *columns,
    )

    def compare_tiles(batches: Batches) -> Batches:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(batch, _iter_slabs(batch))

    return (
        tiles.repartition(*_TILE)
        .sortWithinPartitions(*_TILE, "is_high")
        .mapInArrow(compare_tiles, schema)
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    is_boundary = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in _TILE], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(batch)]])


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Yield batches of complete tiles, buffering each batch's last tile because it may continue in the next batch."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        last_tile_start = int(_tile_offsets(batch)[-2])
        buffer = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from buffer


def _iter_slabs(batch: pa.RecordBatch) -> Iterator[Slab]:
    offsets = _tile_offsets(batch)
    is_high = batch["is_high"].to_numpy(zero_copy_only=False)
    tile_ids = offsets_to_row_indices(offsets)
    col_ends = offsets[tile_ids + 1]
    is_diagonal = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    col_starts = np.where(
        is_diagonal,
        np.arange(len(batch)) + 1,
        col_ends - row_sums(is_high, offsets)[tile_ids] * ~is_high,
    )
    for start in range(0, len(batch), _SLAB_ROWS):
        rows = slice(start, start + _SLAB_ROWS)
        columns = slice(col_starts[rows].min(), col_ends[rows].max())
        col_indices = np.arange(columns.start, columns.stop)
        yield Slab(
            rows,
            columns,
            (col_indices >= col_starts[rows, None])
            & (col_indices < col_ends[rows, None]),
        )
