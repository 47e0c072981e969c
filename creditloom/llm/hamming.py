"""Hamming-distance similarity join using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A signature is split into m chunks. If two signatures differ in fewer than m * (e + 1) symbols, then by the pigeonhole
principle some chunk differs in at most e. Each chunk is therefore indexed under every combination of e masked symbols,
which guarantees that every such pair shares a bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.llm.arrays import from_lists, to_lists
from creditloom.llm.tasks import Batches
from creditloom.llm.tiles import (
    BLOCK_ROWS,
    Slab,
    block_count,
    compare_in_tiles,
    drop_singleton_buckets,
    salted_join_summary,
    salt_bitmask,
)
from creditloom.session import shuffle_partitions

NEIGHBOURS_SCHEMA = "id bigint, cell bigint, partners array<bigint>"

# A chunk packs six 8-bit symbols into a long; the upper bits are reserved for the index table id.
_SYMBOLS, _SYMBOL_BITS = 6, 8
_LOW_BITS = 0x7F7F7F7F7F7F
_HIGH_BITS = 0x808080808080


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` chunks, tolerating ``chunk_errors`` mismatched symbols per chunk."""

    chunks: int = 24
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.chunks <= 1024 and 0 <= self.chunk_errors < _SYMBOLS):
            raise InvalidSettingError(
                f"a signature has 1 to 1024 chunks, each with fewer than {_SYMBOLS} errors"
            )

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * _SYMBOLS

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which all pairs are guaranteed to be found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def pack(self, symbols: np.ndarray) -> pa.ListArray:
        """Pack each row of a matrix of byte symbols into a ``signature``: an array of chunks."""
        padded = np.zeros((len(symbols), self.chunks, 8), np.uint8)
        padded[:, :, :_SYMBOLS] = symbols.reshape(len(symbols), self.chunks, _SYMBOLS)
        return to_lists(
            padded.view("<i8").ravel(), np.arange(len(symbols) + 1) * self.chunks
        )

    def are_close(self, left: str, right: str) -> Column:
        """Check whether two signatures are within the radius. Differing bytes are counted by setting their top bit."""
        differences = (
            f"({left}[{chunk}] ^ {right}[{chunk}])" for chunk in range(self.chunks)
        )
        counts = (
            f"bit_count((({bits} & {_LOW_BITS}) + {_LOW_BITS} | {bits}) & {_HIGH_BITS})"
            for bits in differences
        )
        return F.expr(" + ".join(counts)) <= self.radius

    def shared_buckets(self, signatures: DataFrame) -> DataFrame:
        """Bucket ids by ``signature``, returning ``bucket``, ``id`` and ``size`` for buckets with at least two ids."""
        masks = self._masks()
        keys = (
            f"chunk & {mask} | shiftleft(bigint(place * {len(masks)} + {mask_index}), {_SYMBOLS * _SYMBOL_BITS})"
            for mask_index, mask in enumerate(masks)
        )
        # Repartition first: each row explodes into over a hundred, far too many to aggregate in the scan task.
        shuffled = signatures.select("id", "signature").repartition(
            shuffle_partitions(signatures.sparkSession), "id"
        )
        chunks = shuffled.selectExpr("id", "posexplode(signature) AS (place, chunk)")
        return drop_singleton_buckets(
            chunks.selectExpr(f"explode(array({', '.join(keys)})) AS bucket", "id")
        )

    def neighbours(
        self,
        members: DataFrame,
        signatures: DataFrame,
        cells: int = 1,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return each cross-group pair within the radius exactly once, as adjacency lists (``id``, ``partners``).

        ``members`` is the output of ``shared_buckets`` with a ``group`` per id; use the id as the group to get all
        pairs. A bucket's largest group is never compared with itself. All partners in a row share one ``cell``, given
        by ``assign_cell`` on their id. Each partner also gets its own row in that cell, with an empty adjacency list.
        """
        groups = members.groupBy("bucket", "group").agg(
            F.count("*").alias("insiders"), salt_bitmask()
        )
        largest = F.max(F.struct("insiders", F.col("group").alias("largest"))).alias(
            "top"
        )
        buckets = groups.groupBy("bucket").agg(
            largest, F.count("*").alias("groups"), F.bit_or("salts").alias("salts")
        )
        multi_group_buckets = buckets.filter("groups > 1").select(
            "bucket", "salts", "top.*"
        )
        candidates = salted_join_summary(members, multi_group_buckets).join(
            signatures, "id"
        )
        other_blocks = block_count(F.col("size") - F.col("insiders"), block_rows)
        largest_blocks = block_count(F.col("insiders"), block_rows)
        in_largest = F.col("group") == F.col("largest")
        id_hash = F.xxhash64("id")
        return compare_in_tiles(
            candidates.withColumn("cell", assign_cell("id", cells)),
            block=F.when(
                in_largest, other_blocks + F.pmod(id_hash, largest_blocks)
            ).otherwise(F.pmod(id_hash, other_blocks)),
            blocks_met=F.when(in_largest, other_blocks).otherwise(
                other_blocks + largest_blocks
            ),
            columns=["id", "group", "cell", "signature"],
            compare=self._close_pairs,
            schema=NEIGHBOURS_SCHEMA,
        )

    def _masks(self) -> list[int]:
        unmasked_positions = combinations(range(_SYMBOLS), _SYMBOLS - self.chunk_errors)
        return [
            sum(0xFF << _SYMBOL_BITS * position for position in positions)
            for positions in unmasked_positions
        ]

    def _close_pairs(self, batch: pa.RecordBatch, slabs: Iterator[Slab]) -> Batches:
        ids, groups, cells, buckets = (
            batch[name].to_numpy() for name in ("id", "group", "cell", "bucket")
        )
        signatures = from_lists(batch["signature"])[0].reshape(-1, self.chunks)
        masks = np.array(self._masks())
        for slab in slabs:
            left, right = slab.pairs(groups[slab.rows, None] != groups[slab.columns])
            differences = signatures[left] ^ signatures[right]
            matches = np.flatnonzero(
                np.count_nonzero(differences.view(np.uint8), axis=1) <= self.radius
            )
            # A pair can share many buckets; emit it only from the first to avoid duplicates.
            collisions = (differences[matches, :, None] & masks == 0).reshape(
                len(matches), self.chunks * len(masks)
            )
            matches = matches[
                collisions.argmax(axis=1)
                == buckets[left[matches]] >> _SYMBOLS * _SYMBOL_BITS
            ]
            if len(matches):
                yield _build_adjacency_lists(ids, cells, left[matches], right[matches])


def assign_cell(id_column: str, cells: int) -> Column:
    """Hash an id to a cell in the range ``[0, cells)``."""
    return F.pmod(F.xxhash64(F.lit("cell"), id_column), F.lit(cells))


def _build_adjacency_lists(
    ids: np.ndarray, cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort((cells[right], left))
    left, right, neighbours = left[order], right[order], np.unique(right)
    starts = np.flatnonzero(
        (np.diff(left, prepend=-1) != 0) | (np.diff(cells[right], prepend=-1) != 0)
    )
    return pa.record_batch(
        {
            "id": ids[np.append(left[starts], neighbours)],
            "cell": cells[np.append(right[starts], neighbours)],
            "partners": to_lists(
                ids[right], np.append(starts, np.full(len(neighbours) + 1, len(right)))
            ),
        }
    )
