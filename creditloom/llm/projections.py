"""Near-duplicate vector detection with p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004) and exact cosines."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError, require_columns
from creditloom.llm.arrays import from_lists, mix64, to_lists
from creditloom.llm.components import to_star_edges, connected_components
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
from creditloom.sources.storage import materialize

_HASH_BATCH_SIZE = 2048


@dataclass(frozen=True)
class PStableLSH:
    """Locality-sensitive hashing for unit vectors with a cosine similarity of at least ``cosine``.

    Each table quantises ``projections`` Gaussian projections into bins of size ``width``. The table count is chosen to
    find a pair exactly at the threshold with probability ``recall``. Each extra projection halves the false positives
    in a bucket and requires a sixth more tables, so add one whenever the largest group doubles.
    """

    cosine: float = 0.93
    recall: float = 0.999
    projections: int = 14
    width: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine < 1
            and 0 < self.recall < 1
            and self.projections > 0
            and self.width > 0
        ):
            raise InvalidSettingError(
                "cosine and recall lie between 0 and 1; projections and width are positive"
            )

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        ratio = self.width / math.sqrt(2 - 2 * self.cosine)
        collision_prob = math.erf(ratio / math.sqrt(2)) + math.sqrt(
            2 / math.pi
        ) / ratio * math.expm1(-(ratio**2) / 2)
        return math.ceil(
            math.log1p(-self.recall) / math.log1p(-(collision_prob**self.projections))
        )

    def planes(self, dimension: int) -> np.ndarray:
        """Return an offset row, then one row per dimension. More dimensions only append rows, so padding is safe."""
        rng = np.random.default_rng(self.seed)
        n_planes = self.tables * self.projections
        return np.vstack(
            [
                rng.random(n_planes),
                rng.standard_normal((dimension, n_planes)) / self.width,
            ]
        )

    def codes(self, unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket hash for each table."""
        bins = np.floor(unit_vectors @ planes[1:] + planes[0]).astype(np.int64)
        multipliers = mix64(np.arange(1, self.projections + 1, dtype=np.uint64)).view(
            np.int64
        )
        return (
            bins.reshape(len(unit_vectors), self.tables, self.projections) @ multipliers
        )


def is_finite(vector_col: str) -> Column:
    """Check that a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    lsh: PStableLSH = PStableLSH(),
    within: str | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` (smallest member id) and ``kept``.

    Vectors that share a bucket in any table are linked if their double-precision cosine similarity meets the threshold.
    Exact duplicates are merged first and weighted by count. Singleton buckets are dropped before vectors are shuffled
    to buckets, large buckets are compared in tiles, and tasks emit link counts and star edges rather than all pairs.

    Only vectors with the same dimension and ``within`` column value are compared. A vector has no links if it is null,
    empty or zero, has a null or non-finite component, or has null in ``within``. The result has one row per id:
    duplicate ids resolve to the greatest valid vector, and rows with a null id are dropped.
    """
    require_columns(vectors, "vec_id", "embedding", *filter(None, [within]))
    group_key = F.col(within) if within else F.lit(0)
    is_valid = (
        group_key.isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_vector = F.when(
        is_valid,
        F.struct(
            "embedding", F.xxhash64(group_key, F.size("embedding")).alias("space")
        ),
    )
    fingerprint = F.struct(
        F.xxhash64("space", "embedding"), F.xxhash64("embedding", "space")
    )
    fingerprinted = materialize(
        vectors.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.max(valid_vector).alias("vector"))
        .select("id", "vector.*")
        .withColumn("fingerprint", fingerprint)
    )
    distinct_vectors = materialize(
        fingerprinted.filter("space IS NOT NULL")
        .groupBy("fingerprint", "space", "embedding")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), salt_bitmask())
    )
    star_edges = materialize(
        _link_similar_vectors(distinct_vectors.drop("salts"), lsh, block_rows)
    )
    link_summary = (
        distinct_vectors.join(
            star_edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(star_edges), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .selectExpr(
            "fingerprint",
            "salts",
            "copies - 1 + coalesce(links, 0) AS links",
            "component",
        )
    )
    return (
        salted_join_summary(fingerprinted, link_summary, "fingerprint", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def _link_similar_vectors(
    distinct_vectors: DataFrame, lsh: PStableLSH, block_rows: int
) -> DataFrame:
    """Return star edges (``id``, ``other``) between similar vectors, each with a partial ``links`` count for ``id``."""

    def hash_vectors(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _HASH_BATCH_SIZE):
                chunk = batch.slice(start, _HASH_BATCH_SIZE)
                unit_vectors = _unit_vectors(chunk["embedding"])
                codes = lsh.codes(unit_vectors, lsh.planes(unit_vectors.shape[1]))
                code_lists = to_lists(
                    codes.ravel(), np.arange(len(chunk) + 1) * lsh.tables
                )
                yield chunk.select(["id", "space"]).append_column("codes", code_lists)

    def compare(batch: pa.RecordBatch, slabs: Iterator[Slab]) -> Batches:
        ids, copies, tables = (
            batch[name].to_numpy() for name in ("id", "copies", "table")
        )
        unit_vectors = _unit_vectors(batch["embedding"])
        planes = lsh.planes(unit_vectors.shape[1])
        for slab in slabs:
            pairs = np.array(
                slab.pairs(
                    unit_vectors[slab.rows] @ unit_vectors[slab.columns].T >= lsh.cosine
                )
            )
            rows, indices = np.unique(pairs, return_inverse=True)
            left, right = rows[
                _deduplicate_candidate_pairs(
                    indices, lsh.codes(unit_vectors[rows], planes), tables[rows]
                )
            ]
            if len(left):
                nodes, roots = to_star_edges(ids[left], ids[right])
                links = np.bincount(
                    np.searchsorted(nodes, ids[np.append(left, right)]),
                    copies[np.append(right, left)],
                )
                yield pa.record_batch(
                    {"id": nodes, "other": roots, "links": links.astype(np.int64)}
                )

    bucket_assignments = (
        distinct_vectors.select("id", "space", "embedding")
        .mapInArrow(hash_vectors, "id bigint, space bigint, codes array<bigint>")
        .selectExpr("id", "space", "posexplode(codes) AS (table, code)")
        .selectExpr("id", "table", "xxhash64(space, table, code) AS bucket")
    )
    candidates = drop_singleton_buckets(bucket_assignments).join(distinct_vectors, "id")
    n_blocks = block_count(F.col("size"), block_rows)
    columns = ["id", "copies", "table", "embedding"]
    schema = "id bigint, other bigint, links bigint"
    return compare_in_tiles(
        candidates,
        F.pmod(F.xxhash64("id"), n_blocks),
        n_blocks,
        columns,
        compare,
        schema,
    )


def _deduplicate_candidate_pairs(
    pairs: np.ndarray, codes: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    """Drop pairs that already collide in an earlier hash table, so each pair is counted once.

    Similar pairs collide in most tables, so checking the first few prunes most pairs before the full comparison.
    """
    for end in (1, 4, codes.shape[1]):
        is_earlier_table = np.arange(codes.shape[1])[:end] < tables[pairs[0], None]
        pairs = pairs[
            :,
            ~((codes[pairs[0], :end] == codes[pairs[1], :end]) & is_earlier_table).any(
                axis=1
            ),
        ]
    return pairs


def _unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Return L2-normalised vectors as matrix rows, zero-padded to the largest dimension."""
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    # Rescale first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
