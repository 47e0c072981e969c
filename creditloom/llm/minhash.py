"""Near-duplicate detection using b-bit MinHash signatures, a multi-index Hamming join, and exact Jaccard checks."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from creditloom.errors import InvalidSettingError
from creditloom.llm.arrays import find, from_lists, row_sums, mix64, take_rows, to_lists
from creditloom.llm.components import EDGES_SCHEMA, to_star_edges, connected_components
from creditloom.llm.hamming import MultiIndex, assign_cell
from creditloom.llm.tasks import Batches, slice_batches, select_texts
from creditloom.llm.tiles import BLOCK_ROWS, salted_join_summary, salt_bitmask
from creditloom.llm.words import (
    deduplicate_row_values,
    minhash_signatures,
    shingles,
    split_words,
)
from creditloom.session import preferring
from creditloom.sources.storage import materialize

_SKETCH_SCHEMA = "id bigint, text_hash bigint, n_shingles bigint, fingerprint binary, signature array<bigint>"

# Keep Arrow batches small: the JVM and Python each hold a batch off-heap, and the shuffles here already fill the heap.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}
# A verification task keeps one cell's shingle sets (8 MB) in memory and streams the texts compared against them.
_SHINGLES_PER_CELL = 1_000_000
# Broadcast threshold in rows, equivalent to a table of about 50 MB.
_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate detection settings. ``percent`` is the minimum Jaccard similarity between word shingle sets."""

    shingle_words: int = 5
    percent: int = 80
    index: MultiIndex = MultiIndex()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise InvalidSettingError(
                "a shingle has at least one word, and the similarity is 1 to 100 percent"
            )
        if self.recall(self.percent / 100) < 0.9:
            raise InvalidSettingError(
                "this index would miss many pairs at that similarity; allow more chunk errors"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair at ``similarity`` is within the index radius (default: 0.9999 at 0.8)."""
        n = self.index.symbols
        p_diff = (1 - similarity) * (1 - 1 / 256)
        return sum(
            math.comb(n, k) * p_diff**k * (1 - p_diff) ** (n - k)
            for k in range(self.index.radius + 1)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        return deduplicate_row_values(*shingles(split_words(texts), self.shingle_words))


def near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` (minimum id) and ``kept``.

    Words are split on ASCII whitespace, with A-Z lowercased. Identical shingle sets are merged first. Other documents
    are linked if their signatures are within the index radius and their full sets pass the exact Jaccard check. Each
    is first compared with one central neighbour, which connects most of a large cluster in linear time. All candidate
    pairs still in different clusters are then verified, so no edge that would merge two clusters is lost.

    A text shorter than a shingle counts as one shingle; a null or blank text has none and forms its own cluster. Texts
    are never truncated. The output has one row per id: duplicate ids keep the text with the most shingles, and rows
    with a null id are dropped.
    """
    texts = (
        select_texts(docs)
        .selectExpr("doc_id AS id", "xxhash64(text) AS text_hash", "text")
        .filter("id IS NOT NULL")
    )
    with preferring(docs.sparkSession, _SMALL_BATCH_CONF):
        sketches = materialize(_compute_sketches(texts, config))
    canonical = F.min(F.struct("id", "text_hash", "n_shingles", "signature")).alias(
        "first"
    )
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    sets = materialize(
        by_fingerprint.agg(canonical, salt_bitmask()).select(
            "fingerprint", "salts", "first.*"
        )
    )
    clusters = sets.join(
        _with_join_hint(
            _cluster_shingle_sets(
                sets.drop("fingerprint", "salts"), texts, config, block_rows
            )
        ),
        "id",
        "left",
    )
    labels = clusters.select(
        "fingerprint", "salts", F.coalesce("component", "id").alias("component")
    )
    return (
        salted_join_summary(sketches, labels, "fingerprint", "left")
        .selectExpr(
            "id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id and preserving all input columns."""
    canonical_ids = near_duplicates(docs, config).filter("kept").select("doc_id")
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


def _compute_sketches(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            hashes, offsets = config.shingle_sets(batch["text"])
            symbols = mix64(
                minhash_signatures(hashes, offsets, config.index.symbols).astype(
                    np.uint64
                )
            ).astype(np.uint8)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": np.diff(offsets),
                    "fingerprint": [
                        xxh3_128_digest(hashes[start:end])
                        for start, end in pairwise(offsets)
                    ],
                    "signature": config.index.pack(symbols),
                }
            )

    longest = F.max(
        F.struct("n_shingles", "text_hash", "fingerprint", "signature")
    ).alias("longest")
    return (
        texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)
        .groupBy("id")
        .agg(longest)
        .select("id", "longest.*")
    )


def _cluster_shingle_sets(
    sets: DataFrame, texts: DataFrame, config: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return the ``id`` and connected ``component`` of each distinct shingle set that has a near duplicate."""
    members = materialize(config.index.shared_buckets(sets))
    # Centrality measures bucket collisions; the original of many edited copies scores highest.
    centrality = _with_join_hint(
        materialize(members.groupBy("id").agg(F.sum("size").alias("centrality")))
    )
    join_keys = ["id", "text_hash"]
    candidates = materialize(
        texts.join(centrality, "id", "left_semi")
        .join(sets, join_keys)
        .dropDuplicates(join_keys)
    )
    n_shingles = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    cells = max(
        math.ceil(n_shingles / _SHINGLES_PER_CELL),
        sets.sparkSession.sparkContext.defaultParallelism,
    )
    signatures = candidates.select("id", "signature")
    centre_pairs = _pair_with_bucket_centres(
        members, centrality, signatures, config.index, cells
    )
    seed_clusters = connected_components(
        _verify_candidates(centre_pairs, candidates, config)
    )
    grouped = members.join(_with_join_hint(seed_clusters), "id", "left").withColumn(
        "group", F.coalesce("component", "id")
    )
    remaining_pairs = config.index.neighbours(grouped, signatures, cells, block_rows)
    return connected_components(
        _verify_candidates(remaining_pairs, candidates, config).union(seed_clusters)
    )


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. Expects a materialized table with one number per id."""
    return F.broadcast(df) if df.count() <= _BROADCAST_IDS else df


def _pair_with_bucket_centres(
    members: DataFrame,
    centrality: DataFrame,
    signatures: DataFrame,
    index: MultiIndex,
    cells: int,
) -> DataFrame:
    """Pair each member with its most frequent bucket centre, in the same format as ``MultiIndex.neighbours``."""
    most_central = F.max_by("id", F.struct("centrality", "id")).alias("centre")
    centres = (
        members.join(centrality, "id")
        .groupBy("bucket")
        .agg(most_central, salt_bitmask())
    )
    centre_counts = (
        salted_join_summary(members, centres)
        .filter("id != centre")
        .groupBy("id", "centre")
        .count()
    )
    pairs = (
        centre_counts.groupBy("id")
        .agg(F.max_by("centre", F.struct("count", "centre")).alias("centre"))
        .join(signatures, "id")
        .join(signatures.toDF("centre", "central_signature"), "centre")
        .filter(index.are_close("signature", "central_signature"))
        .withColumn("cell", assign_cell("id", cells))
    )
    return pairs.selectExpr(
        "cell",
        "stack(2, centre, array(id), id, slice(array(id), 1, 0)) AS (id, partners)",
    )


def _verify_candidates(
    neighbours: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return edges connecting candidates that pass the exact Jaccard check. Shuffles texts per cell, not per pair."""
    grouped = neighbours.groupBy(
        "id", "cell", (F.size("partners") > 0).alias("is_visitor")
    )
    rows = grouped.agg(F.flatten(F.collect_list("partners")).alias("partners")).join(
        candidates.select("id", "text"), "id"
    )

    def verify_batches(batches: Batches) -> Batches:
        cell, build_batches = None, []
        for batch in slice_batches(batches):
            batch = batch.append_column(
                "set", to_lists(*config.shingle_sets(batch["text"]))
            )
            group_keys = 2 * batch["cell"].to_numpy() + batch["is_visitor"].to_numpy(
                zero_copy_only=False
            )
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
            ):
                if group_keys[start] // 2 != cell:
                    cell, build_batches = group_keys[start] // 2, []
                if group_keys[start] % 2:
                    yield _similar_pairs(
                        batch[start:end],
                        pa.concat_batches(build_batches),
                        config.percent,
                    )
                else:
                    build_batches.append(
                        batch.select(["id", "set"]).take(np.arange(start, end))
                    )

    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell", "is_visitor", "id")
        .mapInArrow(verify_batches, EDGES_SCHEMA)
    )


def _similar_pairs(
    probe_side: pa.RecordBatch, build_side: pa.RecordBatch, percent: int
) -> pa.RecordBatch:
    ids, (hashes, offsets) = build_side["id"].to_numpy(), from_lists(build_side["set"])
    matches = []
    for probe_set, partners in zip(probe_side["set"], probe_side["partners"]):
        rows = find(ids, partners.values.to_numpy())
        positions, ends = take_rows(offsets, rows)
        n_common = row_sums(
            pc.is_in(hashes[positions], probe_set.values).to_numpy(
                zero_copy_only=False
            ),
            ends,
        )
        matches.append(
            ids[
                rows[
                    100 * n_common
                    >= percent * (len(probe_set) + np.diff(ends) - n_common)
                ]
            ]
        )
    edges = to_star_edges(
        np.repeat(probe_side["id"].to_numpy(), list(map(len, matches))),
        np.concatenate(matches),
    )
    return pa.record_batch(list(edges), names=["id", "other"])
