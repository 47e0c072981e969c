"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Corpus rows and queries are sparse integer vectors with an ``id``, ``terms`` and ``weights``. Terms may be words with
impact scores or the dimensions of a quantised embedding, so weights may be negative.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError, require_columns
from creditloom.llm.arrays import (
    find,
    from_lists,
    offsets_to_row_indices,
    row_sums,
    span_indices,
    take_rows,
)
from creditloom.llm.projections import is_finite
from creditloom.session import run_concurrently
from creditloom.sources.storage import materialize

POSTINGS_PER_TASK = 1_000_000


class Shard:
    """An inverted index over one corpus shard. Each posting list holds ascending row indices and their weights."""

    def __init__(self, rows: pa.Table) -> None:
        self._ids = rows["id"].to_numpy()
        terms, self._row_weights, self._row_offsets = _unpack(rows)
        self._terms, self._row_terms, lengths = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        row_indices = offsets_to_row_indices(self._row_offsets)
        by_term = np.argsort(self._row_terms, kind="stable")
        self._ends, by_weight = np.cumsum(lengths), np.lexsort(
            (self._row_weights, self._row_terms)
        )
        self._starts, self._rows, self._weights = (
            self._ends - lengths,
            row_indices[by_term],
            self._row_weights[by_term],
        )
        self._lowest, self._highest = (
            self._row_weights[by_weight[idx]] for idx in (self._starts, self._ends - 1)
        )
        self._rows_by_weight = row_indices[by_weight]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, ...]:
        """Return the top ``k`` ids and scores, skipping ``excluded_id`` and breaking ties by ascending id."""
        terms = find(self._terms, terms)
        terms, weights = terms[terms >= 0], weights[terms >= 0]
        # A term contributes 0 to rows that lack it, so upper bounds are never negative.
        upper_bounds = np.maximum(
            np.maximum(weights * self._lowest[terms], weights * self._highest[terms]), 0
        )
        order = np.argsort(upper_bounds)
        terms = terms[order]
        weights = weights[order]
        cum_bounds = np.cumsum(upper_bounds[order])
        allowed = self._ids != excluded_id
        threshold = self._kth_score(
            self._leading_rows(terms, weights, k + 1, allowed), terms, weights, k
        )

        # Non-essential terms have a combined upper bound below the threshold, so they alone cannot qualify a row.
        n_nonessential = int(np.searchsorted(cum_bounds, threshold))
        scores = np.zeros(len(self._ids), np.int64)
        for term, weight in zip(
            terms[n_nonessential:].tolist(), weights[n_nonessential:].tolist()
        ):
            postings = slice(self._starts[term], self._ends[term])
            np.add.at(scores, self._rows[postings], weight * self._weights[postings])
        rows = np.flatnonzero(
            allowed
            & (
                scores + (cum_bounds[n_nonessential - 1] if n_nonessential else 0)
                >= threshold
            )
        )
        scores = scores[rows]
        if len(rows) > 2 * k:
            top_rows = rows[np.argpartition(-scores, 2 * k)[: 2 * k]]
            threshold = max(threshold, self._kth_score(top_rows, terms, weights, k))

        for term_idx in reversed(range(n_nonessential)):
            competitive = np.flatnonzero(scores + cum_bounds[term_idx] >= threshold)
            rows = rows[competitive]
            scores = scores[competitive]
            postings = slice(self._starts[terms[term_idx]], self._ends[terms[term_idx]])
            hits = find(self._rows[postings], rows)
            scores += weights[term_idx] * self._weights[postings][hits] * (hits >= 0)
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _leading_rows(
        self, terms: np.ndarray, weights: np.ndarray, count: int, allowed: np.ndarray
    ) -> np.ndarray:
        """Select initial candidates: the ``count`` highest-scoring rows for each of the last ``count`` terms."""
        starts = self._starts[terms[-count:]]
        ends = self._ends[terms[-count:]]
        lengths = np.minimum(ends - starts, count)
        rows = np.unique(
            self._rows_by_weight[
                span_indices(
                    np.where(weights[-count:] < 0, starts, ends - lengths), lengths
                )
            ]
        )
        return rows[allowed[rows]]

    def _kth_score(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return the k-th highest full score among ``rows``, a lower bound on the final top-k scores."""
        if len(rows) < k:
            return np.iinfo(np.int64).min
        positions, offsets = take_rows(self._row_offsets, rows)
        order = np.argsort(terms)
        query_weights = np.append(weights[order], 0)[
            find(terms[order], self._row_terms[positions])
        ]
        return int(
            np.sort(row_sums(query_weights * self._row_weights[positions], offsets))[-k]
        )


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    skip_self: bool = False,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    The corpus is hash-partitioned into shards and the queries into blocks, each of about ``postings_per_task``
    weights, so neither side is broadcast. Every block searches every shard, and the per-shard results are merged.

    Ties are broken by ascending id, and rows with no matching term score 0. ``skip_self`` excludes the query's own id.
    Vectors are dropped if the id or any element is null, or if terms and weights do not map one-to-one. Duplicate ids
    are resolved by keeping the maximum vector. Raises ``InvalidSettingError`` if a score could overflow 64 bits.
    """
    if k < 1:
        raise InvalidSettingError("k is at least 1")
    spark = corpus.sparkSession
    (queries, n_query_postings, query_norm), (
        corpus,
        n_corpus_postings,
        corpus_norm,
    ) = run_concurrently(
        spark,
        lambda: _filter_and_measure_vectors(queries),
        lambda: _filter_and_measure_vectors(corpus),
    )
    if query_norm * corpus_norm >= 2**62:
        raise InvalidSettingError(
            "these weights are so large that a score could exceed 64 bits"
        )
    n_shards = max(math.ceil(n_corpus_postings / postings_per_task), 1)
    n_blocks = max(
        math.ceil(n_query_postings / postings_per_task),
        math.ceil(spark.sparkContext.defaultParallelism / n_shards),
    )

    def search_shard(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_block) and len(shard_rows):
            shard, (terms, weights, offsets) = Shard(shard_rows), _unpack(query_block)
            for query_id, start, end in zip(
                query_block["id"].to_pylist(), offsets, offsets[1:]
            ):
                ids, scores = shard.search(
                    terms[start:end],
                    weights[start:end],
                    k,
                    query_id if skip_self else None,
                )
                results.append([np.full(len(ids), query_id), ids, scores])
        return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])

    blocks = _replicate_vectors(queries, "block", n_blocks, "shard", n_shards).groupBy(
        "shard", "block"
    )
    shards = _replicate_vectors(corpus, "shard", n_shards, "block", n_blocks).groupBy(
        "shard", "block"
    )
    results = blocks.cogroup(shards).applyInArrow(
        search_shard, "query_id bigint, id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return results.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise embeddings to sparse vectors of floor(scale * x), dropping null and non-finite embeddings."""
    require_columns(vectors, "vec_id", "embedding")
    return vectors.filter(is_finite("embedding")).select(
        F.col("vec_id").alias("id"),
        F.slice(
            F.sequence(F.lit(0), F.size("embedding")), 1, F.size("embedding")
        ).alias("terms"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "weights"
        ),
    )


def _filter_and_measure_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the valid, deduplicated vectors, their total size in postings, and their maximum L1 norm."""
    require_columns(vectors, "id", "terms", "weights")
    vector = F.struct(
        *(
            F.col(name).cast("array<bigint>").alias(name)
            for name in ("terms", "weights")
        )
    )
    valid = vectors.filter(
        """id IS NOT NULL AND size(terms) = size(weights)
        AND size(array_distinct(array_compact(terms))) = size(terms) AND size(array_compact(weights)) = size(terms)"""
    )
    deduped = materialize(
        valid.groupBy(F.expr("bigint(id) AS id"))
        .agg(F.max(vector).alias("v"))
        .select("id", "v.*")
    )
    stats = deduped.selectExpr(
        "sum(size(terms) + 1)",
        "max(aggregate(weights, 0D, (sum, x) -> sum + abs(double(x))))",
    )
    return deduped, *(value or 0 for value in stats.first())


def _replicate_vectors(
    vectors: DataFrame,
    bucket_col: str,
    n_buckets: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash each vector into a bucket and replicate it once per bucket on the other side of the cogroup."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")
    replicas = F.sequence(F.lit(0), F.lit(n_replicas - 1))
    return vectors.select(
        "*", bucket.alias(bucket_col), F.explode(replicas).alias(replica_col)
    )


def _unpack(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (terms, offsets), (weights, _) = (
        from_lists(vectors[name].combine_chunks()) for name in ("terms", "weights")
    )
    return terms, weights, offsets
