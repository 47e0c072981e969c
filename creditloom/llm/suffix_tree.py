"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are words, split on ASCII whitespace with A to Z lowercased, plus one end token per text. The end token is also
the context of a text's first word. The root of the tree is the smoothed unigram distribution, a table that grows with
the corpus. Every other node is a context whose next-word distribution differs significantly from that of its suffix.
It stores its frequent next words with discounted counts and backs off to that suffix with the remaining probability
mass. A token is scored using the longest suffix of its preceding words that is in the tree.

The tree is stored in tables, with each n-gram keyed by a 64-bit hash. A node stores only its log probability ratio to
its suffix. These ratios add up along the path to the longest suffix, so a text's score is a sum over its n-grams.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.llm.arrays import lengths_to_offsets, row_sums, mix64, to_lists
from creditloom.llm.key_sums import sums_by_row
from creditloom.llm.tasks import Batches, slice_batches, select_texts
from creditloom.llm.words import split_words
from creditloom.session import shuffle_partitions
from creditloom.sources.storage import interim_tables, materialize

_END_TOKEN = 0
_COUNT_BATCH_SIZE = 2_000_000
_BLOOM_FILTER_WORDS = 1 << 22
# Only contexts with at least this fraction of all tokens are broadcast, which caps them at 100,000 for any corpus size.
_HOT_CONTEXT_FRACTION = 1e-5
_SPLITS_PER_BUCKET = 32
# A text's rare n-grams take more space than the text itself, so the join runs in waves, each on a subset of the texts.
_FEWEST_WAVES, _MOST_WAVES = 3, 8
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, base double, lift double, rare array<bigint>"
_PARTIAL_COUNTS_SCHEMA = (
    "bucket int, context array<bigint>, suffix array<bigint>, n array<int>"
)
_NGRAMS_SCHEMA = "key bigint, context bigint, suffix bigint, n bigint"


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Growth, pruning and smoothing parameters for a suffix tree.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. Frequent n-grams of up
    to ``max_depth`` words are candidate contexts. A context is retained if its count times the Kullback-Leibler
    divergence from its suffix exceeds ``min_gain`` nats per frequent next word, or if a longer context depends on it.
    """

    max_depth: int = 3
    min_count: int = 3
    min_gain: float = 2.0
    discount: float = 0.9
    pseudo_count: float = 0.1

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 <= self.min_count and self.pseudo_count > 0):
            raise InvalidSettingError(
                "needed are 0 < discount < 1 <= min_count and pseudo_count > 0"
            )


@dataclass(frozen=True)
class SuffixTree:
    """A trained suffix tree model. ``nodes`` holds one table of retained contexts per context length.

    ``terms`` holds, by ``key``, the count ``n`` and score contributions of every word and retained n-gram: the ``gain``
    over an unseen word at the root, which is nonzero only for unigrams, and the ``lift`` from the other nodes.
    """

    terms: DataFrame
    nodes: Sequence[DataFrame]
    n_tokens: int
    n_words: int
    pseudo_count: float

    def score(self, docs: DataFrame, broadcast_share: float = 1e-6) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text including its end token; ``base_score`` uses only the root.
        N-grams that make up at least ``broadcast_share`` of the training tokens are scored by a broadcast lookup and
        rarer ones by a join, so this setting does not affect the scores.

        A null or empty text is just the end token. Rows are scored independently, even with a null or duplicate id.
        """
        oov_score = math.log10(
            self.pseudo_count / (self.n_tokens + self.pseudo_count * (self.n_words + 1))
        )
        is_frequent = F.col("n") >= broadcast_share * self.n_tokens
        max_length = len(self.nodes) + 1
        frequent_terms = (
            self.terms.where(is_frequent).select("key", "gain", "lift").toArrow()
        )
        # A lookup miss returns index -1, which selects the appended 0.
        term_scores = (
            np.append(frequent_terms[name].to_numpy(), 0) for name in ("gain", "lift")
        )
        lookup = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(frequent_terms["key"].to_numpy()), *term_scores)
        )
        bloom = _build_bloom_filter(self.terms)

        def score_frequent(batches: Batches) -> Batches:
            key_index, gains, lifts = lookup.value
            for batch in slice_batches(batches):
                tokens, offsets = _tokenize(batch["text"])
                keys, in_bounds = (
                    np.stack(levels, axis=1).ravel()
                    for levels in zip(*_iter_ngram_keys(tokens, offsets, max_length))
                )
                candidates = np.flatnonzero(
                    in_bounds & _might_contain(bloom.value, keys)
                )
                keys = keys[candidates]
                key_offsets = np.searchsorted(candidates, offsets * max_length)
                indices = key_index.get_indexer(keys)
                is_rare, gain = indices < 0, gains[indices]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets),
                        "n_known": row_sums(gain > 0, key_offsets),
                        "base": np.diff(offsets) * oov_score
                        + row_sums(gain, key_offsets),
                        "lift": row_sums(lifts[indices], key_offsets),
                        "rare": to_lists(
                            keys[is_rare], lengths_to_offsets(is_rare)[key_offsets]
                        ),
                    }
                )

        rare_terms = self.terms.where(~is_frequent).selectExpr(
            "key",
            "double(gain > 0) AS rare_known",
            "gain AS rare_gain",
            "lift AS rare_lift",
        )
        # The higher the Bloom filter's false positive rate, the more n-grams reach the join.
        fp_rate = _might_contain(
            bloom.value, mix64(np.arange(10_000, dtype=np.uint64)).view(np.int64)
        ).mean()
        n_waves = _FEWEST_WAVES + round(fp_rate * (_MOST_WAVES - _FEWEST_WAVES))
        texts = select_texts(docs)
        waves = (
            texts.where(F.pmod(F.xxhash64("text"), F.lit(n_waves)) == wave)
            for wave in range(n_waves)
        )
        scored = (
            _add_rare_ngram_scores(
                wave.mapInArrow(score_frequent, _PARTIAL_SCORES_SCHEMA), rare_terms
            )
            for wave in waves
        )
        return reduce(DataFrame.union, scored)


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree from exact counts over all untruncated texts, with one pass per n-gram length.

    Null texts are treated as empty, and rows are not deduplicated. With empty input, every token has probability 1.
    """
    texts = select_texts(docs).select("text")
    n = F.col("n")
    with interim_tables(docs.sparkSession) as stage_terms:
        vocabulary = stage_terms(_count_words(texts))
        n_words, n_tokens = vocabulary.agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
        ).first()
        root_prob = (n + config.pseudo_count) / (
            n_tokens + config.pseudo_count * (n_words + 1)
        )
        unigrams = vocabulary.where(n >= config.min_count).withColumns(
            {"p": root_prob, "suffix": F.lit(None).cast("bigint")}
        )
        terms = [
            vocabulary.withColumns(
                {"gain": F.log10(1 + n / config.pseudo_count), "lift": F.lit(0.0)}
            )
        ]
        with interim_tables(docs.sparkSession) as stage_ngrams:
            ngram_tables = _find_frequent_ngrams(
                texts, unigrams, n_tokens, config, stage_ngrams
            )
            nodes = _prune_nodes(ngram_tables, config.min_gain)
            for contexts, ngrams in zip(nodes, ngram_tables):
                # Every occurrence of a context adds its backoff weight; the lift of a frequent next word cancels it.
                terms.append(contexts.selectExpr("context", "total", "0D", "backoff"))
                retained_ngrams = ngrams.join(
                    contexts.select("context", "backoff"), "context"
                )
                lift = "log10(p / inherited) - backoff AS lift"
                terms.append(
                    stage_terms(
                        retained_ngrams.selectExpr("key", "n", "0D AS gain", lift)
                    )
                )
        summed = (
            reduce(DataFrame.union, terms)
            .groupBy("key")
            .agg(F.max("n"), F.sum("gain"), F.sum("lift"))
        )
        return SuffixTree(
            materialize(summed.toDF(*terms[0].columns)),
            nodes,
            n_tokens,
            n_words,
            config.pseudo_count,
        )


def _find_frequent_ngrams(
    texts: DataFrame,
    unigrams: DataFrame,
    n_tokens: int,
    config: SuffixTreeConfig,
    stage: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return the frequent n-grams for each n >= 2, with their probability ``p`` and their suffix's (``inherited``)."""
    ngram_tables = [unigrams]
    for depth in range(1, config.max_depth + 1):
        with interim_tables(texts.sparkSession) as stage_counts:
            counts = stage_counts(
                _count_longer_ngrams(
                    texts, ngram_tables[-1], depth, n_tokens, config.min_count
                )
            )
            contexts = ngram_tables[-1].selectExpr(
                "key AS context", "n AS total", "suffix AS parent"
            )
            suffixes = ngram_tables[-1].selectExpr("key AS suffix", "p AS inherited")
            ngrams = counts.join(suffixes, "suffix").join(contexts, "context")
            ngram_tables.append(
                stage(
                    ngrams.withColumn(
                        "p", (F.col("n") - config.discount) / F.col("total")
                    )
                )
            )
    return ngram_tables[1:]


def _add_rare_ngram_scores(
    partial_scores: DataFrame, rare_terms: DataFrame
) -> DataFrame:
    """Add the contributions of each text's ``rare`` n-grams to ``partial_scores`` and materialize the result."""
    with interim_tables(partial_scores.sparkSession) as stage:
        staged_scores = stage(
            partial_scores.selectExpr("*", "monotonically_increasing_id() AS row")
        )
        rare_scores = sums_by_row(
            staged_scores.selectExpr("row", "rare AS keys"), rare_terms
        )
        scores = staged_scores.join(rare_scores, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(bigint(rare_known), 0) AS n_known",
            "base + coalesce(rare_gain, 0) AS base_score",
            "base + lift + coalesce(rare_gain + rare_lift, 0) AS score",
        )
        return materialize(scores)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed tokens and row offsets of ``texts``, with an end token appended to each text."""
    words = split_words(texts)
    tokens = np.insert(
        words.vocabulary_hashes().view(np.int64)[words.codes],
        words.offsets[1:],
        _END_TOKEN,
    )
    return tokens, words.offsets + np.arange(len(words.offsets))


def _ngram_key(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute each n-gram's key from the keys of its context (all but the last word) and suffix (all but the first)."""
    return mix64(mix64(~contexts.view(np.uint64)) + suffixes.view(np.uint64)).view(
        np.int64
    )


def _iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the key of the n-gram ending at each token, and an in-bounds mask.

    An n-gram is in bounds if it lies within one text, including the end token that marks that text's start.
    """
    keys = tokens
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    for length in range(1, max_length + 1):
        if length > 1:
            keys = _ngram_key(np.roll(keys, 1), keys)
        yield keys, positions >= length - 2


def _build_bloom_filter(df: DataFrame) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter over the ``key`` column.

    There are no false negatives, so a saturated filter affects only performance, not results.
    """
    bitset = np.zeros(
        min(_BLOOM_FILTER_WORDS, 1 << (df.count() // 4).bit_length()), np.int64
    )
    bits = F.expr(
        "bit_or(shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63)))"
    )
    nonzero_words = (
        df.groupBy(F.shiftright("key", 12).bitwiseAND(len(bitset) - 1).cast("int"))
        .agg(bits)
        .toArrow()
    )
    bitset[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset)


def _might_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bits = bitset[(keys >> 12) & (len(bitset) - 1)]
    return ((bits >> (keys & 63)) & (bits >> ((keys >> 6) & 63)) & 1).astype(bool)


def _coalesce_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches large enough to be worth pre-aggregating."""
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= _COUNT_BATCH_SIZE:
            combined, buffer = np.concatenate(buffer), []
            yield combined
    if buffer:
        yield np.concatenate(buffer)


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``key``. Map-side aggregation reduces a frequent word to a few rows per task."""

    def pre_aggregate(batches: Batches) -> Batches:
        for keys in _coalesce_arrays(
            _tokenize(batch["text"])[0] for batch in slice_batches(batches)
        ):
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), names=["key", "n"]
            )

    # Repartition first, or Spark would run a partial hash aggregation that has almost nothing left to merge.
    return (
        texts.mapInArrow(pre_aggregate, "key bigint, n bigint")
        .repartition("key")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _count_longer_ngrams(
    texts: DataFrame, ngrams: DataFrame, length: int, n_tokens: int, min_count: int
) -> DataFrame:
    """Count the n-grams of ``length + 1`` words that occur at least ``min_count`` times.

    ``ngrams`` holds the frequent n-grams of ``length`` words. A candidate is counted only if its context and suffix
    may both be among them, since it cannot be more frequent than either. Most candidates still occur only once, so
    partial counts are shuffled as arrays, across enough buckets to keep each one small. Counts with the same context
    are adjacent, so shuffle compression stores that context only once.
    """
    bloom = _build_bloom_filter(ngrams)
    n_buckets = 4 * max(
        shuffle_partitions(texts.sparkSession), n_tokens // _COUNT_BATCH_SIZE
    )
    hash_ngrams = _make_context_partitioner(
        ngrams, n_tokens, n_buckets * _SPLITS_PER_BUCKET
    )

    def find_candidates(batch: pa.RecordBatch) -> np.ndarray:
        tokens, offsets = _tokenize(batch["text"])
        *_, (keys, in_bounds) = _iter_ngram_keys(tokens, offsets, length)
        is_suffix = in_bounds & _might_contain(bloom.value, keys)
        has_context = np.roll(is_suffix, 1)
        # N-grams cannot span texts, but the end token alone serves as the start context of the next text.
        has_context[offsets[:-1]] &= length == 1
        ends = np.flatnonzero(is_suffix & has_context)
        return np.column_stack([keys[ends - 1], keys[ends], np.ones_like(ends)])

    def group_by_bucket(candidates: np.ndarray) -> pa.RecordBatch:
        contexts, suffixes, counts = _merge_counts(candidates)[1].T
        hashes = hash_ngrams(contexts, suffixes)
        order = np.argsort(hashes)
        sizes = np.bincount(hashes * n_buckets >> 32)
        buckets = np.flatnonzero(sizes).astype(np.int32)
        columns = {
            "context": contexts,
            "suffix": suffixes,
            "n": counts.astype(np.int32),
        }
        lists = {
            name: to_lists(column[order], lengths_to_offsets(sizes[buckets]))
            for name, column in columns.items()
        }
        return pa.record_batch({"bucket": buckets, **lists})

    def pre_aggregate(batches: Batches) -> Batches:
        return map(
            group_by_bucket,
            _coalesce_arrays(map(find_candidates, slice_batches(batches))),
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        keys, counts = _merge_counts(
            np.column_stack(
                [pc.list_flatten(bucket[name]) for name in ("context", "suffix", "n")]
            )
        )
        is_frequent = counts[:, 2] >= min_count
        return pa.table(
            [keys[is_frequent], *counts[is_frequent].T],
            names=["key", "context", "suffix", "n"],
        )

    partial_counts = texts.mapInArrow(
        pre_aggregate, _PARTIAL_COUNTS_SCHEMA
    ).repartitionById(n_buckets // 4, "bucket")
    return partial_counts.groupBy("bucket").applyInArrow(
        aggregate_bucket, _NGRAMS_SCHEMA
    )


def _make_context_partitioner(
    ngrams: DataFrame, n_tokens: int, n_pieces: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that maps n-grams to a 32-bit hash of their context, salting hot contexts to avoid skew.

    The n-grams of a hot context are split by suffix into groups of about ``1 / n_pieces`` of all tokens each.
    """
    hot_contexts = (
        ngrams.where(F.col("n") >= _HOT_CONTEXT_FRACTION * n_tokens)
        .select("key", "n")
        .toArrow()
    )
    # A lookup miss returns index -1, which selects the appended upper bound for all other contexts.
    fractions = np.append(
        hot_contexts["n"].to_numpy() / n_tokens, _HOT_CONTEXT_FRACTION
    )
    lookup = ngrams.sparkSession.sparkContext.broadcast(
        (
            pd.Index(hot_contexts["key"].to_numpy()),
            np.ceil(fractions * n_pieces).astype(np.int64),
        )
    )

    def hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        key_index, salt_counts = lookup.value
        salted = contexts + suffixes % salt_counts[key_index.get_indexer(contexts)]
        return (mix64(salted.view(np.uint64)) >> 32).view(np.int64)

    return hash_ngrams


def _merge_counts(partial_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum (context, suffix, count) rows by n-gram, returning the sorted keys and one merged row per key."""
    keys = _ngram_key(partial_counts[:, 0], partial_counts[:, 1])
    order = np.argsort(keys)
    keys, is_new = keys[order], np.ones(len(keys), bool)
    is_new[1:] = keys[1:] != keys[:-1]
    merged = partial_counts.take(order[is_new], axis=0)
    merged[:, 2] = np.add.reduceat(partial_counts[order, 2], np.flatnonzero(is_new))
    return keys[is_new], merged


def _prune_nodes(ngram_tables: Sequence[DataFrame], min_gain: float) -> list[DataFrame]:
    """Retain each ``context`` that diverges from its suffix or has a retained child, with its log10 ``backoff``."""
    remaining_mass = 1 - F.sum("p")
    backoff = remaining_mass / (1 - F.sum("inherited"))
    divergence = F.expr("sum(p * ln(p / inherited))") + remaining_mass * F.ln(backoff)
    diverges = F.col("total") * divergence > min_gain * F.count("*")
    nodes = []
    for ngrams in reversed(ngram_tables):
        by_context = ngrams.groupBy("context", "total", "parent")
        candidates = by_context.agg(
            F.log10(backoff).alias("backoff"), diverges.alias("stays")
        )
        if nodes:
            parents = (
                nodes[0].selectExpr("parent AS context", "true AS is_needed").distinct()
            )
            candidates = candidates.join(parents, "context", "left").withColumn(
                "stays", F.expr("stays OR is_needed")
            )
        nodes.insert(
            0,
            materialize(
                candidates.where("stays").select(
                    "context", "total", "parent", "backoff"
                )
            ),
        )
    return nodes
