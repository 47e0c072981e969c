"""Linear softmax classifier over averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented as a bag of character n-grams with boundary markers, so a misspelling or unseen inflection
shares most embeddings with the word seen in training.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from creditloom.llm.arrays import (
    code_points,
    from_lists,
    from_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    take_rows,
    to_lists,
)
from creditloom.llm.words import split_words

SHORTEST, LONGEST = 3, 6

# Smooth each text's average with this many extra zero-vector words. Otherwise one spurious n-gram in a three-word
# text would carry as much weight as a hundred insults in a long one.
_PADDING_WORDS = 100

# Optimizer steps between full scans of the n-grams to update the active set.
_STEPS_PER_SWEEP = 10
_WORDS_AT_ONCE = 10_000
_SUBWORDS_AT_ONCE = 100_000
_PILES = 32


class SubwordBags(NamedTuple):
    """Texts in CSR layout: ``subwords`` holds model indices and ``shares`` their weights in each text's average."""

    subwords: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray


class OptimizerConfig(NamedTuple):
    """Full-batch Adam settings. ``sparsity`` weights the group lasso penalty relative to the summed log loss.

    ``ridge`` weights the squared L2 penalty, which spreads a word's weight over its n-grams to tolerate misspellings.
    """

    dimension: int = 8
    steps: int = 200
    learning_rate: float = 0.05
    sparsity: float = 0.1
    seed: int = 42
    ridge: float = 3.0


class SubwordModel(NamedTuple):
    """N-gram hashes (``keys``) and embeddings (``vectors``), with the binary softmax's ``weights`` and ``bias``."""

    keys: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return class probabilities per bag. Logits are linear, so embeddings can be projected before averaging."""
        logits = (
            row_sums(
                (self.vectors @ self.weights)[bags.subwords] * bags.shares[:, None],
                bags.offsets,
            )
            + self.bias
        )
        return np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncation."""
        return self.probabilities(build_subword_bags(texts, self.keys))[:, 1]


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and word index of every n-gram. Leading and trailing punctuation is stripped first."""
    stripped = pc.ascii_trim(pc.utf8_lower(words), string.punctuation).cast("string")
    padded = pc.binary_join_element_wise("", stripped, "", " ")
    data, byte_offsets = from_strings(padded)
    characters, starts = code_points(data)
    word_ids = offsets_to_row_indices(np.searchsorted(starts, byte_offsets)).astype(
        np.int32
    )
    rolling_hashes = characters.astype(np.uint64)
    keys = []
    ngram_word_ids = []
    for length in range(2, LONGEST + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
            + characters[length - 1 :]
        )
        if length >= SHORTEST:
            is_within_word = word_ids[: len(rolling_hashes)] == word_ids[length - 1 :]
            keys.append(rolling_hashes[is_within_word])
            ngram_word_ids.append(word_ids[length - 1 :][is_within_word])
    return np.concatenate(keys).view(np.int64), np.concatenate(ngram_word_ids)


def build_subword_bags(texts: pa.Array, keys: np.ndarray) -> SubwordBags:
    """Build a bag of n-grams for each text. N-grams missing from ``keys`` are treated as zero vectors."""
    words = split_words(texts)
    hashes, word_ids = hash_subwords(words.vocabulary)
    indices = pc.index_in(hashes, pa.array(keys, pa.int64()))
    word_ids = word_ids[indices.is_valid().to_numpy(zero_copy_only=False)]
    indices = indices.drop_null().to_numpy()
    ngrams_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    matched_tokens = np.flatnonzero(ngrams_per_word[words.codes])
    positions, offsets = take_rows(
        lengths_to_offsets(ngrams_per_word), words.codes[matched_tokens]
    )
    text_ids = np.repeat(
        np.searchsorted(words.offsets, matched_tokens, "right") - 1, np.diff(offsets)
    )
    return _build_bags(
        text_ids, indices[np.argsort(word_ids)][positions], np.diff(words.offsets)
    )


def compute_word_weights(texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each text's distinct words and, per word, the weight of each of its n-grams in the text's average."""
    words = split_words(texts)
    bags = _build_bags(
        offsets_to_row_indices(words.offsets), words.codes, np.diff(words.offsets)
    )
    return to_lists(words.vocabulary.take(bags.subwords), bags.offsets), to_lists(
        bags.shares, bags.offsets
    )


def _build_bags(
    text_ids: np.ndarray, feature_ids: np.ndarray, n_words: np.ndarray
) -> SubwordBags:
    pair_keys, counts = np.unique(text_ids << 32 | feature_ids, return_counts=True)
    weights = counts * _PADDING_WORDS / (n_words + _PADDING_WORDS)[pair_keys >> 32]
    return SubwordBags(
        pair_keys.astype(np.int32),
        weights,
        np.searchsorted(pair_keys >> 32, np.arange(len(n_words) + 1)),
    )


def fit_subwords(
    words: pa.ListArray,
    word_weights: pa.ListArray,
    labels: np.ndarray,
    row_weights: np.ndarray,
    config: OptimizerConfig,
) -> SubwordModel:
    """Jointly train the n-gram embeddings and softmax layer on weighted rows from ``compute_word_weights``.

    The group lasso penalty zeroes out redundant embeddings, such as those for rare words in a heavily duplicated text.
    It is adaptive (Zou, 2006): n-grams with weaker class association get higher penalties and smaller steps, since
    their noise would otherwise mask the signal from a few insults. Embeddings that end at exactly zero are pruned
    from the model. A prior of three empty pseudo-examples, one of class 1, keeps the bias finite.
    """
    # Aggregate from n-grams to words to texts, since a text has about 20x fewer words than n-grams.
    encoded, (word_weights, offsets) = words.flatten().dictionary_encode(), from_lists(
        word_weights
    )
    pa.default_memory_pool().release_unused()
    keys, postings, posting_offsets = _words_by_subword(encoded.dictionary)
    sample = _Sample(
        encoded.indices.to_numpy(),
        word_weights,
        offsets,
        postings,
        posting_offsets,
        len(encoded.dictionary),
    )
    scales = _class_association_scores(sample, labels)
    penalties = config.sparsity / scales
    softmax_weights = np.random.default_rng(config.seed).normal(
        0, 0.3, (config.dimension, 2)
    )
    bias = np.zeros(2)
    softmax_state = [
        (param, np.zeros_like(param), np.zeros_like(param))
        for param in (softmax_weights, bias)
    ]
    # Only active embeddings are stored, each with its two Adam moments and step count.
    active = np.zeros(0, np.intp)
    state = np.zeros((4, 0, config.dimension))
    active_sample = sample.only(active)
    for step in range(1, config.steps + 1):
        direction = softmax_weights[:, 1] - softmax_weights[:, 0]
        margins = active_sample.by_text(state[0] @ direction) + bias[1] - bias[0]
        errors = (np.exp(-np.logaddexp(0, -margins)) - labels) * row_weights
        if step % _STEPS_PER_SWEEP == 1:
            activate = (
                np.abs(sample.by_subword(errors)) * np.linalg.norm(direction)
                > penalties
            )
            retain = activate[active] | state[0].any(axis=1)
            activate[active] = False
            active = np.append(active[retain], np.flatnonzero(activate))
            active_sample = sample.only(active)
            state = np.pad(state[:, retain], ((0, 0), (0, activate.sum()), (0, 0)))
        vectors, logit_grads = state[0], active_sample.by_subword(errors)[:, None] * [
            -1.0,
            1.0,
        ]
        gradients = (
            logit_grads @ softmax_weights.T,
            vectors.T @ logit_grads + config.sparsity * softmax_weights,
            (errors.sum() + 3 / (1 + np.exp(bias[0] - bias[1])) - 1)
            * np.array([-1.0, 1.0]),
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        prev_vectors = vectors.copy()
        vector_norms, grad_norms = (
            np.linalg.norm(rows, axis=1) for rows in (vectors, gradients[0])
        )
        state[3] += 1
        penalty_grads = (
            vectors
            * (penalties[active] / np.maximum(vector_norms, 1e-3) + config.ridge)[
                :, None
            ]
        )
        _adam_step(gradients[0] + penalty_grads, lr * scales[active, None], *state)
        for gradient, param_state in zip(gradients[1:], softmax_state):
            _adam_step(gradient, lr, *param_state, step)
        # Clamp embeddings that cross zero, unless the loss gradient norm exceeds the penalty.
        vectors[
            ((prev_vectors * vectors).sum(axis=1) <= 0)
            & (grad_norms <= penalties[active])
        ] = 0
    is_nonzero = state[0].any(axis=1)
    return SubwordModel(
        keys[active[is_nonzero]], state[0][is_nonzero], softmax_weights, bias
    )


class _Sample(NamedTuple):
    """Training data in CSR layout: ``words`` and weights (``shares``) per text, word ids (``holders``) per n-gram."""

    words: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    bounds: np.ndarray
    n_words: int

    def by_text(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of n-gram values for each text."""
        word_values = np.bincount(
            self.holders, np.repeat(subword_values, np.diff(self.bounds)), self.n_words
        )
        return row_sums(word_values[self.words] * self.shares, self.offsets)

    def by_subword(self, text_values: np.ndarray) -> np.ndarray:
        """Return the sum of text values for each n-gram, scaled by its weight in each text."""
        word_values = np.bincount(
            self.words,
            np.repeat(text_values, np.diff(self.offsets)) * self.shares,
            self.n_words,
        )
        sums = np.empty(len(self.bounds) - 1, np.float32)
        for start in range(0, len(sums), _SUBWORDS_AT_ONCE):
            offsets = self.bounds[start : start + _SUBWORDS_AT_ONCE + 1]
            values = word_values[self.holders[offsets[0] : offsets[-1]]]
            sums[start : start + _SUBWORDS_AT_ONCE] = row_sums(
                values, offsets - offsets[0]
            )
        return sums

    def only(self, subwords: np.ndarray) -> "_Sample":
        """Return the same texts restricted to the given n-grams and the words that contain them."""
        positions, bounds = take_rows(self.bounds, subwords)
        has_subword = np.bincount(self.holders[positions], minlength=self.n_words) > 0
        entries = np.flatnonzero(has_subword[self.words])
        id_map = lengths_to_offsets(has_subword)
        words = id_map[self.words[entries]]
        postings = id_map[self.holders[positions]]
        return _Sample(
            words,
            self.shares[entries],
            np.searchsorted(entries, self.offsets),
            postings,
            bounds,
            id_map[-1],
        )


def _class_association_scores(sample: _Sample, labels: np.ndarray) -> np.ndarray:
    """Return a score in (0, 1] for each n-gram, saturating when it is about 12x as frequent in one class."""
    unweighted = sample._replace(shares=np.ones(1))
    negative_counts, positive_counts = (
        unweighted.by_subword(labels == label) for label in (0, 1)
    )
    expected = (
        negative_counts * (positive_counts.sum() + 1) / (negative_counts.sum() + 1)
    )
    return (
        np.clip(np.abs(np.log((positive_counts + 1) / (expected + 1))) / 2.5, 0.01, 1)
        ** 4
    )


def _words_by_subword(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index from n-grams to words, returning distinct keys, postings and offsets."""
    # Hash in batches and sort by bucket; doing it all at once would take several times the memory of the result.
    buckets = [[] for _ in range(_PILES)]
    sorted_buckets = []
    for start in range(0, len(words) or 1, _WORDS_AT_ONCE):
        keys, word_ids = hash_subwords(words.slice(start, _WORDS_AT_ONCE))
        bucket_ids = keys.astype(np.uint8) % _PILES
        split_points = np.cumsum(np.bincount(bucket_ids, minlength=_PILES))
        for bucket, indices in zip(
            buckets, np.split(np.argsort(bucket_ids, kind="stable"), split_points)
        ):
            bucket.append((keys[indices], word_ids[indices] + start))
    while buckets:
        keys, word_ids = map(np.concatenate, zip(*buckets.pop()))
        sorted_buckets.append(
            (word_ids[np.argsort(keys)], *np.unique(keys, return_counts=True))
        )
    postings, keys, counts = map(np.concatenate, zip(*sorted_buckets))
    return keys, postings, lengths_to_offsets(counts)


def _adam_step(
    gradient: np.ndarray,
    lr: ArrayLike,
    param: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    step: ArrayLike,
) -> None:
    exp_avg += 0.1 * (gradient - exp_avg)
    exp_avg_sq += 0.05 * (gradient**2 - exp_avg_sq)
    param -= (
        lr * exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.95**step)) + 1e-8)
    )
