"""Test the suffix tree against a dictionary-based reference implementation and on held-out texts."""

import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest

from creditloom.llm import suffix_tree
from creditloom.llm.queries import language_model_scores
from creditloom.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree
from creditloom.sources import storage
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_words,
    split_words,
)
from tests.support.plans import measure_shuffle_bytes

END_TOKEN = b""


class ReferenceSuffixTree:
    def __init__(self, texts, config):
        self.growth, self.counts = config, Counter()
        for text in texts:
            for history, token in self.steps(text):
                self.counts.update(
                    (*history[start:], token) for start in range(len(history) + 1)
                )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.vocabulary)
        self.listed = defaultdict(dict)
        for (*context, token), n in self.counts.items():
            if context and n >= config.min_count:
                self.listed[tuple(context)][token] = (
                    n - config.discount
                ) / self.counts[
                    *context,
                ]
        high_gain_contexts = [
            context
            for context, token_probs in self.listed.items()
            if self.gain(context) > config.min_gain * len(token_probs)
        ]
        self.nodes = {
            context[start:]
            for context in high_gain_contexts
            for start in range(len(context))
        } | {()}

    def steps(self, text):
        tokens = [END_TOKEN, *split_words(text), END_TOKEN]
        return [
            (tuple(tokens[max(i - self.growth.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.1) / (
                self.total + 0.1 * (len(self.vocabulary) + 1)
            )
        token_probs = self.listed[context]
        if token in token_probs:
            return token_probs[token]
        remaining_suffix_mass = 1 - sum(
            self.probability(context[1:], explicit_token)
            for explicit_token in token_probs
        )
        return (
            (1 - sum(token_probs.values()))
            * self.probability(context[1:], token)
            / remaining_suffix_mass
        )

    def gain(self, context):
        tokens = [*self.vocabulary, b"unseen"]
        prob_pairs = [
            (self.probability(context, token), self.probability(context[1:], token))
            for token in tokens
        ]
        assert sum(prob for prob, _ in prob_pairs) == pytest.approx(1)
        return self.counts[context] * sum(
            prob * math.log(prob / suffix_prob) for prob, suffix_prob in prob_pairs
        )

    def score(self, text):
        steps = self.steps(text)
        state_counts = Counter(
            (next(h[i:] for i in range(len(h) + 1) if h[i:] in self.nodes), token)
            for h, token in steps
        )
        base_score = sum(
            n * math.log10(self.probability((), token))
            for (_, token), n in state_counts.items()
        )
        score = sum(
            n * math.log10(self.probability(*state))
            for state, n in state_counts.items()
        )
        return (
            len(steps),
            sum((token,) in self.counts for _, token in steps),
            base_score,
            score,
        )


def test_scores_match_reference_tree(spark):
    # The token after "the" depends on a two-word context; the token after "of the" depends on a three-word context.
    rng = Random(0)
    phrases = ["On the mat", "in the box", "top of the hill", "end of the day"]
    texts = [
        " ".join(
            " ".join([*generate_words(rng, 2, 300), rng.choice(phrases)])
            for _ in range(8)
        )
        for _ in range(150)
    ]
    train_texts = [*texts[:120], texts[0], None, ""]
    config = SuffixTreeConfig()
    tree = fit_suffix_tree(make_documents(spark, enumerate(train_texts)), config)
    reference = ReferenceSuffixTree(train_texts, config)
    assert (b"top", b"of", b"the") in reference.nodes and len(reference.nodes) < len(
        reference.listed
    )
    assert sum(level.count() for level in tree.nodes) == len(reference.nodes) - 1
    rows = [*enumerate(texts, 100), *make_edge_case_rows()]
    expected = {doc_id: reference.score(text) for doc_id, text in rows}
    # Cover full, partial and no broadcast of the tree.
    for broadcast_share in (1e-6, 0.004, 1):
        scored = tree.score(make_documents(spark, rows), broadcast_share).collect()
        assert Counter(row.doc_id for row in scored) == Counter(
            doc_id for doc_id, _ in rows
        )
        for doc_id, *metrics in scored:
            assert metrics == pytest.approx(expected[doc_id], rel=1e-9)


def test_retains_rare_phrase_context_in_large_corpus(spark):
    # The phrase occurs less than once per million tokens.
    train_texts = ["filler " * 10_000] * 320 + ["quite rare phrase"] * 3
    tree = fit_suffix_tree(make_documents(spark, enumerate(train_texts)))
    scored = tree.score(make_documents(spark, [(0, train_texts[-1])])).first()
    assert scored.score == pytest.approx(
        math.log10(2.1 / 323 * (2.1 / 3) ** 3), rel=1e-9
    )


def test_ngram_counts_do_not_duplicate_context_in_shuffle(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    n_tokens = 100_000
    text = " ".join(map(str, Random(0).choices(range(10_000), k=n_tokens)))
    texts = make_documents(spark, [(0, text)]).select("text")
    bigrams_df = suffix_tree._count_longer_ngrams(
        texts, suffix_tree._count_words(texts), 1, n_tokens, min_count=3
    )
    # Shuffling both hashes would take 16 bytes per bigram.
    assert 0 < measure_shuffle_bytes(bigrams_df) < 16 * n_tokens


def test_splits_only_frequent_contexts_across_partitions(spark):
    context_counts_df = spark.createDataFrame(
        [(1000, 500_000), (2000, 100), (3000, 3)], "key bigint, n bigint"
    )
    partitioner = suffix_tree._make_context_partitioner(
        context_counts_df, 1_000_000, n_pieces=64
    )
    suffixes = np.arange(-500, 500)
    assert [
        len(set(partitioner(np.full_like(suffixes, key), suffixes)))
        for key in (1000, 2000, 3000)
    ] == [32, 1, 1]


def test_builds_no_contexts_when_all_words_are_below_min_count(spark):
    rows = [(1, "each word once"), (1, None)]
    tree = fit_suffix_tree(make_documents(spark, rows))
    assert (
        tree.n_tokens,
        tree.terms.count(),
        [level.count() for level in tree.nodes],
    ) == (5, 4, [0, 0, 0])


def test_removes_intermediate_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    docs_df = make_documents(
        spark, enumerate(["the cat sat on the mat", "a dog sat on a log"] * 9)
    )
    tree = fit_suffix_tree(docs_df)
    scores_df = tree.score(docs_df, broadcast_share=1)
    assert scores_df.where("score > base_score").count() == 18
    expected_files = {
        Path(file).name
        for df in (tree.terms, *tree.nodes, scores_df)
        for file in df.inputFiles()
    }
    assert {file.name for file in tmp_path.rglob("part-*.parquet")} == expected_files


def test_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scores = language_model_scores(spark, medium_dir).toPandas()
    held_out = scores[scores.held_out]
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in scores.doc_id
    ]
    training = scores[~scores.held_out]
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.7


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(make_documents(spark, []))
    assert tree.score(make_documents(spark, [])).collect() == []
    assert tree.score(make_documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
