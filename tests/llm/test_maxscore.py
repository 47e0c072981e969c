"""Test that MaxScore top-k search exactly matches brute-force scoring."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from creditloom.errors import InvalidSettingError
from creditloom.llm import maxscore
from creditloom.llm.maxscore import Shard, quantise_vectors, top_k_search
from tests.llm.corpus import make_documents

SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def generate_sparse_vectors(rng, count, min_weight):
    term_lists = [rng.sample(range(12), rng.randrange(8)) for _ in range(count)]
    return [
        (vec_id, terms, [rng.randint(min_weight, 4) for _ in terms])
        for vec_id, terms in enumerate(term_lists)
    ]


def brute_force_top_k(query, rows, k):
    weights = dict(zip(*query[1:]))
    scores = {
        row[0]: sum(weights.get(term, 0) * weight for term, weight in zip(*row[1:]))
        for row in rows
    }
    scores.pop(query[0], None)
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def make_shard(rows):
    schema = pa.schema(
        {
            "id": pa.int64(),
            "terms": pa.list_(pa.int64()),
            "weights": pa.list_(pa.int64()),
        }
    )
    return Shard(pa.table(list(zip(*rows)), schema=schema))


@pytest.mark.parametrize("lowest", [1, -4, -30])
@pytest.mark.parametrize(("count", "k"), [(1, 1), (4, 5), (300, 1), (300, 7)])
def test_shard_search_handles_ties_and_signed_weights(lowest, count, k):
    rng = Random(count + lowest)
    rows = generate_sparse_vectors(rng, count, lowest)
    shard = make_shard(rng.sample(rows, count))
    for query in generate_sparse_vectors(rng, 60, -2):
        actual = shard.search(
            np.array(query[1], int), np.array(query[2], int), k, query[0]
        )
        assert list(zip(*actual)) == brute_force_top_k(query, rows, k)


def test_frequent_low_weight_term_is_probed_only_for_top_k_candidates(monkeypatch):
    shard = make_shard(
        [
            (row, [0, 1], [1, 50 + row]) if row < 20 else (row, [0], [1])
            for row in range(5000)
        ]
    )
    original_find, probe_sizes = maxscore.find, []
    monkeypatch.setattr(
        maxscore,
        "find",
        lambda *arrays: probe_sizes.append(tuple(map(len, arrays)))
        or original_find(*arrays),
    )
    assert list(shard.search(np.array([0, 1]), np.array([1, 1]), 3, None)[0]) == [
        19,
        18,
        17,
    ]
    assert probe_sizes[-1] == (5000, 3)


@pytest.mark.usefixtures("many_tasks")
def test_merges_shards_and_blocks_into_global_top_k(spark):
    rows = generate_sparse_vectors(Random(0), 200, -4)
    rows += [(vec_id, *rows[1][1:]) for vec_id in range(200, 300)]
    invalid_rows = [
        (None, [1], [9]),
        (400, None, None),
        (401, [1, 1], [9, 9]),
        (402, [1], [None]),
        (403, [1, 2], [9]),
    ]
    corpus_df = make_documents(spark, rows + rows[:9] + invalid_rows, SCHEMA)
    queries = rows[::7]
    result_df = top_k_search(
        make_documents(spark, queries + invalid_rows, SCHEMA),
        corpus_df,
        5,
        skip_self=True,
        postings_per_task=150,
    )
    expected = [
        (query[0], rank, *hit)
        for query in queries
        for rank, hit in enumerate(brute_force_top_k(query, rows, 5), 1)
    ]
    assert sorted(result_df.collect()) == expected


def test_quantisation_rounds_down_and_drops_invalid_vectors(spark):
    rows = enumerate([[-0.001, 0.999], [], None, [1.0, None], [math.nan], [-math.inf]])
    actual = quantise_vectors(
        make_documents(spark, rows, "vec_id bigint, embedding array<float>")
    ).collect()
    assert sorted(actual) == [(0, [0, 1], [-1, 255]), (1, [], [])]


def test_handles_empty_input_and_rejects_score_overflow(spark):
    empty_df = make_documents(spark, [], SCHEMA)
    large_weight_df = make_documents(spark, [(1, [0], [2**40])], SCHEMA)
    assert (
        top_k_search(large_weight_df, empty_df, 5).collect()
        == top_k_search(empty_df, large_weight_df, 5).collect()
        == []
    )
    with pytest.raises(InvalidSettingError, match="64 bits"):
        top_k_search(large_weight_df, large_weight_df, 5)
