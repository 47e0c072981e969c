"""Test the Hamming join and near-duplicate groups against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditloom.errors import InvalidSettingError
from creditloom.llm import minhash
from creditloom.llm.hamming import MultiIndex
from creditloom.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from creditloom.llm.words import minhash_signatures
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_words,
    reference_components,
    split_words,
)


def brute_force_duplicate_groups(rows, width):
    shingles = {}
    for doc_id, text in rows:
        if doc_id is not None:
            words = split_words(text)
            shingles[doc_id] = {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    groups = reference_components(shingles, edges)
    return sorted(
        (node, len(shingles[node]), groups[node], groups[node] == node)
        for node in shingles
    )


def replace_random_words(rng, words, n_replacements):
    positions = rng.sample(range(len(words)), n_replacements)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "index", [MultiIndex(3, chunk_errors=0), MultiIndex(3, 1), MultiIndex(2, 2)]
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, configure, index):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    symbols = (
        np.random.default_rng(0)
        .choice([0, 128, 255], (80, index.symbols), p=[0.84, 0.08, 0.08])
        .astype(np.uint8)
    )
    signatures_df = spark.createDataFrame(
        pa.table({"id": np.arange(80), "signature": index.pack(symbols)})
    )
    members_df = index.shared_buckets(signatures_df).withColumn("group", F.col("id"))
    actual = index.neighbours(
        members_df, signatures_df, cells=3, block_rows=16
    ).collect()
    expected_pairs = [
        [a, b]
        for a, b in combinations(range(80), 2)
        if (symbols[a] != symbols[b]).sum() <= index.radius
    ]
    assert 50 < len(expected_pairs) < 3000
    assert (
        sorted(
            sorted((row.id, neighbour_id))
            for row in actual
            for neighbour_id in row.partners
        )
        == expected_pairs
    )


def test_signature_distances_match_independent_permutations():
    hashes = np.random.default_rng(0).integers(0, 2**64, (3000, 100), np.uint64)
    left, right = (
        minhash_signatures(subset.ravel(), np.arange(3001) * 90, 144)
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert (distances.mean(), distances.var()) == pytest.approx(
        (144 * 0.2, 144 * 0.2 * 0.8), rel=0.07
    )
    assert MinHashConfig().recall(0.8) > 0.9998
    with pytest.raises(InvalidSettingError, match="miss many pairs"):
        MinHashConfig(percent=50)


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(minhash, "_BROADCAST_IDS", 1000 if width == 2 else 0)
    rng = Random(width)
    unique_words = [f"u{i}" for i in range(100 + width)]
    original = generate_words(rng, 60 * width)
    chain = [generate_words(rng, 60 * width)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 4))
    # Cover variants near the threshold, a transitive chain with dissimilar endpoints, exact duplicates,
    # and pairs at and just below 80% Jaccard similarity.
    texts = (
        [replace_random_words(rng, original, rng.randint(1, 9)) for _ in range(90)]
        + chain
        + [generate_words(rng, 30)] * 50
    )
    texts += [
        unique_words[:-1],
        unique_words[:-21],
        unique_words[::-1],
        unique_words[::-1][:-21],
    ]
    rng.shuffle(texts)
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(words)) for doc_id, words in enumerate(texts, 100)
    ]
    actual = near_duplicates(
        make_documents(spark, rows), MinHashConfig(width), block_rows=16
    ).collect()
    assert sorted(actual) == brute_force_duplicate_groups(rows, width)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents(
        spark, [(1, "a b"), (1, "a b"), (2, "A  b"), (3, None), (4, None), (None, "c")]
    )
    deduplicated_df = drop_near_duplicates(docs_df.select(*reversed(docs_df.columns)))
    assert deduplicated_df.columns == docs_df.columns[::-1]
    assert sorted(deduplicated_df.select("doc_id", "kept").collect()) == [
        (doc_id, "unrelated") for doc_id in (1, 3, 4)
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
