"""Test that token files store the tokenizer's exact IDs in order and support random access."""

import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.errors import InputError
from creditloom.llm.addressable import Codes
from creditloom.llm.queries import BYTE_TOKENIZER, token_file_index
from creditloom.llm.tasks import read_tokenizer_file
from creditloom.llm.token_files import TokenFile, read_token_files, write_token_files
from creditloom.llm.tokenizing import load_encoder
from creditloom.sources.storage import resolve_table_path
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words


def reference_token_ids(texts, tokenizer_name=BYTE_TOKENIZER):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**32 - 1)),
    st.integers(1, 300),
    st.sampled_from([None, (8, 8, 8, 8), (1, 7, 13, 11)]),
)
def test_codes_round_trip_with_sequential_and_random_access(values, repeats, widths):
    values = np.tile(np.array(values, np.uint32), repeats)
    codes = Codes.of(values, widths)
    positions = np.random.default_rng(0).permutation(len(values))
    assert np.array_equal(codes.all(), values) and np.array_equal(
        codes.at(positions), values[positions]
    )


def test_codes_compress_small_values_and_reject_out_of_range_input():
    codes = Codes.of(np.where(np.arange(10_000) % 100, 7, 50_000))
    assert (
        sum(array.nbytes for level in codes.levels for array in level[1:])
        < 10_000 * 5 / 8
    )
    with pytest.raises(IndexError):
        codes.at([10_000])
    with pytest.raises(ValueError, match="largest number"):
        Codes.of(np.array([256]), (4, 4))


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    rng = Random(0)
    fragments = [
        *"   \n\t\x85\xa0\u2003\u3000a1é梦\U0001f600.'",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encode = load_encoder(read_tokenizer_file(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1000)
        ]
        assert (
            encode(pa.array(texts)).to_pylist()
            == encode(pa.array(texts)).to_pylist()
            == reference_token_ids(texts, name)
        )


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_rows_round_trip_in_order_across_multiple_files(spark, tmp_path):
    rng = Random(0)
    rows = [
        (doc_id, " ".join(generate_words(rng, 50)))
        for doc_id in rng.sample(range(100, 999), 200)
    ] + make_edge_case_rows()
    manifest = write_token_files(
        make_documents(spark, rows), f"{tmp_path}/with blank", BYTE_TOKENIZER, 2, 1000
    ).collect()
    doc_ids, texts = zip(*sorted(row for row in rows if row[0] is not None))
    expected = [[*ids, 2] for ids in reference_token_ids(texts)]
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    token_stream = np.concatenate(expected)
    output_dir = Path(resolve_table_path(spark, f"{tmp_path}/with blank"))
    # Simulate a partial file left by a lost executor.
    (output_dir / "tokens-000000-00000-lost.dac").write_bytes(b"TOKDAC01")
    assert sorted(read_token_files(spark, str(output_dir.parent)).collect()) == list(
        zip(doc_ids, offsets, expected)
    )
    assert len(manifest) > 8
    for entry in manifest:
        positions = np.array([entry.n_tokens - 1, 0, entry.n_tokens // 2])
        tokens = TokenFile.open(str(output_dir / entry.file)).tokens
        assert np.array_equal(
            tokens.at(positions), token_stream[entry.start + positions]
        )


def test_rejects_truncated_file(tmp_path):
    TokenFile(np.array([1]), np.array([0, 100]), Codes.of(np.arange(100))).write(
        f"{tmp_path}/whole.dac"
    )
    (tmp_path / "cut.dac").write_bytes((tmp_path / "whole.dac").read_bytes()[:-8])
    with pytest.raises(InputError, match="incomplete"):
        TokenFile.open(f"{tmp_path}/cut.dac")


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_token_files(
            make_documents(spark, []), str(tmp_path), BYTE_TOKENIZER, 2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_corpus_index_matches_reference_tokenizer(spark, small_dir):
    docs = (
        pq.read_table(Path(small_dir, "documents.parquet"))
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = [np.array([*row, 2], "<u4") for row in reference_token_ids(docs["text"])]
    offsets = np.cumsum([0, *map(len, ids)])
    expected = zip(
        docs["doc_id"],
        offsets,
        map(len, ids),
        map(zlib.crc32, ids),
        (row[0] for row in ids),
    )
    assert sorted(token_file_index(spark, small_dir).collect()) == list(expected)
