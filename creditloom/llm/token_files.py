"""Binary storage for a tokenized corpus, using directly addressable codes to give trainers random access to tokens.

A corpus is a published folder with ``*.dac`` files and a Parquet ``manifest`` that lists them in order. Every task
attempt writes to unique file names, and only files in the committed manifest are read, so task retries are safe.

A file consists of little-endian 64-bit words: the magic number, the number of arrays, their lengths, and the arrays.
The arrays are the document ids, their token offsets, the chunk widths, and each level's chunks, bitmap and ranks.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import InputError
from creditloom.llm.addressable import Codes, Level
from creditloom.llm.arrays import from_lists, lengths_to_offsets, to_lists
from creditloom.llm.tasks import (
    SLICE_BYTES,
    Batches,
    cache_per_worker,
    slice_batches,
    select_texts,
    read_tokenizer_file,
)
from creditloom.llm.tokenizing import load_encoder
from creditloom.llm.word_cache import Encoder
from creditloom.operators.ordering import Ranges
from creditloom.session import shuffle_partitions
from creditloom.sources.storage import (
    materialize,
    new_version,
    qualify_path,
    resolve_table_path,
    write_table,
)

FILE_TOKENS = 4_000_000

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_FILES_SCHEMA = "task int, number int, file string, first_doc_id bigint, n_docs bigint, n_tokens bigint"
_ENCODE_BATCH_SIZE = 2048


class TokenFile(NamedTuple):
    """A file of complete documents. The tokens of ``doc_ids[i]`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    tokens: Codes

    @classmethod
    def open(cls, uri: str) -> "TokenFile":
        """Memory-map a local file or download a remote one. Does not decode tokens or require Spark."""
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as source:
            words = np.frombuffer(source.read_buffer(), "<u8", source.size() // 8)
        if len(words) < 2 or words[0] != _MAGIC:
            raise InputError(f"{uri} is not a token file")
        lengths, body = np.split(words[2:], [int(words[1])])
        if lengths.sum() != len(body):
            raise InputError(f"the token file {uri} is incomplete")
        doc_ids, offsets, widths, *level_arrays = np.split(
            body, np.cumsum(lengths[:-1], dtype=np.int64)
        )
        levels = [
            Level(width, *arrays)
            for width, arrays in zip(widths.tolist(), batched(level_arrays, 3))
        ]
        return cls(
            doc_ids.view("<i8"), offsets.view("<i8"), Codes(int(offsets[-1]), levels)
        )

    def write(self, uri: str) -> None:
        """Write a new token file to ``uri``."""
        levels = self.tokens.levels
        widths = [level.width for level in levels]
        level_arrays = chain.from_iterable(level[1:] for level in levels)
        arrays = [self.doc_ids, self.offsets, widths, *level_arrays]
        filesystem, path = _resolve_filesystem(uri)
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path) as sink:
            for array in ([_MAGIC, len(arrays), *map(len, arrays)], *arrays):
                sink.write(np.asarray(array).astype("<u8").tobytes())


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    eos_id: int,
    tokens_per_file: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize ``docs``, publish them at ``path`` in ascending ``doc_id`` order, and return the manifest.

    ``tokenizer`` names a Hugging Face tokenizers file. The only special token added is ``eos_id`` after each document;
    special token strings within a text are encoded as ordinary text. A file is closed once it reaches
    ``tokens_per_file``. The manifest lists each ``file`` with its ``first_doc_id``, ``n_docs``, ``n_tokens`` and
    ``start`` (the number of tokens in all preceding files).

    A null or empty text is just ``eos_id``, and a long text is never split across files. Rows with duplicate ids are
    all written, ordered by a hash of their text. Rows with a null id are dropped. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, read_tokenizer_file(tokenizer), load_encoder)
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    with new_version(spark, qualify_path(spark, path)) as folder:

        def write_files(batches: Batches) -> Batches:
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex[:12]
            for file_index, file in enumerate(
                _build_token_files(batches, get_encoder(), eos_id, tokens_per_file)
            ):
                name = f"tokens-{partition_id:06d}-{file_index:05d}-{attempt_id}.dac"
                file.write(f"{folder}/{name}")
                entry = {
                    "task": np.int32(partition_id),
                    "number": np.int32(file_index),
                    "file": name,
                }
                stats = {
                    "first_doc_id": file.doc_ids[0],
                    "n_docs": len(file.doc_ids),
                    "n_tokens": file.tokens.length,
                }
                yield pa.RecordBatch.from_pylist([entry | stats])

        files = materialize(ordered.mapInArrow(write_files, _FILES_SCHEMA))
        totals = Ranges.cut(files, [], F.struct("task", "number")).running_totals(
            ["n_tokens"]
        )
        start = (F.col("running_n_tokens") - F.col("n_tokens")).alias("start")
        manifest = totals.select("file", "first_doc_id", "n_docs", "n_tokens", start)
        return write_table(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document at ``path`` as ``doc_id``, ``start`` (its token offset in the corpus) and token ``ids``."""

    def decode_ids(file: TokenFile) -> dict:
        return {"ids": to_lists(file.tokens.all().view(np.int32), file.offsets)}

    return map_token_files(spark, path, decode_ids, "ids array<int>")


def map_token_files(
    spark: SparkSession, path: str, extract: Callable[[TokenFile], dict], schema: str
) -> DataFrame:
    """Apply ``extract`` to each file and return its ``schema`` columns with each document's ``doc_id`` and ``start``."""
    folder, manifest = _read_manifest(spark, path)

    def read_files(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file = TokenFile.open(f"{folder}/{entry['file']}")
            starts = entry["start"] + file.offsets[:-1]
            yield pa.record_batch(
                {"doc_id": file.doc_ids, "start": starts} | extract(file)
            )

    files = manifest.select("file", "start").repartition(shuffle_partitions(spark))
    return files.mapInArrow(read_files, f"doc_id bigint, start bigint, {schema}")


def _read_manifest(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    folder = resolve_table_path(spark, qualify_path(spark, path), "tokenized corpus")
    return folder, spark.read.parquet(f"{folder}/manifest")


def _build_token_files(
    batches: Batches, encode: Encoder, eos_id: int, tokens_per_file: int
) -> Iterator[TokenFile]:
    buffer = []

    def flush() -> TokenFile:
        doc_ids, lengths, ids = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return TokenFile(doc_ids, lengths_to_offsets(lengths), Codes.of(ids))

    for batch in slice_batches(batches, min(SLICE_BYTES, tokens_per_file)):
        ids, offsets = from_lists(encode(batch["text"]))
        buffer.append(
            (
                batch["doc_id"].to_numpy().copy(),
                np.diff(offsets) + 1,
                np.insert(ids, offsets[1:], eos_id),
            )
        )
        if sum(len(part[-1]) for part in buffer) >= tokens_per_file:
            yield flush()
    if buffer:
        yield flush()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            uri.removeprefix("file:")
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
