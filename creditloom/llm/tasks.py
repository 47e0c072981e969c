"""Helpers for processing corpus texts with NumPy in memory-bounded Spark tasks."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError, require_columns
from creditloom.llm.arrays import lengths_to_offsets

Batches = Iterator[pa.RecordBatch]

# The arrays derived from a slice use about 30 times as much memory as its text.
SLICE_BYTES = 2 << 20


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null, valid UTF-8 ``text``."""
    require_columns(docs, "doc_id", "text")
    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )


def slice_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches into slices of about ``target_bytes`` of ``text``, without splitting any row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        boundaries = np.flatnonzero(
            np.diff(byte_offsets // target_bytes, prepend=-1)
        ).tolist()
        for start, end in pairwise([*boundaries, len(batch)]):
            yield batch.slice(start, end - start)
    # An idle worker would otherwise keep this memory while the JVM needs it for the next shuffle.
    pa.default_memory_pool().release_unused()


def cache_per_worker[S, T](
    spark: SparkSession, source: S, build: Callable[[S], T]
) -> Callable[[], T]:
    """Broadcast ``source`` and return a getter for tasks that computes ``build(source)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def read_tokenizer_file(name: str) -> bytes:
    """Read a vocabulary file. ``name`` is either a path or a file name in ``$TOKENIZER_DIR``."""
    for path in (Path(name), Path(os.environ.get("TOKENIZER_DIR", "."), name)):
        if path.is_file():
            return path.read_bytes()
    raise MissingInputError(
        f"there is no tokenizer file {name}; give its path or set TOKENIZER_DIR"
    )
