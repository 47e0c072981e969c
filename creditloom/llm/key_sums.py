"""Join rows with hundreds of keys each to a large lookup table and sum the matched values per row.

Exploding the keys would send one row per key through a shuffle, a sort and an aggregation. Instead, keys are shuffled
as packed payloads to the bucket that holds their partition of the table, and only partial sums are shuffled after that.
"""

from collections.abc import Iterable
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.llm.arrays import from_lists
from creditloom.llm.tasks import Batches
from creditloom.session import shuffle_partitions

_KEYS_AT_ONCE = 500_000
_PAYLOAD_SCHEMA = "bucket bigint, sender bigint, packed binary"

# Sender id for lookup table payloads, so that they sort first within their bucket.
_TABLE_SENDER_ID = -1


def sums_by_row(df: DataFrame, table: DataFrame) -> DataFrame:
    """For each ``row`` (a non-negative id), sum the value columns of ``table`` over the row's ``keys`` array.

    The table's ``key`` is a unique 64-bit hash. Repeated keys count once per occurrence; unmatched rows are dropped.
    """
    value_cols = [name for name in table.columns if name != "key"]
    n_buckets = max(shuffle_partitions(df.sparkSession), table.count() // _KEYS_AT_ONCE)

    def pack_by_bucket(entries: np.ndarray, sender: int) -> pa.RecordBatch:
        buckets = (entries[:, 0] % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        bucket_ids, starts = np.unique(buckets[order], return_index=True)
        packed = [
            _pack_byte_planes(chunk)
            for chunk in np.split(entries.take(order, axis=0), starts[1:])
        ]
        return pa.record_batch(
            {
                "bucket": bucket_ids.tolist(),
                "sender": [sender] * len(packed),
                "packed": packed,
            }
        )

    def partition_table(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack(
                    [column.to_numpy().view(np.int64) for column in batch.columns]
                )
            )
            if sum(map(len, buffer)) >= _KEYS_AT_ONCE:
                yield pack_by_bucket(
                    _sort_by_value(np.concatenate(buffer)), _TABLE_SENDER_ID
                )
                buffer = []
        if any(map(len, buffer)):
            yield pack_by_bucket(
                _sort_by_value(np.concatenate(buffer)), _TABLE_SENDER_ID
            )

    def partition_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys, offsets = from_lists(batch["keys"])
            row_ids = np.repeat(batch["row"].to_numpy(), np.diff(offsets))
            for start in range(0, len(keys), _KEYS_AT_ONCE):
                chunk = slice(start, start + _KEYS_AT_ONCE)
                yield pack_by_bucket(
                    np.column_stack([keys[chunk], row_ids[chunk]]), int(row_ids[start])
                )

    def join_and_sum(batches: Batches) -> Batches:
        payloads = (payload for batch in batches for payload in batch.to_pylist())
        loaded_bucket = None
        for (bucket, sender), group in groupby(
            payloads, lambda payload: (payload["bucket"], payload["sender"])
        ):
            entries = _unpack_byte_planes(
                (payload["packed"] for payload in group),
                1 + len(value_cols) if sender == _TABLE_SENDER_ID else 2,
            )
            if sender == _TABLE_SENDER_ID:
                loaded_bucket = bucket
                key_index = pd.Index(entries[:, 0])
                values = entries[:, 1:].copy().view(float)
            elif (
                bucket == loaded_bucket
                and (
                    is_match := (indices := key_index.get_indexer(entries[:, 0])) >= 0
                ).any()
            ):
                row_ids, sums = _sum_by_run(
                    entries[is_match, 1], values.take(indices[is_match], axis=0)
                )
                packed = _pack_byte_planes(
                    np.column_stack([row_ids, sums.view(np.int64)])
                )
                yield pa.record_batch({"sender": [sender], "packed": [packed]})

    def merge_sums(partials: pa.Table) -> pa.Table:
        entries = _unpack_byte_planes(
            partials["packed"].to_pylist(), 1 + len(value_cols)
        )
        entries = entries.take(np.argsort(entries[:, 0], kind="stable"), axis=0)
        row_ids, sums = _sum_by_run(entries[:, 0], entries[:, 1:].view(float))
        return pa.table([row_ids, *sums.T], names=["row", *value_cols])

    lookup = table.select("key", *(table[name].cast("double") for name in value_cols))
    key_payloads = df.select("row", "keys").mapInArrow(partition_keys, _PAYLOAD_SCHEMA)
    shuffled = (
        lookup.mapInArrow(partition_table, _PAYLOAD_SCHEMA)
        .union(key_payloads)
        .repartition(n_buckets, "bucket")
    )
    partials = shuffled.sortWithinPartitions("bucket", "sender").mapInArrow(
        join_and_sum, "sender bigint, packed binary"
    )
    sums = partials.groupBy("sender").applyInArrow(
        merge_sums, ", ".join(["row bigint", *(f"{c} double" for c in value_cols)])
    )
    # Aggregate again, since a row's keys may have been split across senders.
    return sums.groupBy("row").sum(*value_cols).toDF("row", *value_cols)


def _sort_by_value(entries: np.ndarray) -> np.ndarray:
    """Sort table rows by value, so that equal values are adjacent and compress well in the shuffle."""
    return entries.take(np.lexsort(np.flip(entries[:, 1:].T, axis=0)), axis=0)


def _pack_byte_planes(entries: np.ndarray) -> bytes:
    """Serialize entries by byte plane (all first bytes, then all second, etc.) so low-entropy bytes compress well."""
    return entries.view(np.uint8).T.tobytes()


def _unpack_byte_planes(payloads: Iterable[bytes], width: int) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(8 * width, -1)
            for payload in payloads
        ]
    )
    return np.ascontiguousarray(planes.T).view(np.int64)


def _sum_by_run(
    row_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``values`` over each run of equal ``row_ids``, returning the row id and sums for each run."""
    starts = np.flatnonzero(np.diff(row_ids, prepend=-1))
    return row_ids[starts], np.add.reduceat(values, starts)
