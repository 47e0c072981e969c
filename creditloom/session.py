"""Spark session helpers: startup, temporary config defaults, scoped caching and concurrent actions."""

import gc
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# HotSpot does not JIT-compile methods above this size, which whole-stage codegen can exceed on the full loan table.
# With this limit Spark falls back to per-operator codegen for such stages, which only affects performance.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Just under the cap on glibc's dynamic mmap threshold. Freeing a buffer this large makes it retain twice as much for reuse.
_REUSED_BYTES = 30 << 20


def start_session(name: str = "creditloom") -> SparkSession:
    """Return a session that takes its master, memory and partition counts from spark-submit."""
    settings = WIDE_TABLE_SETTINGS | {"spark.sql.session.timeZone": "UTC"}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def broadcast_functions(sc: SparkContext, *functions: Callable) -> list[Callable]:
    """Broadcast ``functions`` and return lightweight proxies, so that short jobs do not each serialize the code."""
    broadcast = sc.broadcast({"code": cloudpickle.dumps(functions)})

    def dispatch(index: int, *args):
        worker_cache = broadcast.value
        if "functions" not in worker_cache:
            worker_cache["functions"] = cloudpickle.loads(worker_cache["code"])
            # Workers run GC after every task, and scanning all loaded modules takes longer than a short task.
            # Freeze live objects to skip that scan. Unfreeze and collect first so frozen garbage does not accumulate.
            gc.unfreeze()
            gc.collect()
            gc.freeze()
            # Make glibc retain freed memory, or each task's arrays return to the OS and the next task page-faults.
            bytes(_REUSED_BYTES)
        return worker_cache["functions"][index](*args)

    return [partial(dispatch, index) for index in range(len(functions))]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
