"""Tests for training overhead beyond aggregation: latency, job setup and memory allocation."""

import os
import resource
import socket

import numpy as np
import pytest
from creditloom.session import broadcast_functions


def test_short_tasks_reuse_array_memory(spark):
    def count_page_faults(_: int) -> int:
        faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        arrays = [np.ones(100_000) for _ in range(40)]
        arrays.clear()
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before

    (broadcast_fn,) = broadcast_functions(spark.sparkContext, count_page_faults)
    _, *faults_after_warmup = (
        spark.sparkContext.parallelize(range(4), 1)
        .map(lambda x: broadcast_fn(x))
        .collect()
    )
    assert max(faults_after_warmup) < 500
