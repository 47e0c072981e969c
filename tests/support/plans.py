"""Helpers for inspecting Spark physical plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def plan_of(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written. It must be planned with adaptive execution off."""
    df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            total_bytes += node.metrics().apply("shuffleBytesWritten").value()
    return total_bytes
