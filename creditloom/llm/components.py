"""Connected components of a graph given as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.tasks import Batches
from creditloom.llm.tiles import salted_join_summary, salt_bitmask
from creditloom.sources.storage import materialize

EDGES_SCHEMA = "id bigint, other bigint"
EDGES_PER_TASK = 1_000_000


def to_star_edges(
    src_ids: np.ndarray, dst_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to a star, returning the sorted node ids and the smallest id reachable from each."""
    nodes, endpoints = np.unique(
        np.concatenate([src_ids, dst_ids]), return_inverse=True
    )
    (left, right), parent = np.split(endpoints, 2), np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``id`` in ``edges`` (``id``, ``other``) with its ``component``: the smallest reachable id.

    Each task contracts about ``links_per_task`` edges into stars. Where stars from different tasks overlap, their
    roots are connected and contracted recursively, which at least halves the node count every two rounds. The edges
    of large components and high-degree nodes are distributed across tasks like any others. Every step is
    materialized, so losing an executor only requires recomputing one step.
    """
    edges = materialize(
        edges.selectExpr(
            "greatest(id, other) AS id", "least(id, other) AS other"
        ).filter("id > other")
    )
    n_tasks = math.ceil(edges.count() / links_per_task)
    if n_tasks <= 1:
        return materialize(
            edges.coalesce(1)
            .mapInArrow(_contract_edges, EDGES_SCHEMA)
            .toDF("id", "component")
        )
    stars = materialize(
        edges.repartitionByRange(n_tasks, "id", "other").mapInArrow(
            _contract_edges, EDGES_SCHEMA
        )
    )
    roots = _find_roots(stars.groupBy("id").agg(F.min("other").alias("component")))
    root_edges = _relabel(
        materialize(_relabel(stars, "other", roots)), "id", roots
    ).distinct()
    return materialize(
        _relabel(roots, "component", connected_components(root_edges, links_per_task))
    )


def _contract_edges(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        src_ids, dst_ids = (
            column.to_numpy() for column in pa.concat_batches(edge_batches).columns
        )
        yield pa.record_batch(
            list(to_star_edges(src_ids, dst_ids)), names=["id", "other"]
        )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve each id to its root by pointer jumping, doubling the distance covered with every join."""
    parents = materialize(parents)
    while True:
        grandparents = materialize(
            _relabel(
                parents.withColumn("before", F.col("component")), "component", parents
            )
        )
        parents = grandparents.drop("before")
        if grandparents.filter("component != before").isEmpty():
            return parents


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace ids in ``column`` with their component in ``labels``, if any. Salt the join by ``id`` to avoid skew."""
    lookup = labels.select(F.col("id").alias(column), F.col("component").alias("label"))
    labelled = salted_join_summary(
        df, df.groupBy(column).agg(salt_bitmask()).join(lookup, column), column, "left"
    )
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)
