"""Exact Shapley contributions of each feature to a tree model's log-odds (path-dependent TreeSHAP).

Features outside a coalition are marginalised using the training row counts on each side of their splits (Lundberg,
Erion and Lee, 2018). A leaf's contribution then depends only on the row's decisions at that leaf's ancestor splits.
Contributions of adjacent leaves are therefore precomputed for every combination of those decisions, which reduces
explaining a row to comparisons and table lookups. Rows are processed within their partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.models.trees import Ensemble, Tree

# Leaves share a lookup table while it covers at most SHARED_TABLE_SPLITS splits. Deeper leaves get their own table,
# and above LARGEST_TABLE_SPLITS their contributions are computed directly from the rows.
SHARED_TABLE_SPLITS = 8
LARGEST_TABLE_SPLITS = 12


class _PathStep(NamedTuple):
    """A split on a root-to-leaf path, with the branch taken and the fraction of training rows that took it."""

    split: int
    feature: str
    is_left: bool
    share: float


class _Leaf(NamedTuple):
    value: float
    path: tuple[_PathStep, ...]


class _LeafBlock(NamedTuple):
    """A group of leaves, their ancestor splits and, if small enough, lookup tables indexed by decision bitmask."""

    splits: list[int]
    leaves: list[_Leaf]
    tables: dict[str, np.ndarray] | None


def contributions(ensemble: Ensemble) -> Column:
    """Return an array column with the Shapley contribution of each element of ``features``."""
    trees = ensemble.trees
    max_features = max((len(set(tree.split_feature)) for tree in trees), default=0)
    quadrature_rules = {
        n: np.polynomial.legendre.leggauss((n + 1) // 2)
        for n in range(1, max_features + 1)
    }
    blocks = [list(_build_leaf_blocks(tree, quadrature_rules)) for tree in trees]

    @F.arrow_udf("array<double>")
    def tree_contributions(batch: pa.Array) -> pa.Array:
        values = ensemble.values_of(batch)
        totals = {feature: np.zeros(len(batch)) for feature in values}
        for term in ensemble.terms:
            totals[term.feature] += term.predict(values)
        for tree, tree_blocks in zip(trees, blocks):
            left_masks = {
                split: tree.goes_left(split, values)
                for split in range(len(tree.threshold))
            }
            for block in tree_blocks:
                for feature, contribution in _block_contributions(
                    block, left_masks, quadrature_rules
                ):
                    totals[feature] += contribution
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(totals)
        return pa.ListArray.from_arrays(
            offsets, np.column_stack(list(totals.values())).ravel()
        )

    # The UDF is deterministic; the flag only prevents Spark from re-evaluating it in pushed-down filters.
    return tree_contributions.asNondeterministic()("features")


def _collect_leaves(tree: Tree) -> list[_Leaf]:
    """Return the leaves from left to right with their paths. A tree without splits contributes nothing."""

    def traverse(node: int) -> tuple[int, list[_Leaf]]:
        if node < 0:
            return tree.leaf_count[-node - 1], [_Leaf(tree.leaf_value[-node - 1], ())]
        subtrees = {
            True: traverse(tree.left_child[node]),
            False: traverse(tree.right_child[node]),
        }
        total = sum(count for count, _ in subtrees.values())
        return total, [
            _Leaf(
                leaf.value,
                (
                    _PathStep(node, tree.split_feature[node], is_left, count / total),
                    *leaf.path,
                ),
            )
            for is_left, (count, leaves) in subtrees.items()
            for leaf in leaves
        ]

    return traverse(tree.root)[1] if tree.split_feature else []


def _build_leaf_blocks(
    tree: Tree, quadrature_rules: Mapping[int, tuple]
) -> Iterator[_LeafBlock]:
    """Group adjacent leaves within the split limit and precompute lookup tables for groups that are small enough."""
    groups: list[tuple[set[int], list[_Leaf]]] = []
    for leaf in _collect_leaves(tree):
        splits = {step.split for step in leaf.path}
        if not groups or len(groups[-1][0] | splits) > max(
            SHARED_TABLE_SPLITS, len(groups[-1][0])
        ):
            groups.append((set(), []))
        groups[-1][0].update(splits)
        groups[-1][1].append(leaf)
    for splits, leaves in groups:
        sorted_splits = sorted(splits)
        if len(splits) > LARGEST_TABLE_SPLITS:
            yield _LeafBlock(sorted_splits, leaves, None)
        else:
            bitmasks = np.arange(2 ** len(splits))
            left_masks = {
                split: (bitmasks >> bit & 1).astype(bool)
                for bit, split in enumerate(sorted_splits)
            }
            yield _LeafBlock(
                sorted_splits, [], _shapley_values(leaves, left_masks, quadrature_rules)
            )


def _block_contributions(
    block: _LeafBlock,
    left_masks: Mapping[int, np.ndarray],
    quadrature_rules: Mapping[int, tuple],
) -> Iterator[tuple[str, np.ndarray]]:
    if block.tables is None:
        return iter(_shapley_values(block.leaves, left_masks, quadrature_rules).items())
    bitmasks = sum(
        left_masks[split] * np.uint16(1 << bit)
        for bit, split in enumerate(block.splits)
    ).astype(np.intp)
    return ((feature, table.take(bitmasks)) for feature, table in block.tables.items())


def _shapley_values(
    leaves: Sequence[_Leaf],
    left_masks: Mapping[int, np.ndarray],
    quadrature_rules: Mapping[int, tuple],
) -> dict[str, np.ndarray]:
    """Compute the per-feature Shapley values of ``leaves`` for the split decisions in ``left_masks``.

    If each feature is known with probability t, the probability of reaching a leaf is a product with one factor per
    feature. A feature's Shapley value is the integral over t of that product's partial derivative (Owen, 1972).
    The integrand is a polynomial, so the Gauss-Legendre ``quadrature_rules`` (keyed by feature count) are exact.
    """
    result = defaultdict(float)
    for leaf in leaves:
        prob_if_known = defaultdict(lambda: True)
        prob_if_unknown = defaultdict(lambda: 1.0)
        for step in leaf.path:
            prob_if_known[step.feature] &= left_masks[step.split] == step.is_left
            prob_if_unknown[step.feature] *= step.share
        baseline = np.array(list(prob_if_unknown.values()))[:, None]
        delta = np.array(list(prob_if_known.values())) - baseline
        nodes, weights = quadrature_rules[len(baseline)]
        factors = baseline + delta * (nodes[:, None, None] + 1) / 2
        leave_one_out = factors.prod(axis=1, keepdims=True) / factors
        leaf_contributions = (
            leaf.value
            * delta
            * (leave_one_out * weights[:, None, None] / 2).sum(axis=0)
        )
        for feature, contribution in zip(prob_if_known, leaf_contributions):
            result[feature] = result[feature] + contribution
    return dict(result)
