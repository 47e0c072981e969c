"""Boosted tree inference on the preprocessed ``features`` array.

Tree traversal is vectorized with NumPy over each Arrow batch. As nested SQL conditions, a hundred trees exceed the
JVM's method size limit for compilation and score ten times slower.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.batches import as_matrix, sum_over_batches

TREES_SCHEMA = """tree_id bigint, split_feature array<string>, threshold array<double>, split_gain array<double>,
    left_child array<int>, right_child array<int>, leaf_value array<double>, leaf_count array<bigint>"""
TERMS_SCHEMA = "feature string, coefficient double, mean double"


class Tree(NamedTuple):
    """A decision tree. Child index c >= 0 refers to split c, and c < 0 to leaf -c - 1. Leaf values are log-odds."""

    tree_id: int
    split_feature: Sequence[str]
    threshold: Sequence[float]
    split_gain: Sequence[float]
    left_child: Sequence[int]
    right_child: Sequence[int]
    leaf_value: Sequence[float]
    leaf_count: Sequence[int]

    @property
    def root(self) -> int:
        """The root node index: split 0, or the only leaf if the tree has no splits."""
        return 0 if self.split_feature else -1

    def goes_left(self, split: int, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the rows that would take the left branch of ``split``."""
        return values[self.split_feature[split]] <= self.threshold[split]

    def predict(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.take(self.leaf_value, self.leaves(values))

    def leaves(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the leaf index for each row."""
        return self._leaves_reached(
            self.root, values, np.min_scalar_type(-len(self.leaf_value)).type
        )

    def _leaves_reached(
        self, node: int, values: Mapping[str, np.ndarray], index_dtype: type
    ) -> np.ndarray:
        if node < 0:
            return index_dtype(-node - 1)
        left = self._leaves_reached(self.left_child[node], values, index_dtype)
        right = self._leaves_reached(self.right_child[node], values, index_dtype)
        # Branchless arithmetic on small integers is several times faster than np.where.
        return right + self.goes_left(node, values).view(np.int8) * (left - right)


class Term(NamedTuple):
    """A linear term of the log-odds, centred on the feature's training set ``mean``."""

    feature: str
    coefficient: float
    mean: float

    def predict(self, values: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the term's value for each row, which is also the feature's Shapley contribution."""
        return self.coefficient * (values[self.feature] - self.mean)


class Ensemble(NamedTuple):
    """Trees and linear terms that sum to the log-odds of default, with feature names in ``features`` array order."""

    features: Sequence[str]
    trees: Sequence[Tree]
    terms: Sequence[Term] = ()

    @property
    def base_value(self) -> float:
        """The expected margin when no feature is known. Adding a row's contributions to it gives the row's margin."""
        return sum(
            (fmean(tree.leaf_value, tree.leaf_count) for tree in self.trees), 0.0
        )

    def values_of(self, vectors: pa.ListArray) -> dict[str, np.ndarray]:
        """Convert a batch of the ``features`` column to one array per feature."""
        return dict(zip(self.features, as_matrix(vectors, len(self.features))))

    def margin(self) -> Column:
        """Return each row's log-odds of default: its leaf values summed in tree order, plus any linear terms."""

        @F.arrow_udf("double")
        def tree_margin(vectors: pa.Array) -> pa.Array:
            values = self.values_of(vectors)
            total = np.zeros(len(vectors))
            for component in (*self.trees, *self.terms):
                total += component.predict(values)
            return pa.array(total)

        # The UDF is deterministic; the flag only prevents Spark from re-evaluating it in pushed-down filters.
        return tree_margin.asNondeterministic()("features")

    def staged_log_loss(
        self, df: DataFrame, label_col: str, weight: Column
    ) -> list[float]:
        """Compute the weighted mean log loss after each boosting iteration, in a single pass over ``df``."""

        def compute_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
            values = self.values_of(batch["features"])
            margin = np.zeros(len(batch))
            labels = batch["label"].to_numpy()
            weights = batch["weight"].to_numpy()
            sums = [weights.sum()]
            for tree in self.trees:
                margin += tree.predict(values)
                sums.append(
                    weights
                    @ (
                        np.maximum(margin, 0)
                        - labels * margin
                        + np.log1p(np.exp(-np.abs(margin)))
                    )
                )
            return np.array(sums)

        inputs_df = df.select(
            "features",
            F.col(label_col).cast("double").alias("label"),
            weight.alias("weight"),
        )
        total_weight, *losses = sum_over_batches(
            inputs_df, compute_batch_losses, 1 + len(self.trees)
        ).tolist()
        return [loss / total_weight for loss in losses] if total_weight else []

    def split_totals(self) -> list[tuple[str, int, float]]:
        """Return each feature with its split count and total gain."""
        counts, gains = Counter(), Counter()
        for tree in self.trees:
            for feature, gain in zip(tree.split_feature, tree.split_gain):
                counts[feature] += 1
                gains[feature] += gain
        return [
            (feature, counts[feature], float(gains[feature]))
            for feature in self.features
        ]
