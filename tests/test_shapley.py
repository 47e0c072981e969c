"""Check margins and Shapley values against a brute-force tree traversal over every feature subset."""

from functools import cache
from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pytest

from creditloom.models import shapley
from creditloom.models.trees import Ensemble, Tree
from creditloom.sources.tables import create_small_dataframe
from tests.support.odd_tables import generate_tree

FEATURES = ["a", "b", "c", "d", "e", "unused"]
TYPICAL_VALUES = dict.fromkeys(FEATURES[:-1], 1.0)
TREES = {
    "bushy": [
        generate_tree(Random(seed), seed, TYPICAL_VALUES, 30) for seed in range(3)
    ],
    "stump": [generate_tree(Random(0), 1, TYPICAL_VALUES, 1)],
    "too_deep_to_tabulate": [
        generate_tree(
            Random(1), 1, TYPICAL_VALUES, shapley.LARGEST_TABLE_SPLITS + 6, chain=True
        )
    ],
    "more_leaves_than_a_byte": [generate_tree(Random(2), 1, TYPICAL_VALUES, 200)],
    "without_a_split": [Tree(1, [], [], [], [], [], [0.7], [9])],
}


def expected_value(
    tree: Tree, node: int, known_values: dict[str, float]
) -> tuple[float, int]:
    """Return a node's expected value given a subset of feature values, and its training row count."""
    if node < 0:
        return tree.leaf_value[-node - 1], tree.leaf_count[-node - 1]
    left, n_left = expected_value(tree, tree.left_child[node], known_values)
    right, n_right = expected_value(tree, tree.right_child[node], known_values)
    feature = tree.split_feature[node]
    p_left = (
        known_values[feature] <= tree.threshold[node]
        if feature in known_values
        else n_left / (n_left + n_right)
    )
    return p_left * left + (1 - p_left) * right, n_left + n_right


def brute_force_shapley(
    trees: list[Tree], values: list[float]
) -> tuple[float, float, list[float]]:
    """Return the base value, margin and Shapley values for one row."""

    @cache
    def coalition_value(coalition: frozenset[str]) -> float:
        known_values = {
            name: value for name, value in zip(FEATURES, values) if name in coalition
        }
        return sum(expected_value(tree, tree.root, known_values)[0] for tree in trees)

    def shapley_value(feature: str) -> float:
        others = set(FEATURES) - {feature}
        coalitions = [
            frozenset(subset)
            for size in range(len(FEATURES))
            for subset in combinations(others, size)
        ]
        return sum(
            (coalition_value(s | {feature}) - coalition_value(s))
            / comb(len(others), len(s))
            for s in coalitions
        ) / len(FEATURES)

    return (
        coalition_value(frozenset()),
        coalition_value(frozenset(FEATURES)),
        [shapley_value(feature) for feature in FEATURES],
    )


@pytest.mark.parametrize("shape", TREES)
def test_contributions_match_brute_force_shapley_values(spark, shape):
    ensemble = Ensemble(FEATURES, TREES[shape])
    rng = Random(3)
    vectors = [
        [rng.choice([1.0, rng.uniform(0, 2)]) for _ in FEATURES] for _ in range(12)
    ]
    df = create_small_dataframe(spark, zip(vectors), "features array<double>").coalesce(
        2
    )
    for values, margin, contributions in df.select(
        "features", ensemble.margin(), shapley.contributions(ensemble)
    ).collect():
        base_value, expected_margin, expected_contributions = brute_force_shapley(
            TREES[shape], values
        )
        assert (ensemble.base_value, margin) == pytest.approx(
            (base_value, expected_margin), abs=1e-12
        )
        np.testing.assert_allclose(contributions, expected_contributions, atol=1e-12)
        assert contributions[-1] == 0
