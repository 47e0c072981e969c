"""Test connected components with edges in a single partition and across multiple partitions."""

from itertools import pairwise
from random import Random

import numpy as np

from creditloom.llm.components import EDGES_SCHEMA, to_star_edges, connected_components
from creditloom.sources.tables import create_small_dataframe
from tests.llm.corpus import reference_components

PATH = list(pairwise(Random(0).sample(range(-60, 60), 120)))
STAR_EDGES = [(1000, node) for node in range(940, 1060)]
EDGES = [*PATH, *STAR_EDGES, *STAR_EDGES[:5], (2000, 2001), (2001, 2000)]
EXPECTED_COMPONENTS = reference_components(
    {node for edge in EDGES for node in edge}, EDGES
)


def test_star_edges_match_reference_components():
    assert dict(zip(*to_star_edges(*np.array(EDGES).T))) == EXPECTED_COMPONENTS


def test_finds_path_and_star_components_across_partitions(spark):
    actual = connected_components(
        create_small_dataframe(spark, EDGES, EDGES_SCHEMA), links_per_task=70
    ).collect()
    assert sorted(actual) == sorted(EXPECTED_COMPONENTS.items())
