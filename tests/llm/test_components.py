"""Test connected components against a reference union-find implementation."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketindex.llm.components import connected_components, reduce_to_star_edges
from tests.llm.support import reference_components
from tests.support import assert_same_rows, make_df


def reference_star_edges(edges):
    roots = reference_components({node for edge in edges for node in edge}, edges)
    return sorted((node, root) for node, root in roots.items() if node != root)


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_reduce_to_star_edges_matches_reference(edges):
    actual = reduce_to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert sorted(zip(*actual)) == reference_star_edges(edges)


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, configure, broadcast_bytes
):
    configure({"spark.basketindex.broadcastBytes": broadcast_bytes})
    rng = random.Random(0)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 160), 60)),
        *((999, node) for node in range(500, 900)),
        *(rng.sample(range(-300, 0), 2) for _ in range(150)),
    ]
    directed_edges = [(max(edge), min(edge)) for edge in edges]
    edges_df = make_df(spark, "node bigint, parent bigint", directed_edges * 2)
    assert_same_rows(connected_components(edges_df), reference_star_edges(edges))
