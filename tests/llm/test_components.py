import random

import numpy as np

from staylens.llm.components import connected_components, merge_roots
from staylens.sources.tables import create_small_table
from tests.llm.corpus import reference_connected_components
from tests.support import collect_tuples


def test_labels_components_by_smallest_node_for_chains_stars_and_edge_cases(spark):
    shuffled = random.Random(0).sample(range(100, 124), 24)
    edges = [
        *zip(range(20), range(1, 21)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(500, 560)),
    ]
    degenerate_edges = [(1, 0), (7, 7), (2000, 2000), (3000, None)]
    result_df = connected_components(
        create_small_table(spark, edges + degenerate_edges, "one bigint, other bigint")
    )
    expected = reference_connected_components(
        sorted({*sum(edges, ())}), lambda *pair: pair in edges or pair[::-1] in edges
    )
    assert sorted(collect_tuples(result_df)) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_merge_roots_matches_reference_across_edge_batches():
    edges = np.random.default_rng(0).integers(0, 300, (240, 2))
    roots = np.arange(300)
    for batch in np.array_split(edges, 4):
        roots = merge_roots(roots, *batch.T)
    edge_set = set(map(frozenset, edges.tolist()))
    assert dict(enumerate(roots)) == reference_connected_components(
        range(300), lambda *pair: frozenset(pair) in edge_set
    )
