"""Connected components: long chains end up in one component, whatever the order of their ids."""

from __future__ import annotations

import random

from brewlake.operators.graph import connected_components


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(999)] + [(2000, 2000), (3000, 3001), (3001, 3000), (None, 5)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    component = {r.id: r.component for r in got}
    assert len(got) == len(component) == 1003
    assert {component[i] for i in range(1000)} == {0}
    assert (component[2000], component[3000], component[3001]) == (2000, 3000, 3000)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
