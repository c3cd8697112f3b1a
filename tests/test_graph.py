from __future__ import annotations

import random

import pytest

from marquee.operators.graph import connected_components


def brute_components(edges):
    root = {node: node for edge in edges for node in edge}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {node: find(node) for node in root}


@pytest.mark.parametrize("shape", ["chain", "random", "star", "loops"])
def test_components_match_union_find(spark, shape):
    rnd = random.Random(3)
    edges = {
        "chain": [(i, i + 1) for i in range(60)],
        "random": [(rnd.randrange(80), rnd.randrange(80)) for _ in range(45)],
        "star": [(7, i) for i in range(50)] + [(100, 101)],
        "loops": [(1, 1), (2, 3), (3, 2), (2, 3)],
    }[shape]
    got = connected_components(spark.createDataFrame(edges, "node bigint, near bigint")).collect()
    assert len(got) == len({row.node for row in got})
    assert {row.node: row.component for row in got} == brute_components(edges)


def test_no_edges_and_null_ends_give_no_components(spark):
    rows = [(None, 1), (2, None)]
    assert connected_components(spark.createDataFrame(rows, "node bigint, near bigint")).isEmpty()
