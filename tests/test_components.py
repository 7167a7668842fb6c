"""Connected components against a plain union-find."""

import random

from cadastra.operators.components import connected_components


def test_components_match_union_find(spark):
    random.seed(5)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(170)]
    links += [(k, k + 1) for k in range(1000, 1060)]  # a long path
    links += [(2000, k) for k in range(2001, 2100)]  # a star
    links += [(7000, 7000), (None, 1), (3, None)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {x: find(x) for x in parent}
    assert len(found) == len(parent)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_components_of_components_are_planned_with_small_sizes(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)], "a long, b long")
    for _ in range(3):
        found = connected_components(links)
        links = found.select(found.node.alias("a"), found.component.alias("b"))
    assert {r["component"] for r in found.collect()} == {0}
    assert links._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 64
