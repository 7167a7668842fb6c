"""Hard negatives against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cadastra.llm import hard_negatives
from cadastra.llm.hard_negatives import matrix, mine_hard_negatives, search_block, spanning_tree

NAN = float("nan")


def plain(rows, positives=5, negatives=5, percent=80):
    """All pairs, in the terms of the definition; rows are ids, vectors and labels."""
    vectors = {k: [int(np.floor(256 * x)) for x in v] for k, v, _ in rows}
    labels = {k: label for k, _, label in rows}
    found = []
    for anchor in (k for k in vectors if k % 5 == 0):
        order = sorted((-sum(a * b for a, b in zip(vectors[anchor], vectors[k])), k) for k in vectors if k != anchor)
        for score, positive in [x for x in order if labels[x[1]] == labels[anchor]][:positives]:
            near = [(s, k) for s, k in order if labels[k] != labels[anchor] and percent * -score <= 100 * -s <= 100 * -score]
            found += [(anchor, positive, rank, k, -score, -s) for rank, (s, k) in enumerate(near[:negatives], 1)]
    return sorted(found)


def test_equals_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(k, [x + rng.gauss(0, .3) for x in centres[k % 4]][:rng.choice([6, 6, 6, 4])], rng.choice("ab" if k % 3 else "aac"))
            for k in range(300)]
    rows += [(k, rows[7][1], "b") for k in range(300, 330)]  # ties
    odd = [(400, None, "a"), (405, [1.0] * 6, None), (410, [1.0, NAN], "a"), (415, [None, 1.0], "a"), (None, [1.0], "a"),
           (420, [float("inf")], "b"), rows[0], rows[3]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id int, embedding array<double>, label string, id string")
    found = mine_hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)
    few = mine_hard_negatives(table, F.col("vec_id") % 5 == 0, positives=2, negatives=3, percent=95)
    assert sorted(map(tuple, few.collect())) == plain(rows, 2, 3, 95)
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_bounds_leave_no_row_out(monkeypatch):
    monkeypatch.setattr(hard_negatives, "STRIP", 50)
    rng = np.random.default_rng(5)
    own, others = rng.normal(size=(40, 8)).tolist(), rng.normal(size=(330, 8)).tolist()
    windows = [[{"mark": 1, "floor": 2000.0, "ceiling": 90_000.0}, {"mark": 2, "floor": -50_000.0, "ceiling": -1000.0}]] * 40
    anchors = pa.table({"id": range(1000, 1040), "label": [1] * 40, "vector": own, "windows": windows})
    vectors = matrix(pa.array(others), 256)
    rows = np.arange(330), np.arange(330) % 2, vectors, np.sqrt((vectors ** 2).sum(axis=1))
    found = search_block(anchors, rows, 256, False, 3).to_pylist()
    scores = matrix(pa.array(own), 256) @ vectors.T
    expected = [(1000 + a, w["mark"], k) for a in range(40) for w in windows[a]
                for k in sorted((k for k in range(0, 330, 2) if w["floor"] <= scores[a, k] <= w["ceiling"]),
                                key=lambda k: (-scores[a, k], k))[:3]]
    assert [(r["anchor"], r["mark"], r["row"]) for r in found] == expected


def test_the_tree_reaches_every_point_by_its_nearest_link():
    points = np.array([[0.0, 0], [10, 0], [1, 0], [10, 1], [2, 0]])
    assert spanning_tree(points) == [(0, -1, 0.0), (2, 0, 1.0), (4, 2, 1.0), (1, 4, 8.0), (3, 1, 1.0)]
