import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from canopy.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected(rows, every):
    """Results of a comparison of all anchors with all rows, in Python's whole numbers."""
    usable = {}
    for i, v, label in sorted(rows, key=lambda r: (str(r[2]), str(r[1]))):
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(i, (label, [math.floor(256 * x) for x in v]))
    out = []
    for a, (label, v) in usable.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w, strict=False)) for i, (_, w) in usable.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if usable[i][0] == label][:5]:
            inside = [i for i in order if usable[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(a, p, r, n, scores[p], scores[n]) for r, n in enumerate(inside[:10], 1)]
    return sorted(out)


def table_rows(rng, n=900):
    """Made-up clusters with copies, unusable vectors, short ones and ones too large for exact doubles."""
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[rng.integers(12)] + rng.normal(size=8) * 0.4).tolist() for _ in range(n)]
    vectors += [vectors[0]] * 200 + [None, [], [0.0] * 8, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0], [-1.0] * 8]
    vectors += [[3e5 + i, 1e5 - 7 * i] + [2e5] * 6 for i in range(12)]
    labels = rng.integers(0, 5, len(vectors))
    return [(i, v, None if k == 4 and i % 3 == 0 else int(k)) for i, (v, k) in enumerate(zip(vectors, labels, strict=True))]


def found(table, every=10):
    return sorted(map(tuple, mining.hard_negatives(table, F.expr(f"id % {every} = 0")).collect()))


def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    for name, value in {"SAMPLE": 300, "POINTS": 4, "LEAF": 40, "BIN_NUMBERS": 64 * 8, "ANCHORS": 50}.items():
        monkeypatch.setattr(mining, name, value)
    rows = table_rows(np.random.default_rng(4))
    rows += [(None, [1.0] * 8, 1), (20, [1.0] * 8, None)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS leaf", "'x' AS vec", "3 AS rank").repartition(5)
    result = found(table)
    assert result == expected(rows, 10) and len(result) > 3000


def test_the_tree_rules_leaves_out_but_none_that_matter(monkeypatch):
    for name, value in {"POINTS": 6, "LEAF": 50}.items():
        monkeypatch.setattr(mining, name, value)
    rng = np.random.default_rng(5)
    rows = np.floor(256 * (rng.normal(size=(20, 16))[rng.integers(20, size=3000)] + rng.normal(size=(3000, 16)) * 0.1))
    tree = mining.Tree(rows[:1000], 3)
    shape = (len(tree.points), 6, 7)
    tree.low, tree.high = np.full(shape, np.inf), np.full(shape, -np.inf)
    for node, own, distance, nearest in tree.file(rows):
        for j in np.unique(nearest):
            both = np.column_stack((distance[nearest == j], (rows[own[nearest == j]] ** 2).sum(axis=1)))
            tree.low[node, j, [*range(distance.shape[1]), 6]], tree.high[node, j, [*range(distance.shape[1]), 6]] = both.min(axis=0), both.max(axis=0)
    scores, leaf = rows[:100] @ rows.T, tree.leaf(rows)
    high = np.sort(scores, axis=1)[:, -5]
    low = np.sort(scores, axis=1)[:, -40]
    near = set(zip(*(c.tolist() for c in tree.near(rows[:100], low, high)), strict=True))
    inside = np.argwhere((scores >= low[:, None]) & (scores <= high[:, None]))
    assert {(i, leaf[j]) for i, j in inside.tolist()} <= near
    assert len(near) < 0.5 * 100 * tree.leaves


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2)], [(i, [0.0], i % 2) for i in range(9)],
                                  [(0, [1.0, 0.0], 1)] * 3 + [(1, [1.0, 0.0], 1), (1, [2.0, 0.0], 2), (2, [0.5, 1.0], 2)]])
def test_tiny_tables(spark, rows):
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows, 10)
