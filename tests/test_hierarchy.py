"""Hierarchy resolution: paths, chains, pending nodes, cycles and derived tables."""

from __future__ import annotations

import json
import re

import pytest

from canopy.operators import hierarchy
from canopy.plans import catalog
from tests import brute_force as B
from tests.helpers import read_rows, write_topics

# The sample forest: n1 and n3 arrive before their parents.
SAMPLE_NODES = [
    (1, {"id": "n1", "parentId": "root"}),
    (2, {"id": "root", "parentId": None}),
    (3, {"id": "n2", "parentId": "root"}),
    (4, {"id": "root2", "parentId": None}),
    (5, {"id": "n3", "parentId": "root3"}),
    (6, {"id": "root3", "parentId": None}),
]
SAMPLE_PRODUCTS = [
    (7, {"id": "foo", "parentIds": ["root", "root2"]}),
    (8, {"id": "bar", "parentIds": ["root", "root2"]}),
    (9, {"id": "boo", "parentIds": ["n1", "root2"]}),
]


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    return write_topics(spark, str(tmp_path_factory.mktemp("sample")), SAMPLE_NODES, SAMPLE_PRODUCTS)


def test_sample_forest(spark, sample):
    got = {r.id: (r.root_id, r.depth, "/".join(r.path), r.resolved_seq)
           for r in catalog.hierarchy_resolve(spark, sample).collect()}
    assert got == {
        "n1": ("root", 1, "root/n1", 2), "root": ("root", 0, "root", 2), "n2": ("root", 1, "root/n2", 3),
        "root2": ("root2", 0, "root2", 4), "n3": ("root3", 1, "root3/n3", 6), "root3": ("root3", 0, "root3", 6),
    }


def test_chains_are_shuffled_once_for_a_join_by_id(spark, sample):
    cat = catalog.Catalog.from_folder(spark, sample)
    joined = cat.paths.select("id", "root_id").join(cat.chains.hint("merge"), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 6 and "SortMergeJoin" in plan
    assert not re.search(r"hashpartitioning\(id#\d+, depth#", plan)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_resolution_matches_model(spark, request, which):
    folder = request.getfixturevalue(which)
    nodes = B.latest_nodes(read_rows(spark, f"{folder}/node_messages.parquet"))
    model = B.resolve(nodes)
    cat = catalog.Catalog.from_folder(spark, folder)
    paths = {r.id: r for r in cat.paths.collect()}
    assert set(paths) == set(model)
    for i, m in model.items():
        r = paths[i]
        assert (r.root_id, r.depth, r.path, r.resolved_seq) == (m["root_id"], m["depth"], m["path"], m["resolved_seq"])
    chains = {r.id: json.loads(r.chain) for r in cat.chains.collect()}
    assert chains == {i: m["chain"] for i, m in model.items()}
    pend = {r.id: (r.reason, r.blocking_id) for r in catalog.hierarchy.pending(cat.state).collect()}
    assert pend == B.pending(nodes, model)


def test_edge_cases(spark, tmp_path):
    # Made-up forest: orphans, a two-node cycle with a tail, a self-parent,
    # an empty-string parent, numeric ids and a root without a parent key.
    nodes = SAMPLE_NODES + [
        (10, {"id": "r"}),
        (11, {"id": "o", "parentId": "ghost"}),
        (12, {"id": "o2", "parentId": "o"}),
        (13, {"id": "c1", "parentId": "c2"}),
        (14, {"id": "c2", "parentId": "c1"}),
        (15, {"id": "t", "parentId": "c2"}),
        (16, {"id": "s", "parentId": "s"}),
        (17, {"id": "e", "parentId": ""}),
        (18, {"id": 7, "parentId": "root"}),
        (19, {"id": "kid", "parentId": 7}),
    ]
    folder = write_topics(spark, str(tmp_path), nodes, SAMPLE_PRODUCTS)
    resolved = {r.id: r.path for r in catalog.hierarchy_resolve(spark, folder).collect()}
    assert resolved["r"] == ["r"] and resolved["kid"] == ["root", "7", "kid"]
    pend = {r.id: (r.reason, r.blocking_id) for r in catalog.hierarchy_pending(spark, folder).collect()}
    assert pend == {
        "o": ("missing", "ghost"), "o2": ("missing", "ghost"), "c1": ("cycle", "c1"), "c2": ("cycle", "c1"),
        "t": ("cycle", "c1"), "s": ("cycle", "s"), "e": ("missing", ""),
    }
    cycles = {r.cycle_id: (r.size, r.members) for r in catalog.hierarchy_cycles(spark, folder).collect()}
    assert cycles == {"c1": (2, ["c1", "c2"]), "s": (1, ["s"])}


def test_deep_chain_without_cap(spark, tmp_path):
    # A made-up chain of 300 levels, sent leaf first, plus a 130-node cycle.
    depth = 300
    nodes = [(depth - i, {"id": f"d{i}", "parentId": f"d{i - 1}" if i else None}) for i in range(depth + 1)]
    nodes += [(1000 + i, {"id": f"y{i}", "parentId": f"y{(i + 1) % 130}"}) for i in range(130)]
    folder = write_topics(spark, str(tmp_path), nodes, [(5000, {"id": "p", "parentIds": [f"d{depth}"]})])
    out = {r.id: r for r in catalog.hierarchy_resolve(spark, folder).collect()}
    leaf = out[f"d{depth}"]
    assert leaf.depth == depth and leaf.path == [f"d{i}" for i in range(depth + 1)]
    chain, levels = json.loads(leaf.chain), 0
    while "parent" in chain:
        chain, levels = chain["parent"], levels + 1
    assert levels == depth and chain["id"] == "d0"
    cycles = catalog.hierarchy_cycles(spark, folder).collect()
    assert [(c.cycle_id, c.size) for c in cycles] == [("y0", 130)]


def test_closure_and_subtree_stats(spark, small):
    nodes = B.latest_nodes(read_rows(spark, f"{small}/node_messages.parquet"))
    model = B.resolve(nodes)
    expected = {(i, a, m["depth"] - k) for i, m in model.items() for k, a in enumerate(m["path"])}
    got = {(r.id, r.ancestor_id, r.distance) for r in catalog.hierarchy_closure(spark, small).collect()}
    assert got == expected
    below = {i: [] for i in model}
    for i, a, d in expected:
        if d > 0:
            below[a].append(d)
    stats = {r.id: (r.descendants, r.height) for r in catalog.hierarchy_subtree_stats(spark, small).collect()}
    assert stats == {i: (len(v), max(v, default=0)) for i, v in below.items()}


def test_as_of_rebuild(spark, small):
    rows = read_rows(spark, f"{small}/node_messages.parquet")
    seqs = sorted(s for s, _, _ in rows)
    cut = seqs[len(seqs) // 3]
    model = B.resolve(B.latest_nodes([r for r in rows if r[0] <= cut]))
    got = {r.id: r.path for r in catalog.hierarchy_as_of(spark, small, max_seq=cut).collect()}
    assert got == {i: m["path"] for i, m in model.items()}
    full = {r.id: r.path for r in catalog.hierarchy_as_of(spark, small, max_seq=seqs[-1]).collect()}
    assert full == {r.id: r.path for r in catalog.hierarchy_resolve(spark, small).collect()}


def test_parameters_on_sample(spark, sample):
    # Default as-of position: the midpoint of the node topic's arrival positions (seq 1..6 -> 3).
    got = {r.id for r in catalog.hierarchy_as_of(spark, sample).collect()}
    assert got == {"n1", "root", "n2"}
    under = {r.product_id for r in catalog.products_under_node(spark, sample, node_id="root").collect()}
    assert under == {"foo", "bar", "boo"}
    only = {r.product_id for r in catalog.products_under_node(spark, sample, node_id="n1").collect()}
    assert only == {"boo"}
    assert {r.id for r in catalog.node_latest_ttl(spark, sample).collect()} == {
        "n1", "root", "n2", "root2", "n3", "root3"}


def test_settled_nodes_are_one_table(spark):
    rows = [(str(n), str(n - 1) if n else None, n) for n in range(20)]
    state = hierarchy.settle(spark.createDataFrame(rows, "id STRING, parent_id STRING, seq BIGINT"))
    wanted = state.join(spark.range(5).selectExpr("string(id) AS id"), "id", "left_semi")
    assert wanted._jdf.queryExecution().optimizedPlan().toString().count("Join LeftSemi") == 1
    assert {r.id: len(r.seg) for r in wanted.collect()} == {str(n): n + 1 for n in range(5)}
