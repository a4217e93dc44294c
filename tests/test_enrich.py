"""Product enrichment, the join changelog and product-side reports."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from canopy.plans import catalog
from tests import brute_force as B
from tests.helpers import read_rows, write_topics
from tests.test_hierarchy import SAMPLE_NODES, SAMPLE_PRODUCTS


@pytest.fixture(scope="module")
def model_small(spark, small):
    nodes = B.latest_nodes(read_rows(spark, f"{small}/node_messages.parquet"))
    resolved = B.resolve(nodes)
    edges = B.edges(read_rows(spark, f"{small}/product_messages.parquet"))
    return nodes, resolved, edges


def test_sample_messages(spark, tmp_path):
    folder = write_topics(spark, str(tmp_path), SAMPLE_NODES, SAMPLE_PRODUCTS)
    got = Counter(json.dumps(json.loads(r.value), sort_keys=True)
                  for r in catalog.product_enrich_batch(spark, folder).collect())
    root, root2 = {"id": "root", "parentId": None}, {"id": "root2", "parentId": None}
    n1 = {"id": "n1", "parentId": "root", "parent": root}
    expected = [
        {"id": "foo", "parentIds": ["root", "root2"], "parents": root},
        {"id": "foo", "parentIds": ["root", "root2"], "parents": root2},
        {"id": "bar", "parentIds": ["root", "root2"], "parents": root},
        {"id": "bar", "parentIds": ["root", "root2"], "parents": root2},
        {"id": "boo", "parentIds": ["n1", "root2"], "parents": n1},
        {"id": "boo", "parentIds": ["n1", "root2"], "parents": root2},
    ]
    assert got == Counter(json.dumps(e, sort_keys=True) for e in expected)


def test_enrichment_matches_model(spark, small, model_small):
    _, resolved, edges = model_small
    expected = B.enriched(edges, resolved)
    got = {(r.seq, r.pos): json.loads(r.value) for r in catalog.product_enrich_batch(spark, small).collect()}
    assert got == expected


def test_clashing_parents_key(spark, tmp_path):
    # Made-up product that already holds a "parents" key and nested payload.
    products = [(20, {"id": "p", "parentIds": ["root", "root"], "x": {"y": [1, None]}, "parents": 1})]
    folder = write_topics(spark, str(tmp_path), SAMPLE_NODES, products)
    rows = catalog.product_enrich_batch(spark, folder).collect()
    assert len(rows) == 2
    for r in rows:
        v = json.loads(r.value)
        assert v["x"] == {"y": [1, None]} and v["parents"] == {"id": "root", "parentId": None}
        assert r.value.count('"parents"') == 1


def test_left_join_flat(spark, small, model_small):
    _, resolved, edges = model_small
    got = {(r.seq, r.pos): (r.matched, r.root_id, r.depth, r.path)
           for r in catalog.product_left_join(spark, small).collect()}
    exp = {}
    for seq, pos, _, parent, _ in edges:
        m = resolved.get(parent)
        exp[(seq, pos)] = (True, m["root_id"], m["depth"], m["path"]) if m else (False, None, None, None)
    assert got == exp


def _changes(edges, resolved):
    out = Counter()
    for seq, pos, _, parent, _ in edges:
        r = resolved[parent]["resolved_seq"] if parent in resolved else None
        if r is None:
            out[("+I", seq, seq, pos, False)] += 1
        elif r < seq:
            out[("+I", seq, seq, pos, True)] += 1
        else:
            out.update([("+I", seq, seq, pos, False), ("-D", r, seq, pos, False), ("+I", r, seq, pos, True)])
    return out


def test_changelog_arrival_example(spark, tmp_path):
    # boo arrives first, then n1, root2, root, then foo.
    nodes = [(2, {"id": "n1", "parentId": "root"}), (3, {"id": "root2", "parentId": None}),
             (4, {"id": "root", "parentId": None})]
    products = [(1, {"id": "boo", "parentIds": ["n1", "root2"]}), (5, {"id": "foo", "parentIds": ["root", "root2"]})]
    folder = write_topics(spark, str(tmp_path), nodes, products)
    rows = Counter((r.op, r.at_seq, r.product_id, r.parent_id, r.matched)
                   for r in catalog.join_changelog(spark, folder).collect())
    assert rows == Counter([
        ("+I", 1, "boo", "n1", False), ("+I", 1, "boo", "root2", False),
        ("-D", 3, "boo", "root2", False), ("+I", 3, "boo", "root2", True),
        ("-D", 4, "boo", "n1", False), ("+I", 4, "boo", "n1", True),
        ("+I", 5, "foo", "root", True), ("+I", 5, "foo", "root2", True),
    ])
    inserts = catalog.changelog_inserts(spark, folder).collect()
    assert len(inserts) == 6
    late = [json.loads(r.value) for r in inserts if r.at_seq == 4]
    assert late == [{"id": "boo", "parentIds": ["n1", "root2"],
                     "parents": {"id": "n1", "parentId": "root", "parent": {"id": "root", "parentId": None}}}]


def test_changelog_matches_model(spark, small, model_small):
    _, resolved, edges = model_small
    got = Counter((r.op, r.at_seq, r.seq, r.pos, r.matched) for r in catalog.join_changelog(spark, small).collect())
    assert got == _changes(edges, resolved)
    inserts = catalog.changelog_inserts(spark, small).collect()
    assert len(inserts) == sum(n for k, n in got.items() if k[0] == "+I")
    for r in inserts:
        v = json.loads(r.value)
        assert v["parents"] == (resolved[r.parent_id]["chain"] if r.at_seq != r.seq or (
            r.parent_id in resolved and resolved[r.parent_id]["resolved_seq"] < r.seq) else None)


def test_unmatched_and_counts(spark, small, model_small):
    nodes, resolved, edges = model_small
    got = {(r.seq, r.pos): r.reason for r in catalog.product_unmatched_edges(spark, small).collect()}
    assert got == {(s, p): ("pending" if parent in nodes else "unknown")
                   for s, p, _, parent, _ in edges if parent not in resolved}
    direct, total = {i: set() for i in resolved}, {i: set() for i in resolved}
    for _, _, product, parent, _ in edges:
        if parent in resolved:
            direct[parent].add(product)
            for a in resolved[parent]["path"]:
                total[a].add(product)
    counts = {r.id: (r.direct_products, r.total_products) for r in catalog.node_product_counts(spark, small).collect()}
    assert counts == {i: (len(direct[i]), len(total[i])) for i in resolved}
    hot = Counter(parent for _, _, _, parent, _ in edges).most_common(1)[0][0]
    under = {r.product_id for r in catalog.products_under_node(spark, small).collect()}
    assert under == {prod for _, _, prod, parent, _ in edges
                     if parent == hot or (parent in resolved and hot in resolved[parent]["path"])}


def test_quality_report(spark, small, model_small):
    nodes, resolved, edges = model_small
    rep = {(r.topic, r.measure): r.value for r in catalog.catalog_quality_report(spark, small).collect()}
    assert len(rep) == 13
    assert rep[("node_messages", "ids")] == len(nodes)
    assert rep[("node_messages", "resolved")] == len(resolved)
    assert rep[("product_messages", "edges")] == len(edges)
    assert rep[("product_messages", "matched")] == sum(1 for e in edges if e[3] in resolved)
    valid_products = set()
    for _, _, v in read_rows(spark, f"{small}/product_messages.parquet"):
        reason, doc = B.decode(v, product=True)
        if not reason:
            valid_products.add(B.text(doc["id"]))
    assert rep[("product_messages", "products")] == len(valid_products)


def test_enrichment_job_writes_outputs(spark, tmp_path):
    # "{bad" is a made-up truncated body that must land in quarantine.
    folder = write_topics(spark, str(tmp_path / "in"), SAMPLE_NODES, SAMPLE_PRODUCTS + [(10, "{bad")])
    out = str(tmp_path / "out")
    loc = catalog.run_product_enrichment(spark, f"{folder}/node_messages.parquet",
                                         f"{folder}/product_messages.parquet", out)
    lines = spark.read.text(loc["messages"]).collect()
    assert len(lines) == 6 and all(json.loads(r.value)["parents"] for r in lines)
    q = spark.read.parquet(loc["product_quarantine"]).collect()
    assert [(r.seq, r.reason) for r in q] == [(10, "bad_json")]
    catalog.run_product_enrichment(spark, f"{folder}/node_messages.parquet",
                                   f"{folder}/product_messages.parquet", out)
    assert spark.read.text(loc["messages"]).count() == 6


def test_published_tables(spark, tmp_path):
    folder = write_topics(spark, str(tmp_path / "in"), SAMPLE_NODES, SAMPLE_PRODUCTS)
    loc = catalog.run_latest_tables(spark, folder, str(tmp_path / "out"))
    assert spark.read.parquet(loc["node_latest"]).count() == 6
    assert spark.read.parquet(loc["product_latest"]).count() == 3
    out = catalog.publish_changelog_inserts(spark, folder, str(tmp_path / "published"))
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(lines) == 6 and all("parents" in m for m in lines)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_changelog_inserts_join_edges_once(spark, tmp_path):
    nodes = [(1, {"id": "a", "parentId": None}), (3, {"id": "b", "parentId": "a"})]
    folder = write_topics(spark, str(tmp_path), nodes, [(2, {"id": "p", "parentIds": ["a", "b", "ghost"]})])
    rows = catalog.changelog_inserts(spark, folder)
    assert _plan(rows).count("Join LeftOuter") == 1
    found = {(r.at_seq, r.pos): json.loads(r.value)["parents"] for r in rows.collect()}
    assert found == {(2, 0): nodes[0][1], (2, 1): None, (3, 1): nodes[1][1] | {"parent": nodes[0][1]}, (2, 2): None}


def test_products_are_counted_once_per_node_before_counts_are_added_up(spark, tmp_path):
    nodes = [(1, {"id": "a", "parentId": None}), (2, {"id": "b", "parentId": "a"}), (3, {"id": "c", "parentId": "a"})]
    products = [(4, {"id": "p", "parentIds": ["b", "c", "b"]}), (5, {"id": "p", "parentIds": ["a"]}), (6, {"id": "q", "parentIds": ["c", "x"]})]
    counts = catalog.node_product_counts(spark, write_topics(spark, str(tmp_path), nodes, products))
    plan = _plan(counts)
    assert plan.index("explode(above") < plan.index("collect_list(path")
    assert sorted(map(tuple, counts.collect())) == [("a", 1, 2), ("b", 1, 1), ("c", 2, 2)]
