"""Category queries against plain-Python versions over the stored topics, and console taps."""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import permutations
from statistics import median

import pytest

from canopy.operators.categories import filed
from canopy.plans import categories
from canopy.sources import console
from tests import brute_force as B
from tests.helpers import read_rows, write_topics


@pytest.fixture(scope="module", params=["sf0.001", "odd", "made"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param != "made":
        return f"{data_dir}/{request.param}"
    # Made up: unknown, pending, repeated and missing parents, and a product replaced later.
    nodes = [(1, {"id": "a"}), (2, {"id": "b", "parentId": "a"}), (3, {"id": "c"}), (4, {"id": "lost", "parentId": "gone"})]
    products = [
        (5, {"id": "p", "parentIds": ["c"], "price": 1}),
        (6, {"id": "p", "parentIds": ["b", "c", "b", "a", "B", "lost"], "price": 2.5, "currency": "EUR", "stock": -3, "parents": 7}),
        (7, {"id": "q", "parentIds": ["c", "b"], "price": 4, "currency": "EUR"}),
        (8, {"id": "r", "parentIds": None}), (9, {"id": "s", "parentIds": []}), (10, {"id": "t", "parentIds": ["gone", None]}),
        (11, {"id": "u", "parentIds": ["c"], "price": "4", "stock": 2**62}), (12, {"id": "v", "parentIds": ["c"], "stock": 2**62}),
    ]
    return write_topics(spark, str(tmp_path_factory.mktemp("topics")), nodes, products)


@pytest.fixture(scope="module")
def expected(spark, tables):
    """Resolved nodes, and per product its seq, document and categories."""
    nodes = B.resolve(B.latest_nodes(read_rows(spark, f"{tables}/node_messages.parquet")))
    products = {}
    for seq, _, value in sorted(read_rows(spark, f"{tables}/product_messages.parquet"), key=lambda r: r[0]):
        reason, doc = B.decode(value, product=True)
        if not reason:
            ids = doc["parentIds"] if isinstance(doc["parentIds"], list) else []
            named = dict.fromkeys("null" if p is None else B.text(p) for p in ids)
            products[B.text(doc["id"])] = seq, doc, [n for n in named if n in nodes]
    return nodes, products


def test_search_feed(spark, tables, expected, tmp_path):
    nodes, products = expected
    rows = categories.product_search_feed(spark, tables).collect()
    assert len(rows) == len(products)
    for r in rows:
        seq, doc, own = products[r.product_id]
        assert (r.seq, r.node_ids) == (seq, sorted({n for c in own for n in nodes[c]["path"]}))
        assert json.loads(r.value) == {**doc, "parents": [nodes[c]["chain"] for c in own]}
    lines = spark.read.text(categories.publish_search_feed(spark, tables, str(tmp_path / "feed"))).collect()
    assert sorted(x.value for x in lines) == sorted(r.value for r in rows)


def test_stock_report(spark, tables, expected):
    nodes, products = expected
    groups = defaultdict(list)
    for _, doc, own in products.values():
        price, currency, stock = doc.get("price"), doc.get("currency"), doc.get("stock")
        offer = (price if isinstance(price, (int, float)) else None, stock if isinstance(stock, int) else None)
        for node in {n for c in own for n in nodes[c]["path"]}:
            groups[node, currency if isinstance(currency, str) else None].append(offer)
    want = {}
    for key, offers in groups.items():
        prices, stock = [p for p, _ in offers if p is not None], [s for _, s in offers if s is not None]
        want[key] = (len(offers), sum(stock) if stock else None,
                     *((min(prices), pytest.approx(median(prices)), max(prices)) if prices else (None,) * 3))
    rows = categories.node_stock_report(spark, tables).collect()
    assert len(rows) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want


def test_related_nodes(spark, tables, expected):
    own = defaultdict(set)
    for product, (_, _, found) in expected[1].items():
        for node in found:
            own[node].add(product)
    partners = defaultdict(list)
    for found in {tuple(found) for _, _, found in expected[1].values()}:
        for a, b in permutations(found, 2):
            partners[a].append(b)
    want = []
    for a, others in partners.items():
        scored = sorted((-len(own[a] & own[b]) / len(own[a] | own[b]), b) for b in set(others))
        want += [(a, i + 1, b, len(own[a] & own[b]), -s) for i, (s, b) in enumerate(scored[:3])]
    assert sorted(map(tuple, categories.related_nodes(spark, tables, k=3).collect())) == sorted(want)


def test_console_taps_print_a_bounded_sample(spark, tmp_path, capfd):
    table = str(tmp_path / "rows")
    spark.range(1000, 1030).selectExpr("concat('row', id) AS name").coalesce(1).write.parquet(table)
    console.show_sample(spark.read.parquet(table), "some rows", rows=4)
    out = capfd.readouterr().out
    assert "-- some rows" in out and out.count("row10") == 4
    query = console.tap(spark.readStream.schema("name string").parquet(table), "tapped", rows=5, checkpoint=str(tmp_path / "chk"))
    try:
        query.processAllAvailable()
        # The JVM prints to its own standard output, so the sink that got the rows is looked at instead.
        batch = query.lastProgress
        assert query.name == "tapped" and batch["numInputRows"] == 30 and "ConsoleTable" in batch["sink"]["description"]
    finally:
        query.stop()


def test_long_category_rows_are_dealt_out_before_they_are_gathered(spark):
    products = spark.createDataFrame([("p", ["b", "a", "b"]), ("q", ["x"])], "id STRING, parent_ids ARRAY<STRING>")
    found = filed(products, spark.createDataFrame([("a", "A"), ("b", "B")], "id STRING, chain STRING"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression") < plan.index("Join")
    assert [(r.id, [c.chain for c in r.categories]) for r in found.collect()] == [("p", ["B", "A"])]
