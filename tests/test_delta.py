"""Changes of the enriched catalogue against two whole feeds made in plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from canopy.functions import json_doc as J
from canopy.plans import delta
from tests import brute_force as B
from tests.helpers import EPOCH, read_rows, write_topics

# Made up: documents edited, re-sent in another spelling, moved, lost and found between message 20 and the end.
NODES = [
    (1, {"id": "root", "rev": 1}), (2, {"id": "a", "parentId": "root"}), (3, {"id": "b", "parentId": "a", "n": 1000}),
    (4, {"id": "other"}), (5, {"id": "late", "parentId": "unsent"}), (6, '{"id": 10, "n": 1}'), (7, '{"id": 10.0, "n": 1}'),
    (8, '{"id": "twin", "parentId": 10}'), (9, {"id": "moves", "parentId": "other"}), (10, {"id": "cut", "parentId": "other"}),
    (11, {"id": "stray", "parentId": "other", "parent": 1}),
    (21, '{"n": 1e3, "parentId": "a", "id": "\\u0062"}'), (22, {"id": "unsent"}), (23, '{"id": "twin", "parentId": 10.0}'),
    (24, {"id": "moves", "parentId": "a"}), (25, {"id": "cut", "parentId": "nowhere"}), (26, {"id": "a", "parentId": "root", "x": None}),
    (27, {"id": "stray", "parentId": "other", "parent": 2}),
]
PRODUCTS = [
    (12, {"id": "p", "parentIds": ["root", "b", "other", "b"]}), (13, {"id": "q", "parentIds": ["late", "twin", "moves", "cut", "stray", "none", None]}),
    (14, '{"id": "same", "parentIds": ["other"], "price": 12.50, "big": 1e10, "s": "1.0E3 \\" 2.0"}'), (15, {"id": "gone", "parentIds": ["other"]}),
    (16, {"id": "edit", "parentIds": ["other", "none"], "price": 1}), (17, {"id": "list", "parentIds": ["other", "a"], "parents": 3}),
    (31, '{"s": "1.0E3 \\" 2.0", "big": 10000000000, "price": 12.5, "parentIds": ["other"], "id": "same"}'), (32, {"id": "gone", "parentIds": None}),
    (33, {"id": "edit", "parentIds": ["other", "none"], "price": 2}), (34, {"id": "new", "parentIds": ["other", "none"]}),
]


@pytest.fixture(scope="module", params=["made", "sf0.001", "odd"])
def case(request, spark, data_dir, tmp_path_factory):
    """Tables folder and the time since when changes are wanted (None: the last day)."""
    if request.param != "made":
        return f"{data_dir}/{request.param}", None
    return write_topics(spark, str(tmp_path_factory.mktemp("topics")), NODES, PRODUCTS), EPOCH + dt.timedelta(seconds=20)


def feed(nodes, products, until):
    resolved = B.resolve(B.latest_nodes(r for r in nodes if r[1] <= until))
    latest = {}
    for _, ts, value in sorted(products, key=lambda r: r[0]):
        reason, doc = B.decode(value, product=True)
        if ts <= until and not reason:
            latest[B.text(doc["id"])] = doc
    return {
        (product, parent): {**doc, "parents": resolved[parent]["chain"] if parent in resolved else None}
        for product, doc in latest.items() if isinstance(doc["parentIds"], list)
        for parent in ("null" if p is None else B.text(p) for p in doc["parentIds"])
    }


def test_delta_turns_the_earlier_feed_into_the_later_one(spark, case, tmp_path):
    tables, since = case
    nodes, products = (read_rows(spark, f"{tables}/{t}_messages.parquet") for t in ("node", "product"))
    last = max(r[1] for r in nodes + products)
    start = last - dt.timedelta(days=1) if since is None else since.astimezone().replace(tzinfo=None)
    old, new = feed(nodes, products, start), feed(nodes, products, last)
    want = {k: ("removed" if k not in new else "changed" if k in old else "added", new.get(k)) for k in old | new if k not in old or k not in new or old[k] != new[k]}
    changes = delta.product_enrich_delta(spark, tables, since)
    rows = changes.collect()
    got = {(r.product_id, r.parent_id): (r.op, r.value and json.loads(r.value)) for r in rows}
    assert len(rows) == len(got) and got == want
    lines = spark.read.text(delta.publish_delta(changes, str(tmp_path / "delta"))).collect()
    assert sorted(x.value for x in lines) == sorted(r.value for r in rows if r.value)


@pytest.mark.parametrize("a, b, same", [
    ("[1e3, 2]", "[1000.0,2]", True), ("[1e3]", "[1000]", True), ("[1.5E-9]", "[0.0000000015]", True), ("[1e25]", "[10000000000000000000000000]", True),
    ("[100.0, -20e0]", "[1e2,-20]", True), ("[1e3]", "[1001]", False), ('["1.0E3", 1e0]', '["1000", 1]', False), ("[1e300]", "[1e301]", False), ("[0e0]", "[0]", True),
])
def test_numbers_are_compared_by_value(spark, a, b, same):
    one, two = (J.with_plain_numbers(F.to_json(F.parse_json(F.lit(x)))) for x in (a, b))
    r = spark.range(1).select(one.alias("one"), two.alias("two")).first()
    assert (r.one == r.two) is same, r
