"""Decoding and quarantining topic messages."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from canopy.operators import messages as M
from canopy.plans import catalog
from canopy.sources import topics
from tests import brute_force as B
from tests.helpers import read_rows, topic


@pytest.mark.parametrize("which", ["small", "odd"])
def test_node_reasons_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = read_rows(spark, f"{folder}/node_messages.parquet")
    expected = {seq: B.decode(v)[0] for seq, _, v in rows}
    got = {r.seq: r.reason for r in catalog.node_quarantine(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if v}
    decoded = catalog.node_decode(spark, folder).collect()
    assert {r.seq for r in decoded} == {k for k, v in expected.items() if v is None}
    by_seq = {seq: v for seq, _, v in rows}
    for r in decoded:
        doc = B.decode(by_seq[r.seq])[1]
        assert json.loads(r.doc) == doc
        assert r.id == B.text(doc["id"])
        assert r.parent_id == B.text(doc.get("parentId"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_product_reasons_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = read_rows(spark, f"{folder}/product_messages.parquet")
    expected = {seq: B.decode(v, product=True)[0] for seq, _, v in rows}
    got = {r.seq: r.reason for r in catalog.product_quarantine(spark, folder).collect()}
    assert got == {k: v for k, v in expected.items() if v}
    edges = sorted((r.seq, r.pos, r.product_id, r.parent_id) for r in catalog.product_explode(spark, folder).collect())
    assert edges == sorted(e[:4] for e in B.edges(rows))


def test_hand_made_bodies(spark):
    # Made-up bodies covering every quarantine reason and the tricky valid cases.
    rows = [
        (1, None),
        (2, b'{"id":"a","x":"\xff"}'),
        (3, ""),
        (4, '{"id":"a"} trailing'),
        (5, '{"id":"a"}{"id":"b"}'),
        (6, "[1]"),
        (7, "42"),
        (8, '"text"'),
        (9, "{}"),
        (10, '{"id":null}'),
        (11, '{"id":true}'),
        (12, '{"id":{"k":1}}'),
        (13, '{"id":[1]}'),
        (14, '{"id":"a","id":null}'),
        (15, '{"id":null,"id":"b","parentId":7}'),
        (16, '\t{\n\t"id": 7,\n\t"parentId": null\n}\n'),
        (17, '{"id":"c","parentId":""}'),
        (18, '{"id":"\\u00e9t\\u00e9","parentId":"root"}'),
        (19, '{"id":"a",'),
    ]
    classified = M.classify_nodes(topic(spark, rows)).collect()
    reasons = {r.seq: r.reason for r in classified}
    assert reasons == {
        1: "null", 2: "not_utf8", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "not_object",
        7: "not_object", 8: "not_object", 9: "bad_id", 10: "bad_id", 11: "bad_id", 12: "bad_id",
        13: "bad_id", 14: "bad_id", 15: None, 16: None, 17: None, 18: None, 19: "bad_json",
    }
    ids = {r.seq: (r.id, r.parent_id) for r in classified if r.reason is None}
    assert ids == {15: ("b", "7"), 16: ("7", None), 17: ("c", ""), 18: ("été", "root")}


def test_product_parent_lists(spark):
    # Made-up product bodies: every shape parentIds can take.
    rows = [
        (1, '{"id":"p1","parentIds":["a","a",null,7]}'),
        (2, '{"id":"p2","parentIds":[]}'),
        (3, '{"id":"p3","parentIds":null}'),
        (4, '{"id":"p4","parentIds":"a"}'),
        (5, '{"id":"p5","parentIds":{"x":"a"}}'),
        (6, '{"id":"p6"}'),
        (7, '{"id":9000000001,"parentIds":["b"],"price":12.50}'),
    ]
    classified = M.classify_products(topic(spark, rows))
    assert Counter(r.reason for r in classified.collect()) == Counter(
        {None: 5, "bad_parent_ids": 1, "no_parent_ids": 1}
    )
    edges = sorted(tuple(r) for r in M.explode_edges(M.valid(classified)).select(
        "seq", "pos", "product_id", "parent_id").collect())
    assert edges == [(1, 0, "p1", "a"), (1, 1, "p1", "a"), (1, 2, "p1", "null"), (1, 3, "p1", "7"),
                     (7, 0, "9000000001", "b")]
    docs = {r.seq: json.loads(r.doc) for r in M.product_rows(classified).collect()}
    assert docs[7]["price"] == 12.5


def test_latest_versions(spark, small):
    rows = read_rows(spark, f"{small}/node_messages.parquet")
    model = B.latest_nodes(rows)
    got = {r.id: (r.seq, json.loads(r.doc)) for r in catalog.node_latest(spark, small).collect()}
    assert got == {i: (v[0], v[3]) for i, v in model.items()}
    prows = read_rows(spark, f"{small}/product_messages.parquet")
    latest = {}
    for seq, _, v in sorted(prows, key=lambda r: r[0]):
        reason, doc = B.decode(v, product=True)
        if not reason:
            latest[B.text(doc["id"])] = seq
    got = {r.product_id: r.seq for r in catalog.product_latest(spark, small).collect()}
    assert got == latest


def test_latest_with_lifetime(spark, small):
    rows = read_rows(spark, f"{small}/node_messages.parquet")
    as_of = max(ts for _, ts, _ in rows)
    latest = {}
    for seq, ts, v in sorted(rows, key=lambda r: r[0]):
        reason, doc = B.decode(v)
        if not reason:
            latest[B.text(doc["id"])] = (seq, ts)
    import datetime as dt
    alive = {i for i, (_, ts) in latest.items() if ts > as_of - dt.timedelta(hours=24)}
    assert {r.id for r in catalog.node_latest_ttl(spark, small).collect()} == alive


def test_lifetime_example(spark):
    # Key a written at 0 h and 20 h, key b at 0 h, read at 30 h: only a's 20 h value.
    from canopy.operators import latest
    import datetime as dt
    t0 = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame(
        [("a", 1, t0, "v0"), ("b", 2, t0, "w0"), ("a", 3, t0 + dt.timedelta(hours=20), "v20")],
        "id string, seq long, ts timestamp, v string",
    )
    out = latest.latest_alive(df, "id", as_of=t0 + dt.timedelta(hours=30)).collect()
    assert [(r.id, r.v) for r in out] == [("a", "v20")]


def test_node_moves(spark, small):
    rows = read_rows(spark, f"{small}/node_messages.parquet")
    prev, moves = {}, set()
    for seq, _, v in sorted(rows, key=lambda r: r[0]):
        reason, doc = B.decode(v)
        if reason:
            continue
        i, p = B.text(doc["id"]), B.text(doc.get("parentId"))
        if i in prev and prev[i] != p:
            moves.add((seq, i, prev[i], p))
        prev[i] = p
    got = {(r.seq, r.id, r.old_parent_id, r.new_parent_id) for r in catalog.node_moves(spark, small).collect()}
    assert got == moves


def test_topic_reader_schema(spark, small):
    df = topics.read_topic(spark, topics.table_path(small, topics.NODE_TOPIC))
    assert df.schema.simpleString() == "struct<seq:bigint,ts:timestamp,value:binary>"


def test_encode_round_trip(spark):
    # Made-up rows: encoding and decoding again keeps ids, parents and nulls.
    from pyspark.sql import functions as F
    from canopy.functions import json_doc as J
    df = spark.createDataFrame([(1, "a", None), (2, "b", "a")], "seq long, id string, parentId string")
    encoded = df.select("seq", F.current_timestamp().alias("ts"), J.encode_message(F.col("id"), F.col("parentId")).alias("value"))
    back = {r.seq: (r.id, r.parent_id, json.loads(r.doc)) for r in M.node_rows(M.classify_nodes(encoded)).collect()}
    assert back == {1: ("a", None, {"id": "a", "parentId": None}), 2: ("b", "a", {"id": "b", "parentId": "a"})}


def test_numeric_ids_keep_their_spelling(spark):
    long = '"' + '\\u00e9 1.0, \\" 2e5 ' * 3000 + '"'
    spellings = ["10", "10.0", "10.00", "12.50", "1e3", "1E+3", "-0", "0", "0.0", "123456789012345678901234567890.10", "1E400"]
    nodes = [(i, f'{{"x": {{"id": 10.000, "y": [1.0, "id"]}}, "t": {long}, "id" :\n{n}, "parentId":{n} , "z": -1.50}}') for i, n in enumerate(spellings)]
    found = M.valid(M.classify_nodes(topic(spark, nodes))).select("seq", "id", "parent_id").collect()
    assert sorted((r.seq, r.id, r.parent_id) for r in found) == [(i, n, n) for i, n in enumerate(spellings)]
    products = [(1, f'{{"id": 7.0, "price": 12.50, "parentIds": [{", ".join(spellings)}, "1.0", "a, 2.0", null]}}'), (2, '{"id": 7, "parentIds": [1, 2]}')]
    found = {r.seq: (r.id, r.parent_ids) for r in M.valid(M.classify_products(topic(spark, products))).collect()}
    assert found == {1: ("7.0", [*spellings, "1.0", "a, 2.0", "null"]), 2: ("7", ["1", "2"])}
