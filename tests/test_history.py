"""The tree over time equals a replay of the topic, one message at a time."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from canopy.plans import history
from tests import brute_force as B
from tests.helpers import EPOCH, topic, write_topics


def made_up_topics(seed: int):
    """Nodes that move, loop, get lost and are re-sent, some broken bodies, and products that name them."""
    rng = random.Random(seed)
    ids = [f"n{i}" for i in range(14)] + [7]
    nodes, products = [], []
    for seq in range(1, 260):
        if rng.random() < 0.3:
            products.append((seq, {"id": f"p{seq}", "parentIds": rng.choices([*ids, "ghost", None], k=rng.randrange(4))}))
            continue
        i = rng.randrange(len(ids))
        parent = rng.choice([None, *ids[: max(i, 1)], *ids[: max(i, 1)], rng.choice(ids), "ghost"])
        body = {"id": ids[i], "parentId": parent, "rev": rng.randrange(2)}
        if rng.random() < 0.2:
            body["parent"] = {"stray": rng.randrange(2)}
        last = next((v for _, v in reversed(nodes) if isinstance(v, dict) and v["id"] == ids[i]), None)
        if last and rng.random() < 0.5:
            body = dict(reversed(last.items())) if rng.random() < 0.5 else {**last, "rev": rng.randrange(3)}
        nodes.append((seq, rng.choice([b"{", b"[1]", None]) if rng.random() < 0.05 else body))
    return nodes, products


def replay(nodes):
    """The resolved nodes after each node message: ``[(seq, id of a valid message, {id: resolved})]``."""
    rows, states = [], []
    for seq, value in nodes:
        raw = json.dumps(value).encode() if isinstance(value, dict) else value
        rows.append((seq, None, raw))
        reason, doc = B.decode(raw)
        states.append((seq, None if reason else B.text(doc["id"]), B.resolve(B.latest_nodes(rows))))
    return states


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark, tmp_path_factory):
    nodes, products = made_up_topics(request.param)
    return write_topics(spark, str(tmp_path_factory.mktemp("topics")), nodes, products), products, replay(nodes)


def test_history_rows_are_the_runs_of_equal_paths(spark, case):
    folder, _, states = case
    open_, expected = {}, []
    for seq, _, resolved in states:
        for i in {*open_, *resolved}:
            path = resolved[i]["path"] if i in resolved else None
            if i in open_ and open_[i][1] != path:
                expected.append((i, open_[i][0], seq, open_.pop(i)[1]))
            if path and i not in open_:
                open_[i] = (seq, path)
    expected += [(i, seq, None, path) for i, (seq, path) in open_.items()]
    found = history.hierarchy_history(spark, folder).collect()
    assert sorted((r.id, r.from_seq, r.to_seq, r.path) for r in found) == sorted(expected)
    for r in found:
        assert r.from_ts.timestamp() == (EPOCH + dt.timedelta(seconds=r.from_seq)).timestamp() and (r.to_ts is None) == (r.to_seq is None)


def test_chain_changes_name_the_message_that_caused_them(spark, case):
    folder, _, states = case
    before, expected = {}, []
    for seq, cause, resolved in states:
        for i, old in before.items():
            new = resolved.get(i)
            if cause not in (None, i) and (new is None or new["chain"] != old["chain"]):
                expected.append((seq, i, cause, "lost" if new is None else "updated" if new["path"] == old["path"] else "moved"))
        before = resolved
    assert {change for *_, change in expected} == {"lost", "moved", "updated"}
    assert sorted(map(tuple, history.node_chain_changes(spark, folder).collect())) == sorted(expected)


def test_waits_end_when_the_parent_first_resolves(spark, case):
    folder, products, states = case
    hours = defaultdict(lambda: {"on_arrival": 0, "later": 0, "never": 0, "waits": []})
    for seq, product in products:
        for parent in product["parentIds"]:
            name, hour = "null" if parent is None else B.text(parent), hours[seq // 3600]
            known = [resolved for at, _, resolved in states if at <= seq]
            waits = [at - seq for at, _, resolved in states if at > seq and name in resolved]
            if known and name in known[-1]:
                hour["on_arrival"] += 1
            elif waits:
                hour["later"] += 1
                hour["waits"].append(waits[0])
            else:
                hour["never"] += 1
    expected = []
    for hour in hours.values():
        waits = sorted(hour["waits"])
        counts = [hour[name] for name in ("on_arrival", "later", "never")]
        expected.append((sum(counts), *counts, waits[math.ceil(0.95 * len(waits)) - 1], waits[-1]))
    assert [tuple(r)[1:] for r in history.enrich_wait_report(spark, folder).collect()] == expected


def test_empty_topics(spark, tmp_path):
    folder = str(tmp_path)
    for name in ("node_messages", "product_messages"):
        topic(spark, [(1, None)]).limit(0).write.parquet(f"{folder}/{name}.parquet")
    for query in (history.hierarchy_history, history.node_chain_changes, history.enrich_wait_report):
        assert query(spark, folder).count() == 0
