"""Tables with one commit per micro-batch, and the enrichment that keeps its state in them."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from canopy.streaming import catalog as S
from canopy.streaming import store as stores
from tests import brute_force as B
from tests.helpers import topic


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_runs_stay_few_and_the_newest_row_wins(spark, tmp_path):
    tables = {"a": stores.Table("k STRING, v BIGINT", ("k",), "k"), "log": stores.Table("v BIGINT")}
    store, expected = stores.Store(spark, str(tmp_path), tables), {}
    for batch in range(40):
        update, own = store.begin(batch), {f"k{batch * 7 % 11}": batch, f"k{batch % 3}": batch}
        update.write("a", spark.createDataFrame(list(own.items()), "k STRING, v BIGINT").coalesce(1))
        update.write("log", spark.createDataFrame([(batch,)], "v BIGINT").coalesce(1))
        update.commit()
        expected |= own
        assert len(store.last().runs["a"]) <= 2 * stores.MERGE
    last = store.last()
    assert rows(last.current("a")) == sorted(expected.items()) and rows(last.current("log")) == [(i,) for i in range(40)]
    wanted = spark.createDataFrame([("k1",), ("k2",), ("no",)], "k STRING")
    assert rows(last.current("a", wanted)) == sorted((k, v) for k, v in expected.items() if k in ("k1", "k2"))
    assert len(list((tmp_path / "a").iterdir())) < 30 and len(store.unused()) < 30

    # Another process repeats the last micro-batch with other rows, and starts from the commit before it.
    again = stores.Store(spark, str(tmp_path), tables).begin(39)
    again.write("log", spark.createDataFrame([(-1,)], "v BIGINT"))
    assert (39,) in rows(store.last().current("log"))  # nothing is seen before the commit
    again.commit()
    assert rows(store.last().current("log")) == [(-1,), *[(i,) for i in range(39)]]


def test_a_lookup_for_a_join_returns_current_rows_and_few_others(spark, tmp_path):
    tables = {"a": stores.Table("k STRING, v BIGINT", ("k",), "k")}
    store = stores.Store(spark, str(tmp_path), tables)
    for batch in range(2):
        update = store.begin(batch)
        update.write("a", spark.range(20_000).selectExpr("concat('k', id) AS k", f"id + {batch} AS v"))
        update.commit()
    wanted = spark.createDataFrame([("k1",), ("k700",), ("no",), (None,)], "k STRING")
    found = dict(rows(store.last().likely("a", wanted)))
    assert found["k1"] == 2 and found["k700"] == 701 and len(found) < 20


def test_many_rows_of_one_key_are_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4k")
    try:
        update = stores.Store(spark, str(tmp_path), {"a": stores.Table("k STRING, v BIGINT", ("k", "v"), "k")}).begin(0)
        written = update.write("a", spark.range(0, 40_000, 1, 8).selectExpr("'hot' AS k", "id AS v"))
    finally:
        spark.conf.set(size, before)
    assert written.distinct().count() == 40_000
    assert len(list(tmp_path.glob("a/run=*/bucket=*/*.parquet"))) > 1


def messages_of(spark, kind, items):
    return topic(spark, items).select(F.lit(kind).alias("topic"), "*")


def expected_table(nodes, products):
    raw = [(seq, None, json.dumps(v).encode()) for seq, v in nodes]
    resolved = B.resolve(B.latest_nodes(raw))
    return B.enriched(B.edges([(seq, None, json.dumps(v).encode()) for seq, v in products]), resolved), resolved


def test_small_batches_of_moves_loops_and_orphans_equal_one_batch(spark, tmp_path):
    rng, state = random.Random(3), S.EnrichmentState(str(tmp_path))
    ids, nodes, products, seq = [f"n{i}" for i in range(12)], [], [], 0
    for batch in range(7):
        new, sold = [], []
        for _ in range(rng.randrange(1, 7)):
            seq += 1
            i = rng.randrange(12)
            new.append((seq, {"id": ids[i], "parentId": rng.choice([None, *ids[:i], *ids[:i], *ids, "ghost"]), "rev": seq % 3}))
        if batch % 2 == 0:
            seq += 1
            sold.append((seq, {"id": f"p{seq}", "parentIds": rng.sample(ids, 4)}))
        nodes, products = nodes + new, products + sold
        state.process(messages_of(spark, "node", new).union(messages_of(spark, "product", sold or [(0, None)])), batch)
        table, resolved = expected_table(nodes, products)
        assert {(r.seq, r.pos): json.loads(r.value) for r in state.table(spark).collect()} == table
        assert {r.id: (r.path, json.loads(r.chain)) for r in state.resolved(spark).collect()} == {i: (r["path"], r["chain"]) for i, r in resolved.items()}


def test_a_new_leaf_writes_one_node_and_a_stopped_batch_nothing(spark, tmp_path, monkeypatch):
    state = S.EnrichmentState(str(tmp_path))
    tree = [(i, {"id": f"n{i}", "parentId": f"n{i // 2}" if i > 1 else None}) for i in range(1, 60)]
    state.process(messages_of(spark, "node", tree).union(messages_of(spark, "product", [(70, {"id": "p", "parentIds": ["n9", "leaf"]})])), 0)
    before = rows(state.table(spark).select("pos", "value"))
    leaf = messages_of(spark, "node", [(80, {"id": "leaf", "parentId": "n59"})])

    write = stores.Update.write
    with monkeypatch.context() as patched:
        def stop(update, name, df):
            if name == "enriched":
                raise RuntimeError("stopped")
            return write(update, name, df)

        patched.setattr(stores.Update, "write", stop)
        with pytest.raises(RuntimeError):
            state.process(leaf, 1)
    again = S.EnrichmentState(str(tmp_path))
    assert rows(again.table(spark).select("pos", "value")) == before and again.resolved(spark).count() == 59
    again.process(leaf, 1)
    assert [r.id for r in again.store(spark).last().rows("nodes").where("batch = 1").collect()] == ["leaf"]
    assert json.loads(rows(again.table(spark).select("pos", "value"))[1][1])["parents"]["parent"]["id"] == "n59"
