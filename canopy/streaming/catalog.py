"""Continuous catalogue enrichment over the node and product topics.

Both topics are read as one stream (tagged and unioned) and every micro-batch
runs in ``foreachBatch``.  Its work grows with what it changes, not with the
catalogue:

1. *Affected* nodes are those with a message in the batch, and those that have
   one of them above themselves.  An index from each node to those below it
   finds them, so no stored path is read.  A child that came before its parent
   is filed under the id it waits for, without a time limit.
2. Affected nodes are settled again, against the stored rows of the parents
   just outside.  Their chains are built from these parents' chains.
3. Nodes whose row differs from the stored one are written, with new entries
   of the index.
4. New product edges, and the earlier edges of parents whose chain changed,
   are merged into the output table by (seq, pos).  Each such row is also
   published as an enriched message, with the parent's current chain or JSON
   null, as the streaming left join would insert it.

A product's document is stored once for all its edges, and each state of a
node's chain once for all products under it.  Rows of the output table and of
published messages only name both, by ``seq`` and by the micro-batch that made
the chain (``chain_at``), and readers put them together.

All tables live in a :class:`canopy.streaming.store.Store`: a reader sees a
micro-batch as a whole or not at all, and one that is repeated after a restart
neither loses nor doubles anything.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canopy import session
from canopy.functions import json_doc as J
from canopy.operators import enrich, hierarchy, latest, messages
from canopy.streaming.store import Store, Table, Update


def tables(position: str = "BIGINT") -> dict[str, Table]:
    """The stream's tables.  ``position`` is the type of an arrival position: a number, or the place of a broker record.

    ``path`` of a pending node runs from just below ``blocking_id``, and an
    entry of ``below`` without an ``ancestor_id`` is a node on or below a cycle.
    """
    return {
        "nodes": Table(
            f"id STRING, seq {position}, ts TIMESTAMP, parent_id STRING, doc STRING, status STRING, path ARRAY<STRING>,"
            f" blocking_id STRING, mx {position}, chain STRING, chain_at BIGINT", ("id",), "id"
        ),
        "below": Table("ancestor_id STRING, id STRING", ("ancestor_id", "id"), "ancestor_id"),
        "products": Table(f"seq {position}, product_id STRING, parent_ids ARRAY<STRING>, opened STRING", ("seq",), "seq"),
        "enriched": Table(f"seq {position}, pos INT, parent_id STRING, chain_at BIGINT", ("seq", "pos"), "parent_id"),
        "resolved": Table("id STRING, chain_at BIGINT, chain STRING", lookup="id"),
        "messages": Table(f"seq {position}, pos INT, parent_id STRING, chain_at BIGINT"),
    }


def tagged_topics(nodes: DataFrame, products: DataFrame) -> DataFrame:
    """One stream of both topics, each row tagged with its topic."""
    return nodes.select(F.lit("node").alias("topic"), "seq", "ts", "value").unionByName(
        products.select(F.lit("product").alias("topic"), "seq", "ts", "value")
    )


def _settled(update: Update, sent: DataFrame) -> DataFrame:
    """The rows of ``nodes`` that the messages in ``sent`` change, with the chain that each had before (``old_chain``)."""
    ids = sent.select("id")
    below, circular = update.current("below", ids).select("id"), update.without_key("below").select("id")
    affected = session.cut_lineage(ids.union(below).union(circular).distinct(), "affected-nodes")
    old = session.cut_lineage(update.likely("nodes", affected).join(affected, "id", "left_semi"), "stored-nodes")
    columns = ["id", "seq", "ts", "parent_id", "doc"]
    versions = session.cut_lineage(latest.latest_per_key(old.select(*columns).unionByName(sent.select(*columns)), "id"), "node-versions")
    parents = versions.where("parent_id IS NOT NULL").selectExpr("parent_id AS id").distinct().join(affected, "id", "left_anti")
    outside = session.cut_lineage(update.likely("nodes", parents).join(parents, "id", "left_semi"), "outside-nodes")
    seeds = outside.selectExpr(
        "id", "parent_id", "seq", "status", "CAST(NULL AS STRING) AS anc", f"IF(status = '{hierarchy.RESOLVED}', array(id), path) AS seg", "mx",
        "blocking_id", "CAST(NULL AS ARRAY<STRING>) AS members",
    )
    state = hierarchy.settle(versions, seeds=seeds).join(affected, "id", "left_semi")
    # A path starts at the root or at a parent outside, whose chain and path are known.
    paths = hierarchy.resolved_paths(state)
    parts = hierarchy.chain_parts(versions.select("id", F.parse_json("doc").alias("doc"))).unionByName(
        outside.selectExpr("id", "chain AS doc_json", "CAST(NULL AS STRING) AS opened")
    )
    tops = outside.where(F.col("status") == hierarchy.RESOLVED).selectExpr("id AS top", "path AS top_path")
    rows = (
        state.selectExpr("id", "status", "blocking_id", "mx", "seg", "seg[0] AS top")
        .join(tops, "top", "left").join(hierarchy.chains_of_parts(paths, parts), "id", "left").join(versions, "id")
        .selectExpr(*columns, "status", f"IF(status = '{hierarchy.RESOLVED}' AND top_path IS NOT NULL, concat(top_path, slice(seg, 2, size(seg))), seg) AS path",
                    "blocking_id", "mx", "chain")
    )
    before = old.selectExpr("id", "chain AS old_chain", "chain_at AS old_chain_at", "struct(seq, status, path, blocking_id, chain) AS old")
    changed = rows.join(before, "id", "left").where("NOT (old <=> struct(seq, status, path, blocking_id, chain))")
    return session.cut_lineage(changed.selectExpr(
        "*", f"CASE WHEN chain = old_chain THEN old_chain_at WHEN chain IS NOT NULL THEN {update.batch}L END AS chain_at",
        "old IS NULL OR NOT (old.path <=> path AND old.status = status) AS elsewhere",
    ).drop("old", "old_chain_at"), "changed-nodes")


def _with_values(edges: DataFrame, products: DataFrame, chains: DataFrame) -> DataFrame:
    """Edges with ``product_id`` and ``value``, from the rows of ``products`` and ``resolved`` that they name."""
    chains = chains.withColumnRenamed("id", "parent_id")
    found = edges.join(products.drop("parent_ids"), "seq").join(chains, ["parent_id", "chain_at"], "left")
    return found.withColumn("value", enrich.enriched_value(F.col("opened"), F.col("chain")))


class EnrichmentState:
    """The durable state and outputs of the enrichment in one folder.

    ``publish`` is called with the enriched messages of each micro-batch, in
    ``value``, before its tables are committed; after a restart it may see the last ones
    again.  ``position`` is the type of ``seq`` in the topics, which all state
    carries: :data:`canopy.sources.topics.POSITION` for those of a broker.
    """

    def __init__(self, folder: str, publish: Callable[[DataFrame], None] | None = None, position: str = "BIGINT"):
        self.folder, self.publish, self.tables = folder, publish, tables(position)
        self._store: Store | None = None

    def store(self, spark: SparkSession) -> Store:
        if self._store is None:
            self._store = Store(spark, self.folder, self.tables)
        return self._store

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = session.prepare(batch.sparkSession, session.DOCUMENT_CONF)
        with session.passing_scratch(spark):
            self._process(self.store(spark).begin(batch_id), batch.persist())
        batch.unpersist()

    def _process(self, update: Update, batch: DataFrame) -> None:
        nodes = messages.valid(messages.classify_nodes(batch.where("topic = 'node'").drop("topic")))
        products = messages.valid(messages.classify_products(batch.where("topic = 'product'").drop("topic")))
        sent = session.cut_lineage(latest.latest_per_key(nodes.withColumn("doc", J.to_json_text(F.col("doc"))), "id"), "sent-nodes")
        sold = update.write("products", enrich.opened_products(products).where("size(parent_ids) > 0"))
        edges = sold.select("seq", F.posexplode("parent_ids").alias("pos", "parent_id"))
        if not sent.isEmpty():
            changed = _settled(update, sent)
            rechained = changed.where("NOT (chain <=> old_chain)")
            edges = edges.unionByName(update.current("enriched", rechained.select("id")).drop("chain_at"))
            filed = changed.where("elsewhere").withColumn(
                "ancestor_id", F.explode(F.expr(f"IF(status = '{hierarchy.CYCLE}', array(CAST(NULL AS STRING)), array_distinct(array_compact(path || array(blocking_id))))"))
            )
            update.write("nodes", changed)
            update.write("below", filed.where("NOT (ancestor_id <=> id)"))
            update.write("resolved", rechained.where("chain IS NOT NULL"))
        chains = update.current("nodes", edges.select("parent_id"), ("chain_at",)).withColumnRenamed("id", "parent_id")
        rows = update.write("enriched", edges.join(chains, "parent_id", "left"))
        update.write("messages", rows)
        if self.publish:
            values = _with_values(rows, update.likely("products", rows.select("seq")), update.likely("resolved", rows.select("parent_id")))
            # Messages with the same chain lie together, where they compress well.
            self.publish(values.sortWithinPartitions("parent_id").select("value"))
        update.commit()

    # -- readers --------------------------------------------------------------
    def table(self, spark: SparkSession) -> DataFrame:
        """Current enriched-edge table: one row per (seq, pos)."""
        now = self.store(spark).last()
        rows = _with_values(now.current("enriched"), now.current("products"), now.current("resolved"))
        return rows.select("seq", "pos", "product_id", "parent_id", "value")

    def resolved(self, spark: SparkSession) -> DataFrame:
        """Current resolved-node table."""
        nodes = self.store(spark).last().current("nodes").where(F.col("status") == hierarchy.RESOLVED)
        return nodes.selectExpr("id", "parent_id", "seq", "path[0] AS root_id", "size(path) - 1 AS depth", "path", "chain")

    def messages(self, spark: SparkSession) -> DataFrame:
        """Every published message."""
        now = self.store(spark).last()
        return _with_values(now.current("messages"), now.current("products"), now.current("resolved")).select("value")


def start_enrichment(
    stream: DataFrame, state_folder: str, checkpoint: str, available_now: bool = True,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the enrichment over a tagged topic stream (see :func:`tagged_topics`).

    To send the enriched messages to a broker as well, let ``publish`` call
    :func:`canopy.sources.topics.write_kafka_topic`.
    """
    state = EnrichmentState(state_folder, publish, stream.schema["seq"].dataType.simpleString())
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(state.process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.queryName("catalogue-enrichment").start()
