"""Catalogue queries: decode, latest versions, hierarchy and product enrichment.

Every public function takes ``(spark, tables)``, where ``tables`` is a folder
holding ``node_messages.parquet`` and ``product_messages.parquet``, and
returns a DataFrame.  :class:`Catalog` builds the shared stages once per call
chain: decoded messages, the latest node per id, the settled hierarchy and
the product edges.
"""

from __future__ import annotations

import string
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import session
from canopy.functions import json_doc as J
from canopy.operators import enrich, hierarchy, latest, messages
from canopy.sources import topics


class Catalog:
    """Stages of the catalogue pipeline over two topic tables.

    ``node_filter`` restricts node messages before anything else (used to
    rebuild the hierarchy as of an arrival position).
    """

    def __init__(self, spark: SparkSession, nodes_path: str, products_path: str, node_filter=None):
        self.spark = session.prepare(spark, session.DOCUMENT_CONF)
        self.nodes_path = nodes_path
        self.products_path = products_path
        self.node_filter = node_filter

    @classmethod
    def from_folder(cls, spark: SparkSession, tables: str, node_filter=None) -> "Catalog":
        return cls(
            spark,
            topics.table_path(tables, topics.NODE_TOPIC),
            topics.table_path(tables, topics.PRODUCT_TOPIC),
            node_filter,
        )

    # -- decode ---------------------------------------------------------------
    @cached_property
    def node_messages(self) -> DataFrame:
        df = topics.read_topic(self.spark, self.nodes_path)
        return df.where(self.node_filter) if self.node_filter is not None else df

    @cached_property
    def classified_nodes(self) -> DataFrame:
        return messages.classify_nodes(self.node_messages)

    @cached_property
    def classified_products(self) -> DataFrame:
        return messages.classify_products(topics.read_topic(self.spark, self.products_path))

    @cached_property
    def valid_nodes(self) -> DataFrame:
        """seq, ts, id, parent_id, doc (VARIANT)."""
        return messages.valid(self.classified_nodes)

    @cached_property
    def valid_products(self) -> DataFrame:
        """seq, ts, id, parent_ids, doc (VARIANT)."""
        return messages.valid(self.classified_products)

    # -- latest versions --------------------------------------------------------
    @cached_property
    def latest_nodes(self) -> DataFrame:
        """One row per node id: id, seq, ts, parent_id, doc (VARIANT).

        Written once under the checkpoint folder: resolution and chain
        assembly both read it, and decoding the topic twice would double the
        JSON parsing.
        """
        return session.cut_lineage(latest.latest_per_key(self.valid_nodes, "id"), "latest-nodes")

    # -- hierarchy -------------------------------------------------------------
    @cached_property
    def state(self) -> DataFrame:
        """Settled hierarchy (runs the resolution rounds when first used)."""
        return hierarchy.settle(self.latest_nodes)

    @cached_property
    def paths(self) -> DataFrame:
        return hierarchy.resolved_paths(self.state)

    @cached_property
    def chains(self) -> DataFrame:
        return hierarchy.chains(self.paths, self.latest_nodes)

    # -- products ---------------------------------------------------------------
    @cached_property
    def edges(self) -> DataFrame:
        """seq, pos, product_id, parent_id, parent_ids, opened."""
        return enrich.product_edges(self.valid_products)

    @cached_property
    def joined(self) -> DataFrame:
        return enrich.join_paths(self.edges.drop("opened", "parent_ids"), self.paths)


def _catalog(spark: SparkSession, tables: str) -> Catalog:
    return Catalog.from_folder(spark, tables)


# -- decode and quarantine ------------------------------------------------------

def node_decode(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per valid node message: seq, ts, id, parent_id, doc."""
    return messages.node_rows(_catalog(spark, tables).classified_nodes)


def node_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Node messages that do not decode: seq, ts, value, reason."""
    return messages.quarantined(_catalog(spark, tables).classified_nodes)


def product_decode(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per valid product message: seq, ts, id, parent_ids, doc."""
    return messages.product_rows(_catalog(spark, tables).classified_products)


def product_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Product messages that do not decode: seq, ts, value, reason."""
    return messages.quarantined(_catalog(spark, tables).classified_products)


def product_explode(spark: SparkSession, tables: str) -> DataFrame:
    """One edge row per listed parent id: seq, pos, product_id, parent_id, parent_ids."""
    return _catalog(spark, tables).edges.drop("opened")


# -- latest versions ---------------------------------------------------------------

def node_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid version of every node id: id, seq, ts, parent_id, doc."""
    return _catalog(spark, tables).latest_nodes.select(
        "id", "seq", "ts", "parent_id", J.to_json_text(F.col("doc")).alias("doc")
    )


def product_latest(spark: SparkSession, tables: str) -> DataFrame:
    """Latest valid version of every product id: product_id, seq, ts, parent_ids, doc."""
    products = _catalog(spark, tables).valid_products.withColumnRenamed("id", "product_id")
    return latest.latest_per_key(products, "product_id").select(
        "product_id", "seq", "ts", "parent_ids", J.to_json_text(F.col("doc")).alias("doc")
    )


def node_latest_ttl(spark: SparkSession, tables: str, as_of=None, lifetime: str = "24 hours") -> DataFrame:
    """Latest node per id, shown only while its last write is younger than ``lifetime``.

    ``as_of`` defaults to the largest ``ts`` of the node topic; messages after
    it are ignored.
    """
    cat = _catalog(spark, tables)
    if as_of is None:
        as_of = cat.node_messages.agg(F.max("ts")).scalar()
    alive = latest.latest_alive(cat.valid_nodes, "id", as_of=as_of, lifetime=lifetime)
    return alive.select("id", "seq", "ts", "parent_id", J.to_json_text(F.col("doc")).alias("doc"))


def node_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid node message whose parent differs from the id's previous valid one."""
    nodes = _catalog(spark, tables).valid_nodes.select("seq", "ts", "id", "parent_id")
    changed = latest.value_changes(nodes, "id", "parent_id")
    return changed.select(
        "seq", "ts", "id", F.col("old_parent_id"), F.col("parent_id").alias("new_parent_id")
    )


def offer(doc: Column) -> Column:
    """Price, currency and stock of a product document."""
    return F.struct(
        J.number(J.field(doc, "price")).alias("price"),
        J.string(J.field(doc, "currency")).alias("currency"),
        J.whole_number(J.field(doc, "stock")).alias("stock"),
    )


def product_price_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid product message that changed price, currency or stock, with the values before and after.

    Compared with the product's previous valid message; a missing value counts as a value.
    """
    sent = _catalog(spark, tables).valid_products.select("seq", "ts", "id", offer(F.col("doc")).alias("offer"))
    changed = latest.value_changes(session.cut_lineage(sent, "offers"), "id", "offer")
    values = [F.col(f"{side}.{name}").alias(f"{age}_{name}") for name in ("price", "currency", "stock")
              for age, side in (("old", "old_offer"), ("new", "offer"))]
    return changed.select("seq", "ts", F.col("id").alias("product_id"), *values)


# -- hierarchy ---------------------------------------------------------------------

def hierarchy_resolve(spark: SparkSession, tables: str) -> DataFrame:
    """Every resolved node with root, depth, path, nested chain and resolved_seq."""
    cat = _catalog(spark, tables)
    return cat.paths.join(cat.chains, "id").select(
        "id", "parent_id", "seq", "root_id", "depth", "path", "chain", "resolved_seq"
    )


def hierarchy_pending(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes that never reach a root, with reason (missing|cycle) and blocking id."""
    return hierarchy.pending(_catalog(spark, tables).state)


def hierarchy_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Every cycle of parent links among the latest nodes."""
    return hierarchy.cycles(_catalog(spark, tables).state)


def hierarchy_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Every resolved node paired with each id on its path (itself at distance 0)."""
    return hierarchy.closure(_catalog(spark, tables).paths)


def hierarchy_subtree_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per resolved node: root_id, depth, number of resolved descendants, height."""
    return hierarchy.subtree_stats(_catalog(spark, tables).paths).select(
        "id", "root_id", "depth", "descendants", "height"
    )


def default_as_of_seq(spark: SparkSession, tables: str):
    """Midpoint of the node topic's arrival positions (a scalar subquery)."""
    nodes = topics.read_topic(spark, topics.table_path(tables, topics.NODE_TOPIC))
    return nodes.agg(
        (F.min("seq") + F.floor((F.max("seq") - F.min("seq")) / 2)).cast("bigint")
    ).scalar()


def hierarchy_as_of(spark: SparkSession, tables: str, max_seq=None) -> DataFrame:
    """The resolved hierarchy as it stood after arrival position ``max_seq``.

    Defaults to the midpoint of the node topic's positions.
    """
    bound = default_as_of_seq(spark, tables) if max_seq is None else F.lit(max_seq)
    cat = Catalog.from_folder(spark, tables, node_filter=F.col("seq") <= bound)
    return cat.paths.select("id", "parent_id", "seq", "root_id", "depth", "path")


# -- products and enrichment ----------------------------------------------------------

def product_left_join(spark: SparkSession, tables: str) -> DataFrame:
    """Every product edge left-joined to its resolved parent, as flat columns."""
    return _catalog(spark, tables).joined.select(
        "seq", "pos", "product_id", "parent_id", "matched", "root_id", "depth", "path"
    )


def enriched_edges(cat: Catalog) -> DataFrame:
    """seq, pos, product_id, parent_id, value: products with parent chains."""
    return enrich.attach_chains(cat.edges, cat.chains).select(
        "seq", "pos", "product_id", "parent_id", "value"
    )


def product_enrich_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Each product once per parent id, with that parent's nested chain attached."""
    return enriched_edges(_catalog(spark, tables))


def run_product_enrichment(
    spark: SparkSession, nodes_path: str, products_path: str, output: str
) -> dict:
    """Batch enrichment job: read both topics, write results and quarantines.

    Writes, replacing earlier output:
      ``output/messages``            enriched product JSON, one per line
      ``output/node_quarantine``     invalid node messages with a reason
      ``output/product_quarantine``  invalid product messages with a reason
    Returns the output locations.
    """
    cat = Catalog(spark, nodes_path, products_path)
    out = output.rstrip("/")
    locations = {
        "messages": f"{out}/messages",
        "node_quarantine": f"{out}/node_quarantine",
        "product_quarantine": f"{out}/product_quarantine",
    }
    messages.quarantined(cat.classified_nodes).write.mode("overwrite").parquet(locations["node_quarantine"])
    messages.quarantined(cat.classified_products).write.mode("overwrite").parquet(
        locations["product_quarantine"]
    )
    topics.write_json_lines(enriched_edges(cat), locations["messages"])
    return locations


def join_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Change rows of the product-to-node left join under arrival order."""
    return enrich.changelog(_catalog(spark, tables).joined).select(
        "op", "at_seq", "seq", "pos", "product_id", "parent_id", "matched"
    )


def changelog_inserts(spark: SparkSession, tables: str) -> DataFrame:
    """Inserts of the join changelog, rendered as published product messages.

    Edges meet paths and chains in one join, so that Spark can split a popular
    parent among tasks; a second join by parent would need its edges together.
    """
    cat = _catalog(spark, tables)
    nodes = session.cut_lineage(cat.paths.join(cat.chains, "id"), "resolved-nodes")
    joined = enrich.join_paths(cat.edges.drop("parent_ids"), nodes, "chain")
    rows = enrich.changelog(joined).where(F.col("op") == "+I")
    return rows.select(
        "at_seq", "seq", "pos", "product_id", "parent_id",
        enrich.enriched_value(F.col("opened"), F.when(F.col("matched"), F.col("chain"))).alias("value"),
    )


def product_unmatched_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Edges whose parent never resolves: reason unknown (no such node) or pending."""
    cat = _catalog(spark, tables)
    unmatched = cat.joined.where(~F.col("matched")).select("seq", "pos", "product_id", "parent_id")
    known = cat.latest_nodes.select(F.col("id").alias("_node"))
    j = unmatched.join(known, unmatched["parent_id"] == known["_node"], "left")
    reason = F.when(F.col("_node").isNull(), F.lit("unknown")).otherwise(F.lit("pending"))
    return j.select("seq", "pos", "product_id", "parent_id", reason.alias("reason"))


def node_product_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct products per resolved node: directly and anywhere in its subtree.

    The nodes above a product are made distinct in that product's row, so only
    counts per node are left to add up.
    """
    cat = _catalog(spark, tables)
    links = session.cut_lineage(cat.edges.select("parent_id", "product_id").distinct(), "product-links")
    direct = links.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("direct_products"))
    paths = cat.paths.select(F.col("id").alias("parent_id"), "path")
    under = (
        links.join(paths, "parent_id").select("product_id", "path").repartition("product_id")
        .groupBy("product_id").agg(F.array_distinct(F.flatten(F.collect_list("path"))).alias("above"))
        .select(F.explode("above").alias("id"))
        .groupBy("id").agg(F.count(F.lit(1)).alias("total_products"))
    )
    return (
        cat.paths.select("id")
        .join(direct, "id", "left")
        .join(under, "id", "left")
        .select(
            "id",
            F.coalesce("direct_products", F.lit(0)).cast("bigint").alias("direct_products"),
            F.coalesce("total_products", F.lit(0)).cast("bigint").alias("total_products"),
        )
    )


def most_used_parent(cat: Catalog):
    """The parent id named by the most edges (ties: smallest id), as a scalar subquery."""
    counts = cat.edges.groupBy("parent_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("parent_id")))["parent_id"]).scalar()


def products_under_node(spark: SparkSession, tables: str, node_id=None) -> DataFrame:
    """Distinct products with an edge to ``node_id`` or to a resolved node below it.

    ``node_id`` defaults to the most used parent id.
    """
    cat = _catalog(spark, tables)
    target = most_used_parent(cat) if node_id is None else F.lit(node_id)
    below = cat.paths.where(F.array_contains("path", target)).select(F.col("id").alias("_node"))
    direct = cat.edges.where(F.col("parent_id") == target).select("product_id")
    via = cat.edges.join(below, cat.edges["parent_id"] == below["_node"], "left_semi").select("product_id")
    return direct.unionByName(via).distinct()


def catalog_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Thirteen counts: message validity, hierarchy resolution and edge matching."""
    cat = _catalog(spark, tables)
    node_counts = cat.classified_nodes.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
    )
    state_counts = cat.state.agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("status") == hierarchy.RESOLVED).alias("resolved"),
        F.count_if(F.col("status") != hierarchy.RESOLVED).alias("pending"),
    )
    valid = F.col("reason").isNull()
    product_counts = cat.classified_products.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("invalid"),
        F.count_distinct(F.when(valid, F.col("id"))).alias("products"),
        F.sum(F.when(valid & F.col("parent_ids").isNotNull(), F.size("parent_ids")).otherwise(0)).alias("edges"),
    )
    edge_counts = cat.joined.agg(
        F.count_if(F.col("matched")).alias("matched"),
        F.count_if(~F.col("matched")).alias("unmatched"),
    )

    def rows(df: DataFrame, topic: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("bigint").alias("value")) for c in df.columns]
        return df.select(F.lit(topic).alias("topic"), F.explode(F.array(*pairs)).alias("m")).select(
            "topic", "m.measure", "m.value"
        )

    return (
        rows(node_counts, "node_messages")
        .unionByName(rows(state_counts, "node_messages"))
        .unionByName(rows(product_counts, "product_messages"))
        .unionByName(rows(edge_counts, "product_messages"))
    )


def parent_repairs(spark: SparkSession, tables: str) -> DataFrame:
    """Parent ids that name no node, with resolved nodes whose id differs only in letter case or outer white space.

    ``nodes`` and ``products`` count the latest versions that hold the reference.  References are
    counted before they are matched, so one that very many products hold is a single row.
    """
    cat = _catalog(spark, tables)
    products = latest.latest_per_key(cat.valid_products.select("id", "seq", "parent_ids"), "id")
    held = cat.latest_nodes.where("parent_id IS NOT NULL").selectExpr("parent_id AS reference", "1L AS node", "0L AS product")
    held = held.union(products.selectExpr("explode(array_distinct(parent_ids)) AS reference", "0L AS node", "1L AS product"))
    counts = held.groupBy("reference").agg(F.sum("node").alias("nodes"), F.sum("product").alias("products"))
    broken = counts.join(cat.latest_nodes.select(F.col("id").alias("reference")), "reference", "left_anti")

    def folded(name: str) -> Column:
        return F.translate(F.btrim(F.col(name), F.lit(" \t\r\n")), string.ascii_uppercase, string.ascii_lowercase).alias("folded")

    candidates = cat.paths.select(F.col("id").alias("candidate_id"), folded("id"))
    return broken.select("*", folded("reference")).join(candidates, "folded").select("reference", "candidate_id", "nodes", "products")


def write_keyed(df: DataFrame, path: str, key: str, files: int | None = None) -> None:
    """Write a table keyed by ``key``: hash-partitioned on the key and sorted within files.

    Readers that join or look up by the key then read co-located, sorted
    files, replacing earlier output.
    """
    n = files or df.sparkSession.sparkContext.defaultParallelism
    df.repartition(n, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def run_latest_tables(spark: SparkSession, tables: str, output: str) -> dict:
    """Write the latest node and product versions as tables keyed by id.

    ``output/node_latest`` (key id) and ``output/product_latest`` (key product_id).
    """
    out = output.rstrip("/")
    loc = {"node_latest": f"{out}/node_latest", "product_latest": f"{out}/product_latest"}
    write_keyed(node_latest(spark, tables), loc["node_latest"], "id")
    write_keyed(product_latest(spark, tables), loc["product_latest"], "product_id")
    return loc


def publish_changelog_inserts(spark: SparkSession, tables: str, output: str) -> str:
    """Publish the changelog inserts as compact UTF-8 JSON lines (no key), in arrival order."""
    rows = changelog_inserts(spark, tables).orderBy("at_seq", "seq", "pos")
    topics.write_json_lines(rows, output)
    return output
