"""Queries about the catalogue over time: ``(spark, tables folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import history, messages
from canopy.plans.catalog import Catalog
from canopy.session import cut_lineage


def _changes(cat: Catalog) -> DataFrame:
    return cut_lineage(history.node_changes(cat.valid_nodes), "node-changes")


def hierarchy_history(spark: SparkSession, tables: str) -> DataFrame:
    """One row per node and unbroken time at one path, to report past data under the categories of its time."""
    places = history.positions(_changes(Catalog.from_folder(spark, tables)))
    return places.where("path IS NOT NULL").selectExpr(
        "id", "start.seq AS from_seq", f"nullif(stop.seq, {2**63 - 1}L) AS to_seq", "start.ts AS from_ts", "stop.ts AS to_ts", "path"
    )


def node_chain_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Every change of a resolved node's nested chain that a message about another node caused."""
    changes = _changes(Catalog.from_folder(spark, tables))
    places = cut_lineage(history.positions(changes), "tree-positions")
    return history.chain_changes(changes, places).select("at_seq", "id", "cause_id", "change")


def enrich_wait_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour: product edges that found their category on arrival, later or never, and how long they waited."""
    cat = Catalog.from_folder(spark, tables)
    edges = messages.explode_edges(cat.valid_products.drop("doc"), "ts")
    waits = history.edge_waits(edges.select("seq", "ts", "parent_id"), history.positions(_changes(cat)))
    counts = [F.expr(f"count_if(outcome = '{name}')").alias(name) for name in ("on_arrival", "later", "never")]
    return waits.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count("*").alias("edges"), *counts,
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY wait)").alias("p95_wait"), F.max("wait").alias("max_wait"),
    )
