"""Nightly changes of the enriched catalogue: ``(spark, tables folder) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import delta, hierarchy, latest
from canopy.plans.catalog import Catalog
from canopy.session import cut_lineage
from canopy.sources import topics


def product_enrich_delta(spark: SparkSession, tables: str, since: dt.datetime | None = None) -> DataFrame:
    """Entries of the enriched catalogue to publish again or to withdraw since the last run.

    One row per product and category whose entry was added, removed or changed
    after ``since``, by default a day before the last message.
    """
    cat = Catalog.from_folder(spark, tables)
    times = cat.node_messages.select("ts").union(topics.read_topic(spark, cat.products_path).select("ts"))
    start = times.agg(F.max("ts") - F.expr("INTERVAL 24 HOURS")).scalar() if since is None else F.lit(since)

    nodes = cut_lineage(latest.latest_before_and_now(cat.valid_nodes, "id", start), "node-versions")
    products = cut_lineage(latest.latest_before_and_now(cat.valid_products, "id", start), "product-versions")
    named = products.select(F.explode(F.array_union(*(F.coalesce(f"{v}.parent_ids", F.array().cast("array<string>")) for v in ("before", "now")))).alias("id"))
    named = cut_lineage(named.distinct(), "named-nodes")
    before, now = (
        hierarchy.resolved_paths(hierarchy.settle(delta.version(nodes, v))).join(named, "id", "left_semi") for v in ("before", "now")
    )
    entries = cut_lineage(delta.changed_entries(products, delta.altered_chains(nodes, before, now)), "changed-entries")
    published = entries.where("op <> 'removed'").select(F.col("parent_id").alias("id"))
    chains = hierarchy.chains(now.join(published, "id", "left_semi"), delta.version(nodes, "now"))
    return delta.with_values(entries, products, chains)


def publish_delta(changes: DataFrame, output: str) -> str:
    """Write the added and changed documents as compact UTF-8 JSON lines, replacing earlier output."""
    topics.write_json_lines(changes.where("op <> 'removed'"), output)
    return output
