"""Queries about categories and the products in them: search feed, stock report and related categories.

Every query takes ``(spark, tables)`` like those of :mod:`canopy.plans.catalog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import session
from canopy.operators import categories, hierarchy, latest
from canopy.plans.catalog import Catalog, offer
from canopy.sources import topics


def product_search_feed(spark: SparkSession, tables: str) -> DataFrame:
    """One document per current product, with all its categories and the ids of every category above them."""
    cat = Catalog.from_folder(spark, tables)
    products = session.cut_lineage(latest.latest_per_key(cat.valid_products, "id"), "latest-products")
    named = categories.mentions(products).select(F.col("node_id").alias("id")).distinct()
    paths = cat.paths.join(named, "id", "left_semi")
    nodes = paths.select("id", "path").join(hierarchy.chains(paths, cat.latest_nodes), "id")
    return categories.search_feed(products, nodes)


def publish_search_feed(spark: SparkSession, tables: str, output: str) -> str:
    """Write the search feed as compact UTF-8 JSON lines, replacing earlier output."""
    topics.write_json_lines(product_search_feed(spark, tables), output)
    return output


def node_stock_report(spark: SparkSession, tables: str) -> DataFrame:
    """Products, stock and price range of everything filed in a category or below it, per currency."""
    cat = Catalog.from_folder(spark, tables)
    sent = cat.valid_products.select("id", "seq", "parent_ids", offer(F.col("doc")).alias("offer"))
    products = session.cut_lineage(latest.latest_per_key(sent, "id").select("id", "parent_ids", "offer.*"), "latest-offers")
    return categories.stock_report(products, cat.paths)


def related_nodes(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For each category the ``k`` others whose products overlap most with its own."""
    cat = Catalog.from_folder(spark, tables)
    products = latest.latest_per_key(cat.valid_products.select("id", "seq", "parent_ids"), "id")
    return session.cut_lineage(categories.related(session.cut_lineage(products, "latest-parents"), cat.paths, k), "related")
