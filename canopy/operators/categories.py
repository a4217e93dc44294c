"""What products say about the catalogue nodes that they are filed under.

A product's categories are the resolved nodes whose ids its ``parent_ids``
hold exactly, each once, in order of first mention.  Unknown and pending
parents are no categories.  A product is under its categories and under all
their ancestors.

Work that concerns one product (which nodes it is under, which of them
coincide) is done in that product's row, whose size its message bounds.  What
concerns a node is added up before the shuffle, so a category that holds a
third of all products is no larger a task than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import json_doc as J


def mentions(products: DataFrame) -> DataFrame:
    """``id``, ``pos`` and ``node_id`` for each different element of ``parent_ids``."""
    return products.select("id", F.posexplode(F.array_distinct("parent_ids")).alias("pos", "node_id"))


def filed(products: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id`` and ``categories`` of products that have any: rows of ``nodes``, in order of first mention.

    A row of ``nodes`` can be a thousand times as long as its mention.  Rows are
    dealt out by product right after the join, so no task gathers all that it joined.
    """
    named = nodes.select(F.col("id").alias("node_id"), F.struct(*nodes.columns).alias("node"))
    found = mentions(products).join(named, "node_id").select("id", F.struct("pos", "node").alias("found")).repartition("id")
    rows = found.groupBy("id").agg(F.collect_list("found").alias("found"))
    return rows.select("id", F.transform(F.array_sort("found"), lambda f: f["node"]).alias("categories"))


def _node_ids(categories="categories"):
    """Ids of categories and of all their ancestors, each once."""
    return F.array_distinct(F.flatten(F.transform(categories, lambda c: c["path"])))


def search_feed(products: DataFrame, nodes: DataFrame) -> DataFrame:
    """One document per product with the chains of all its categories under ``"parents"``.

    ``products`` has id, seq, parent_ids and doc (VARIANT), ``nodes`` id, path
    and chain.  Columns: product_id, seq, node_ids (sorted) and value.
    """
    opened = J.open_object_for_key(J.json_without_key(F.col("doc"), "parents"), "parents")
    chains = F.array_join(F.transform("categories", lambda c: c["chain"]), ",")
    return products.join(filed(products, nodes), "id", "left").select(
        F.col("id").alias("product_id"), "seq",
        F.coalesce(F.array_sort(_node_ids()), F.array().cast("array<string>")).alias("node_ids"),
        F.concat(opened, F.lit("["), F.coalesce(chains, F.lit("")), F.lit("]}")).alias("value"),
    )


def stock_report(products: DataFrame, paths: DataFrame) -> DataFrame:
    """Products, stock and prices per node and currency, over everything filed in a node or below it.

    ``products`` has id, parent_ids, price, currency and stock; ``paths`` has
    id and path.  A missing currency is a group of its own.  Products are first
    added up per price, so the median needs a node's different prices only.
    """
    under = filed(products, paths.select("id", "path")).select("id", _node_ids().alias("node_ids"))
    rows = products.select("id", "price", "currency", F.col("stock").cast("decimal(19,0)").alias("stock")).join(under, "id")
    per_price = rows.withColumn("node_id", F.explode("node_ids")).groupBy("node_id", "currency", "price").agg(
        F.count("*").alias("n"), F.sum("stock").alias("stock")
    )
    return per_price.groupBy(F.col("node_id").alias("id"), "currency").agg(
        F.sum("n").alias("products"), F.sum("stock").cast("decimal(38,0)").alias("stock"), F.min("price").alias("min_price"),
        F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"), F.max("price").alias("max_price"),
    )


def related(products: DataFrame, nodes: DataFrame, k: int = 10) -> DataFrame:
    """For each node the ``k`` others whose own products overlap most with its own.

    Own products name the node itself.  Similarity is the number of products
    that both nodes have, divided by the number that at least one has; ties go
    to the smallest id.  Columns: id, rank (from 1), related_id, shared, similarity.
    """
    own = filed(products, nodes.select("id")).select("id", F.array_sort(F.transform("categories", lambda c: c["id"])).alias("nodes"))
    sizes = own.select(F.explode("nodes").alias("node")).groupBy("node").agg(F.count("*").alias("size"))
    pairs = own.where(F.size("nodes") > 1).select("nodes", F.posexplode("nodes").alias("at", "a")).select(
        "a", F.explode(F.slice("nodes", F.col("at") + 2, F.size("nodes"))).alias("b")
    )
    shared = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    scored = (
        shared.join(sizes.toDF("a", "size_a"), "a").join(sizes.toDF("b", "size_b"), "b")
        .withColumn("similarity", F.col("shared") / either)
    )
    both = scored.select("a", "b", "shared", "similarity").union(scored.select("b", "a", "shared", "similarity"))
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "related_id")
    return both.toDF("id", "related_id", "shared", "similarity").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k
    ).select("id", "rank", "related_id", "shared", "similarity")
