"""Attach resolved catalogue nodes to product edges.

Every product message fans out into one edge per listed parent id.  An edge is
left-joined to the resolved node it names: a pending or unknown parent is no
match.  The join is an equi-join on the parent id; adaptive execution picks a
broadcast when the resolved side is measured small, and splits a hot parent
(one popular category can carry a tenth of all edges) across tasks otherwise.

The published value is the product document with ``"parents"`` set to the
parent's nested chain, or to JSON null without a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import json_doc as J
from canopy.operators.messages import explode_edges


def opened_products(products: DataFrame) -> DataFrame:
    """Valid products with their document opened at ``"parents":``: seq, product_id, parent_ids, opened."""
    opened = J.open_object_for_key(J.json_without_key(F.col("doc"), "parents"), "parents")
    return products.select("seq", F.col("id").alias("product_id"), "parent_ids", opened.alias("opened"))


def product_edges(products: DataFrame) -> DataFrame:
    """Edges of valid products, each carrying the document opened at ``"parents":``.

    ``products`` has seq, id, parent_ids and doc (VARIANT).  Columns: seq, pos,
    product_id, parent_id, parent_ids, opened.
    """
    return explode_edges(opened_products(products).withColumnRenamed("product_id", "id"), "opened")


def join_paths(edges: DataFrame, paths: DataFrame, *more: str) -> DataFrame:
    """Left join of edges to resolved paths.

    Adds matched, root_id, depth, path, resolved_seq and any ``more`` columns
    of ``paths`` (null without a match).
    """
    right = paths.select(
        F.col("id").alias("_node"), "root_id", "depth", "path", "resolved_seq", *more
    )
    joined = edges.join(right, edges["parent_id"] == right["_node"], "left")
    return joined.withColumn("matched", F.col("_node").isNotNull()).drop("_node")


def attach_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Left join of edges (with ``opened``) to chains; adds ``value`` and ``chain``."""
    right = chains.select(F.col("id").alias("_node"), "chain")
    joined = edges.join(right, edges["parent_id"] == right["_node"], "left").drop("_node")
    return joined.withColumn("value", enriched_value(F.col("opened"), F.col("chain")))


def enriched_value(opened, chain):
    """Product JSON with ``"parents"`` set to ``chain`` (JSON null when missing)."""
    return F.concat(opened, F.coalesce(chain, F.lit("null")), F.lit("}"))


def changelog(joined: DataFrame) -> DataFrame:
    """Change rows of the left join in arrival order.

    ``joined`` carries seq (the edge's arrival) and resolved_seq (the largest
    seq on the parent's path, null when unresolved).  An edge that arrives
    after its parent resolved gives one matched insert; one that arrives
    before gives an unmatched insert, then, when the parent resolves, its
    retraction and a matched insert; an edge whose parent never resolves
    gives only the unmatched insert.
    Adds op, at_seq and matched (replacing the join's own flag).
    """
    e, r = F.col("seq"), F.col("resolved_seq")

    def change(op: str, at, matched: bool):
        return F.struct(F.lit(op).alias("op"), at.cast("bigint").alias("at_seq"), F.lit(matched).alias("matched"))

    changes = (
        F.when(r.isNull(), F.array(change("+I", e, False)))
        .when(r < e, F.array(change("+I", e, True)))
        .otherwise(F.array(change("+I", e, False), change("-D", r, False), change("+I", r, True)))
    )
    base = joined.drop("matched") if "matched" in joined.columns else joined
    return base.select("*", F.explode(changes).alias("_c")).select(
        "*", "_c.op", "_c.at_seq", "_c.matched"
    ).drop("_c")
