"""What changed in the enriched catalogue between two points in time.

The catalogue feed has one entry per product and category that it names: the
product's document with the category's nested chain.  Most entries are the
same the next day, so the feeds of both times are never built and compared.
The changes follow from their causes: a product's own document or list of
categories, and the categories whose chain differs, because a node on it was
edited or moved.  Only entries that changed get a document.

Documents are compared as JSON values: spacing, escapes, the order of keys and
the spelling of numbers don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions import json_doc as J
from canopy.operators import hierarchy
from canopy.operators.enrich import enriched_value


def version(rows: DataFrame, name: str) -> DataFrame:
    """The rows of one time, ``before`` or ``now``, from :func:`canopy.operators.latest.latest_before_and_now`."""
    return rows.where(F.col(name).isNotNull()).select("id", f"{name}.*")


def _edited(shown) -> Column:
    """True if a row has a later version than before that ``shown`` gives another text for."""
    before, now = (J.with_plain_numbers(shown(F.col(name))) for name in ("before", "now"))
    return F.coalesce((F.col("before.seq") != F.col("now.seq")) & (before != now), F.lit(False))


def _in_chain(node: Column) -> Column:
    """What a nested chain shows of a node itself."""
    return F.when(node["parent_id"].isNull(), J.to_json_text(node["doc"])).otherwise(J.json_without_key(node["doc"], "parent"))


def altered_chains(nodes: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Ids of nodes whose nested chain differs, those that are resolved at one of both times only included.

    ``nodes`` has both versions of all nodes; ``before`` and ``now`` are the
    resolved paths of the nodes in question.
    """
    both = before.select("id", F.col("path").alias("old_path")).join(now.select("id", "path"), "id", "full")
    edited = nodes.where(_edited(_in_chain)).select(F.col("id").alias("on_path"))
    below = both.where("old_path = path").select("id", F.explode("path").alias("on_path"))
    below = below.join(edited, "on_path", "left_semi").select("id").distinct()
    # Ids such as 10 and 10.0 name two nodes, but their documents can be equal as JSON values.
    level = both.where("old_path <> path AND size(old_path) = size(path)").select("id")
    old, new = (
        hierarchy.chains(paths.join(level, "id", "left_semi"), version(nodes, name)).select("id", J.with_plain_numbers(F.col("chain")).alias("chain"))
        for paths, name in ((before, "before"), (now, "now"))
    )
    moved = both.where("NOT (old_path <=> path)").select("id").join(old.join(new, ["id", "chain"]), "id", "left_anti")
    return below.unionByName(moved)


def changed_entries(products: DataFrame, altered: DataFrame) -> DataFrame:
    """``product_id``, ``parent_id`` and ``op`` of entries that were added, removed or changed.

    ``products`` has both versions of all products, ``altered`` the ids of
    nodes whose chain differs.
    """
    ids = {name: F.coalesce(F.array_distinct(f"{name}.parent_ids"), F.array().cast("array<string>")) for name in ("before", "now")}
    listed = products.select(
        F.col("id").alias("product_id"), ids["before"].alias("old_ids"), ids["now"].alias("new_ids"),
        _edited(lambda product: J.json_without_key(product["doc"], "parents")).alias("edited"),
    )
    entries = listed.select("*", F.explode(F.array_union("old_ids", "new_ids")).alias("parent_id")).selectExpr(
        "product_id", "parent_id", "edited",
        "CASE WHEN NOT array_contains(old_ids, parent_id) THEN 'added' WHEN NOT array_contains(new_ids, parent_id) THEN 'removed' END AS op",
    )
    found = entries.join(altered.select(F.col("id").alias("parent_id"), F.lit(True).alias("altered")), "parent_id", "left")
    return found.where("op IS NOT NULL OR edited OR altered").selectExpr("product_id", "parent_id", "coalesce(op, 'changed') AS op")


def with_values(entries: DataFrame, products: DataFrame, chains: DataFrame) -> DataFrame:
    """``entries`` with ``value``: the product's present document with the category's chain; null if removed."""
    opened = J.open_object_for_key(J.json_without_key(F.col("doc"), "parents"), "parents")
    documents = version(products, "now").select(F.col("id").alias("product_id"), opened.alias("opened"))
    rows = entries.join(documents, "product_id").join(chains.select(F.col("id").alias("parent_id"), "chain"), "parent_id", "left")
    value = F.when(F.col("op") != "removed", enriched_value(F.col("opened"), F.col("chain")))
    return rows.select("product_id", "parent_id", "op", value.alias("value"))
