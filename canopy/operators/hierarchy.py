"""Resolve catalogue nodes into ancestor paths and nested parent chains.

A node is *resolved* when it is a root (no parent) or its parent is resolved.
Resolution uses pointer jumping: every unsettled node keeps a path segment
(ids from just below a pending ancestor ``anc`` down to itself) and, each
round, joins the state row of ``anc`` to take over its segment and its own
pending ancestor.  Segment lengths double each round, so a chain of depth D
settles in about log2(D) rounds, each a single equi-join.  Every round is
written once as Parquet under the checkpoint folder (split into settled and
still-active rows), so plans stay small, a lost executor costs one round, and
the loop test is a folder listing.  Settled rows are never rewritten.

A node settles as
  * ``resolved``: its ancestor reached a root; ``path`` runs root -> node;
  * ``missing``: following parents reaches an id that has no node
    (``blocking_id`` is that id, and the segment starts just below it);
  * ``cycle``: following parents enters a cycle (``blocking_id`` is the cycle's
    smallest id).  A node finds itself in its ancestor's segment exactly when
    it lies on a cycle; the cycle's smallest member lists it in ``members``.
    Nodes leading into a cycle take over the status of the member they reach.

The nested chain of a resolved node is its document with ``"parent"`` set to
its parent's chain; a root's chain is its document unchanged.  It is
assembled from the closure table (node, ancestor, distance) by concatenating
each ancestor's document opened at ``"parent":`` and closing the braces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import json_doc as J
from canopy.session import scratch_path

RESOLVED, MISSING, CYCLE, ACTIVE = "resolved", "missing", "cycle", "active"

#: Columns of the settled state returned by :func:`settle`.
STATE_COLUMNS = ["id", "parent_id", "seq", "status", "anc", "seg", "mx", "blocking_id", "members"]


def _initial(nodes: DataFrame) -> DataFrame:
    return nodes.selectExpr(
        "id",
        "parent_id",
        "seq",
        f"CASE WHEN parent_id IS NULL THEN '{RESOLVED}' ELSE '{ACTIVE}' END AS status",
        "parent_id AS anc",
        "array(id) AS seg",
        "seq AS mx",
        "CAST(NULL AS STRING) AS blocking_id",
        "CAST(NULL AS ARRAY<STRING>) AS members",
    )


# One round as SQL expressions over the active row joined to its ancestor's
# row (t_*).  ``pos`` is where the node finds itself in the ancestor's
# segment: found there means the node lies on a cycle.
_ROUND_EXPRS = [
    "id",
    "parent_id",
    "seq",
    f"""CASE WHEN t_id IS NULL THEN '{MISSING}'
             WHEN t_status = '{ACTIVE}' AND pos > 0 THEN '{CYCLE}'
             ELSE t_status END AS status""",
    f"CASE WHEN t_status = '{ACTIVE}' AND pos = 0 THEN t_anc END AS anc",
    f"CASE WHEN t_status <> '{CYCLE}' AND pos = 0 THEN concat(t_seg, seg) ELSE seg END AS seg",
    f"CASE WHEN t_status IN ('{ACTIVE}', '{RESOLVED}') AND pos = 0 THEN greatest(mx, t_mx) ELSE mx END AS mx",
    f"""CASE WHEN t_id IS NULL THEN anc
             WHEN t_status = '{ACTIVE}' AND pos > 0 THEN array_min(slice(t_seg, CAST(pos + 1 AS INT), CAST(size(t_seg) - pos AS INT)) || seg)
             WHEN t_status IN ('{MISSING}', '{CYCLE}') THEN t_blocking END AS blocking_id""",
    f"""CASE WHEN t_status = '{ACTIVE}' AND pos > 0
                  AND id = array_min(slice(t_seg, CAST(pos + 1 AS INT), CAST(size(t_seg) - pos AS INT)) || seg)
             THEN slice(t_seg, CAST(pos + 1 AS INT), CAST(size(t_seg) - pos AS INT)) || seg END AS members""",
]


def _step(active: DataFrame, everyone: DataFrame) -> DataFrame:
    """One pointer-jumping round: every active node joins its ancestor's row."""
    target = everyone.selectExpr(
        "id AS t_id", "status AS t_status", "anc AS t_anc", "seg AS t_seg", "mx AS t_mx", "blocking_id AS t_blocking"
    )
    joined = active.join(target, active["anc"] == target["t_id"], "left")
    return joined.selectExpr("*", "coalesce(array_position(t_seg, id), 0) AS pos").selectExpr(*_ROUND_EXPRS)


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _flagged(df: DataFrame) -> DataFrame:
    return df.withColumn("is_active", F.col("status") == F.lit(ACTIVE))


def settle(nodes: DataFrame, max_rounds: int = 64, seeds: DataFrame | None = None) -> DataFrame:
    """Settle every node (one row per id: id, parent_id, seq) by pointer jumping.

    Returns :data:`STATE_COLUMNS`.  Each round rewrites only the rows that
    were still active; settled rows are written once and serve as join
    targets from then on.  All rounds are read as one table: Spark would carry
    a join with a union of them into every round, and broadcast the other side
    once for each.  ``seeds`` may hold already-settled rows (in
    :data:`STATE_COLUMNS`) that the nodes can resolve against.
    ``max_rounds`` bounds the loop at a depth of 2**max_rounds, far beyond
    any real hierarchy; exceeding it raises instead of returning a partial
    answer.
    """
    spark = nodes.sparkSession
    folder = scratch_path(spark, "hierarchy")
    state = _initial(nodes.select("id", "parent_id", "seq"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema.fields)

    def rows(which: str) -> DataFrame:
        return spark.read.schema(f"{schema}, round INT, is_active BOOLEAN").parquet(folder).where(which).select(*STATE_COLUMNS)

    def seeded(settled: DataFrame) -> DataFrame:
        return settled if seeds is None else settled.unionByName(seeds.select(*STATE_COLUMNS))

    for number in range(max_rounds):
        _flagged(state).write.partitionBy("is_active").parquet(f"{folder}/round={number}")
        if not _exists(spark, f"{folder}/round={number}/is_active=true"):
            return seeded(rows("NOT is_active"))
        state = _step(rows(f"is_active AND round = {number}"), seeded(rows(f"NOT is_active OR round = {number}")))
    raise RuntimeError(f"hierarchy did not settle within {max_rounds} rounds")


def resolved_paths(state: DataFrame) -> DataFrame:
    """Resolved nodes: id, parent_id, seq, root_id, depth, path, resolved_seq."""
    return state.where(F.col("status") == RESOLVED).select(
        "id",
        "parent_id",
        "seq",
        F.col("seg")[0].alias("root_id"),
        (F.size("seg") - 1).cast("int").alias("depth"),
        F.col("seg").alias("path"),
        F.col("mx").alias("resolved_seq"),
    )


def pending(state: DataFrame) -> DataFrame:
    """Unresolved nodes: id, parent_id, seq, reason (missing|cycle), blocking_id."""
    return state.where(F.col("status") != RESOLVED).select(
        "id", "parent_id", "seq", F.col("status").alias("reason"), "blocking_id"
    )


def cycles(state: DataFrame) -> DataFrame:
    """One row per cycle: cycle_id (smallest member), size, members (sorted).

    Only a cycle's smallest member keeps the member list, so a cycle is one
    row and no grouping is needed.
    """
    return state.where(F.col("members").isNotNull()).select(
        F.col("blocking_id").alias("cycle_id"),
        F.size("members").cast("int").alias("size"),
        F.array_sort("members").alias("members"),
    )


def closure(paths: DataFrame) -> DataFrame:
    """Ancestor closure: (id, ancestor_id, distance), the node itself at distance 0."""
    return paths.select(
        "id", "depth", F.posexplode("path").alias("_i", "ancestor_id")
    ).select("id", "ancestor_id", (F.col("depth") - F.col("_i")).cast("int").alias("distance"))


def subtree_stats(paths: DataFrame) -> DataFrame:
    """Per resolved node: root_id, depth, descendants (resolved, below it), height."""
    per_ancestor = closure(paths).groupBy("ancestor_id").agg(
        (F.count(F.lit(1)) - 1).alias("descendants"), F.max("distance").cast("int").alias("height")
    )
    return paths.select("id", "root_id", "depth").join(
        per_ancestor.withColumnRenamed("ancestor_id", "id"), "id", "left"
    )


def chain_parts(nodes: DataFrame) -> DataFrame:
    """Per node: its document as JSON text and opened at ``"parent":``.

    ``nodes`` has id and doc (VARIANT).  Columns: id, doc_json, opened.
    """
    return nodes.select(
        "id",
        J.to_json_text(F.col("doc")).alias("doc_json"),
        J.open_object_for_key(J.json_without_key(F.col("doc"), "parent"), "parent").alias("opened"),
    )


def chains(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nested parent chain per resolved node: (id, chain)."""
    return chains_of_parts(paths, chain_parts(nodes))


def chains_of_parts(paths: DataFrame, parts: DataFrame) -> DataFrame:
    """Nested chains from the :func:`chain_parts` of all nodes on the paths: (id, chain).

    A path may start below the root, at a node whose ``doc_json`` is its chain.

    Joins the closure table to every ancestor's document once and concatenates
    the pieces in distance order: the node opened at ``"parent":``, then its
    parent, ..., the root's document, then one ``}`` per level.
    """
    parts = parts.withColumnRenamed("id", "ancestor_id")
    exploded = paths.select("id", "depth", F.posexplode("path").alias("_i", "ancestor_id"))
    rows = exploded.join(parts, "ancestor_id")
    piece = F.when(F.col("_i") == 0, F.col("doc_json")).otherwise(F.col("opened"))
    distance = (F.col("depth") - F.col("_i")).alias("distance")
    rows = rows.select("id", "depth", F.struct(distance, piece.alias("piece")).alias("p"))
    ordered = F.transform(F.array_sort(F.collect_list("p")), lambda x: x["piece"])
    # Grouped by id alone, chains lie where a join by id needs them.
    return rows.groupBy("id").agg(F.array_join(ordered, "").alias("_body"), F.first("depth").alias("depth")).select(
        "id", F.concat(F.col("_body"), F.repeat(F.lit("}"), F.col("depth"))).alias("chain")
    )
