"""The catalogue tree over time: where every node stood, and from when to when.

A node's parent changes only with some of its messages, so its link to the
parent is a few intervals, however often it is re-sent.  Paths to the root
follow from these links by pointer jumping, as for a single point in time (see
:mod:`canopy.operators.hierarchy`), but each step joins a node's interval with
those of its pending ancestor that overlap it, and splits it where they end.
A tree of depth D settles in about log2(D) steps for all points in time at
once, and a node gets as many intervals as its path has changed.

Intervals start and stop with a message: ``seq``, ``ts`` and the ``id`` that it
is about.  They start at that message, and stop just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import json_doc as J
from canopy.operators.latest import value_changes
from canopy.session import cut_lineage

RESOLVED, PENDING, ACTIVE = "resolved", "pending", "active"
_MESSAGE = "STRUCT<seq: BIGINT, ts: TIMESTAMP, id: STRING>"
_NEVER = f"CAST(named_struct('seq', {2**63 - 1}L, 'ts', NULL, 'id', NULL) AS {_MESSAGE})"
_BEFORE_ALL = f"CAST(named_struct('seq', {-(2**63) + 1}L, 'ts', NULL, 'id', NULL) AS {_MESSAGE})"


def node_changes(nodes: DataFrame) -> DataFrame:
    """Messages that changed their node, its first one included.

    ``nodes`` are valid node messages.  Columns: ``id``, ``at`` (the message),
    ``parent_id``, ``first`` and ``moved``: whether the parent is another one
    than before.  Otherwise the document changed as a JSON value, leaving
    aside what a nested chain doesn't show.
    """
    shown = F.when(F.col("parent_id").isNull(), J.to_json_text(F.col("doc"))).otherwise(J.json_without_key(F.col("doc"), "parent"))
    sent = cut_lineage(
        nodes.select("id", "seq", "ts", F.struct("parent_id", F.sha2(shown, 256).alias("digest")).alias("version")), "node-versions"
    )
    first = sent.groupBy("id").agg(F.min_by(F.struct("seq", "ts", "version"), "seq").alias("m")).selectExpr(
        "id", "m.seq", "m.ts", "m.version.parent_id", "true AS first", "true AS moved"
    )
    later = value_changes(sent, "id", "version").selectExpr(
        "id", "seq", "ts", "version.parent_id", "false AS first", "NOT (version.parent_id <=> old_version.parent_id) AS moved"
    )
    return first.unionByName(later).selectExpr("id", "struct(seq, ts, id) AS at", "parent_id", "first", "moved")


def _links(changes: DataFrame) -> DataFrame:
    """Intervals of each node and parent; the time before a node's first message is pending."""
    until = f"coalesce(lead(at) OVER (PARTITION BY id ORDER BY at.seq), {_NEVER})"
    links = changes.where("moved").selectExpr(
        "id", "at AS start", f"{until} AS stop", f"IF(parent_id IS NULL, '{RESOLVED}', '{ACTIVE}') AS status", "parent_id AS anc", "array(id) AS seg"
    )
    absent = changes.where("first").selectExpr(
        "id", f"{_BEFORE_ALL} AS start", "at AS stop", f"'{PENDING}' AS status", "CAST(NULL AS STRING) AS anc", "CAST(NULL AS ARRAY<STRING>) AS seg"
    )
    return links.unionByName(absent)


def _step(active: DataFrame, everyone: DataFrame) -> DataFrame:
    target = everyone.selectExpr("id AS t_id", "start AS t_start", "stop AS t_stop", "status AS t_status", "anc AS t_anc", "seg AS t_seg")
    overlap = F.expr("anc = t_id AND start.seq < t_stop.seq AND t_start.seq < stop.seq")
    joined = active.join(target, overlap, "left").selectExpr("*", "coalesce(array_contains(t_seg, id), false) AS circular")
    return joined.selectExpr(
        "id", "coalesce(greatest(start, t_start), start) AS start", "coalesce(least(stop, t_stop), stop) AS stop",
        f"IF(t_id IS NULL OR circular, '{PENDING}', t_status) AS status", "t_anc AS anc", "concat(t_seg, seg) AS seg",
    )


def positions(changes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every node's place in the tree at all times, from :func:`node_changes`.

    Columns: ``id``, ``start``, ``stop`` and ``path`` (ids from the root to the
    node, null while it is pending).  The intervals of a node follow each
    other without gaps, from before all messages to after all of them.
    """
    state = cut_lineage(_links(changes), "tree-history")
    settled = state.where(F.col("status") != ACTIVE)
    for _ in range(max_rounds):
        active = state.where(F.col("status") == ACTIVE)
        if active.isEmpty():
            return settled.selectExpr("id", "start", "stop", f"IF(status = '{RESOLVED}', seg, NULL) AS path")
        state = cut_lineage(_step(active, settled.unionByName(active)), "tree-history")
        settled = settled.unionByName(state.where(F.col("status") != ACTIVE))
    raise RuntimeError(f"the tree's history did not settle within {max_rounds} rounds")


def chain_changes(changes: DataFrame, places: DataFrame) -> DataFrame:
    """Resolved nodes whose nested chain another node's message changed.

    ``places`` are the :func:`positions`.  Columns: ``at_seq``, ``id``,
    ``cause_id`` and ``change``: ``lost`` if the node is pending then,
    ``moved`` if its path is another one, ``updated`` if a document on it is.
    """
    after = places.selectExpr("*", "lead(path) OVER (PARTITION BY id ORDER BY start.seq) AS next")
    moved = after.where("path IS NOT NULL AND stop.id <> id").selectExpr(
        "stop.seq AS at_seq", "id", "stop.id AS cause_id", "IF(next IS NULL, 'lost', 'moved') AS change"
    )
    below = places.where("path IS NOT NULL").selectExpr("id", "start.seq AS start", "stop.seq AS stop", "explode(path) AS cause_id").where("id <> cause_id")
    edits = changes.where("NOT moved").selectExpr("id AS cause_id", "at.seq AS at_seq")
    updated = edits.join(below, "cause_id").where("start < at_seq AND at_seq < stop").selectExpr("at_seq", "id", "cause_id", "'updated' AS change")
    return moved.unionByName(updated)


def edge_waits(edges: DataFrame, places: DataFrame) -> DataFrame:
    """``edges`` with ``outcome`` and ``wait``: when the node that ``parent_id`` names is first resolved.

    ``outcome`` is ``on_arrival``, ``later`` with the seconds from the edge's
    ``ts`` as ``wait``, or ``never``.  Each edge meets the one interval of its
    parent that holds its ``seq``.
    """
    opening = "min(IF(path IS NOT NULL, start, NULL)) OVER (PARTITION BY id ORDER BY start.seq ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    times = places.selectExpr("id AS _id", "start.seq AS _start", "stop.seq AS _stop", "path IS NOT NULL AS _open", f"{opening} AS _next")
    found = edges.join(times, F.expr("parent_id = _id AND _start <= seq AND seq < _stop"), "left")
    outcome = "CASE WHEN _open THEN 'on_arrival' WHEN _next IS NOT NULL THEN 'later' ELSE 'never' END"
    wait = "IF(NOT _open, (unix_micros(_next.ts) - unix_micros(ts)) / 1e6D, NULL)"
    return found.selectExpr(*(f"`{c}`" for c in edges.columns), f"{outcome} AS outcome", f"{wait} AS wait")
