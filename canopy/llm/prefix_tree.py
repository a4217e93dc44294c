"""Prefix tree of conversations of which many begin alike, for sharing computed prefixes.

A conversation may be a fork: it begins with the first turns of another one
and goes on with its own.  Forks are never written out.  Each turn is a symbol,
a sequence of turns has the fingerprint ``sum(turn * base ** turns after it)``
modulo a prime, and the fingerprint of two sequences in a row follows from
theirs.  So a fork's prefixes come from those of its parts.

1. Turns are replaced by references: digests of role and text, with the
   number of words.  Texts are read once and never shuffled.
2. References are sorted by conversation and turn over the whole cluster, and
   each task adds up fingerprints for the stretches it holds.  A conversation
   of any length may lie in any number of tasks.
3. One row for each conversation combines its head, its stretches and what a
   fork leaves out.  With it, each turn gets the fingerprint of its prefix.
4. Prefixes of equal depth and fingerprint form a node.  Its members must
   agree on the reference of the last turn and on the parent's fingerprint.
   If they ever don't, everything is done again with another base.
5. A node belongs to its smallest conversation.  The nodes of a conversation
   are the lower end of its path, so sums over subtrees are sums along paths
   plus one total for each conversation that branches off further down.

Only sums and minima are taken over the members of a node, and no step is
repeated for each level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import cut_lineage, prepare

PRIME = (1 << 127) - 1
#: Depths that are summed up in one group; longer paths are summed piece by piece.
STRETCH = 8192
_LOW = (1 << 64) - 1
_NODE = ["depth", "f1", "f2"]
_ENTRY = "conv bigint, depth bigint, f1 bigint, f2 bigint, p1 bigint, p2 bigint, r1 bigint, r2 bigint, words bigint, ends boolean"


def _pair(value: int) -> tuple[int, int]:
    """A number below 2 ** 127 as two signed 64-bit numbers."""
    low = value & _LOW
    return value >> 64, low - (low >> 63 << 64)


def _value(high: int, low: int) -> int:
    return ((high & _LOW) << 64 | low & _LOW) % PRIME


def _base(attempt: int) -> int:
    return int.from_bytes(hashlib.sha256(b"base %d" % attempt).digest()[:15], "big") | 1


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "boolean": pa.bool_(), "int": pa.int32(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields]
    )


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for x in batches:
        yield from zip(*(c.to_pylist() for c in x.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: str, size: int = 8192) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    yield _batch(held, schema)


_TURN = "part int, conv bigint, n bigint, last boolean, f1 bigint, f2 bigint, r1 bigint, r2 bigint, words bigint"


def _stretches(base: int):
    """Number the turns of each conversation that a sorted task holds, and add up their fingerprints."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part, held = TaskContext.get().partitionId(), None
        conv, n, f = None, 0, 0
        for own, ref, words in _tuples(batches):
            if own != conv:
                conv, n, f = own, 0, 0
            if held:
                yield *held[:3], n == 0, *held[3:]
            r1, r2 = int.from_bytes(ref[:8], "big", signed=True), int.from_bytes(ref[8:16], "big", signed=True)
            n, f = n + 1, (f * base + _value(r1, r2)) % PRIME
            held = (part, conv, n, *_pair(f), r1, r2, words)
        if held:
            yield *held[:3], True, *held[3:]

    return lambda batches: _batches(rows(batches), _TURN)


_PLAN = f"part int, skip bigint, a1 bigint, a2 bigint, total bigint, {_ENTRY}"


def _rebuild(base: int, most: int):
    """For each conversation: the prefixes it copies, and how to turn those of its stretches into its own."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, head, own, other in _tuples(batches):
            own = sorted(own, key=lambda t: (t["part"], t["n"]))
            other = sorted(other or [], key=lambda t: (t["part"], t["n"]))
            copied = [t for t in other if t["n"] <= most][:head]
            depth, f = 0, 0
            total = len(copied) + max(sum(t["n"] for t in own if t["last"]) - head, 0)
            yield None, None, None, None, None, conv, 0, 0, 0, 0, 0, 0, 0, 0, total == 0
            for t in copied:
                before, depth = f, depth + 1
                f = (f * base + _value(t["r1"], t["r2"])) % PRIME
                yield None, None, None, None, None, conv, depth, *_pair(f), *_pair(before), t["r1"], t["r2"], t["words"], total == depth
            for end in own:
                if end["last"]:
                    skip, left_out = min(head, end["n"]), 0
                    for t in [t for t in own if t["part"] == end["part"]][:skip]:
                        left_out = (left_out * base + _value(t["r1"], t["r2"])) % PRIME
                    add = (f - left_out) % PRIME
                    yield end["part"], skip, *_pair(add), total, conv, depth, *[None] * 8
                    f = (_value(end["f1"], end["f2"]) + add * pow(base, end["n"] - skip, PRIME)) % PRIME
                    depth, head = depth + end["n"] - skip, head - skip

    return lambda batches: _batches(rows(batches), _PLAN)


def _prefixes(base: int):
    """The prefix that ends with each turn of a stretch."""
    back = pow(base, -1, PRIME)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, depth, after, total, a1, a2, f1, f2, r1, r2, words in _tuples(batches):
            f = (_value(f1, f2) + _value(a1, a2) * pow(base, after, PRIME)) % PRIME
            yield conv, depth, *_pair(f), *_pair((f - _value(r1, r2)) * back % PRIME), r1, r2, words, total == depth

    return lambda batches: _batches(rows(batches), _ENTRY)


_LIST = "depth bigint, f1 bigint, f2 bigint, first bigint, ids string"


def _id_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted ids of each node to texts of a few thousand ids."""

    def rows() -> Iterator[tuple]:
        node, ids = None, []
        for *own, conv in _tuples(batches):
            if own != node or len(ids) == STRETCH:
                if ids:
                    yield *node, ids[0], ",".join(map(str, ids))
                node, ids = own, []
            ids.append(conv)
        if ids:
            yield *node, ids[0], ",".join(map(str, ids))

    return _batches(rows(), _LIST, 64)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in a row."""

    def rows() -> Iterator[tuple]:
        node, sha = None, None
        for *own, _, ids in _tuples(batches):
            if own == node:
                sha.update(b",")
            else:
                if node:
                    yield *node, sha.hexdigest()
                node, sha = own, hashlib.sha256()
            sha.update(ids.encode())
        if node:
            yield *node, sha.hexdigest()

    return _batches(rows(), "depth bigint, f1 bigint, f2 bigint, sha string")


def _entries(turns: DataFrame, copied_from: Column, head: Column, most: int, base: int) -> DataFrame:
    """All prefixes of all conversations: ``conv``, ``depth``, fingerprints, and what the last turn is."""
    order = ["conv", "turn", "ref"]
    placed = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv", "ref", "words")
    placed = cut_lineage(placed.mapInArrow(_stretches(base), _TURN), "turns")
    firsts = placed.where(F.col("last") | (F.col("n") <= most)).groupBy("conv").agg(
        F.collect_list(F.struct("part", "n", "last", "f1", "f2", "r1", "r2", "words")).alias("own")
    )
    forks = firsts.select("conv", F.least(head, F.lit(most)).cast("bigint").alias("head"), "own", copied_from.alias("base"))
    others = firsts.selectExpr("conv AS base", "own AS other")
    plan = cut_lineage(forks.join(others, "base", "left").select("conv", "head", "own", "other").mapInArrow(_rebuild(base, most), _PLAN), "forks")
    heads = plan.where("part IS NULL").select(*(f.split()[0] for f in _ENTRY.split(", ")))
    own = placed.join(plan.where("part IS NOT NULL").select("conv", "part", "skip", "a1", "a2", "total", "depth"), ["conv", "part"]).where("n > skip")
    own = own.selectExpr("conv", "depth + n - skip AS depth", "n - skip AS after", "total", "a1", "a2", "f1", "f2", "r1", "r2", "words")
    return cut_lineage(heads.union(own.mapInArrow(_prefixes(base), _ENTRY)), "prefixes")


def _nodes(entries: DataFrame) -> DataFrame:
    """Groups of equal prefixes, with a flag for those whose members differ after all."""
    agree = " AND ".join(f"min({c}) = max({c})" for c in ("p1", "p2", "r1", "r2"))
    return cut_lineage(
        entries.groupBy(*_NODE).agg(
            F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.min("p1").alias("p1"), F.min("p2").alias("p2"),
            F.expr("count_if(ends) = count(*)").alias("leaf"), F.expr("coalesce(min(IF(ends, conv, NULL)) = min(conv), false)").alias("owner_ends"),
            F.expr(agree).alias("agree"),
        ),
        "nodes",
    )


def prefix_tree(
    turns: DataFrame, copied_from: Column, head: Column, most: int = 3, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each distinct sequence of first turns.

    A conversation begins with the first ``head`` turns of the one that
    ``copied_from`` names (both are expressions of ``conv``; fewer turns if it
    has fewer, none if it doesn't exist), followed by its own turns after as
    many.  A head has at most ``most`` turns; a greater number counts as that.

    Turns are in the order of ``turn``, those without one first, and equal ones
    in an order given by their content.  A null role or text is an empty one.
    Repeated rows are turns of their own, rows without a key are left out, and
    other columns are ignored.

    Returns ``conv_id`` (smallest conversation that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (in the
    subtree), ``saved_tokens`` (words of the subtree's last turns that needn't
    be computed again) and ``ends_sha256`` (of the ids of conversations that
    end there, ascending with commas).  An empty table gives an empty result.
    """
    prepare(turns.sparkSession)
    turns = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("bigint").alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).selectExpr(
        "conv", "turn", "unhex(sha2(concat(length(role), ':', role, text), 256)) AS ref",
        r"CAST(regexp_count(text, '[^\\x20\\x09-\\x0D]+') AS BIGINT) AS words",
    )
    for attempt in count():
        entries = _entries(turns, copied_from, head, most, _base(attempt))
        nodes = _nodes(entries)
        if nodes.where("NOT agree").isEmpty():
            break
    saved = "(n_convs - 1) * words"
    own = nodes.withColumns({"saved": F.expr(saved), "leaves": F.expr("CAST(leaf AS BIGINT)"), "stretch": F.expr(f"depth DIV {STRETCH}")})
    totals = own.groupBy("conv").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    below = own.where("stretch > 0").groupBy("conv", "stretch").agg(F.sum("saved").alias("s"), F.sum("leaves").alias("l")).selectExpr(
        "conv", "stretch - 1 AS stretch", *(f"sum({c}) OVER (PARTITION BY conv ORDER BY stretch DESC) AS {c}_below" for c in "sl")
    )
    upward = "OVER (PARTITION BY conv, stretch ORDER BY depth DESC ROWS UNBOUNDED PRECEDING)"
    paths = own.selectExpr(
        "conv", "stretch", *_NODE, "p1", "p2", "n_convs", "owner_ends", f"sum(saved) {upward} AS saved", f"sum(leaves) {upward} AS leaves"
    ).join(below, ["conv", "stretch"], "left")
    branches = entries.select("conv", *_NODE).join(totals, "conv").where("depth < top").groupBy(*_NODE).agg(
        F.sum("saved").alias("b_saved"), F.sum("leaves").alias("b_leaves"), F.expr("count_if(depth = top - 1)").alias("b_children")
    )
    ends = entries.where("ends").select(*_NODE, "conv").repartitionByRange(*_NODE, "conv").sortWithinPartitions(*_NODE, "conv").mapInArrow(_id_lists, _LIST)
    ends = ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(_digests, "depth bigint, f1 bigint, f2 bigint, sha string")
    parents = nodes.selectExpr("depth + 1 AS depth", "f1 AS p1", "f2 AS p2", "conv AS parent_conv_id")
    return paths.join(branches, _NODE, "left").join(ends, _NODE, "left").join(parents, ["depth", "p1", "p2"], "left").selectExpr(
        f"conv AS `{key}`", "depth", "parent_conv_id", "n_convs", "coalesce(b_children, 0) + IF(owner_ends, 0, 1) AS n_children",
        "leaves + coalesce(l_below, 0) + coalesce(b_leaves, 0) AS n_leaves", "saved + coalesce(s_below, 0) + coalesce(b_saved, 0) AS saved_tokens",
        "coalesce(sha, sha2('', 256)) AS ends_sha256",
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix tree of the ``conversations`` table of ``folder``.

    The first conversation of every twenty is the template of the others:
    each takes over up to three of its first turns, as many as a checksum of its id says.
    """
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_tree(turns, F.expr("conv - conv % 20"), F.expr("crc32(CAST(conv AS STRING)) % 4"))
