"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are linked if their cosine reaches a limit, which for
vectors of length one means that they are at most epsilon apart.

1. Principal dimensions are found from the moments of all vectors.
2. Vectors are sorted by the grid cells, epsilon wide, of their leading
   principal coordinates, and cut into blocks of at most :data:`BLOCK`.
3. Intervals of the sorted sequence are joined with each other recursively:
   each pair of intervals is split into pairs of parts, and a pair whose
   bounding boxes are over epsilon apart is dropped with all that it holds.
4. Pairs of blocks that remain are compared in full, in double precision.

Equal vectors are compared once and count as often as they occur.  From each
pair of blocks come numbers of links, and for each vector one link that
connects it to its group, never all pairs.

A vector that is null, zero, or holds a null or a number that isn't finite,
and any vector without a label, links with nothing.  Vectors of another length
than the most frequent one are refused with an error.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.components import connected_components
from canopy.session import cut_lineage, prepare

BLOCK = 1024
#: Principal dimensions that make up the grid, and those that bound a block.
GRID_DIMS, BOX_DIMS = 4, 16
#: Parts that an interval of the sequence is split into.
PARTS = 8


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _axes(distinct: DataFrame, dims: int) -> np.ndarray:
    """Leading principal directions; only sums of squares, as large as a vector's length squared, reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1))
        for x in batches:
            if x.num_rows:
                rows = np.hstack((_unit(x["vec"]), np.ones((x.num_rows, 1))))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], names=["at", "value"])

    sums = distinct.select("vec").mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    moments = np.zeros((dims + 1) ** 2)
    for row in sums.collect():
        moments[row["at"]] = row["value"]
    moments = moments.reshape(dims + 1, -1)
    mean = moments[-1, :-1] / max(moments[-1, -1], 1)
    return np.linalg.eigh(moments[:-1, :-1] / max(moments[-1, -1], 1) - np.outer(mean, mean))[1][:, ::-1][:, :BOX_DIMS]


def _blocks(distinct: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Blocks of the sorted sequence: label, number, bounding box, and ids, counts and unit vectors as bytes."""
    cells = [f"c{i}" for i in range(min(GRID_DIMS, axes.shape[1]))]

    def grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if x.num_rows:
                cell = np.floor(_unit(x["vec"]) @ axes[:, : len(cells)] / epsilon).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [x["label"], x["id"], x["n"], x["vec"], *(pa.array(c) for c in cell.T)], names=["label", "id", "n", "vec", *cells]
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for x in batches:
            label = x["label"].to_numpy(zero_copy_only=False)
            edges = np.concatenate(([0], np.flatnonzero(label[1:] != label[:-1]) + 1, [len(label)])) if len(label) else [0]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                for start in range(int(a), int(b), BLOCK):
                    part = x.slice(start, min(BLOCK, int(b) - start))
                    rows = _unit(part["vec"])
                    boxed = rows @ axes
                    yield pa.RecordBatch.from_arrays(
                        [part["label"][:1], pa.array([number]), pa.array([boxed.min(axis=0).tolist()]), pa.array([boxed.max(axis=0).tolist()]),
                         pa.array([part["id"].to_numpy().tobytes()]), pa.array([part["n"].to_numpy().tobytes()]), pa.array([rows.tobytes()])],
                        names=["label", "number", "low", "high", "ids", "counts", "rows"],
                    )
                    number += 1

    kind = distinct.schema["vec"].dataType.simpleString()
    gridded = distinct.mapInArrow(grid, f"label string, id bigint, n bigint, vec {kind}, " + ", ".join(f"{c} int" for c in cells))
    order = ["label", *cells, "id"]
    return gridded.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        cut, "label string, number bigint, low array<double>, high array<double>, ids binary, counts binary, rows binary"
    ).withColumn("task", F.spark_partition_id())


def _close_pairs(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs of blocks ``(a, b)`` of one label that may hold a link, by recursive splitting of intervals.

    ``boxes`` has ``label``, ``block`` (0, 1, 2 ... along the sequence), ``low`` and ``high``.
    """
    top, depth = boxes.agg(F.max("block")).first()[0] or 0, 0
    while PARTS**depth <= top:
        depth += 1
    apart = f"""aggregate(zip_with(zip_with(a_low, b_high, (x, y) -> x - y), zip_with(b_low, a_high, (x, y) -> x - y),
                (x, y) -> pow(greatest(x, y, 0D), 2)), 0D, (s, x) -> s + x) <= {(epsilon + 1e-6) ** 2!r}"""
    size = boxes.selectExpr("size(low) AS n").first()
    bounds = [f(F.col(c)[i]).alias(f"{c}{i}") for c, f in (("low", F.min), ("high", F.max)) for i in range(size["n"] if size else 0)]

    def level(k: int) -> DataFrame:
        """Intervals of the sequence that hold ``PARTS ** k`` blocks."""
        own = boxes.withColumn("part", F.expr(f"block DIV {PARTS**k}")).groupBy("label", "part").agg(*bounds or [F.count("*")])
        n = len(bounds) // 2
        return own.select(
            "label", "part", F.array(*(f"low{i}" for i in range(n))).alias("low"), F.array(*(f"high{i}" for i in range(n))).alias("high")
        )

    pairs = level(depth).selectExpr("label", "part AS a", "part AS b")
    for k in range(depth - 1, -1, -1):
        parts = level(k).withColumn("above", F.expr(f"part DIV {PARTS}"))
        left = parts.selectExpr("label", "above AS a", "part AS a_part", "low AS a_low", "high AS a_high")
        right = parts.selectExpr("label", "above AS b", "part AS b_part", "low AS b_low", "high AS b_high")
        pairs = (
            pairs.join(left, ["label", "a"]).join(right, ["label", "b"]).where(f"a_part <= b_part AND {apart}")
            .selectExpr("label", "a_part AS a", "b_part AS b")
        )
    return pairs


def _compare(limit: float):
    """Compare pairs of blocks: for each vector with a link, its number of links and one link that joins it to its group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            for i in range(x.num_rows):
                row = {c: x[c][i].as_py() for c in x.schema.names}
                ids, counts = ([np.frombuffer(row[s + c], np.int64) for s in "ab"] for c in ("_ids", "_counts"))
                left, right = (np.frombuffer(row[s + "_rows"]).reshape(len(v), -1) for s, v in zip("ab", ids, strict=True))
                linked = left @ right.T >= limit
                if same := row["a"] == row["b"]:
                    np.fill_diagonal(linked, False)
                found = [(ids[0], linked @ counts[1], linked, ids[1])]
                if not same:
                    found.append((ids[1], linked.T @ counts[0], linked.T, ids[0]))
                # Smallest id reachable inside this pair of blocks, by passing smaller ones on.
                reach = [ids[0].copy(), ids[0].copy() if same else ids[1].copy()]
                far = np.iinfo(np.int64).max
                a, b = np.nonzero(linked)
                while len(a):
                    before = [r.copy() for r in reach]
                    for own, other, p, q in ((0, 1, a, b), (1, 0, b, a)):
                        least = np.full(len(reach[own]), far)
                        np.minimum.at(least, p, reach[other][q])
                        reach[own] = np.minimum(reach[own], least)
                    if same:
                        reach[0] = reach[1] = np.minimum(*reach)
                    if all((r == s).all() for r, s in zip(reach, before, strict=True)):
                        break
                for (own, n, _, _), to in zip(found, reach, strict=False):
                    has = n > 0
                    if has.any():
                        yield pa.RecordBatch.from_arrays([pa.array(own[has]), pa.array(n[has]), pa.array(to[has])], names=["id", "n", "to"])

    return run


def near_vectors(vectors: DataFrame, limit: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links and group of each vector.

    Returns ``key``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest key reachable over links) and ``kept``.
    """
    prepare(vectors.sparkSession)
    finite = "forall(vec, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vec, x -> x <> 0)"
    rows = vectors.select(F.col(key).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vec"))
    usable = F.coalesce(F.expr(f"label IS NOT NULL AND {finite}"), F.lit(False))
    distinct = cut_lineage(rows.where(usable).groupBy("label", "vec").agg(F.min("id").alias("id"), F.count("*").alias("n")), "vectors")
    member = rows.where(usable).join(distinct.selectExpr("label", "vec", "id AS vertex", "n"), ["label", "vec"]).select("id", "vertex", "n")
    lengths = distinct.selectExpr("size(vec) AS n").distinct().limit(2).collect()
    if len(lengths) > 1:
        raise ValueError("vectors differ in length")
    if lengths:
        epsilon = float(np.sqrt(2 - 2 * limit))
        blocks = cut_lineage(_blocks(distinct, _axes(distinct, lengths[0]["n"]), epsilon), "blocks")
        before = blocks.groupBy("task").agg((F.max("number") + 1).alias("n"))
        first = before.selectExpr("task", "coalesce(sum(n) OVER (ORDER BY task ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first")
        blocks = blocks.join(first, "task").withColumn("block", F.col("first") + F.col("number"))
        pairs = cut_lineage(_close_pairs(blocks.select("label", "block", "low", "high"), epsilon), "block-pairs")
        for side in "ab":
            pairs = pairs.join(blocks.selectExpr(f"block AS {side}", *(f"{c} AS {side}_{c}" for c in ("ids", "counts", "rows"))), side)
        spread = pairs.repartition(F.col("a"), F.col("b")).drop("label")
        links = cut_lineage(spread.mapInArrow(_compare(limit), "id bigint, n bigint, to bigint"), "vector-links")
        groups = connected_components(links.select("id", "to"))
        found = links.groupBy("id").agg(F.sum("n").alias("n_links")).join(groups, "id", "left")
        member = member.join(found.selectExpr("id AS vertex", "n_links", "component"), "vertex", "left")
    else:
        member = member.selectExpr("*", "0L AS n_links", "vertex AS component")
    member = member.selectExpr("id", "coalesce(n_links, 0) + n - 1 AS n_links", "coalesce(component, vertex) AS component_id")
    alone = rows.where(~usable).selectExpr("id", "0L AS n_links", "id AS component_id")
    return member.union(alone).selectExpr(f"id AS `{key}`", "n_links", "component_id", "id = component_id AS kept")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the ``embeddings`` table of ``folder``."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
