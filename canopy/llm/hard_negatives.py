"""Hard negatives for contrastive training: rows of another label that score somewhat below a positive.

Scores are inner products of vectors of whole numbers.  An anchor's positives
are its best rows of the same label.  The negatives of a positive are the best
rows of other labels whose scores lie in a window below the positive's.  Both
are found with a multiway tree of hyperplanes over all rows:

1. The tree is grown on a bounded sample.  Each node has some split points far
   from each other, and a row belongs to the subtree of the nearest one.
2. All rows are filed in the tree.  Each split point learns the range of its
   distances to the rows of every subtree beside it.
3. A window of scores is a ring of distances around the anchor.  A subtree is
   left out if its range to any split point misses what the ring allows.  The
   ring is made thin first, by the rows of the sample that lie in the window.
4. What remains are leaves, dealt into bins of bounded size.  Anchors are sent
   to the bins, and compared with every row there in whole numbers.

So results are exact; the sample decides only how much work is saved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.session import cut_lineage, prepare

#: The sample has at most so many rows, and at most so many numbers.
SAMPLE, SAMPLE_NUMBERS = 8192, 1 << 22
#: Split points of a node, and rows that a leaf should have at most.
POINTS, LEAF = 12, 4096
#: Numbers that the rows of a bin have together, about, and anchors that one task compares with a bin.
BIN_NUMBERS, ANCHORS = 1 << 18, 1 << 16
#: Scores are limited to this, so that percentages of them fit 64-bit numbers.
LIMIT = 1 << 56


def _matrix(vectors: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers: each component times ``scale``, rounded down.  Short ones end in zeros."""
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if (sizes == dims).all():
        return values.reshape(len(sizes), dims)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b``, exact also where doubles aren't."""
    with np.errstate(over="ignore", invalid="ignore"):
        found = a @ b.T
        bound = np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1)
        large = ~(bound < 1 << 53)
        out = np.where(large, 0, found).astype(np.int64)
    for i, j in np.argwhere(large):
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[j], strict=True))
        out[i, j] = max(-LIMIT, min(LIMIT, exact))
    return out


def _distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        square = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * (rows @ points.T)
        return np.sqrt(np.maximum(square, 0))


class Tree:
    """Split points of each node, and where each of their subtrees goes on.

    ``child`` is the number of a node, or ``-1 - leaf``.  ``low`` and ``high``
    hold, for each subtree of each node, the distances to the split points of
    that node and, in the last place, the squared lengths of its rows.
    """

    def __init__(self, sample: np.ndarray, expected: float):
        """Grow on ``sample``, each row of which stands for ``expected`` rows."""
        self.points: list[np.ndarray] = []
        self.child: list[np.ndarray] = []
        self.leaves = 0
        self._grow(sample, expected, np.random.default_rng(1))
        self.low = self.high = np.zeros(0)

    def _grow(self, rows: np.ndarray, expected: float, rng: np.random.Generator) -> int:
        node = len(self.points)
        some = rows[rng.permutation(len(rows))[: 3 * POINTS]]
        chosen, gap = [0], _distances(some, some[:1])[:, 0] if len(some) else np.zeros(0)
        while len(chosen) < POINTS and len(gap) and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            gap = np.minimum(gap, _distances(some, some[chosen[-1:]])[:, 0])
        points = some[chosen] if len(some) else np.zeros((1, rows.shape[1]))
        self.points.append(points)
        self.child.append(np.zeros(len(points), dtype=np.int64))
        nearest = _distances(rows, points).argmin(axis=1)
        for j in range(len(points)):
            below = rows[nearest == j]
            if len(points) > 1 and len(below) * expected > LEAF and len(below) > 3 * POINTS:
                self.child[node][j] = self._grow(below, expected, rng)
            else:
                self.leaves += 1
                self.child[node][j] = -self.leaves
        return node

    def file(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node that rows pass: its number, the rows, their distances to its points, and the nearest."""
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            distance = _distances(rows[own], self.points[node])
            nearest = distance.argmin(axis=1)
            yield node, own, distance, nearest
            for j, child in enumerate(self.child[node]):
                if child >= 0 and (nearest == j).any():
                    waiting.append((int(child), own[nearest == j]))

    def leaf(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros(len(rows), dtype=np.int64)
        for node, own, _, nearest in self.file(rows):
            child = self.child[node][nearest]
            out[own[child < 0]] = -1 - child[child < 0]
        return out

    def near(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a leaf that may hold a vector whose score with it is from ``low`` to ``high``."""
        length = (rows**2).sum(axis=1)
        found, waiting = [], [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            k = len(self.points[node])
            distance = _distances(rows[own], self.points[node])
            for j, child in enumerate(self.child[node]):
                near, far, least, most = self.low[node, j, :k], self.high[node, j, :k], self.low[node, j, -1], self.high[node, j, -1]
                if least > most:
                    continue  # no row was filed here
                with np.errstate(over="ignore", invalid="ignore"):
                    inner = np.sqrt(np.maximum(length[own] + least - 2 * high[own], 0))[:, None]
                    outer = np.sqrt(np.maximum(length[own] + most - 2 * low[own], 0))[:, None]
                    slack = 1e-6 * (1 + np.sqrt(length[own]) + np.sqrt(most))[:, None]
                    apart = (far + slack < np.maximum(distance - outer, inner - distance)) | (near - slack > distance + outer)
                left = own[~apart.any(axis=1)]
                if len(left) and child >= 0:
                    waiting.append((int(child), left))
                elif len(left):
                    found.append((left, np.full(len(left), -1 - child)))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _learn_ranges(tree: Tree, filed: DataFrame, dims: int, scale: int) -> np.ndarray:
    """Set the ranges of ``tree`` from all rows; returns the number of rows of each leaf."""
    shape = (len(tree.points), POINTS, POINTS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, n = np.full(shape, np.inf), np.full(shape, -np.inf), np.zeros(shape, dtype=np.int64)
        for x in batches:
            rows = _matrix(x["vec"], dims, scale)
            with np.errstate(over="ignore"):
                length = (rows**2).sum(axis=1)
            for node, own, distance, nearest in tree.file(rows):
                for j in np.unique(nearest):
                    both = np.column_stack((distance[nearest == j], length[own[nearest == j]]))
                    at = (node, j, [*range(distance.shape[1]), POINTS])
                    low[at] = np.minimum(low[at], np.nan_to_num(both, nan=-np.inf, posinf=np.inf).min(axis=0))
                    high[at] = np.maximum(high[at], np.nan_to_num(both, nan=np.inf, posinf=np.inf).max(axis=0))
                    n[at] += len(both)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (at, low.ravel()[at], high.ravel()[at], n.ravel()[at])], names=["at", "low", "high", "n"])

    tree.low, tree.high = np.full(shape, np.inf), np.full(shape, -np.inf)
    leaves = np.zeros(tree.leaves, dtype=np.int64)
    sums = filed.select("vec").mapInArrow(run, "at bigint, low double, high double, n bigint")
    for at, low, high, n in sums.groupBy("at").agg(F.min("low"), F.max("high"), F.sum("n")).collect():
        node, j, i = (int(v) for v in np.unravel_index(at, shape))
        tree.low[node, j, i], tree.high[node, j, i] = low, high
        if i == POINTS and (child := tree.child[node][j]) < 0:
            leaves[-1 - child] = n
    return leaves


def _codes(*labels: np.ndarray) -> list[np.ndarray]:
    """Small numbers that are equal for equal labels."""
    codes = np.unique(np.concatenate(labels), return_inverse=True)[1]
    return np.split(codes, np.cumsum([len(x) for x in labels])[:-1])


def _bounds(column: pa.Array, empty: int) -> np.ndarray:
    lists = column.to_pylist()
    out = np.full((len(lists), max(map(len, lists), default=0)), empty, dtype=np.int64)
    for row, values in zip(out, lists, strict=True):
        row[: len(values)] = values
    return out


class _Search:
    """The filed rows, and how to find an anchor's best ones in windows of scores."""

    def __init__(self, rows: DataFrame, scale: int):
        found = rows.agg(F.count("*"), F.max(F.size("vec"))).first()
        self.n, self.dims, self.scale = found[0], max(found[1] or 0, 1), scale
        size = max(min(SAMPLE, SAMPLE_NUMBERS // self.dims), 2)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()
        ids, labels, vectors = (sample[c].combine_chunks() for c in ("id", "label", "vec"))
        self.ids, self.labels = ids.to_numpy(), np.array(labels.to_pylist(), dtype=str)
        self.sample = _matrix(vectors, self.dims, scale)
        self.tree = tree = Tree(self.sample, self.n / max(len(self.sample), 1))
        dims = self.dims

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for x in batches:
                yield pa.RecordBatch.from_arrays([*x.columns, pa.array(tree.leaf(_matrix(x["vec"], dims, scale)))], names=[*x.schema.names, "leaf"])

        self.kind = rows.schema["vec"].dataType.simpleString()
        self.filed = cut_lineage(rows.mapInArrow(run, f"id bigint, label string, vec {self.kind}, leaf bigint"), "filed-vectors")
        leaves = _learn_ranges(tree, self.filed, dims, scale)
        self.bins = np.maximum(-(-leaves // max(BIN_NUMBERS // dims, 64)), 1)
        self.first = np.cumsum(self.bins) - self.bins

    def _route(self, same: bool, k: int):
        """Narrow each anchor's windows by the sample, and send it to the bins that the tree doesn't rule out."""
        own = (self.tree, self.sample, self.ids, self.labels, self.bins, self.first, self.dims, self.scale)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, sample, ids, labels, bins, first, dims, scale = own
            for batch in batches:
                for x in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                    rows = _matrix(x["vec"], dims, scale)
                    low, high = _bounds(x["low"], 1), _bounds(x["high"], 0)
                    mine, theirs = _codes(np.array(x["label"].to_pylist(), dtype=str), labels)
                    scores = _scores(rows, sample)
                    allowed = ((mine[:, None] == theirs) == same) & (x["id"].to_numpy()[:, None] != ids)
                    pairs = []
                    for w in range(low.shape[1]):
                        if len(ids) >= k:
                            inside = np.where(allowed & (scores <= high[:, w, None]), scores, -LIMIT - 1)
                            low[:, w] = np.maximum(low[:, w], np.partition(inside, len(ids) - k, axis=1)[:, len(ids) - k])
                        open_ = np.flatnonzero(low[:, w] <= high[:, w])
                        row, leaf = tree.near(rows[open_], low[open_, w].astype(float), high[open_, w].astype(float))
                        pairs.append(np.column_stack((open_[row], leaf)))
                    row, leaf = np.unique(np.concatenate(pairs), axis=0).T if pairs else np.zeros((2, 0), np.int64)
                    at = np.repeat(np.arange(len(row)), bins[leaf])
                    bin_ = first[leaf][at] + np.arange(len(at)) - (np.cumsum(bins[leaf]) - bins[leaf])[at]
                    index = pa.array(row[at])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bin_), x["id"].take(index), x["label"].take(index), x["vec"].take(index),
                         pa.array(low.tolist(), pa.list_(pa.int64())).take(index), pa.array(high.tolist(), pa.list_(pa.int64())).take(index)],
                        names=["bin", "id", "label", "vec", "low", "high"],
                    )

        return run

    def _compare(self, same: bool, k: int):
        """The best ``k`` rows of each bin for each anchor and window; a bin's rows come before its anchors."""
        dims, scale = self.dims, self.scale

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, parts, held = None, [], None
            for batch in batches:
                key = np.column_stack([batch[c].to_numpy() for c in ("bin", "share", "anchor")])
                cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(key)]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if a == b:
                        continue
                    x, unit = batch.slice(a, b - a), tuple(key[a, :2])
                    values = (x["id"].to_numpy(), np.array(x["label"].to_pylist(), dtype=str), _matrix(x["vec"], dims, scale))
                    if unit != at:
                        at, parts, held = unit, [], None
                    if not key[a, 2]:
                        parts.append(values)
                        continue
                    if held is None:
                        if not parts:
                            continue
                        held, parts = tuple(np.concatenate(c) for c in zip(*parts, strict=True)), []
                    ids, labels, rows = held
                    low, high = _bounds(x["low"], 1), _bounds(x["high"], 0)
                    step = max((1 << 21) // len(ids), 1)
                    for i in range(0, len(values[0]), step):
                        anchor, label, own = (v[i : i + step] for v in values)
                        mine, theirs = _codes(label, labels)
                        scores = _scores(own, rows)
                        allowed = ((mine[:, None] == theirs) == same) & (anchor[:, None] != ids)
                        for w in range(low.shape[1]):
                            p, q = np.nonzero(allowed & (scores >= low[i : i + step, w, None]) & (scores <= high[i : i + step, w, None]))
                            order = np.lexsort((ids[q], -scores[p, q], p))
                            p, q = p[order], q[order]
                            best = np.arange(len(p)) - np.searchsorted(p, p) < k
                            p, q = p[best], q[best]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(anchor[p]), pa.array(np.full(len(p), w + 1, np.int32)), pa.array(ids[q]), pa.array(scores[p, q])],
                                names=["anchor", "window", "id", "score"],
                            )

        return run

    def best(self, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """First ``k`` rows of the same label as the anchor's, or of others, in each of its windows.

        ``anchors`` has ``id``, ``label``, ``vec`` and the arrays ``low`` and
        ``high``.  Returns ``anchor``, ``window`` (from 1), ``rank``, ``id``
        and ``score``.
        """
        spark = anchors.sparkSession
        shares = -(-anchors.count() // ANCHORS) or 1
        sent = anchors.mapInArrow(self._route(same, k), f"bin bigint, id bigint, label string, vec {self.kind}, low array<bigint>, high array<bigint>")
        bins = spark.createDataFrame([(i, int(f), int(n)) for i, (f, n) in enumerate(zip(self.first, self.bins, strict=True))], "leaf bigint, first bigint, bins bigint")
        rows = self.filed.join(F.broadcast(bins), "leaf").selectExpr(
            "first + pmod(xxhash64(id), bins) AS bin", f"explode(sequence(0L, {shares - 1}L)) AS share", "0 AS anchor", "id", "label", "vec",
            "CAST(array() AS array<bigint>) AS low", "CAST(array() AS array<bigint>) AS high",
        )
        sent = sent.selectExpr("bin", f"pmod(xxhash64(id), {shares}L) AS share", "1 AS anchor", "id", "label", "vec", "low", "high")
        units = rows.union(sent).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "bin", "share")
        found = units.sortWithinPartitions("bin", "share", "anchor").mapInArrow(self._compare(same, k), "anchor bigint, window int, id bigint, score bigint")
        return found.selectExpr("*", "row_number() OVER (PARTITION BY anchor, window ORDER BY score DESC, id) AS rank").where(f"rank <= {k}")


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """Up to ``negatives`` rows of other labels for each anchor and each of its first ``positives`` positives.

    ``anchors`` is a condition on ``id``.  Components count as whole numbers,
    ``scale`` times as large and rounded down.  A negative's score is from
    ``least`` to ``most`` percent of the positive's, so a positive below zero
    has none.  Higher scores come first, and of equal ones the smaller key.

    Rows without a key or label, and those whose vector is null or holds a
    null or a number that isn't finite, take no part.  Short vectors count as
    followed by zeros.  Of rows that share a key the smallest by label and
    vector counts.  Scores beyond ``LIMIT`` count as that.  Other columns are
    ignored.  An empty table gives an empty result.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vec"))
    rows = rows.where("id IS NOT NULL AND label IS NOT NULL AND forall(vec, x -> x IS NOT NULL AND abs(x) < double('infinity'))")
    if not rows.groupBy("id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("id").agg(F.min(F.struct("label", "vec")).alias("row")).select("id", "row.label", "row.vec")
    search = _Search(rows, scale)
    asked = search.filed.where(anchors).select("id", "label", "vec")
    everything = asked.withColumns({"low": F.array(F.lit(-LIMIT)), "high": F.array(F.lit(LIMIT))})
    near = cut_lineage(search.best(everything, True, positives), "positives")
    windows = near.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found")).selectExpr(
        "id", f"transform(found, f -> IF(f.score < 0, 1L, ({least} * f.score + 99) DIV 100)) AS low",
        f"transform(found, f -> IF(f.score < 0, 0L, {most} * f.score DIV 100)) AS high",
    )
    far = search.best(asked.join(windows, "id").select("id", "label", "vec", "low", "high"), False, negatives)
    far = far.selectExpr("anchor", "window AS place", "rank", "id AS negative_id", "score AS negative_score")
    near = near.selectExpr("anchor", "rank AS place", "id AS positive_id", "score AS positive_score")
    return far.join(near, ["anchor", "place"]).selectExpr(
        "anchor AS anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the ``embeddings`` table of ``folder``.

    Every seventh vector takes the next label, which makes up for a table
    whose labels are told too easily by the vectors.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    moved = vectors.withColumn("label", F.expr("IF(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return hard_negatives(moved, F.expr("id % 100 = 0"))
