"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct word shingles, lower-cased in A-Z.  The
set is sketched in :data:`REGISTERS` buckets: of the shingle hashes that fall
into a bucket the smallest is kept, as its count of leading zeros and ten
mantissa bits, 16 bits in all.  An empty bucket borrows from another one, in
an order fixed for each bucket, so that short texts are sketched as well.

Documents that agree in a band of four registers are candidates.  Sketches
give a first estimate of their Jaccard similarity, less the matches expected
by chance; whatever isn't clearly too different is confirmed on full sets.

Large groups stay cheap without losing links:

* documents with equal sets are one vertex;
* each band's bucket first links its members to the smallest one only;
* a member that this leaves outside the bucket's largest group, though its
  sketch is close to a member of another group, is then compared with all of
  that largest group and its other strays, in blocks of bounded size.

Null texts and texts without words have an empty set and link with nothing.
A text with fewer words than a shingle is one shingle.  An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.components import connected_components
from canopy.llm.row_keys import with_row_keys
from canopy.llm.word_arrays import Texts, mix, slices
from canopy.operators.matching import among
from canopy.session import cut_lineage, prepare

#: At a similarity of 0.8, a pair misses all 32 bands of 4 with a chance of 5e-8.
REGISTERS, BAND = 128, 4
_REST_BITS, _MANTISSA, _EMPTY = 57, 10, np.uint16(0xFFFF)
#: Sketch estimates may fall short of the similarity by five standard errors.
_SLACK = 5
#: Members of a bucket that are compared with each other at a time.
BLOCK = 512
_order = np.random.Generator(np.random.PCG64(7)).permuted(np.tile(np.arange(REGISTERS), (REGISTERS, 1)), axis=1)


def _sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    window, _, text = texts.windows(words, whole_if_shorter=True)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    return [np.unique(window[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; a row of an empty set has no meaning."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    out = np.full((len(sets), REGISTERS), _EMPTY, dtype=np.uint16)
    if not sizes.sum():
        return out
    flat = np.concatenate(sets)
    slot = np.repeat(np.arange(len(sets)), sizes) * REGISTERS + (flat >> np.uint64(_REST_BITS)).astype(np.int64)
    least = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))  # sets are sorted, so the first is the smallest
    rest = flat[least] & np.uint64((1 << _REST_BITS) - 1)
    bits = np.clip(np.frexp(rest.astype(np.float64))[1], 1, _REST_BITS).astype(np.uint64)
    mantissa = (rest << (np.uint64(64) - bits)) << np.uint64(1) >> np.uint64(64 - _MANTISSA)
    out.reshape(-1)[slot[least]] = ((_REST_BITS - bits) << np.uint64(_MANTISSA) | mantissa).astype(np.uint16)
    row, column = np.nonzero((out == _EMPTY) & (sizes > 0)[:, None])
    filled = out.copy()
    for turn in range(REGISTERS):
        if not len(row):
            break
        lent = out[row, _order[column, turn]]
        filled[row, column] = lent
        row, column = row[lent == _EMPTY], column[lent == _EMPTY]
    return filled


def sketch(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, set_key, sketch)`` of each document; equal sets have equal ``set_key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = _sets(Texts(part["text"], lower=True), words)
            digests = [
                np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)]).tobytes() for s in sets
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array([r.tobytes() for r in _sketches(sets)], pa.binary()),
                ],
                names=["id", "n_shingles", "set_key", "sketch"],
            )

    prepare(docs.sparkSession)
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id bigint, n_shingles bigint, set_key binary, sketch binary"
    )


def _estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the share expected to match by chance."""
    ratio = np.maximum(size_a, size_b) / np.maximum(np.minimum(size_a, size_b), 1)
    chance = 0.1699 * 2.0**-_MANTISSA * 4 * ratio / (1 + ratio) ** 2
    return (a == b).mean(axis=-1) - chance


def _least_estimate(similarity: float) -> float:
    return similarity - _SLACK * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def _registers(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint16).reshape(-1, REGISTERS)


def _plausible(pairs: DataFrame, vertices: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` whose sketches don't rule the similarity out."""
    floor = _least_estimate(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            if x.num_rows:
                sizes = [x[c].to_numpy() for c in ("na", "nb")]
                near = _estimate(_registers(x["sa"].to_pylist()), _registers(x["sb"].to_pylist()), *sizes) >= floor
                near &= np.minimum(*sizes) >= (similarity - 1e-9) * np.maximum(*sizes)
                yield x.select(["a", "b"]).filter(pa.array(near))

    left = vertices.selectExpr("id AS a", "n_shingles AS na", "sketch AS sa")
    right = vertices.selectExpr("id AS b", "n_shingles AS nb", "sketch AS sb")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", "sa", "sb").mapInArrow(run, "a bigint, b bigint")


def _shingles(docs: DataFrame, ids: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """``(id, shingles)`` of the documents in ``ids``, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = _sets(Texts(part["text"], lower=True), words)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["id", "shingles"]
            )

    wanted = among(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), ids, "id").join(ids, "id", "left_semi")
    return cut_lineage(wanted.mapInArrow(run, "id bigint, shingles binary"), "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs with 100 * intersection >= percent * union, on full sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            linked = []
            for p, q in zip(x["sa"], x["sb"], strict=True):
                s, t = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (p, q))
                both = np.sort(np.concatenate((s, t)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield x.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    both = pairs.join(sets.selectExpr("id AS a", "shingles AS sa"), "a").join(sets.selectExpr("id AS b", "shingles AS sb"), "b")
    return both.select("a", "b", "sa", "sb").mapInArrow(compare, "a bigint, b bigint")


def _blocks(rows: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """Deal the rows of each group into block pairs ``(i, j)``, so that each row outside meets every row of the group.

    ``sizes`` has the numbers of blocks, ``out_blocks`` and ``all_blocks``, of the groups to compare.
    """
    dealt = rows.join(sizes, group)
    outside = dealt.where("outside").withColumns(
        {"i": F.expr("CAST(pmod(xxhash64(id), out_blocks) AS INT)"), "j": F.expr("explode(sequence(0, all_blocks - 1))")}
    )
    everyone = dealt.withColumns(
        {"outside": F.lit(False), "j": F.expr("CAST(pmod(xxhash64(id), all_blocks) AS INT)"),
         "i": F.expr("explode(sequence(0, out_blocks - 1))")}
    )
    # Without this, rows would stay where the join by group left them, and one task would compare a whole group.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return outside.unionByName(everyone).drop("out_blocks", "all_blocks").repartition(tasks, group, "i", "j")


def _strays(buckets: DataFrame, vertices: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Members of a bucket outside its largest group that may link with a member of another group.

    Returned as ``(id, family)``, with the label of that largest group.
    """
    floor = _least_estimate(similarity)
    labelled = cut_lineage(buckets.join(labels, "id"), "buckets")
    mixed = (
        labelled.groupBy("bucket", "label").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("labels"))
        .where("labels > 1 AND n > 2")
        .selectExpr("bucket", "top.label AS family", f"CAST(ceil(n / {BLOCK}) AS INT) AS all_blocks",
                    f"CAST(ceil((n - top.n) / {BLOCK}) AS INT) AS out_blocks")
    )
    sizes = mixed.select("bucket", "all_blocks", "out_blocks")
    rows = labelled.join(mixed.select("bucket", "family"), "bucket").withColumn("outside", F.expr("label <> family"))
    blocks = _blocks(rows.join(vertices.select("id", "n_shingles", "sketch"), "id"), sizes, "bucket")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out, every = group[group["outside"]], group[~group["outside"]]
        registers, sizes, labels = _registers(every["sketch"]), every["n_shingles"].to_numpy(), every["label"].to_numpy()
        near = [
            bool(((labels != label) & (_estimate(registers, s, sizes, n) >= floor)).any())
            for label, n, s in zip(out["label"], out["n_shingles"], _registers(out["sketch"]), strict=True)
        ]
        return out.loc[near, ["id", "family"]]

    return blocks.groupBy("bucket", "i", "j").applyInPandas(compare, "id bigint, family bigint").distinct()


def _common(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``."""
    sizes = [len(s) for s in left + right]
    _, column, times = np.unique(np.concatenate(left + right), return_inverse=True, return_counts=True)
    row, again = np.repeat(np.arange(len(sizes)), sizes), times[column] > 1
    row, column = row[again], column[again]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((len(sizes), width), dtype=np.float32)
        has[row[a:b], column[a:b] - first] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def _stray_links(strays: DataFrame, sets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Links of each stray with its family's members and other strays, one for each group that it reaches."""
    inside = labels.join(strays.select(F.col("family").alias("label")).distinct(), "label", "left_semi")
    rows = inside.selectExpr("id", "label", "label AS family", "false AS outside").unionByName(
        strays.join(labels, "id").selectExpr("id", "label", "family", "true AS outside")
    )
    rows = rows.join(among(sets, rows, "id"), "id")
    blocks = "CAST(ceil(greatest(count({0}) / {1}, sum({2}) / {3})) AS INT)"
    length = "length(shingles) / 8"
    sizes = rows.groupBy("family").agg(
        F.expr(blocks.format("*", BLOCK, length, 2000 * BLOCK)).alias("all_blocks"),
        F.expr(blocks.format("CASE WHEN outside THEN 1 END", BLOCK, f"CASE WHEN outside THEN {length} END", 2000 * BLOCK)).alias("out_blocks"),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out, every = group[group["outside"]], group[~group["outside"]].sort_values("id")
        found = []
        if len(out) and len(every):
            left, right = ([np.frombuffer(x, dtype=np.uint64) for x in side["shingles"]] for side in (out, every))
            common = _common(left, right)
            union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - common
            linked = (100 * common >= percent * union) & (out["label"].to_numpy()[:, None] != every["label"].to_numpy())
            for i, row in zip(out["id"], linked, strict=True):
                found += [(i, b) for b in every[row].drop_duplicates("label")["id"]]
        return pd.DataFrame(np.array(found, dtype=np.int64).reshape(-1, 2), columns=["a", "b"])

    return _blocks(rows, sizes, "family").groupBy("family", "i", "j").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group of near-duplicates of each document.

    Documents are linked if their sets of ``words``-word shingles have
    ``100 * intersection >= percent * union``.  Returns ``key``,
    ``n_shingles``, ``component_id`` (the smallest key reachable over links)
    and ``kept`` (whether that is the document itself).  Keys are distinct;
    rows without a key are left out.
    """
    similarity = percent / 100
    docs = docs.where(F.col(key).isNotNull())
    sketched = cut_lineage(sketch(docs, words, key, text), "sketches")
    sets = sketched.where("n_shingles > 0").groupBy("set_key").agg(F.min("id").alias("vertex"))
    member = cut_lineage(
        sketched.select("id", "n_shingles", "set_key").join(sets, "set_key", "left")
        .selectExpr("id", "n_shingles", "CASE WHEN n_shingles > 0 THEN vertex ELSE id END AS vertex"),
        "set-members",
    )
    vertices = cut_lineage(
        sketched.where("n_shingles > 0").join(member.where("id = vertex").select("id"), "id", "left_semi").drop("set_key"), "vertices"
    )
    bands = ", ".join(f"substring(sketch, {2 * BAND * i + 1}, {2 * BAND})" for i in range(REGISTERS // BAND))
    buckets = vertices.selectExpr("id", f"posexplode(array({bands})) AS (band, part)").selectExpr("id", "xxhash64(band, part) AS bucket")
    hubs = cut_lineage(buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "hubs")
    shared = cut_lineage(among(buckets, hubs, "bucket").join(hubs, "bucket"), "buckets")
    candidates = cut_lineage(shared.select("id").distinct(), "candidates")
    vertices = cut_lineage(among(vertices, candidates, "id"), "sketches")
    pairs = shared.where("id <> hub").selectExpr("hub AS a", "id AS b").distinct()
    near = cut_lineage(_plausible(pairs, vertices, similarity), "pairs")
    sets = _shingles(docs, candidates, words, key, text)
    links = cut_lineage(_confirmed(near, sets, percent), "links")
    groups = connected_components(links)
    labels = cut_lineage(
        candidates.join(groups, "id", "left").selectExpr("id", "coalesce(component, id) AS label"), "labels"
    )
    strays = cut_lineage(_strays(shared.drop("hub"), vertices, labels, similarity), "strays")
    if not strays.isEmpty():
        groups = connected_components(links.union(_stray_links(strays, sets, labels, percent)))
    named = member.join(groups.selectExpr("id AS vertex", "component"), "vertex", "left")
    return named.selectExpr(
        f"id AS `{key}`", "n_shingles", "coalesce(component, vertex) AS component_id", "coalesce(component, vertex) = id AS kept"
    )


def without_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest key of their group; of rows that share a key and text one stays.

    Rows without a key, or with the same one, are documents of their own.
    """
    names = docs.columns
    docs, key = with_row_keys(docs, key)
    kept = near_duplicates(docs, words, percent, key, text).where("kept").select(key)
    return docs.join(kept, key, "left_semi").select(names)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table of ``folder``, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
