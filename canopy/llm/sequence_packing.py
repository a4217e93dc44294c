"""Pack pieces of tokens into as few training sequences as possible.

How to pack depends on the lengths alone, and there are at most as many
lengths as a sequence has places.  Spark counts the pieces of each length, the
driver plans with these counts, and Spark gives every piece its place.  The
plan is as small for a thousand pieces as for a trillion.

The plan follows the linear grouping scheme:

1. large lengths are put into groups of equally many pieces, and rounded up to
   the longest of their group;
2. for these few sizes, the best ways to fill a sequence are found by column
   generation, and taken as often as whole numbers allow;
3. real pieces take the places of rounded ones; the last of a sequence is the
   longest that still fits, which wins back what rounding gave away;
4. small pieces and the large ones left over go where they fit best, longest
   first, opening new sequences when none has room.

For some lengths, rounding gives away more than the configurations save.  So
all pieces are planned by best fit alone as well, which needs the same counts
only, and the plan with fewer sequences is used.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.token_pieces import pieces
from canopy.session import cut_lineage

#: Lengths over this part of a sequence are large; they form so many groups.
LARGE, GROUPS = 0.25, 192


def configurations(sizes: np.ndarray, demand: np.ndarray, room: int, rounds: int = 2000) -> list[tuple[np.ndarray, float]]:
    """Ways to fill ``room`` with ``sizes``, and how often to use each so that their total is least.

    Column generation: prices of the sizes come from the current basis, and
    the way of filling that is worth most at these prices joins the basis.
    Sizes are over a quarter of ``room``, so a way has at most three.
    """
    n = len(sizes)
    basis = np.diag((room // sizes).astype(float))
    sizes = np.append(sizes, 0)  # the last one stands for nothing
    free = room - sizes[:, None] - sizes[None, :]
    fitting = np.argsort(sizes, kind="stable")
    upto = np.searchsorted(sizes[fitting], np.maximum(free, 0), side="right") - 1
    for _ in range(rounds):
        price = np.append(np.linalg.solve(basis.T, np.ones(n)), 0.0)
        rising = price[fitting]
        dearest = np.maximum.accumulate(rising)
        place = np.maximum.accumulate(np.where(rising == dearest, np.arange(n + 1), 0))
        worth = np.where(free >= 0, price[:, None] + price[None, :] + dearest[upto], -1.0)
        i, j = np.unravel_index(int(worth.argmax()), worth.shape)
        if worth[i, j] <= 1 + 1e-6:
            break
        column = np.bincount([i, j, fitting[place[upto[i, j]]]], minlength=n + 1)[:n].astype(float)
        step, have = np.linalg.solve(basis, np.stack((column, demand), axis=1)).T
        ratio = np.where(step > 1e-9, np.maximum(have, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    times = np.linalg.solve(basis, demand)
    return [(basis[:, i].astype(int), float(times[i])) for i in range(n) if times[i] > 0]


class _Plan:
    """Ranges of sequences that are filled alike, and the runs of pieces put into them."""

    def __init__(self, counts: np.ndarray, room: int):
        self.left, self.next, self.room = counts.copy(), np.zeros_like(counts), room
        self.opened = 0
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free places -> (first sequence, how many)
        self.runs: list[tuple[int, ...]] = []

    def open(self, n: int) -> tuple[int, int]:
        first, self.opened = self.opened, self.opened + n
        return first, n

    def put(self, length: int, first: int, n: int, free: int, each: int = 1) -> int:
        """Put ``each`` pieces into each of ``n`` sequences; returns the places that stay free."""
        self.runs.append((length, int(self.next[length]), n * each, first, self.room - free, each))
        self.next[length] += n * each
        self.left[length] -= n * each
        return free - length * each

    def fit(self, length: int) -> None:
        """Put all pieces of a length where they leave the least room."""
        while self.left[length]:
            free = next((f for f in range(length, self.room) if self.free[f]), self.room)
            each = min(free // length, int(self.left[length]))
            first, n = self.free[free].pop() if self.free[free] else self.open(int(self.left[length]) // each)
            use = min(n, int(self.left[length]) // each)
            if use < n:
                self.free[free].append((first + use, n - use))
            self.free[self.put(length, first, use, free, each)].append((first, use))


def plan(counts: np.ndarray) -> np.ndarray:
    """Runs of pieces for ``counts[length]`` pieces of each length; sequences have ``len(counts) - 1`` places.

    A run ``(length, nth, n, sequence, offset, each)`` puts the pieces from
    the ``nth`` of that length on, ``n`` in all, into consecutive sequences,
    ``each`` in a row from ``offset``.
    """
    room = len(counts) - 1
    out = _Plan(counts.astype(np.int64), room)
    large = np.arange(int(LARGE * room) + 1, room)
    large = large[counts[large] > 0][::-1]
    if len(large):
        upto = np.cumsum(counts[large])
        group = np.minimum((upto - 1) * GROUPS // upto[-1], GROUPS - 1)
        members = [large[group == g] for g in np.unique(group)]
        sizes, demand = np.array([m[0] for m in members]), np.array([float(counts[m].sum()) for m in members])
        for way, times in configurations(sizes, demand, room):
            ranges = [(*out.open(n), room)] if (n := int(times + 1e-6)) else []
            slots = np.repeat(np.arange(len(sizes)), way)
            for k, g in enumerate(slots):
                filled = []
                while ranges:
                    first, n, free = ranges.pop()
                    if k + 1 < len(slots):
                        length = next((m for m in members[g] if out.left[m]), None)
                    else:
                        length = next((m for m in large[np.searchsorted(-large, -free) :] if out.left[m]), None)
                    if length is None:
                        filled.append((first, n, free))
                        continue
                    use = min(n, int(out.left[length]))
                    filled.append((first, use, out.put(int(length), first, use, free)))
                    if use < n:
                        ranges.append((first + use, n - use, free))
                ranges = filled
            for first, n, free in ranges:
                out.free[free].append((first, n))
    plain = _Plan(counts.astype(np.int64), room)
    for length in range(room, 0, -1):
        out.fit(length)
        plain.fit(length)
    return np.array(min(out, plain, key=lambda p: p.opened).runs, dtype=np.int64).reshape(-1, 6)


def place(parts: DataFrame, most: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length``, ``task`` and ``nth``.

    ``nth`` numbers a task's pieces of each length from 0.  Sequences are
    filled from offset 0 without gaps.
    """
    each = parts.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = each.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(most + 1, dtype=np.int64)
    for row in each.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    runs = plan(counts)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    starts = np.searchsorted(runs[:, 0], np.arange(most + 2))
    names = parts.drop("task", "nth").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            length, nth = x["length"].to_numpy(), x["nth"].to_numpy() + x["before"].to_numpy()
            at = np.empty(len(nth), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                at[own] = np.searchsorted(runs[starts[n] : starts[n + 1], 1], nth[own], side="right") - 1 + starts[n]
            _, first, _, sequence, offset, each_ = runs[at].T
            k = nth - first
            yield pa.RecordBatch.from_arrays(
                [*(x[c] for c in names), pa.array(sequence + k // np.maximum(each_, 1)),
                 pa.array(offset + k % np.maximum(each_, 1) * length)],
                names=[*names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.drop("task", "nth").schema)
    return parts.join(base, ["length", "task"]).mapInArrow(run, f"{schema}, sequence_id bigint, offset bigint")


def pack(docs: DataFrame, folder: str, most: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of ``docs`` with their ids and their places in sequences of at most ``most`` ids.

    ``folder`` holds the vocabulary.  An empty table gives an empty result.
    """
    return place(cut_lineage(pieces(docs, folder, most, key, text), "pieces"), most)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the ``documents`` table of ``folder``, with a checksum of their ids.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    parts = pieces(docs, os.environ["TOKENIZER_DIR"]).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return place(cut_lineage(parts, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
