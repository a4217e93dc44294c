"""Pack documents into sequences of tokens without padding, by the histogram of their lengths.

How to pack depends on lengths alone, and there are at most as many lengths as
a sequence has places.  Spark counts the documents of each length, the driver
plans with these counts, and Spark cuts and places the documents.  The plan is
as small for a thousand documents as for a trillion.

1. Texts are turned into token ids with an end token and cut at every full
   sequence.  The histogram counts what there is of each length.
2. As many sequences are opened as the tokens fill.  Lengths are placed from
   the longest to the shortest, each into the pack that is shortest so far.
   Packs that are filled alike are one pattern with a count, so a step moves
   a whole count from one pattern to the next.
3. A piece that is longer than the room of the shortest pack is cut there.
   Its rest returns to the histogram under its new length.
4. The tokens that are left fill sequences whose sizes are powers of two,
   which need no padding either.
5. A document finds its places by its rank among those of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.llm.word_arrays import slices
from canopy.llm.word_tokens import encoder
from canopy.session import cut_lineage, prepare

END_ID = 2
#: Ranks below this can be told apart for each length and cut.
_RANKS = 1 << 38


def plan(counts: np.ndarray) -> np.ndarray:
    """Where to put ``counts[length]`` pieces of each length; sequences have ``len(counts) - 1`` places.

    Each row ``(length, start, nth, n, take, sequence, offset)`` is for the
    pieces of ``length`` from rank ``nth`` on, ``n`` in all: their ``take``
    tokens from ``start`` on go to ``offset`` in consecutive sequences.  Rows
    are sorted, and each token of each piece is in exactly one of them.
    """
    room = len(counts) - 1
    waiting: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    for length in np.flatnonzero(counts):
        waiting[int(length)].append((int(length), 0, 0, int(counts[length])))
    total = int(counts @ np.arange(room + 1))
    full, rest = divmod(total, room)
    rows, opened = [], 0
    powers = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
    for sizes in ([(room, full)] if full else [], [(size, 1) for size in powers]):
        packs: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # room left -> (first sequence, how many, filled)
        for size, n in sizes:
            packs[size].append((opened, n, 0))
            opened += n
        for length in range(room, 0, -1):
            while waiting[length] and packs:
                free = max(packs)
                first, many, filled = packs[free].pop()
                source, start, nth, n = waiting[length].pop()
                use, take = min(n, many), min(length, free)
                rows.append((source, start, nth, use, take, first, filled))
                if use < many:
                    packs[free].append((first + use, many - use, filled))
                if use < n:
                    waiting[length].append((source, start, nth + use, n - use))
                if take < length:
                    waiting[length - take].append((source, start + take, nth, use))
                if take < free:
                    packs[free - take].append((first, use, filled + take))
                if not packs[free]:
                    del packs[free]
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 7)


def token_chunks(docs: DataFrame, folder: str, most: int, key: str, text: str) -> DataFrame:
    """Token ids of each document with an end token, cut at every ``most`` ids.

    Besides ``start``, ``length``, ``ids`` and ``doc_tokens`` a row says which
    of its task's chunks of that length it is (``task``, ``nth``).
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(folder), TaskContext.get().partitionId()
        seen = [0] * (most + 1)
        for part in slices(batches, "_text"):
            row, start, length, ids, tokens, nth = [], [], [], [], [], []
            for i, value in enumerate(part["_text"].to_pylist()):
                data = encode(value) + end if value else end
                size = len(data) // 4
                for a in range(0, size, most):
                    n = min(most, size - a)
                    row.append(i)
                    start.append(a)
                    length.append(n)
                    ids.append(data[4 * a : 4 * (a + n)])
                    tokens.append(size)
                    nth.append(seen[n])
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [part["_key"].take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary()), pa.array(tokens, pa.int64()), pa.array([task] * len(row), pa.int32()), pa.array(nth, pa.int64())],
                names=["_key", "start", "length", "ids", "doc_tokens", "task", "nth"],
            )

    prepare(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    schema = f"_key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, task int, nth bigint"
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)


def _placed(rows: np.ndarray, most: int):
    """Cut chunks with their ``rank`` as the plan's ``rows`` say, and tell their places."""
    group = (rows[:, 0] * (most + 1) + rows[:, 1]) * _RANKS
    keys = group + rows[:, 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in batches:
            length, rank = x["length"].to_numpy(), x["rank"].to_numpy()
            chunk, start = np.arange(x.num_rows), np.zeros(x.num_rows, dtype=np.int64)
            found = []
            while len(chunk):
                at = np.searchsorted(keys, (length[chunk] * (most + 1) + start) * _RANKS + rank[chunk], side="right") - 1
                _, _, nth, _, take, first, offset = rows[at].T
                found.append((chunk, start, take, first + rank[chunk] - nth, offset))
                start = start + take
                more = start < length[chunk]
                chunk, start = chunk[more], start[more]
            if not found:
                continue
            chunk, start, take, sequence, offset = (np.concatenate(c) for c in zip(*found, strict=True))
            ids = x["ids"].to_pylist()
            cut = [ids[c][4 * a : 4 * (a + n)] for c, a, n in zip(chunk.tolist(), start.tolist(), take.tolist(), strict=True)]
            index = pa.array(chunk)
            yield pa.RecordBatch.from_arrays(
                [x["_key"].take(index), pa.array(x["start"].to_numpy()[chunk] + start), pa.array(take), pa.array(cut, pa.binary()),
                 x["doc_tokens"].take(index), pa.array(sequence), pa.array(offset)],
                names=["_key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def pack(docs: DataFrame, folder: str, most: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of the documents' tokens and their places in sequences of at most ``most`` ids.

    Returns ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset``.  All sequences are full
    but the last few, whose lengths are different powers of two.

    ``folder`` holds the vocabulary.  Null and empty texts consist of their
    end token.  Rows with equal or missing keys are documents of their own.
    Other columns are ignored.  An empty table gives an empty result.
    """
    chunks = cut_lineage(token_chunks(docs, folder, most, key, text), "chunks")
    each = chunks.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = each.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = np.zeros(most + 1, dtype=np.int64)
    for row in each.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    ranked = chunks.join(base, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth")).drop("task", "nth", "before")
    kind = chunks.schema["_key"].dataType.simpleString()
    schema = f"_key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return ranked.mapInArrow(_placed(plan(counts), most), schema).withColumnRenamed("_key", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the ``documents`` table of ``folder``, with a checksum of their ids.

    The vocabulary is read from the folder that TOKENIZER_DIR names.
    """
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
