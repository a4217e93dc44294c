"""Mix the texts of several sources to target weights.

Sizes are counted in words.  The mix is as large as all sources together, and
each source aims at its share by weight, at most :data:`MOST_REPEATS` times its
own size; what a source can't take goes to the others by weight.

Targets become whole numbers of equal blocks of words by Sainte-Laguë
apportionment: each next block goes to the source with the highest quotient of
target and odd divisor.  A source's blocks are spread over its shards in the
same way: with a common divisor, the highest quotients amount to rounding, so
every shard finds its own quota, a whole number of blocks.  A shard then lays
its documents out in a seeded order, over and over, and takes its blocks from
the start of this row.  So at most one document of a shard is cut, and its
beginning is what comes once more.  Where the last block ends within a block of
a whole turn, the turn's end counts instead, so that no scraps of texts arise.

Texts that are null or without words have size 0 and give nothing; a null
source is a source of its own, last in order; equal inputs and seeds give
equal mixes; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.row_keys import unused, with_row_keys
from canopy.llm.word_arrays import Texts, slices
from canopy.session import cut_lineage, prepare

MOST_REPEATS = 3
#: Words of a shard, about.
SHARD_WORDS = 1 << 18
#: Words of a block: at most so many, and at most this share of the smallest target.
BLOCK_WORDS, BLOCK_SHARE = 256, 0.005

RUNS = "array<struct<start_word: int, end_word: int, times: int>>"


def targets(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight, with no share over :data:`MOST_REPEATS` times the size."""
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    out = [0.0] * len(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > MOST_REPEATS * sizes[i]}
        for i in full or open_:
            out[i] = float(MOST_REPEATS * sizes[i]) if full else left * weights[i] / total
        left -= sum(out[i] for i in full)
        open_ = open_ - full if full else set()
    return out


def apportion(shares: Sequence[float], seats: int) -> list[int]:
    """Give out ``seats`` by the highest quotients ``share / 1, share / 3, share / 5 ...``."""
    total = sum(shares)
    if not total or seats <= 0:
        return [0] * len(shares)
    # Rounding down by this divisor gives each share at most what the quotients give it.
    given = [max(0, int(s * seats / total - len(shares) / 2)) for s in shares]
    queue = [(-s / (2 * n + 1), i) for i, (s, n) in enumerate(zip(shares, given, strict=True)) if s]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-shares[i] / (2 * given[i] + 1), i))
    return given


def _plan(sources: list, weights: Sequence[float]) -> pa.Table:
    """One row for each source: size, target, quota in blocks and words of a block."""
    sizes = [s["source_size"] for s in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))])
    least = min((t for t in wanted if t), default=1.0)
    block = max(1, min(BLOCK_WORDS, int(BLOCK_SHARE * least)))
    quotas = apportion(wanted, round(sum(wanted) / block))
    return pa.table({
        "source": pa.array([s["source"] for s in sources], pa.string()), "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(wanted, pa.float64()), "quota": pa.array(quotas, pa.int64()),
        "block": pa.array([block] * len(sources), pa.int64()),
    })


def _take(shard: pd.DataFrame) -> pd.DataFrame:
    """Take a shard's quota of blocks: all documents equally often, and the first ones in its order once more."""
    shard = shard.sort_values(["place", "id", "size"])
    size, block = shard["size"].to_numpy(), int(shard["block"].iloc[0])
    end = np.cumsum(size)
    words = int(end[-1])
    quota, source_size = int(shard["quota"].iloc[0]), int(shard["source_size"].iloc[0])
    blocks = (2 * words * quota + source_size) // (2 * source_size)
    often, extra = divmod(min(blocks * block, MOST_REPEATS * words), words)
    if min(extra if often else words, words - extra) < block:  # no document is cut for less than a block
        often, extra = often + (2 * extra > words), 0
    more = np.clip(extra - (end - size), 0, size)
    runs = [
        [{"start_word": a, "end_word": b, "times": t} for a, b, t in ((0, m, often + 1), (m, n, often)) if a < b and t]
        for m, n in zip(more.tolist(), size.tolist(), strict=True)
    ]
    return shard[["id", "size", "source_size", "target"]].assign(taken=size * often + more, runs=runs)


def choose(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), seed: int = 0,
    key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """What the mix takes from each document.

    Sources in code point order take the ``weights`` in turn, over and over.
    Returns ``key``, ``size``, ``source_size``, ``target`` (the source's),
    ``taken`` (words, repeats counted) and ``runs`` (which words, and how
    often).  One row for each source passes through the driver.
    """
    spark = prepare(docs.sparkSession)
    sized = cut_lineage(
        docs.select(
            F.col(key).alias("id"), F.col(source).cast("string").alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("size"),
        ),
        "sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    plan = spark.createDataFrame(_plan(sorted(sources, key=lambda s: (s["source"] is None, (s["source"] or "").encode())), weights))
    place = F.xxhash64("id", F.lit(seed))
    dealt = (
        sized.withColumnRenamed("source", "name").join(plan, F.col("name").eqNullSafe(F.col("source"))).drop("name")
        .withColumn("shard", F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.ceil((F.col("source_size") + 1) / SHARD_WORDS)))
        .withColumn("place", place)
    )
    schema = f"id {sized.schema['id'].dataType.simpleString()}, size bigint, source_size bigint, target double, taken bigint, runs {RUNS}"
    taken = dealt.where("size > 0").groupBy("source", "shard").applyInPandas(_take, schema)
    nothing = dealt.where("size = 0").selectExpr("id", "size", "source_size", "target", "0L AS taken", f"CAST(array() AS {RUNS}) AS runs")
    return taken.union(nothing).withColumnRenamed("id", key)


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The mixed texts, with the columns of ``docs``.

    A document comes once for each time that any of its words is taken; each
    copy holds the words that are taken at least so often.  Rows without a key,
    or with the same one, are documents of their own.
    """
    names, schema = docs.columns, docs.schema
    docs, key = with_row_keys(docs, key)
    own, found = unused(docs.columns, "_id", "_runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts, raw = Texts(part[text]), part[text].to_pylist()
            rows, copies = [], []
            for i, runs in enumerate(part[found].to_pylist()):
                data = raw[i].encode()
                word = np.append(texts.starts[texts.first[i] : texts.first[i + 1]] - texts.offsets[i], len(data))
                for turn in range(max(r["times"] for r in runs)):
                    rows.append(i)
                    copies.append(b"".join(data[word[r["start_word"]] : word[r["end_word"]]] for r in runs if r["times"] > turn).decode())
            again = part.select(names).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(copies, again[n].type) if n == text else again[n] for n in names], names=names
            )

    taken = choose(docs, key=key, text=text, **options).where("taken > 0").select(F.col(key).alias(own), F.col("runs").alias(found))
    return docs.join(taken, docs[key] == taken[own]).drop(own).mapInArrow(run, schema)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix by weights 1, 2, 3 takes from each document of the ``documents`` table of ``folder``."""
    return choose(spark.read.parquet(f"{folder}/documents.parquet")).drop("runs")
