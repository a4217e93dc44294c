"""Quality rules on documents, with a verdict on each host.

Every document is measured on its whole text.  Rule failures are added up per
host, each host's failure rate is drawn towards that of all hosts by a beta
prior fitted to the hosts themselves, and the verdict on the host is joined
back to its documents.  A host with few documents is thus judged mostly by
what is usual elsewhere.

A document is kept if it passes the rules itself and its host isn't rejected.
Null and empty texts have no words and fail; documents without a host (null)
are judged together as one host; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.word_arrays import Texts, per_text_key, slices
from canopy.session import cut_lineage, prepare

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: A document needs so many words, and at most so large a share of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: Most symbols (# * $ % & | < >) for each word.
MOST_SYMBOLS = 0.1
#: A host is rejected if more than this share of its documents is expected to fail.
MOST_FAILING = 0.5

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
#: First bytes of characters that belong to words.
_IN_WORD = np.ones(256, dtype=np.int64)
_IN_WORD[0x80:0xC0] = 0
_IN_WORD[[9, 10, 11, 12, 13, 32]] = 0


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeats(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(key, kind="stable")
    same = np.concatenate(([False], key[order][1:] == key[order][:-1], [False])) if len(key) else np.zeros(1, bool)
    seen = np.zeros(len(key), dtype=bool)
    more = np.zeros(len(key), dtype=bool)
    seen[order] = same[:-1]
    more[order] = same[:-1] | same[1:]
    return more, seen


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    line, _, line_text = texts.lines()
    window, start, text = texts.windows(3)
    again = start[_repeats(per_text_key(text, window))[0]]
    covered = np.zeros(len(texts.starts) + 1, dtype=np.int64)
    for k in range(3):
        covered[again + k] = 1
    return {
        "n_words": texts.counts,
        "word_chars": _per_text(_IN_WORD[texts.data], texts.offsets),
        "n_symbols": _per_text(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(line_text[_repeats(per_text_key(line_text, line))[1]], minlength=len(texts)),
        "n_repeat_words": _per_text(covered[:-1], texts.first),
    }


def measure(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` of each document and its measures.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    symbols; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words inside three-word windows that the text holds
    more than once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            found = _measure(Texts(part["_text"]))
            columns = [part[k] for k in keys] + [pa.array(found[m].astype(np.int64)) for m in MEASURES]
            yield pa.RecordBatch.from_arrays(columns, names=[*keys, *MEASURES])

    prepare(docs.sparkSession)
    kept = docs.select(*keys)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"{m} bigint" for m in MEASURES)])
    return docs.select(*keys, F.col(text).alias("_text")).mapInArrow(run, schema)


def fails_base():
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures, shrunk failure rate, and whether the host is rejected.

    The prior is a beta distribution with the mean and variance of the hosts'
    own rates (each host counts by its documents, and the variance expected
    from counting alone is taken off).  Its weight in documents lies between
    1 and 1,000; with a single host or equal rates it is 1,000.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("fails").cast("long")).alias("n_failing")
    )
    rate = F.col("n_failing") / F.col("n_docs")
    sums = hosts.agg(
        F.sum("n_docs").alias("n"), F.sum("n_failing").alias("k"), F.count("*").alias("h"),
        F.sum(F.col("n_docs") * rate * rate).alias("squares"),
    )
    mean = F.col("k") / F.col("n")
    noise = mean * (1 - mean) * F.col("h") / F.col("n")
    spread = F.greatest(F.col("squares") / F.col("n") - mean * mean - noise, F.lit(1e-9))
    weight = F.least(F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0)), F.lit(1000.0))
    prior = sums.select(mean.alias("prior_rate"), weight.alias("prior_docs"))
    shrunk = (F.col("n_failing") + F.col("prior_rate") * F.col("prior_docs")) / (F.col("n_docs") + F.col("prior_docs"))
    return (
        hosts.join(F.broadcast(prior))  # one row
        .withColumn("host_fail_rate", shrunk)
        .withColumn("host_rejected", F.col("host_fail_rate") > MOST_FAILING)
        .select("host", "n_docs", "n_failing", "host_fail_rate", "host_rejected")
    )


def _with_failures(measured: DataFrame) -> DataFrame:
    return measured.withColumn("base_failed", fails_base()).withColumn(
        "fails", F.col("base_failed") | (F.col("n_symbols") > MOST_SYMBOLS * F.col("n_words"))
    )


def judge_measured(measured: DataFrame, host: str = "source") -> DataFrame:
    """Add ``base_failed``, ``fails``, ``host_fail_rate`` and ``kept`` to measured documents."""
    judged = _with_failures(measured)
    verdicts = host_verdicts(judged, host).select("host", "host_fail_rate", "host_rejected")
    return (
        judged.join(verdicts, judged[host].eqNullSafe(verdicts["host"]), "left")
        .withColumn("kept", ~F.col("fails") & ~F.col("host_rejected"))
        .drop("host", "host_rejected")
    )


def passing(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the rules themselves and whose host isn't rejected, with all columns.

    Texts are measured twice, for the hosts' rates and for the choice, which
    is cheaper than sending whole texts through a join.
    """
    rates = cut_lineage(_with_failures(measure(docs, [host], text)).select(host, "fails"), "failures")
    rejected = host_verdicts(rates, host).where("host_rejected").select("host")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = _measure(Texts(part[text]))
            n, repeated, symbols = (found[m] for m in ("n_words", "n_repeat_words", "n_symbols"))
            good = (n >= LEAST_WORDS) & (repeated <= MOST_REPEATED * n) & (symbols <= MOST_SYMBOLS * n)
            yield part.select(names).filter(pa.array(good))

    return docs.join(rejected, docs[host].eqNullSafe(rejected["host"]), "left_anti").mapInArrow(run, docs.schema)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document in the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    judged = judge_measured(cut_lineage(measure(docs, ["doc_id", "source"]), "measures"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host_fail_rate")
