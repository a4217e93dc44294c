"""A quality score for documents by support vectors on Naive Bayes features.

A text is described by which n-grams it holds: its words, the last two bytes of
its words, and pairs of such endings in a row, hashed to :data:`FEATURES`
numbers.  Each n-gram weighs as much as the logarithm of how much more often it
occurs in good than in bad documents, counted over all labelled documents.  A
linear model with hinge loss is then fitted to the weighted features by dual
coordinate descent, on a bounded sample of labelled documents, and its margins
are turned into probabilities on another one.

Only the text enters a score.  Null and empty texts hold no n-grams and get the
score of the bias alone.  Without labels of both kinds every score is 0.5.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.word_arrays import Texts, mix, slices
from canopy.session import cut_lineage, prepare

FEATURES = 1 << 18
#: Labelled documents that the model is fitted to, and that turn margins into probabilities.
FIT_ROWS, CALIBRATE_ROWS = 8192, 4096


class Model(NamedTuple):
    weights: np.ndarray
    scale: np.ndarray
    bias: float
    slope: float
    shift: float


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text: numbers, and where each text's begin."""
    word = texts.hashes()
    last = texts.data[texts.ends - 1].astype(np.uint64) if len(word) else np.zeros(0, np.uint64)
    long = texts.ends - texts.starts > 1
    ending = last + np.uint64(256) * np.where(long, texts.data[texts.ends - 2] if len(word) else 0, 0).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), texts.counts)
    inner = np.flatnonzero(text[1:] == text[:-1])
    grams = np.concatenate((word, mix(ending + np.uint64(1 << 20)), mix(ending[inner] * np.uint64(1 << 16) + ending[inner + 1] + np.uint64(1 << 40))))
    key = np.sort(np.concatenate((text, text, text[inner])) * FEATURES + (grams % np.uint64(FEATURES)).astype(np.int64))
    key = key[np.concatenate(([True], key[1:] != key[:-1]))] if len(key) else key
    return (key % FEATURES).astype(np.int32), np.searchsorted(key, np.arange(len(texts) + 1) * FEATURES)


def _counts(labelled: DataFrame) -> np.ndarray:
    """Documents of each class (rows: bad, good) that hold each n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * FEATURES, dtype=np.int64)
        for part in slices(batches, "text"):
            number, first = _features(Texts(part["text"]))
            good = np.repeat(part["good"].to_numpy(zero_copy_only=False).astype(np.int64), np.diff(first))
            total += np.bincount(good * FEATURES + number, minlength=2 * FEATURES)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

    out = np.zeros(2 * FEATURES)
    counted = labelled.mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out[counted["at"].to_numpy()] = counted["n"].to_numpy()
    return out.reshape(2, -1)


def descend(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, width: int, cost: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of least hinge loss plus half their square, for sparse ``rows`` of (numbers, values)."""
    weights, dual = np.zeros(width), np.zeros(len(rows))
    square = np.array([v @ v for _, v in rows])
    rng = np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            at, value = rows[i]
            if not square[i]:
                continue
            new = min(max(dual[i] - (sign[i] * (weights[at] @ value) - 1) / square[i], 0.0), cost)
            if new != dual[i]:
                weights[at] += (new - dual[i]) * sign[i] * value
                dual[i] = new
    return weights


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits best, by Newton's method with a slight pull to zero."""
    x, w = np.stack((margin, np.ones_like(margin)), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (p - good) + 0.1 * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit(labelled: DataFrame) -> Model:
    """Fit to ``id``, ``text`` and boolean ``good``.

    The n-grams are counted over all rows.  The model sees the
    :data:`FIT_ROWS` + :data:`CALIBRATE_ROWS` rows with the smallest hashes of
    their ids, whose n-grams pass through the driver.
    """
    count = _counts(labelled.select("text", "good")) + 1
    share = count / count.sum(axis=1, keepdims=True)
    scale = np.log(share[1] / share[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            number, first = _features(Texts(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [part["place"], part["good"], pa.array([number[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)])],
                names=["place", "good", "grams"],
            )

    placed = labelled.withColumn("place", F.xxhash64("id"))
    chosen = placed.select("place").orderBy("place").limit(FIT_ROWS + CALIBRATE_ROWS)
    sample = placed.join(F.broadcast(chosen.distinct()), "place", "left_semi").select("place", "good", "text")
    found = sample.mapInArrow(run, "place bigint, good boolean, grams binary").toArrow().sort_by("place")
    good = found["good"].to_numpy().astype(float)
    if good.size < 2 or good.min() == good.max():
        return Model(np.zeros(FEATURES, np.float32), scale.astype(np.float32), 0.0, 0.0, 0.0)
    rows = []
    for grams in found["grams"].to_pylist():
        at = np.frombuffer(grams, dtype=np.int32)
        value = scale[at]
        rows.append((np.append(at, FEATURES), np.append(value / max(np.linalg.norm(value), 1e-9), 1.0)))
    cut = min(FIT_ROWS, int(0.7 * len(rows)) + 1)
    weights = descend(rows[:cut], np.where(good[:cut] > 0, 1.0, -1.0), FEATURES + 1)
    margin = np.array([weights[at] @ value for at, value in rows[cut:]])
    slope, shift = _logistic(margin, good[cut:])
    return Model(weights[:-1].astype(np.float32), scale.astype(np.float32), float(weights[-1]), slope, shift)


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the probability that the whole text is a good one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            number, first = _features(Texts(part["_text"]))
            value = model.scale[number].astype(np.float64)
            sums = [np.concatenate(([0.0], np.cumsum(v))) for v in (value * model.weights[number], value * value)]
            dot, square = (s[first[1:]] - s[first[:-1]] for s in sums)
            margin = dot / np.sqrt(np.maximum(square, 1e-18)) + model.bias
            p = 1 / (1 + np.exp(-np.clip(model.slope * margin + model.shift, -30, 30)))
            yield pa.RecordBatch.from_arrays([part[key], pa.array(p)], names=[key, "score"])

    prepare(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(run, f"`{key}` {kind}, score double")


def scored_documents(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """Score all ``documents`` of ``folder`` with a model of its ``labels``.

    A fifth of the documents, by a checksum of their ids, is held out: their
    labels are never looked at.
    """
    prepare(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality IS NOT NULL").selectExpr("doc_id", "quality = 1 AS good")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # Labels grow with the corpus, so they are never sent to every task.
    labelled = docs.where(~held_out).join(labels.where(~held_out).hint("merge"), "doc_id")
    model = fit(cut_lineage(labelled.selectExpr("doc_id AS id", "text", "good"), "labelled"))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted")
    )
