import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from canopy.llm import quality_classifier as classifier
from canopy.llm.word_arrays import Texts
from tests.llm.texts import documents, odd_texts, prose, words


def test_descent_reaches_the_least_loss():
    rng = np.random.default_rng(4)
    x, sign = rng.normal(size=(60, 5)), rng.choice([-1.0, 1.0], 60)
    weights = classifier.descend([(np.arange(5), r) for r in x], sign, 5, rounds=500)

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - sign * (x @ w)).sum()

    assert all(loss(weights) <= loss(weights + rng.normal(size=5) * s) + 1e-6 for s in (1, 0.1, 0.01) for _ in range(200))


def test_held_out_junk_scores_low_and_odd_texts_get_a_score(spark):
    rng = random.Random(11)
    texts, good = [], []
    for _ in range(400):
        good.append(rng.random() < 0.8)
        texts.append(prose(rng, 120) if good[-1] else prose(rng, 120).replace(" ", "!! "))
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(good)), "doc_id bigint, good boolean")
    model = classifier.fit(docs.join(labels, "doc_id").where("doc_id < 300").selectExpr("doc_id AS id", "text", "good"))
    scores = dict(map(tuple, classifier.score(docs, model).collect()))
    assert np.mean([(scores[i] >= 0.3) == good[i] for i in range(300, 400)]) >= 0.97
    odd = odd_texts(rng)
    assert all(0 <= r.score <= 1 for r in classifier.score(documents(spark, odd), model).collect())


def test_held_out_accuracy_and_missing_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = classifier.scored_documents(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) >= 0.95
    unlabelled = classifier.fit(documents(spark, ["a"]).selectExpr("doc_id AS id", "text", "true AS good").limit(0))
    assert {r.score for r in classifier.score(documents(spark, ["a", None]), unlabelled).collect()} == {0.5}


def grams(text):
    """What describes a text: its words, their last two bytes, and pairs of these in a row."""
    found = [w.encode() for w in words(text)]
    ends = [w[-2:] for w in found]
    return {("word", w) for w in found} | {("end", e) for e in ends} | {("pair", *p) for p in zip(ends, ends[1:])}


def test_counts_and_scores_equal_a_plain_calculation(spark):
    rng = random.Random(14)
    texts = [t for t in odd_texts(rng) if len(t or "") < 1000] + [" ".join(rng.choices("ab cd ef gh ij é".split(), k=9)) for _ in range(40)]
    good = [rng.random() < 0.5 for _ in texts]
    labelled = spark.createDataFrame(list(zip(range(len(texts)), texts, good)), "id bigint, text string, good boolean")
    counts = [Counter(g for t, x in zip(texts, good) if x == kind for g in grams(t)) for kind in (False, True)]
    found = classifier._counts(labelled.select("text", "good"))
    every = set(counts[0]) | set(counts[1])
    assert sorted(map(tuple, found.T[found.any(axis=0)])) == sorted((counts[0][g], counts[1][g]) for g in every)

    model = classifier.fit(labelled)
    totals = [sum(c.values()) + classifier.FEATURES for c in counts]
    ratios = Counter(round(math.log((counts[1][g] + 1) / totals[1] / ((counts[0][g] + 1) / totals[0])), 4) for g in every)
    assert Counter(round(float(x), 4) for x in model.scale[found.any(axis=0)]) == ratios
    scores = dict(map(tuple, classifier.score(documents(spark, texts), model).collect()))
    for i, text in enumerate(texts):
        number, _ = classifier._features(Texts(pa.array([text], pa.string())))
        assert len(number) == len(grams(text))
        value = [float(model.scale[n]) for n in number]
        length = math.sqrt(sum(v * v for v in value)) or 1
        margin = sum(v * float(model.weights[n]) for v, n in zip(value, number)) / length + model.bias
        assert scores[i] == pytest.approx(1 / (1 + math.exp(-(model.slope * margin + model.shift))), abs=1e-6)
