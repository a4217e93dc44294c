import random

import pytest

from canopy.llm import minhash_dedup
from canopy.llm.components import connected_components
from tests.llm.texts import documents, lower, odd_texts, prose, words


def shingles(text, k):
    w = words(lower(text or ""))
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def groups(sets, percent):
    """Smallest index reachable over links, by comparing all pairs."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def changed(rng, text, n):
    w = text.split(" ")
    for _ in range(n):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(minhash_dedup, "BLOCK", 8)
    rng = random.Random(size)
    texts = odd_texts(rng)
    for n in (6, 12, 40, 150, 400):
        text = prose(rng, n)
        texts += [text, text.upper()] + [changed(rng, text, rng.randrange(1 + n // 12)) for _ in range(12)]
    walk = prose(rng, 200)  # each copy differs a little from the one before, so that the ends have little in common
    for _ in range(40):
        walk = changed(rng, walk, 4)
        texts.append(walk)
    rng.shuffle(texts)
    sets = [shingles(t, size) for t in texts]
    want = groups(sets, 80)
    rows = minhash_dedup.near_duplicates(documents(spark, texts), words=size).collect()
    assert sorted(map(tuple, rows)) == [(i, len(sets[i]), want[i], want[i] == i) for i in range(len(texts))]


def test_an_empty_table_gives_an_empty_result(spark):
    assert minhash_dedup.near_duplicates(documents(spark, ["a b"]).limit(0)).count() == 0


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(10, 60)]
    star = [(999, i) for i in range(100, 140)]
    links = spark.createDataFrame(path + star + [(7, 7), (5, 3), (3, 5)], "x bigint, y bigint")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {**dict.fromkeys(range(10, 61), 10), **dict.fromkeys([999, *range(100, 140)], 100), 3: 3, 5: 3}
