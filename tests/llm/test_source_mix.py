import random
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from canopy.llm import source_mix
from tests.llm.texts import documents, odd_texts, prose, words


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    rng = random.Random(7)
    for _ in range(100):
        shares = [rng.choice([0, rng.randrange(1, 5000)]) for _ in range(rng.randrange(1, 9))]
        seats, given = rng.randrange(300), [0] * len(shares)
        for _ in range(seats if sum(shares) else 0):
            best = max(range(len(shares)), key=lambda i: (Fraction(shares[i], 2 * given[i] + 1), -i))
            given[best] += 1
        assert source_mix.apportion(shares, seats) == given


def test_targets_pass_on_what_a_small_source_cannot_take():
    assert source_mix.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert source_mix.targets([10, 500, 490], [8, 1, 1]) == [30, 485, 485]
    assert source_mix.targets([0, 0], [1, 1]) == [0, 0]


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(8)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(1, 400)) for _ in range(500)]
    sources = [rng.choice(["b", "b", "b", "b", "a", "ç", "z", None]) for _ in texts]
    sources[0] = "only nulls"
    return texts, documents(spark, texts, sources), sources


def test_sources_come_near_their_targets(mixed):
    texts, docs, sources = mixed
    rows = source_mix.choose(docs).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(i, len(words(t))) for i, t in enumerate(texts)]
    by = {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        assert r.taken == sum((x.end_word - x.start_word) * x.times for x in r.runs)
        by.setdefault(sources[r.doc_id], []).append(r)
    names = sorted(by, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in by[n]) for n in names]
    for name, size, target in zip(names, sizes, source_mix.targets(sizes, [1, 2, 3] * 3)):
        assert {(r.source_size, r.target) for r in by[name]} == {(size, target)}
        assert abs(sum(r.taken for r in by[name]) - target) <= 0.01 * target
    assert sorted(rows) == sorted(source_mix.choose(docs.repartition(7)).collect())


def test_mixed_texts_hold_the_words_taken(mixed):
    texts, docs, _ = mixed
    taken = {r.doc_id: r.taken for r in source_mix.choose(docs).collect() if r.taken}
    found = {}
    for r in source_mix.mix(docs).collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + len(words(r.text))
        assert set(words(r.text)) <= set(words(texts[r.doc_id]))
    assert found == taken
    assert source_mix.choose(docs.limit(0)).count() == 0 and source_mix.mix(docs.limit(0)).count() == 0


def test_a_tiny_source_does_not_cut_the_texts_of_others(spark):
    texts = ["a few words"] + [" ".join(f"w{i}-{j}" for j in range(40)) for i in range(300)]
    docs = documents(spark, texts, ["a"] + ["b", "c", "c"] * 100)
    whole = set(texts)
    cut = [r for r in source_mix.mix(docs).collect() if r.text.strip() not in whole]
    assert len(cut) <= 3 and all(texts[r.doc_id].startswith(r.text.strip()) for r in cut)


def test_texts_without_words_do_not_meet_in_one_task(spark, monkeypatch):
    def take(shard):
        assert shard["size"].all()
        return _take(shard)

    _take = source_mix._take
    monkeypatch.setattr(source_mix, "_take", take)
    rows = source_mix.choose(documents(spark, [None, "", " ", "a b"] * 5, ["a", "b", "b", "b"] * 5)).collect()
    assert len(rows) == 20 and all((r.taken > 0) == (r["size"] > 0) == bool(r.runs) for r in rows)


def test_a_shard_takes_whole_blocks_or_all_of_its_documents():
    rng = np.random.default_rng(12)
    for _ in range(300):
        size, block = rng.integers(1, 90, rng.integers(1, 60)), int(rng.integers(1, 40))
        words = int(size.sum())
        source_size = words * int(rng.integers(1, 5))
        quota = int(rng.integers(0, 3 * source_size // block + 1))
        shard = pd.DataFrame({"id": range(len(size)), "place": rng.permutation(len(size)), "size": size, "source_size": source_size,
                              "target": 0.0, "quota": quota, "block": block})
        found = source_mix._take(shard)
        taken = int(found["taken"].sum())
        assert taken % block == 0 or taken % words == 0
        assert abs(taken - quota * block * words / source_size) <= 1.5 * block
        assert sum(len({r["times"] for r in runs}) > 1 or (found["taken"][i] % size[i] != 0) for i, runs in found["runs"].items()) <= 1
