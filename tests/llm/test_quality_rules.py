import random
from collections import Counter, defaultdict

import pytest

from canopy.llm import quality_rules as rules
from tests.llm.texts import documents, odd_texts, prose, words


def expected(text):
    w = words(text)
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in seen
            seen.add(line)
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered)


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(200)) + " x y z" * rng.randrange(4) for _ in range(60)]
    found = {r[0]: tuple(r[1:]) for r in rules.measure(documents(spark, texts), ["doc_id"]).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_a_failing_host_is_rejected_and_small_hosts_lean_on_the_others(spark):
    rng = random.Random(2)
    texts, sources = [], []
    for host, good, bad in (("good", 60, 3), ("bad", 3, 60), (None, 20, 1), ("tiny", 1, 1), *((f"h{i}", 20, 1) for i in range(20))):
        texts += [prose(rng, 80) for _ in range(good)] + ["short"] * bad
        sources += [host] * (good + bad)
    measured = rules.measure(documents(spark, texts, sources), ["doc_id", "source"])
    kept = {r["doc_id"] for r in rules.judge_measured(measured).where("kept").collect()}
    assert kept == {i for i, t in enumerate(texts) if t != "short" and sources[i] != "bad"}


def test_symbols_fail_and_an_empty_table_gives_an_empty_result(spark):
    rng = random.Random(3)
    docs = documents(spark, [prose(rng, 80), prose(rng, 80).replace(" ", "*** ")])
    judged = rules.judge_measured(rules.measure(docs, ["doc_id", "source"])).select("doc_id", "kept", "base_failed")
    assert sorted(map(tuple, judged.collect())) == [(0, True, False), (1, False, False)]
    assert rules.judge_measured(rules.measure(docs.limit(0), ["doc_id", "source"])).count() == 0


def shrunk_rates(fails):
    """Failure rates of hosts drawn towards a beta prior, from ``{host: [did each document fail?]}``."""
    n = sum(map(len, fails.values()))
    mean = sum(map(sum, fails.values())) / n
    around = sum(len(f) * (sum(f) / len(f) - mean) ** 2 for f in fails.values()) / n
    by_chance = mean * (1 - mean) * len(fails) / n
    weight = min(max(mean * (1 - mean) / max(around - by_chance, 1e-9) - 1, 1), 1000)
    return {host: (sum(f) + mean * weight) / (len(f) + weight) for host, f in fails.items()}


@pytest.mark.parametrize("rates", [[0.1, 0.2, 0.9], [0.3], [0.2] * 6, [0.0, 0.0], [1.0, 0.0, 0.5, 0.7]])
def test_host_rates_equal_a_plain_calculation(spark, rates):
    rng = random.Random(13)
    rows = [(host if host != "h0" else None, rng.random() < rate) for i, rate in enumerate(rates)
            for host in [f"h{i}"] for _ in range(rng.randrange(1, 200))]
    fails = defaultdict(list)
    for host, failed in rows:
        fails[host].append(failed)
    found = rules.host_verdicts(spark.createDataFrame(rows, "source string, fails boolean")).collect()
    want = shrunk_rates(fails)
    assert {r.host: (r.n_docs, r.n_failing) for r in found} == {h: (len(f), sum(f)) for h, f in fails.items()}
    assert {r.host: r.host_fail_rate for r in found} == {h: pytest.approx(x, abs=1e-6) for h, x in want.items()}
    assert all(r.host_rejected == (r.host_fail_rate > rules.MOST_FAILING) for r in found)
