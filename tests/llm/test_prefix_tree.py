import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from canopy.llm import prefix_tree as trees
from tests.llm.texts import words

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected(rows):
    """The tree from conversations that are written out in full."""
    turns = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    rebuilt = {}
    for c in turns:
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt[c] = (*turns.get(c - c % 20, [])[:h], *turns[c][h:])
    members = defaultdict(list)
    for c, seq in rebuilt.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    children = defaultdict(list)
    for seq in members:
        if seq:
            children[seq[:-1]].append(seq)
    leaves, saved = {}, {}
    for seq in sorted(members, key=len, reverse=True):
        below = children[seq]
        leaves[seq] = sum(leaves[s] for s in below) or 1
        saved[seq] = sum(saved[s] for s in below) + (len(members[seq]) - 1) * (len(words(seq[-1][1])) if seq else 0)
    return sorted(
        (min(m), len(seq), min(members[seq[:-1]]) if seq else -1, len(m), len(children[seq]), leaves[seq], saved[seq],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(seq)).encode()).hexdigest())
        for seq, m in members.items()
    )


def found(table):
    tree = trees.prefix_tree(table, F.expr("conv - conv % 20"), F.expr("crc32(CAST(conv AS STRING)) % 4"))
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in tree.collect())


def conversations(rng):
    """Made-up turns from a small vocabulary, so that many conversations begin alike."""
    rows = []
    for c in rng.sample(range(130), 100):
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["a b", "a  b ", "c", "", None, "long " * 900])) for _ in range(rng.randrange(1, 6))]
        rows += [(c, t if t or rng.random() < 0.5 else None, *turn) for t, turn in enumerate(turns)]
    rows += [(c, t, "user", f"copy {t}") for c in range(200, 260) for t in range(4)]
    rows += [(300, t, "user", str(t % 7)) for t in range(900)] + [(320, t, "user", str(t % 7)) for t in range(700)]
    rng.shuffle(rows)
    return rows


def test_tree_equals_one_of_written_out_conversations(spark, monkeypatch):
    monkeypatch.setattr(trees, "STRETCH", 64)
    rows = conversations(random.Random(5))
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS conv", "2 AS part", "3 AS depth").repartition(7)
    assert found(table) == expected(rows)


def test_colliding_fingerprints_are_found_and_replaced(spark, monkeypatch):
    real = trees._base
    monkeypatch.setattr(trees, "_base", lambda attempt: real(attempt) if attempt else 1)
    # With base 1 a fingerprint is a plain sum, so it doesn't tell the order of turns.
    rows = [(20, 0, "user", "x"), (20, 1, "user", "y"), (40, 0, "user", "y"), (40, 1, "user", "x")]
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)


@pytest.mark.parametrize("rows", [[], [(None, 0, "user", "x")], [(7, None, None, None)], [(7, 0, "user", "x")] * 5])
def test_tiny_tables(spark, rows):
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected([r for r in rows if r[0] is not None])
