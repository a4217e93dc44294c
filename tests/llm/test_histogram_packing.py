import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from canopy.llm import histogram_packing as packing
from canopy.llm.word_tokens import VOCABULARY, encoder
from tests.llm.texts import documents, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY))


def test_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(19)
    texts = [t for t in odd_texts(rng) if t] + ["It's WE'LL 'tis", "x<|endoftext|>y <|z", "ÉTÉ é ́a ΣΑΣ İ ẞ ǅ", "1234 a1b2 ½ ²",
                                                "a b c\x85d\x1ce", "...!? --- (a) [b]", "\0 a\0b", "</w> a</w>"]
    alphabet = ["A", "é", "́", " ", " ", "\n", "\t", "'s", "1", ".", " ", "\x85", "\x1c", "漢", "Σ", "\0", "</w>", "😀"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(4000)]
    encode = encoder(FOLDER)
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def check(spans, most):
    """Sequences are filled without gaps, and only the last few aren't full: their lengths are different powers of two."""
    sizes = []
    for parts in spans.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        sizes.append(end)
    short = [n for n in sizes if n != most]
    assert all(n < most and n & (n - 1) == 0 for n in short) and len(set(short)) == len(short)


def test_pieces_join_to_the_documents_and_fill_sequences(spark, tokenizer):
    rng = random.Random(20)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(1, 90)) for _ in range(400)]
    table = documents(spark, texts).selectExpr("*", "1 AS length", "'x' AS ids", "2 AS task", "3 AS _key", "4 AS rank")
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    ids, spans = defaultdict(list), defaultdict(list)
    for r in sorted(packing.pack(table, FOLDER, 256).collect(), key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.length * 4 == len(r.ids)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        spans[r.sequence_id].append((r.offset, r.length))
        assert r.doc_tokens == len(expected[r.doc_id])
    assert ids == expected
    check(spans, 256)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b"), (None, "a b"), (1, "c"), (1, None), (1, "c")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = packing.pack(table, FOLDER, 16)
    assert sorted(((r.doc_id, r.doc_tokens) for r in found.collect() if r.start == 0), key=str) == [(1, 1), (1, 2), (1, 2), (None, 3), (None, 3)]
    assert packing.pack(table.limit(0), FOLDER).count() == 0


@pytest.mark.parametrize("most", [1, 16, 100, 1024])
def test_plans_place_every_token_once(most):
    rng = np.random.default_rng(most)
    for low, high, n in ((1, most, 3000), (most // 2 + 1, most, 900), (1, 3, 999), (most, most, 7), (1, 1, 1), (1, 1, 0)):
        counts = np.bincount(rng.integers(low, min(high, most) + 1, n), minlength=most + 1)
        seen, spans = defaultdict(int), defaultdict(list)
        for length, start, nth, many, take, sequence, offset in packing.plan(counts).tolist():
            for k in range(many):
                assert seen[length, nth + k] == start
                seen[length, nth + k] += take
                spans[sequence + k].append((offset, take))
        assert all(end == length for (length, _), end in seen.items())
        assert np.bincount([length for length, _ in seen], minlength=most + 1).tolist() == counts.tolist()
        check(spans, most)
