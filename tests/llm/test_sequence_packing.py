import bisect
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from canopy.llm import sequence_packing as packing
from canopy.llm.token_pieces import encoder
from tests.llm.texts import documents, odd_texts, prose

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def test_ids_equal_the_tokenizers(tokenizer):
    rng = random.Random(9)
    texts = [t for t in odd_texts(rng) if t] + ["a  b", " a", "a ", "a\n b", "a  b", "a 　b c", "it's  'll\n\n", "﻿x y",
                                                "x <|endoftext|> y", "<|x", "a​ b", "été déjà vu\nça", "a\x1fb c", "1 22 ,, ..!"]
    alphabet = ["a", "é", " ", " ", "\n", "\t", " ", "'s", "1", ".", " ", "\x85", "漢"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    encode = encoder(FOLDER)
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def check(rows, most):
    """Every sequence is filled from 0 without gaps and isn't too long; returns how many there are."""
    by = defaultdict(list)
    for r in rows:
        by[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in by.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= most
    return len(by)


def test_pieces_join_to_the_documents_and_sequences_are_nearly_full(spark, tokenizer):
    rng = random.Random(10)
    texts = odd_texts(rng) + [prose(rng, rng.randrange(1, 90)) for _ in range(400)]
    rows = packing.pack(documents(spark, texts), FOLDER, 256).collect()
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and (r.piece == 0 or r.length == 256)
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    assert check(rows, 256) <= 1.02 * sum(map(len, ids.values())) / 256 + 1
    assert packing.pack(documents(spark, ["a"]).limit(0), FOLDER).count() == 0


def best_fit(lengths, most):
    """Sequences that plain best fit needs, longest pieces first."""
    free, used = [], 0
    for n in sorted(map(int, lengths), reverse=True):
        at = bisect.bisect_left(free, n)
        if at == len(free):
            used += 1
            bisect.insort(free, most - n)
        else:
            bisect.insort(free, free.pop(at) - n)
    return used


@pytest.mark.parametrize("most", [16, 100, 1024])
def test_plans_place_every_piece_once(most):
    rng = np.random.default_rng(most)
    for low, high, n in ((1, most, 5000), (most // 2, most, 900), (most // 3, most // 2, 2000), (1, 3, 999), (most, most, 7), (1, 1, 1)):
        lengths = rng.integers(low, high + 1, n)
        counts = np.bincount(lengths, minlength=most + 1)
        rows, placed = [], np.zeros_like(counts)
        for length, nth, count, sequence, offset, each in sorted(map(tuple, packing.plan(counts))):
            assert nth == placed[length]
            placed[length] += count
            rows += [{"sequence_id": sequence + k // each, "offset": offset + k % each * length, "length": length} for k in range(count)]
        assert (placed == counts).all()
        assert check(rows, most) <= best_fit(lengths, most)
