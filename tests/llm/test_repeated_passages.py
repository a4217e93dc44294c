import random

from canopy.llm import repeated_passages as passages
from tests.llm.texts import documents, odd_texts, prose, words

LEAST = 20


def repeated_words(texts, with_first=False):
    """Words of each text inside a window of LEAST words that occurred before, by comparing all windows."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - LEAST + 1):
            window = tuple(w[k : k + LEAST])
            if window in seen:
                out.setdefault(i, set()).update(range(k, k + LEAST))
            seen.setdefault(window, i)
    return (out, seen) if with_first else out


def made(rng):
    shared = [prose(rng, n) for n in (19, 20, 21, 45, 200)]
    texts = odd_texts(rng)
    for _ in range(80):
        parts = [prose(rng, rng.randrange(60)) + " " for _ in range(3)]
        parts.insert(1, rng.choice(shared) + " ")
        if rng.random() < 0.3:
            parts.append(shared[3] + " ")
        texts.append("".join(parts))
    texts += ["la " * 90, "la " * 70]
    rng.shuffle(texts)
    return texts


def test_spans_equal_a_comparison_of_all_windows(spark):
    texts = made(random.Random(5))
    want, first = repeated_words(texts, with_first=True)
    found = {}
    for r in passages.repeated_spans(documents(spark, texts), LEAST).collect():
        assert r.n_words >= LEAST and r.first_doc_id == first[tuple(words(texts[r.doc_id])[r.start_word :][:LEAST])]
        covered = found.setdefault(r.doc_id, set())
        assert not covered & set(range(r.start_word, r.start_word + r.n_words))
        covered.update(range(r.start_word, r.start_word + r.n_words))
    assert found == want


def test_cutting_leaves_the_first_occurrence_and_other_columns(spark):
    texts = made(random.Random(6))
    gone = repeated_words(texts)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in passages.without_repeats(docs, LEAST).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].n_chars == len(text or "")
        if i in gone:
            assert words(rows[i].text) == [w for k, w in enumerate(words(text)) if k not in gone[i]]
        else:
            assert rows[i].text == text


def test_an_empty_table_gives_an_empty_result(spark):
    assert passages.repeated_spans(documents(spark, ["a"]).limit(0)).count() == 0
