"""Small document tables for the tests, and plain-Python versions of words and shingles."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def prose(rng: random.Random, n: int) -> str:
    """Made-up words, with a few separators of every kind."""
    return "".join(
        rng.choice(["ka", "lo", "mi", "ne", "ru"]) + str(rng.randrange(900)) + rng.choice([" "] * 12 + ["\n", "\t", "  ", "\r\n"])
        for _ in range(n)
    )


def odd_texts(rng: random.Random) -> list[str | None]:
    """Texts that are null, empty, blank, tiny, very long, repeated or hold unusual characters."""
    long = prose(rng, 30_000)
    return [None, "", " \n\t ", "one", "one", "Two words", "TWO  WORDS", "a b c d e", "é ß  x 漢字 \U0001f600",
            "nul\x00byte x y z", "same same same same", long, long, "\n\n".join(["line # one", "line # one", "other"] * 9)]


def documents(spark: SparkSession, texts: list[str | None], sources: list[str | None] | None = None) -> DataFrame:
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
