"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.word_arrays import slices
from canopy.session import prepare

END_ID = 2
#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class _Words(dict):
    """Token ids, as little-endian 32-bit numbers, of words after a space; forgets all when full."""

    LIMIT = 300_000

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = self[word] = np.array(self.encode(" " + word), dtype="<u4").tobytes()
        return ids


@functools.lru_cache(maxsize=2)
def encoder(folder: str):
    """A function from text to token ids in bytes, for the byte-level vocabulary in ``folder``.

    The ids are those of ``byte_bpe_50k.json``.  Its rank file
    ``byte_bpe_50k.tiktoken`` holds the same vocabulary and is read much
    faster, word by word where single spaces and line feeds separate words.
    Only a text that may hold a special token goes through the JSON file.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    words = _Words(fast)
    whole = functools.cache(lambda: Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))

    def encode(text: str) -> bytes:
        if "<|" in text:
            return np.array(whole().encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        lines = text.count("\n")
        if text.replace("\n", "").isprintable() and len(text.split()) == 1 + text.count(" ") + lines:
            first, *rest = text.split(" ")
            return np.array(fast(first), dtype="<u4").tobytes() + b"".join(map(words.__getitem__, rest))
        return np.array(fast(text), dtype="<u4").tobytes()

    return encode


def pieces(docs: DataFrame, folder: str, most: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document, with an end token, in pieces of at most ``most`` ids.

    Returns ``key``, ``piece`` (from 0), ``start`` (ids before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), and ``task``
    and ``nth``: which of the task's pieces of this length it is.  Only longer
    documents are cut; then all pieces but the first are full.  A null text
    counts as empty and still has its end token.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(folder), TaskContext.get().partitionId()
        seen = np.zeros(most + 1, dtype=np.int64)
        for part in slices(batches, "_text"):
            row, number, start, length, ids = [], [], [], [], []
            for i, value in enumerate(part["_text"].to_pylist()):
                data = encode(value or "") + end if value else end
                size = len(data) // 4
                first = (size - 1) % most + 1
                bounds = [0, *range(first, size + 1, most)]
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    row.append(i)
                    number.append(k)
                    start.append(a)
                    length.append(b - a)
                    ids.append(data[4 * a : 4 * b])
            nth = np.empty(len(length), dtype=np.int64)
            for k, n in enumerate(length):
                nth[k] = seen[n]
                seen[n] += 1
            columns = [pa.array(x, pa.int64()) for x in (start, length)]
            yield pa.RecordBatch.from_arrays(
                [part[key].take(pa.array(row, pa.int64())), pa.array(number, pa.int32()), *columns, pa.array(ids, pa.binary()),
                 pa.array([task] * len(row), pa.int32()), pa.array(nth)],
                names=[key, "piece", "start", "length", "ids", "task", "nth"],
            )

    prepare(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
    return docs.select(key, F.col(text).alias("_text")).mapInArrow(run, schema)
