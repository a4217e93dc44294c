"""Token ids of texts under a vocabulary of lower-case words with end-of-word marks.

The vocabulary is the file ``word_bpe_49k.json`` of a tokenizer folder.  White
space only separates words there, so a text's ids are those of its words, one
after the other.  Words are remembered with their ids.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np

VOCABULARY = "word_bpe_49k.json"
#: How the vocabulary splits a word before it merges bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_END = "</w>"


def _printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in
    their order for the characters from 256 on.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Words(dict):
    """Ids of words, as little-endian 32-bit numbers; forgets all when full."""

    LIMIT = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.normal = self.whole.normalizer.normalize_str
        self.parts = regex.compile(PARTS).findall
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte = _printable_bytes()
        ranks = {}
        for token, rank in vocabulary.items():
            body = token.removesuffix(_END) or token
            if all(c in byte for c in body) and not body.startswith("<|"):
                # A null byte marks the end of a word: merging it first is what the mark's own tokens do.
                ranks[bytes(byte[c] for c in body) + b"\0" * (body != token)] = rank
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        if "\0" in word or "<|" in word:  # the mark itself, or maybe a special token
            ids = self.whole.encode(word, add_special_tokens=False).ids
        else:
            plain = word.lower() if word.isascii() else self.normal(word)
            ids = self.fast("".join(part + "\0" for part in ([plain] if plain.isalpha() else self.parts(plain))))
        data = self[word] = np.array(ids, dtype="<u4").tobytes()
        return data


@functools.lru_cache(maxsize=2)
def encoder(folder: str):
    """A function from text to token ids in bytes, for the vocabulary file in ``folder``."""
    words = _Words(os.path.join(folder, VOCABULARY))

    def encode(text: str) -> bytes:
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    return encode
