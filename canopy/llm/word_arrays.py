"""Words, lines and word windows of whole texts as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  The functions work on the UTF-8 buffer of an Arrow
column, so a batch costs a few passes over its bytes and no Python object per
word.  Every word, line or window gets a 64-bit hash of its content that is
the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about so many bytes, or one text if longer.
SLICE_BYTES = 1 << 20

_U = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.Generator(np.random.PCG64(20110))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (
                np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, dtype=np.uint64))))
                for b in (self.base, self.inverse)
            )
        return self.up, self.down


_bytes, _words = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = h ^ (h >> _U(33))
    h = h * _U(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U(33))
    h = h * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


class _Sums:
    """Hashes of any stretch of a sequence from one running sum."""

    def __init__(self, values: np.ndarray, powers: _Powers):
        up, self.down = powers.get(len(values) + 1)
        self.total = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[: len(values)], out=self.total[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start] + (end - start).astype(np.uint64))


class Texts:
    """The words of a slice of texts; a null counts as a text without words.

    ``starts`` and ``ends`` are byte positions of words in ``data``,
    ``first`` the index of each text's first word (with the total at the
    end), ``offsets`` the byte position of each text (likewise).
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = column.fill_null("") if column.null_count else column
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        bounds, data = column.buffers()[1:3]
        at = np.frombuffer(bounds, dtype=kind)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, kind)
        self.data = (
            np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
        )
        self.offsets = at.astype(np.int64) - int(at[0])
        self.lower = lower
        solid = ~_SPACE[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        before, after = np.ones(len(solid), dtype=bool), np.ones(len(solid), dtype=bool)
        before[1:] = ~solid[:-1]
        after[:-1] = ~solid[1:]
        self.starts = np.flatnonzero(solid & (before | edge[:-1]))
        self.ends = np.flatnonzero(solid & (after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self._sums: _Sums | None = None
        self._grams: _Sums | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` up to ``end``."""
        if self._sums is None:
            self._sums = _Sums((_BYTE_LOWER if self.lower else _BYTE)[self.data], _bytes)
        return self._sums.between(start, end)

    def hashes(self) -> np.ndarray:
        """Hash of each word."""
        return self.stretch(self.starts, self.ends)

    def window_hashes(self, start: np.ndarray, words: int | np.ndarray) -> np.ndarray:
        """Hash of the window of so many words that begins at each word of ``start``."""
        if self._grams is None:
            self._grams = _Sums(self.hashes(), _words)
        return self._grams.between(start, start + words)

    def windows(self, words: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All windows of ``words`` words inside one text: hash, first word, text.

        With ``whole_if_shorter`` a text of fewer words (but at least one)
        gives its whole word sequence as its only window.
        """
        n = np.maximum(self.counts - words + 1, 0)
        if whole_if_shorter:
            n = np.where((n == 0) & (self.counts > 0), 1, n)
        text = np.repeat(np.arange(len(self)), n)
        start = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n) + self.first[text]
        return self.window_hashes(start, np.minimum(words, self.counts[text])), start, text

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lines that hold a word, split at line feeds: hash of the whole line, first word, text."""
        feed = np.flatnonzero(self.data == 10)
        start = np.unique(np.concatenate((self.offsets[:-1], feed + 1)))
        start = start[start < len(self.data)]
        end = np.minimum(
            np.append(feed, len(self.data))[np.searchsorted(feed, start)],
            self.offsets[np.searchsorted(self.offsets, start, side="right")],
        )
        word = np.searchsorted(self.starts, start)
        full = word < np.searchsorted(self.starts, end)
        start, end, word = start[full], end[full], word[full]
        return self.stretch(start, end), word, np.searchsorted(self.offsets, start, side="right") - 1


def per_text_key(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hash of (text, content): equal for equal content inside one text only."""
    return mix(hashes + mix(text.astype(np.uint64) + _U(1)))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths) - lengths) // size
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]))
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(start, end - start)
