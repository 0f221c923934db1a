"""Words of a text as bytes, and caches of what is computed once per distinct word.

A few thousand words make up most of any text, so work done per distinct word
costs a small part of work done per position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa


class WordCache(dict):
    """Values by word, computed at first use, for at most about ``2 * limit`` words of up to ``longest`` characters.

    Call ``trim`` between documents. It forgets long words, which seldom repeat. Once ``limit`` words are held it starts
    afresh, but keeps the last generation to draw on, so frequent words are
    not computed again. This bounds memory and changes no result.
    """

    def __init__(self, compute: Callable[[bytes], Any], limit: int = 300_000, longest: int = 64):
        super().__init__()
        self._compute, self._limit, self._longest, self._last, self._long = compute, limit, longest, {}, []

    def __missing__(self, word: bytes) -> Any:
        value = self._last.get(word)
        if value is None:
            value = self._compute(word)
        self.put(word, value)
        return value

    def put(self, word: bytes, value: Any) -> None:
        self[word] = value
        if len(word) > self._longest:
            self._long.append(word)

    def missing(self, words: Iterable[bytes]) -> list[bytes]:
        """The distinct ``words`` that are in neither generation."""
        last = self._last
        return [w for w in set(words).difference(self) if w not in last]

    def trim(self) -> None:
        for word in self._long:
            self.pop(word, None)
        self._long.clear()
        if len(self) > self._limit:
            self._last = dict(self)
            self.clear()


def text_chunks(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, UTF-8 bytes and offsets of about ``size`` bytes of text at a time.

    The first two columns of ``batches`` are ids and texts. Text ``i`` lies between offsets ``i``
    and ``i + 1``; a null text has no bytes. Documents are never cut.
    """
    for batch in batches:
        texts = batch.column(1).cast(pa.large_binary())
        if not len(texts):
            continue
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data and data.size else np.empty(0, np.uint8)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.column(0)[start:stop], data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start]
            start = stop


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts of a few documents at a time; a null text is empty."""
    for ids, data, offsets in text_chunks(batches):
        raw, ends = data.tobytes(), offsets.tolist()
        yield ids.to_pylist(), [raw[a:b] for a, b in zip(ends, ends[1:])]


_ODD = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_ODD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(_ODD)
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _BYTES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and of its inverse."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])
                 for base in (_ODD, pow(_ODD, -1, 1 << 64)))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word between ASCII white space, and each text's first word.

    ``data`` and ``offsets`` are as from ``text_chunks``. The third array has one more entry, the
    number of words.
    """
    solid = ~SPACE[data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends a word
    start[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """Unsigned 64-bit hash of each word, the same on every machine; A-Z count as a-z if ``lower``.

    The hash is a polynomial in the word's bytes, taken from running sums over the whole text.
    """
    out, table, block = np.empty(len(starts), np.uint64), _LOWER if lower else _BYTES, 1 << 18
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + block, "right")))
        n = int(ends[last - 1] - origin)
        powers, inverse = _powers(max(n, block))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[origin:origin + n]] * powers[:n], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = mix((sums[b] - sums[a]) * inverse[a])
        first = last
    return out
