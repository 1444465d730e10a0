"""Hashes of words and word shingles, computed for a whole batch of texts at once.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def _powers_upto(n: int) -> np.ndarray:
    """Powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(n + 1, 2 * _powers.shape[1])
        table = np.empty((2, size), dtype=np.uint64)
        table[:, 0] = 1
        table[0, 1:], table[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers


def batch_slices(batch: pa.RecordBatch, column: int, most: int = 1_000_000
                 ) -> Iterator[pa.RecordBatch]:
    """A batch in slices of up to ``most`` bytes of text; a longer text is alone in its own."""
    at = 0
    for texts in text_slices(batch.column(column), most):
        yield batch.slice(at, len(texts))
        at += len(texts)


def text_slices(texts: pa.Array, most: int = 1_000_000) -> Iterator[pa.Array]:
    """Neighbouring texts in slices of up to ``most`` bytes; a longer text is alone in its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(at, end - at)
        at = end


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    gap = _SPACE[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True))
    start, end = edge[0::2], edge[1::2]
    power, inverse = _powers_upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))
    text_start = np.cumsum([0] + [len(r) + 1 for r in raw])
    return hashes, np.searchsorted(start, text_start)


def shingle_hashes(words: np.ndarray, start: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` words within each text, and where each text's runs begin.

    A text with fewer words has one run of all its words, one without words none.
    ``words`` and ``start`` are what :func:`word_hashes` returns.
    """
    count = np.diff(start)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    places = (1 << 64) // 3 | 1
    factors = [np.uint64(pow(places, j + 1, 1 << 64)) for j in range(size)]
    total = max(len(words) - size + 1, 0)
    every = np.full(total, size, dtype=np.uint64)
    for j, factor in enumerate(factors):
        every += words[j:j + total] * factor
    every = mix(every)
    at = np.repeat(start[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    out = every[np.minimum(at, total - 1)] if total else np.zeros(len(at), dtype=np.uint64)
    for text in np.flatnonzero((count > 0) & (count < size)):
        own = words[start[text]:start[text + 1]]
        value = (own * np.array(factors[:len(own)])).sum(keepdims=True) + np.uint64(len(own))
        out[begin[text]] = mix(value)[0]
    return out, begin
