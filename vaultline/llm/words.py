"""Vectorised 64-bit codes of the words and shingles of whole Arrow batches.

A word's code is a polynomial over its bytes, read off one running sum for
the whole batch and then mixed, so no Python object is made per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\t\n\v\f\r "
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _in_word(breaks: bytes) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(breaks)] = False
    return table


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the n + 1 places where texts start; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray, breaks: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the n + 1 indexes of the texts' first words."""
    inside = _in_word(breaks)[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, at)


def span_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit code for each span; spans are in order and don't overlap."""
    codes = np.empty(len(start), np.uint64)
    values, i = _byte_values(fold_case), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _SPAN, "right")))
        lo, hi = int(start[i]), int(end[j - 1])
        size = _SPAN if hi - lo < _SPAN else hi - lo + 1
        up, down = _powers(size)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * up[: hi - lo], out=total[1:])
        s, e = start[i:j] - lo, end[i:j] - lo
        codes[i:j] = (total[e] - total[s]) * down[s]
        i = j
    return mix(codes)


def word_codes(texts: pa.Array, breaks: bytes = WHITE_SPACE, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of all texts, and the n + 1 indexes of the texts' first words.

    ``fold_case`` lower-cases A-Z only.
    """
    data, at = text_bytes(texts)
    start, end, first = word_spans(data, at, breaks)
    return span_codes(data, start, end, fold_case), first


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct codes of ``width`` successive words.

    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    codes, first = word_codes(texts)
    factors = mix(np.arange(11, 11 + width, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for k in range(width):
        runs += codes[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(runs[a : b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            short = (codes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(runs[:0])
    return out


def slices(batch: pa.RecordBatch, column: str, size: int = 1 << 23):
    """Cut a batch into pieces of about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, i = np.cumsum(lengths, dtype=np.int64), 0
    while i < batch.num_rows:
        before = int(total[i - 1]) if i else 0
        j = max(i + 1, int(np.searchsorted(total, before + size, "right")))
        yield batch.slice(i, j - i)
        i = j
