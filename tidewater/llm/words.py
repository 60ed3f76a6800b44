"""Words of whole batches of texts as 64-bit hashes, computed with numpy inside Spark tasks.

A word is a maximal run of bytes other than space and the five ASCII blanks 0x09-0x0D. A-Z may be
folded to lower case. A batch's texts are hashed together, straight from the Arrow buffers, so
the cost is a few nanoseconds a byte whatever the lengths of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 18  # bytes hashed at once; a longer word still stays whole
_KEPT: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2 and so on modulo 2^64; kept between calls in one task."""
    if len(_KEPT.get(base, ())) < n:
        out = np.full(max(n, _CHUNK + 64), base, dtype=_U)
        out[0] = 1
        _KEPT[base] = np.multiply.accumulate(out)
    return _KEPT[base][:n]


def _byte_table(fold: bool) -> np.ndarray:
    """One random odd 64-bit value per byte; A-Z share those of a-z when folded."""
    table = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.int64).astype(_U) | _U(1)
    if fold:
        table[65:91] = table[97:123]
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts joined, and where each text starts and ends; a null text is empty."""
    if pa.types.is_dictionary(texts.type):
        texts = texts.dictionary_decode()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word's number of each text."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    inside[:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    cuts = bounds[:-1][bounds[:-1] < bounds[1:]]  # a text's first byte starts a word of its own
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends_here = inside[:-1] & ~inside[1:]
    ends_here[cuts[cuts > 0] - 1] = inside[cuts[cuts > 0] - 1]
    ends = np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes of each span; the spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=_U)
    table = _byte_table(fold)
    at = 0
    while at < len(starts):  # whole words up to about _CHUNK bytes, one word at least
        lo = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, lo + _CHUNK, side="right")))
        hi = ends[to - 1]
        total = np.zeros(hi - lo + 1, dtype=_U)
        np.cumsum(table[raw[lo:hi]] * _powers(_BASE, hi - lo), out=total[1:])
        s, e = starts[at:to] - lo, ends[at:to] - lo
        out[at:to] = (total[e] - total[s]) * _powers(_INVERSE, hi - lo + 1)[s]
        out[at:to] += (e - s).astype(_U)
        at = to
    return mix(out)


def hash_words(texts: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the bounds of each text's words."""
    raw, bounds = text_buffers(texts)
    starts, ends, first = word_spans(raw, bounds)
    return hash_spans(raw, starts, ends, fold), first


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each window of ``size`` words, across text bounds too; the caller drops those."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=_U)
    out = np.zeros(n, dtype=_U)
    for k in range(size):
        out *= _U(0xD6E8FEB86659FD93)
        out += words[k:k + n]
    return mix(out)
