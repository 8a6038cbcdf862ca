"""Words of many texts as flat numpy arrays, and 64-bit fingerprints of word sequences.

A text's words are its longest runs of bytes other than space and ``\\t``-``\\r``. All
texts of an Arrow batch are handled together: one array holds the fingerprints of all
words, and ``bounds`` says where each text's words begin. Fingerprints depend only on
the bytes, never on the batch, so they agree between tasks and reruns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[32] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES // 4), base, dtype=np.uint64)
        have[0] = 1
        np.cumprod(have, out=have)
        if len(have) <= 2 * PIECE_BYTES:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    n = len(texts)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32, n + 1, texts.offset * (8 if wide else 4)).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def parts_by_size(texts: pa.Array, most: int = 4 * PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text each, or of one longer text."""
    _, at = text_bytes(texts)
    lo, n = 0, len(at) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, side="right")) - 1)
        yield lo, min(hi, n)
        lo = hi


def _piece_ends(raw: np.ndarray, gap: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts the bytes into pieces that never cut a word."""
    lo, n = 0, len(raw)
    while lo < n:
        hi = min(lo + PIECE_BYTES, n)
        while hi < n and not gap[raw[hi]]:
            ahead = np.flatnonzero(gap[raw[hi : hi + 4096]])
            hi = hi + int(ahead[0]) if len(ahead) else min(hi + 4096, n)
        yield lo, hi
        lo = hi


def word_spans(raw: np.ndarray, starts: np.ndarray, gap: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``starts`` are the texts' first bytes."""
    inside = ~gap[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[starts] = True
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    first = inside & (~before | cut[:-1])
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    last = inside & (~after | cut[1:])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_fingerprints(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and ``bounds``: text i has words ``bounds[i]:bounds[i + 1]``.

    ``lower`` treats A-Z as a-z.
    """
    raw, at = text_bytes(texts)
    prints, firsts, _ = _fingerprints(raw, at, _LOWER_VALUES if lower else _BYTE_VALUES, _IS_SPACE)
    return prints, np.searchsorted(firsts, at)


def blank_separated(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, first byte and end of every run of bytes other than the blank."""
    return _fingerprints(raw, at, _BYTE_VALUES, _IS_BLANK)


def _fingerprints(raw: np.ndarray, at: np.ndarray, values: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for lo, hi in _piece_ends(raw, gap):
        piece = raw[lo:hi]
        inner = at[np.searchsorted(at, lo) : np.searchsorted(at, hi)] - lo
        s, e = word_spans(piece, inner, gap)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * powers(_BASE_INVERSE, len(piece)), out=sums[1:])
        found.append((mix((sums[e] - sums[s]) * powers(_BASE, len(piece))[s]), s + lo, e + lo))
    prints, firsts, ends = map(np.concatenate, zip(*found, strict=True))
    return prints, firsts, ends


def window_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """A fingerprint for each run of ``size`` words, by the run's first word."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words * powers(_BASE_INVERSE, n), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * powers(_BASE, n)[: n - size + 1])


def within(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all runs of ``size`` words that stay in one text, and the texts."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    skipped = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - skipped[text] + bounds[:-1][text], text
