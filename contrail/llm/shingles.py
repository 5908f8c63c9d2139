"""Multisets of word shingles as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = np.random.default_rng(11).integers(1, 1 << 63, size=256, dtype="uint64") | np.uint64(1)
_STEP, _JOIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of the lower-cased text; words are what white space separates."""
    data = np.frombuffer(text.lower().encode("utf-8", errors="replace"), dtype="uint8")
    solid = ~_SPACE[data]
    if not solid.any():
        return np.zeros(0, dtype="uint64")
    starts = np.flatnonzero(solid & np.concatenate([[True], ~solid[:-1]]))
    at = np.arange(len(data), dtype="uint64")
    word = np.cumsum(solid & np.concatenate([[True], ~solid[:-1]])) - 1
    place = at - starts[np.maximum(word, 0)].astype("uint64")
    codes = np.where(solid, mix(_BYTE_CODE[data] + place * _STEP), 0)
    return mix(np.add.reduceat(codes, starts))


def shingle_bag(text: str | None, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending, with their counts.

    A text of fewer words is one shingle; a null or blank text has none.
    """
    w = word_hashes(text or "")
    if not len(w):
        return w, np.zeros(0, dtype="int64")
    n = max(1, len(w) - words + 1)
    h = np.full(n, min(len(w), words), dtype="uint64")
    for k in range(min(words, len(w))):
        h = (h + w[k:k + n]) * _JOIN + np.uint64(k)
    return np.unique(mix(h), return_counts=True)


def text_slices(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[slice]:
    """Consecutive texts of about so many characters together, one at least: what one step holds in memory."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size > chars:
            yield slice(first, i)
            first, size = i, 0
        size += len(text or "") + 1
    if size:
        yield slice(first, len(texts))


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller counts over the sum of the larger counts; 0 if either bag is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if shared else 0.0
