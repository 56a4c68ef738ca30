"""Hashed word shingles of whole texts, computed over text buffers instead of word by word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2^64, extended as longer texts come."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            n = max(n + n // 4, 1 << 18)
            self.up, self.down = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, b)])) for b in (BASE, UNBASE)
            )
        return self.up, self.down


def word_hashes(raw: np.ndarray, bounds: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and where each text's words begin (one more entry than texts).

    A word is a run of bytes other than ASCII white space; A-Z count as a-z.
    """
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    word = ~BLANK[raw]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = powers.to(len(raw))
    total = np.cumsum((LOWER[raw].astype(np.uint64) + np.uint64(1)) * up[: len(raw)], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mixed((total[ends] - before) * down[starts]), np.searchsorted(starts, bounds)


def shingle_sets(words: np.ndarray, firsts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    runs = words.copy()
    for k in range(1, size):
        whole_runs = max(0, len(words) - k)
        runs[:whole_runs] = mixed(runs[:whole_runs] * BASE + words[k:])
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(runs[a: b - size + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:
            whole = words[a: a + 1].copy()
            for w in words[a + 1: b]:
                whole = mixed(whole * BASE + w)
            yield mixed(whole + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)
