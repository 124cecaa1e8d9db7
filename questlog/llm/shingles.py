"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5
GROUP_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_random = np.random.default_rng(31)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]  # A-Z count as a-z
PLACES = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, number: int) -> np.ndarray:
    factors = np.full(number, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each run of bytes that aren't ASCII white space."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    border = np.diff(np.r_[True, space, True].astype(np.int8))
    starts, ends = np.flatnonzero(border == -1), np.flatnonzero(border == 1)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), dtype=np.uint64)]
    return starts, mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts]
                         + (ends - starts).astype(np.uint64))


def _group_sets(raw: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    starts, words = _word_hashes(data)
    ends = np.searchsorted(starts, np.cumsum([len(own) + 1 for own in raw]))
    total = max(len(words) - WORDS + 1, 0)
    runs = np.zeros(total, np.uint64)
    for place in range(WORDS):
        runs += words[place:place + total] * PLACES[place]
    runs = mixed(runs)
    first = 0
    for end in ends.tolist():
        if end - first >= WORDS:
            yield np.unique(runs[first:end - WORDS + 1])
        elif end > first:
            short = (words[first:end] * PLACES[:end - first]).sum(dtype=np.uint64) + np.uint64(end - first)
            yield mixed(np.array([short], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
        first = end


def shingle_sets(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    Fewer than five words form one shingle; no words, none.
    """
    group: list[bytes] = []
    held = 0
    for text in texts:
        group.append(text.encode("utf-8", "surrogatepass"))
        held += len(group[-1])
        if held > GROUP_BYTES:
            yield from _group_sets(group)
            group, held = [], 0
    if group:
        yield from _group_sets(group)
