"""Vectorised hashing of the words and byte windows of many texts at once.

A batch of texts is laid end to end in one byte array, and every hash of a byte range is
the difference of two prefix sums, so no Python code runs per word or per window. All
arithmetic is modulo 2**64. Words are maximal runs of bytes other than space and
\\x09-\\x0D; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``length`` bytes."""
    global _powers, _inverse_powers
    if len(_powers) <= length:
        size = max(1 << 20, 1 << int(length + 1).bit_length())
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        _inverse_powers = np.multiply.accumulate(steps)
    return _powers, _inverse_powers


class Texts:
    """A batch of UTF-8 texts as one byte array, each text followed by a newline."""

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.sizes = sizes
        self.starts = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]

    def prefix_sums(self, *, lower: bool = False) -> np.ndarray:
        powers, _ = _tables(len(self.data))
        terms = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data]
        terms *= powers[: len(terms)]
        return np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))

    def range_hashes(self, sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each range, wherever in the batch it lies."""
        _, inverse = _tables(len(self.data))
        return mix((sums[ends] - sums[begins]) * inverse[begins])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of every word of the batch."""
        space = _SPACE[self.data]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
        return edges[0::2], edges[1::2]

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for each text the index of its first word (plus the end)."""
        begins, ends = self.words()
        hashes = self.range_hashes(self.prefix_sums(lower=True), begins, ends)
        return hashes, np.searchsorted(begins, np.append(self.starts, len(self.data)))


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``width`` words.

    A text of fewer words has one element, its whole sequence; one without words has none.
    """
    batch = Texts(texts)
    words, firsts = batch.word_hashes()
    count = max(0, len(words) - width + 1)
    runs = np.full(count, width, np.uint64)
    for place in range(width):
        runs += words[place : place + count] * _PLACES[place]
    runs = mix(runs)
    sets = []
    for first, end in zip(firsts[:-1], firsts[1:], strict=True):
        if end - first >= width:
            found = np.sort(runs[first : end - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > first:
            short = np.uint64(end - first) + (words[first:end] * _PLACES[: end - first]).sum(dtype=np.uint64)
            sets.append(mix(np.atleast_1d(short)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
