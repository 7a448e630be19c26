"""Distinct word shingles of texts as 64-bit hashes, computed over whole buffers with numpy.

Words are runs of characters other than ASCII white space, compared with A-Z in lower case. A text
with fewer words than a shingle has one shingle, its whole word sequence; one without words has none.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
MULTIPLIER = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes; a different salt gives an independent function."""
    x = x ^ np.uint64((salt * MULTIPLIER) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of the multiplier and of its inverse modulo 2**64, in tables that grow on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            size = max(1 << n.bit_length(), 1 << 16)
            up = np.full(size, MULTIPLIER, np.uint64)
            down = np.full(size, pow(MULTIPLIER, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up, self.down


POWERS = Powers()


def lower_and_spaces() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return lower, space


LOWER, SPACE = lower_and_spaces()
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the offsets of the texts in that list."""
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    begins = inside[1:] & ~inside[:-1]  # one longer than the data, so that an end can be its length
    ends = ~inside[1:] & inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word of one text touches a word of the next
    begins[cuts] = ends[cuts] = True
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = POWERS.upto(len(data))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[LOWER[data]] * up[:len(data)])))
    hashes = mixed((total[stops] - total[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    hashes, bounds = word_hashes(data, offsets)
    sequence = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for j in range(words):
        sequence += mixed(hashes[j:len(hashes) - words + 1 + j], j + 1)
    sequence = mixed(sequence)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= words:
            sets.append(np.unique(sequence[a:b - words + 1]))
        elif b > a:
            few = np.array([sum(int(mixed(hashes[a + j:a + j + 1], j + 1)[0]) for j in range(b - a)) % 2**64], np.uint64)
            sets.append(mixed(few, b - a))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
