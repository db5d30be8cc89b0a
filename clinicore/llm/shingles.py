"""Hashed word shingles of whole texts, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

#: ASCII letters in lower case, digits and non-ASCII bytes stay; everything else separates words.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
OFFSETS = 1 << 16


def seeded(count: int, seed: int) -> np.ndarray:
    """Odd 64-bit multipliers that are the same in every process."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**63, count, np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_VALUE, PLACE_VALUE, WORD_VALUE = seeded(256, 1), seeded(OFFSETS, 2), seeded(64, 3)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def placed_words(text: bytes | None, fold: bytes = FOLD) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, 64-bit hash) of every word; ``fold`` maps the bytes of a text, those between words to spaces.

    By default words are runs of letters, digits and non-ASCII characters, ASCII case ignored.
    """
    codes = np.frombuffer((text or b"").translate(fold), np.uint8)
    inside = codes != 32
    turns = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    lengths = turns[1::2] - turns[::2]
    if not len(lengths):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(starts, lengths)
    return turns[::2], mixed(np.add.reduceat(BYTE_VALUE[codes[inside]] * PLACE_VALUE[place % OFFSETS], starts))


def word_hashes(text: bytes | None, fold: bytes = FOLD) -> np.ndarray:
    """The hashes of ``placed_words``."""
    return placed_words(text, fold)[1]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, at most as many as there are."""
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total += words[i : i + count] * WORD_VALUE[i]
    return mixed(total)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one shingle, an empty one none."""
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words
    return np.unique(run_hashes(words, width))
