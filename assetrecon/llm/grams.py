"""Character n-grams of words as hashed arrays."""

from __future__ import annotations

import functools
import sys

import numpy as np

BLANK = 32


@functools.cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_grams(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams around each letter of the lower-cased words, and how many each word has.

    Words contain no blank.  Everything that is not a letter counts as a
    blank, and so does what lies outside the word.
    """
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = " " * width + " ".join(words).lower() + " " * width
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inner = points[width - 1 : len(points) - width + 1]  # a blank before each word and after the last
    blanks = np.flatnonzero(inner == BLANK)
    is_letter = letters()[points]
    counts = np.add.reduceat(is_letter[width - 1 : len(points) - width + 1].astype(np.int64), blanks)[: len(words)]
    folded = np.where(is_letter, points, BLANK).astype(np.uint64)
    at = np.flatnonzero(is_letter)
    gram = np.zeros(len(at), np.uint64)
    for i in range(-(width // 2), width - width // 2):
        gram = mixed(gram + folded[at + i] + np.uint64(1))
    return gram, counts


def word_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` over consecutive runs of the given lengths."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
