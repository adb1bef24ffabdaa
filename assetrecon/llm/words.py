"""Word-wise work on Arrow text columns.

Corpora repeat their words, so each distinct word is handled once and the
results are spread over its occurrences with array operations.
"""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Text worked on at once: what its words need in memory is some twenty times as much.
CHUNK_BYTES = 4 << 20


def release_memory() -> None:
    """Give back what this worker no longer needs: it lives on while other stages run beside it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def text_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)


def stretches(sizes: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """(begin, length) of consecutive rows whose ``sizes`` add up to ``most`` at most; a larger row stands alone."""
    sums, at = np.cumsum(sizes), 0
    while at < len(sums):
        end = max(at + 1, int(np.searchsorted(sums, (sums[at - 1] if at else 0) + most, side="right")))
        yield at, end - at
        at = end


def chunks(batches: Iterator[pa.RecordBatch], most: int = CHUNK_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """(first column, text column) in runs of about ``most`` bytes of text; a null text is empty."""
    release_memory()
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        for at, length in stretches(text_bytes(texts), most):
            yield batch.column(0).slice(at, length), texts.slice(at, length)
    release_memory()


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words between blanks and line ends, each word's number in order, and the texts' ends there."""
    parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
    coded = parts.flatten().dictionary_encode()
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), ends


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As ``word_codes``, with the distinct words as strings."""
    words, which, ends = word_codes(texts)
    return words.to_pylist(), which, ends


class Runs:
    """Runs of integers in flat arrays: all values, and each run's first place and length."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths = values, lengths
        self.firsts = np.cumsum(lengths) - lengths

    def joined(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs ``which`` one after another, and where each ends."""
        sizes = self.lengths[which]
        ends = np.cumsum(sizes)
        at = np.repeat(self.firsts[which] - (ends - sizes), sizes)
        at += np.arange(len(at))
        return self.values[at], ends


# Letters that have a single lower-case form, and the marks that may end a word: two parts that are encoded apart.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"


class WordTokenizer:
    """Encodes texts word by word with a tokenizer whose words end in a piece marked ``</w>``.

    Such a tokenizer lower-cases, never joins across white space and parts a
    word from its end marks.  So the distinct words of a chunk are cut into
    letters and marks, each distinct part is encoded once, and the ids are
    spread over all places with array operations.  Nothing is kept from one
    chunk to the next, so a worker's memory depends on the chunk size alone.
    """

    together = 256
    # Text encoded at once: larger chunks need more memory and save no time.
    chunk_bytes = 2 << 20

    def __init__(self, spec: str):
        # Spark runs a task per core; the library's own threads would only hold memory of their own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def letters(self, words: list[str]) -> Runs:
        """Ids of words made of letters alone: many in one call, cut apart after the marked pieces."""
        found = self.ids([" ".join(words[i : i + self.together]) for i in range(0, len(words), self.together)])
        values = np.concatenate([*found, np.zeros(0, np.int32)])
        return Runs(values, np.diff(np.flatnonzero(self.ends_word[values]) + 1, prepend=0))

    def others(self, words: list[str]) -> Runs:
        found = self.ids(words)
        return Runs(np.concatenate([*found, np.zeros(0, np.int32)]), np.fromiter(map(len, found), np.int64, len(found)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text ends in it."""
        words, which, ends = word_codes(texts)
        plain = pc.match_substring_regex(words, f"^[{LETTERS}]+[{MARKS}]*$").to_numpy(zero_copy_only=False)
        simple, other = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
        stems = pc.utf8_lower(pc.utf8_rtrim(simple, MARKS)).dictionary_encode()
        marks = pc.replace_substring_regex(simple, f"^[{LETTERS}]+", "").dictionary_encode()
        runs = [self.letters(stems.dictionary.to_pylist()), self.others(marks.dictionary.to_pylist()), self.others(other.to_pylist())]
        parts = Runs(np.concatenate([r.values for r in runs]), np.concatenate([r.lengths for r in runs]))
        after_stems = len(stems.dictionary)
        after_marks = after_stems + len(marks.dictionary)
        # Two parts for each plain word and one for each other.
        sizes = np.where(plain, 2, 1)
        order, first = np.empty(int(sizes.sum()), np.int64), np.cumsum(sizes) - sizes
        order[first[plain]] = stems.indices.to_numpy(zero_copy_only=False)
        order[first[plain] + 1] = after_stems + marks.indices.to_numpy(zero_copy_only=False)
        order[first[~plain]] = after_marks + np.arange(len(other))
        values, part_ends = parts.joined(order)
        word_ends = np.concatenate([[0], part_ends])[first + sizes]
        ids, at = Runs(values, np.diff(word_ends, prepend=0)).joined(which)
        return ids, np.concatenate([[0], at])[ends]
