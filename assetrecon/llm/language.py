"""Language identification with one filter that knows which languages use an n-gram.

The filter is a Bloom filter whose slots hold a bit for each language.  One
look-up of an n-gram returns the set of all languages that contain it.  A
document's language is the one that contains the largest share of its
n-grams, after taking off the share that the filter reports by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.grams import mixed, word_grams, word_sums
from assetrecon.llm.tables import load
from assetrecon.llm.words import chunks, split_words

UNKNOWN = "und"
WIDTH = 3
HASHES = 3
FIT_ROWS = 20_000
LEAST_SHARE = 2e-5


def slots_of(grams: np.ndarray, slots: int) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield (mixed(grams + np.uint64(i + 1)) & np.uint64(slots - 1)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``bits[slot, language]``; languages are ordered by their rows in the sample, largest first."""

    languages: list[str]
    bits: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray) -> LanguageFilter:
        slots = 1 << max(10, int(16 * len(grams)).bit_length())
        bits = np.zeros((slots, len(languages)), bool)
        for slot in slots_of(grams, slots):
            bits[slot, language] = True
        return cls(languages, bits)

    def containing(self, grams: np.ndarray) -> np.ndarray:
        """For each n-gram, the languages that contain it."""
        found = np.ones((len(grams), len(self.languages)), bool)
        for slot in slots_of(grams, len(self.bits)):
            found &= self.bits[slot]
        return found

    def by_chance(self) -> np.ndarray:
        """Share of foreign n-grams that each language reports wrongly."""
        return self.bits.mean(axis=0) ** HASHES

    def decide(self, hits: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each row of ``hits`` and its corrected share of ``total`` n-grams."""
        chance = self.by_chance()
        share = (hits / np.maximum(total, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9)
        share = np.clip(share, 0, 1)
        best = share.argmax(axis=1)
        return best, share[np.arange(len(best)), best]


def fit_languages(docs: DataFrame, most: int = FIT_ROWS, least_share: float = LEAST_SHARE) -> LanguageFilter:
    """Learn each language's usual n-grams from the columns doc_id, text and lang.

    Fits on about ``most`` labelled rows, picked by a hash of doc_id.  An
    n-gram belongs to a language if it makes up ``least_share`` of the
    language's n-grams, so the filter's size has a bound.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    rows = labelled.count()
    if rows > most:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * most / rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, texts in chunks(batches):
            names = np.array(langs.to_pylist(), object)
            for lang in sorted(set(names)):
                own = texts.filter(pa.array(names == lang))
                words, which, _ = split_words(own)
                grams, counts = word_grams(words, WIDTH)
                times = np.repeat(np.bincount(which, minlength=len(words)), counts)
                gram, place = np.unique(grams, return_inverse=True)
                n = np.bincount(place, times, len(gram)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(gram)), pa.array(gram.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"]
                )

    counts = (
        labelled.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(F.broadcast(totals), "lang").where(F.col("n") >= least_share * F.col("total")).toPandas()
    order = usual.drop_duplicates("lang").sort_values(["total", "lang"], ascending=[False, True])["lang"].tolist()
    return LanguageFilter.build(
        order, usual["gram"].to_numpy(np.int64).view(np.uint64), np.array([order.index(x) for x in usual["lang"]], np.int64)
    )


def judged(known: LanguageFilter, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language and score of each text.

    A text without any letter, and every text when no language was learned,
    gets ``und`` and score 0.  On a tie the language with more text in the
    sample wins.
    """
    words, which, ends = split_words(texts)
    grams, counts = word_grams(words, WIDTH)
    per_word = np.column_stack([word_sums(known.containing(grams).astype(np.int32), counts), counts])
    # One column at a time: spread over all words of the texts, the whole table would take most of the memory.
    lengths = np.diff(ends, prepend=0)
    sums = np.column_stack([word_sums(column[which].astype(np.int64), lengths) for column in per_word.T])
    if known.languages:
        best, score = known.decide(sums[:, :-1], sums[:, -1])
    else:
        best, score = np.full(len(sums), -1), np.zeros(len(sums))
    best = np.where(sums[:, -1] > 0, best, -1)
    return np.array([*known.languages, UNKNOWN], object)[best], np.where(best < 0, 0.0, score)


def with_language(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` for every whole text; a null text is ``und``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            names, score = judged(known, texts)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(names.tolist(), pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def in_known_languages(docs: DataFrame, known: LanguageFilter, least_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in a learned language with at least ``least_score``."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([pa.array(range(len(batch))), batch["text"]], names=["row", "text"])
            good = [judged(known, texts) for _, texts in chunks(iter([rows]))]
            yield batch.filter(pa.array([n != UNKNOWN and s >= least_score for names, scores in good for n, s in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """A fifth of the documents, by checksum of the id, that fitting never sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of those not held out."""
    docs = load(spark, folder, "documents")
    known = fit_languages(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return with_language(docs, known).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
