"""Quality rules for documents: repetition within a text, and lines that many documents of a host share.

A line that more than a few documents of its host carry is a menu, a notice
or a template, not writing.  Such lines are removed from all documents but
the first, and a document that loses most of its words that way is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.grams import mixed
from assetrecon.llm.tables import load, stored
from assetrecon.llm.words import chunks

LEAST_WORDS = 50
# Percent of a text's words that may lie in repeated three-word windows, or in removed lines.
MOST_REPEATED = 50
MOST_REMOVED = 50
# More distinct texts of a host than this make a line boilerplate.
MOST_DOCUMENTS = 10
WINDOW = 3
SPACE = r"[ \t\n\v\f\r]+"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_keys(lines: pa.Array) -> np.ndarray:
    """A hash of each line that letter case, numbers and the width of blanks don't change."""
    plain = pc.replace_substring_regex(pc.utf8_lower(lines), r"[0-9]+", "0")
    plain = pc.utf8_trim_whitespace(pc.replace_substring_regex(plain, SPACE, " "))
    return np.fromiter((xxhash.xxh3_64_intdigest(x) for x in plain.to_pylist()), np.uint64, len(plain)).view(np.int64)


def totals(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over consecutive runs that stop at ``ends``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], ends])])


def repeated_windows(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which words lie in a window of ``WINDOW`` words that their text holds more than once."""
    covered = np.zeros(len(words), bool)
    n = len(words) - WINDOW + 1
    if n < 2:
        return covered
    parts = [owner[:n], *(words[i : i + n] for i in range(WINDOW))]
    key = np.zeros(n, np.uint64)
    for part in parts:
        key = mixed(key + part.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key, kind="stable")
    order = order[(owner[:n] == owner[WINDOW - 1 :])[order]]  # windows within one text
    same = np.ones(max(len(order) - 1, 0), bool)
    for part in parts:
        same &= part[order[1:]] == part[order[:-1]]
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(WINDOW):
        covered[repeated + i] = True
    return covered


def measured(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The ``MEASURES`` of each text, and its distinct lines as (key, words)."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    which = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    line_ends = np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64))
    parts = pc.ascii_split_whitespace(coded.dictionary)
    words = parts.flatten().dictionary_encode()
    word, sizes = words.indices.to_numpy(zero_copy_only=False), pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(words.dictionary).to_numpy(zero_copy_only=False).astype(np.int64)
    # Splitting leaves empty strings at the edges; they are no words.
    part_ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
    real = sizes[word] > 0
    counts, chars = totals(real.astype(np.int64), part_ends), totals(lengths[word], part_ends)
    word = word[real]

    # All words in the order of the texts: each place of a line repeats the words of its distinct line.
    firsts, taken = np.cumsum(counts) - counts, counts[which]
    at = np.repeat(firsts[which] - (np.cumsum(taken) - taken), taken) + np.arange(int(taken.sum()))
    n_words = totals(taken, line_ends)
    owner = np.repeat(np.arange(len(texts)), n_words)

    text_of = np.repeat(np.arange(len(texts)), np.diff(line_ends, prepend=0))
    spoken = counts[which] > 0
    own = np.unique(text_of[spoken] * len(counts) + which[spoken])
    distinct = np.bincount(own // max(len(counts), 1), minlength=len(texts))
    measures = {
        "n_words": n_words,
        "word_chars": totals(chars[which], line_ends),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy(zero_copy_only=False),
        "n_dup_lines": totals(spoken.astype(np.int64), line_ends) - distinct,
        "n_repeat_words": totals(repeated_windows(word[at], owner).astype(np.int64), np.cumsum(n_words)),
    }
    offsets = np.concatenate([[0], np.cumsum(distinct)]).astype(np.int32)
    line = own % max(len(counts), 1)
    rows = pa.StructArray.from_arrays([pa.array(line_keys(coded.dictionary)[line]), pa.array(counts[line])], ["key", "words"])
    return measures, pa.ListArray.from_arrays(pa.array(offsets), rows)


def described(docs: DataFrame, host: str) -> DataFrame:
    """One stored row per document: doc_id, host, a checksum of its text, its measures and its lines."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            measures, lines = measured(texts)
            checks = pa.array([xxhash.xxh3_64_intdigest(t) - (1 << 63) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [keys.field("doc_id"), keys.field("host"), checks, *(pa.array(measures[m], pa.int64()) for m in MEASURES), lines],
                names=["doc_id", "host", "text_key", *MEASURES, "lines"],
            )

    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    schema = f"doc_id long, host string, text_key long, {', '.join(f'{m} long' for m in MEASURES)}, lines array<struct<key: long, words: long>>"
    rows = docs.select(key.alias("key"), F.col("text")).mapInArrow(describe, schema)
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "described")


def frequent_lines(documents: DataFrame, most: int = MOST_DOCUMENTS) -> DataFrame:
    """(host, key, first_doc) of the lines that more than ``most`` different texts of a host hold.

    Copies of one text count once, so a text is not boilerplate for having
    been copied.  Counting reduces each line in every task before it moves.
    """
    lines = documents.select("host", "text_key", "doc_id", F.explode("lines.key").alias("key"))
    return (
        lines.groupBy("host", "key", "text_key").agg(F.min("doc_id").alias("first_doc"))
        .groupBy("host", "key").agg(F.count(F.lit(1)).alias("texts"), F.min("first_doc").alias("first_doc"), F.min_by("text_key", "first_doc").alias("first_text"))
        .where(F.col("texts") > most).drop("texts")
    )


def removable(documents: DataFrame, most: int = MOST_DOCUMENTS) -> DataFrame:
    """(row, key, words) of the frequent lines of each document.

    The first document with a line keeps it, and so do copies of its text.
    """
    own = documents.select("row", "host", "text_key", F.explode("lines").alias("line")).select(
        "row", "host", "text_key", "line.key", "line.words"
    )
    frequent = stored(frequent_lines(documents, most), "frequent")
    return own.join(frequent, ["host", "key"]).where("text_key <> first_text").select("row", "key", "words")


def judged(docs: DataFrame, host: str = "source", most: int = MOST_DOCUMENTS) -> DataFrame:
    """Measures and verdict of every document: ``base_failed``, ``removed_words`` and ``kept``.

    ``docs`` has doc_id, text and the column named by ``host``; others are
    ignored.  A text fails by itself with fewer than ``LEAST_WORDS`` words or
    with more than half of them in repeated three-word windows; a null or
    empty text has none.  Otherwise it is kept unless more than half of its
    words lie in frequent lines.  Rows count one by one, also where a doc_id
    repeats; a null host is one host.
    """
    documents = described(docs, host)
    removed = removable(documents, most).groupBy("row").agg(F.sum("words").alias("removed_words"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    depleted = 100 * F.col("removed_words") > MOST_REMOVED * F.col("n_words")
    return (
        documents.drop("lines").join(removed, "row", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)).cast("long"))
        .select("doc_id", *MEASURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "removed_words")
    )


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with its source as host."""
    return judged(load(spark, folder, "documents"))
