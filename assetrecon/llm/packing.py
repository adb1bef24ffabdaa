"""Packing tokenized documents into training sequences of a fixed length.

Only the histogram of piece lengths, which has no more entries than a
sequence has tokens, is planned on the driver; documents and their places are
matched by rank in distributed joins.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.tables import load, numbered, stored
from assetrecon.llm.words import WordTokenizer, chunks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACES = "length long, first_row long, rows long, first_sequence long, offset long"


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def cut_documents(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every whole text and cut it into pieces of at most ``limit`` tokens.

    A document's ids end with id 1, so an empty or null text is one piece of
    one token.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers, ``doc_tokens`` the document's whole count.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(spec)
        for keys, texts in chunks(batches, words.chunk_bytes):
            ids, ends = words.encode(texts)
            rows, begin = [], 0
            for key, end in zip(keys.to_pylist(), ends.tolist()):
                own = np.append(ids[begin:end], END_OF_DOCUMENT).astype("<u4")
                begin = end
                for at in range(0, len(own), limit):
                    piece = own[at : at + limit]
                    rows.append((key, at, len(piece), zlib.crc32(piece.tobytes()), len(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def plan_packs(histogram: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Place lengths longest first, each into the packs that are shortest so far.

    Packs with the same content are one entry with a count, so the work
    depends on the number of different lengths, not of pieces.  Returns
    (length, first row, rows, first sequence, offset): of the pieces of that
    length, the given run of rows goes to the given run of sequences.
    """
    places, open_packs, sequences = [], [], 0  # open_packs: (tokens used, first sequence, count)
    for length in sorted(histogram, reverse=True):
        row, left = 0, histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= limit:
                used, first, count = heapq.heappop(open_packs)
                if count > left:
                    heapq.heappush(open_packs, (used, first + left, count - left))
                    count = left
            else:
                # New packs take as many pieces of this length as fit, in equal layers.
                used, first, count = 0, sequences, -(-left // (limit // length))
                sequences += count
            places.append((length, row, count, first, used))
            row, left = row + count, left - count
            if used + length < limit:
                heapq.heappush(open_packs, (used + length, first, count))
    return places


def packed(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    Sequences hold at most ``limit`` tokens and are filled from offset 0
    without gaps.  ``pieces`` needs doc_id, start and length (1 to ``limit``).
    """
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    before, seen = {}, 0
    for length in sorted(histogram):
        before[length], seen = seen, seen + histogram[length]
    places = [(n, before[n] + row, count, first, used) for n, row, count, first, used in plan_packs(histogram, limit)]
    # Bounded by the number of lengths, whatever the number of documents.
    table = F.broadcast(spark.createDataFrame(places, PLACES))
    rank = F.col("row_no") - F.col("first_row")
    return (
        numbered(pieces, ["length", "doc_id", "start"])
        .join(table, "length")
        .where((rank >= 0) & (rank < F.col("rows")))
        .withColumn("sequence_id", F.col("first_sequence") + rank)
        .drop("row_no", "row_total", "first_row", "rows", "first_sequence")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces placed in sequences of 2048 tokens; see ``cut_documents`` and ``packed``."""
    return pack_table(load(spark, folder, "documents"))


def pack_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    return packed(cut_documents(docs, tokenizer or tokenizer_file())).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
