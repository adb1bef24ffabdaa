"""Encoding texts with a SentencePiece vocabulary of merges, and decoding them again.

No piece of such a vocabulary reaches from one word into the next, so each
distinct word is segmented once per worker: starting from its characters, the
two neighbours whose union is the best-scored piece are joined until no union
is a piece.  Characters that no piece covers are spelled in bytes.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.tables import load
from assetrecon.llm.words import chunks

BLANK = "▁"
# A word with the blanks before it, a line end, or blanks that no word follows.
SEGMENT = re.compile(r" *[^ \n]+|\n| +")
REMEMBERED_SEGMENTS = 1_000_000


class Vocabulary(dict):
    """Maps a segment of text to its ids, and remembers what it has segmented."""

    _shared: dict[int, Vocabulary] = {}

    def __init__(self, model: bytes):
        super().__init__()
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.ranks = {piece: -library.get_score(i) for piece, i in self.ids.items()}
        self.spelled = {int(library.id_to_piece(i)[3:5], 16): i for i in range(size) if library.is_byte(i)}
        self.bytes = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(BLANK, " ").encode()
        for byte, i in self.spelled.items():
            self.bytes[i] = bytes([byte])

    @classmethod
    def shared(cls, model: bytes) -> Vocabulary:
        """One per Python worker."""
        if hash(model) not in cls._shared:
            cls._shared = {hash(model): cls(model)}
        return cls._shared[hash(model)]

    def __missing__(self, segment: str) -> list[int]:
        if len(self) > REMEMBERED_SEGMENTS:
            self.clear()
        ids: list[int] = []
        for piece in self.merged(list(segment.replace(" ", BLANK))):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids += [self.spelled[b] for b in piece.encode()]
        self[segment] = ids
        return ids

    def merged(self, pieces: list[str]) -> list[str]:
        """Join neighbours in the order of their union's rank, the leftmost first among equals."""
        if len(pieces) > 256:
            return self.merged_long(pieces)
        ranks, none = self.ranks, float("inf")
        unions = [ranks.get(a + b, none) for a, b in zip(pieces, pieces[1:])]
        while unions and (least := min(unions)) < none:
            i = unions.index(least)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            del unions[i]
            if i:
                unions[i - 1] = ranks.get(pieces[i - 1] + pieces[i], none)
            if i < len(unions):
                unions[i] = ranks.get(pieces[i] + pieces[i + 1], none)
        return pieces

    def merged_long(self, pieces: list[str]) -> list[str]:
        """The same for a very long word, with a heap, in time that hardly grows faster than the word."""
        after, before = list(range(1, len(pieces) + 1)), list(range(-1, len(pieces) - 1))
        heap = [(self.ranks[u], i, u) for i in range(len(pieces) - 1) if (u := pieces[i] + pieces[i + 1]) in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, union = heapq.heappop(heap)
            j = after[i]
            if not pieces[i] or j >= len(pieces) or pieces[i] + pieces[j] != union:
                continue
            pieces[i], pieces[j] = union, ""
            after[i] = after[j]
            if after[i] < len(pieces):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(pieces) and (u := pieces[a] + pieces[b]) in self.ranks:
                    heapq.heappush(heap, (self.ranks[u], a, u))
        return [p for p in pieces if p]

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, SEGMENT.findall(" " + text)))) if text else []

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for; bytes that are no UTF-8 are replaced."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ``ids`` and whether decoding them ``restores`` the text, for every whole text.

    ``model`` is the path of a SentencePiece file.  A null or empty text has
    no ids.
    """
    with open(model, "rb") as f:
        content = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.shared(content)
        for keys, texts in chunks(batches, 4 << 20):
            lengths, values, restored = [], [], []
            for text in texts.to_pylist():
                ids = vocabulary.encode(text)
                restored.append(vocabulary.decode(ids) == text)
                lengths.append(len(ids))
                values.append(np.array(ids, np.int32))
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))
            yield pa.RecordBatch.from_arrays([keys, ids, pa.array(restored)], names=["doc_id", "ids", "restores"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, restores boolean"
    )


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document, by default with the merges in the folder named by TOKENIZER_DIR."""
    return encoded(load(spark, folder, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
