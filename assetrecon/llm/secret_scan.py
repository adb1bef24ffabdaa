"""Finding credentials in text, also where they are encoded, several times over.

A scan keeps a worklist of layers.  The text itself is the first; whatever in
a layer can be decoded (URL and Unicode escapes, base64, compressed data)
becomes a layer of its own, until nothing new turns up.  Every layer remembers
which characters of the document each of its characters came from, so a find
deep inside is reported where it stands in the document.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import hashlib
import lzma
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.tables import load
from assetrecon.llm.words import chunks

KINDS = ("assign", "access", "hex")
ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# A run of the allowed characters always matches whole, so its least length can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE = 8

ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
# Only where a run begins; from within one, every place would be tried up to its end.
WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)+")
# The shortest text that can hold a secret is a key, a sign and a value.
TEXT = re.compile(r"[^\n]{14}")
CONTROLS = dict.fromkeys([*range(9), 11, 12, *range(14, 32), 127], "\n")
# Compressed content is scanned in parts of this many bytes, each of which repeats the end of the one before.
PART_BYTES = 64 << 20
OVERLAP_BYTES = 16 << 20
OPENERS = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"x\x01", zlib.decompressobj), (b"x\x5e", zlib.decompressobj),
    (b"x\x9c", zlib.decompressobj), (b"x\xda", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor), (b"\xfd7zXZ", lzma.LZMADecompressor),
)


@dataclass
class Layer:
    """A text and, for each character, its first and end position in the document (None: the document itself)."""

    text: str
    starts: array | None = None
    ends: array | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return self.starts[start], self.ends[end - 1]


def found_in(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of each secret that stands plainly in ``text``."""
    if ASSIGN_HINT.search(text):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= LEAST_VALUE:
                yield "assign", m.start(), m.end()
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


def unescaped(layer: Layer) -> Iterator[Layer]:
    """The whole layer with its URL and Unicode escapes decoded in place, if it holds any."""
    if not ESCAPE.search(layer.text):
        return
    out, starts, ends, at = [], array("q"), array("q"), 0

    def copy(start: int, end: int) -> None:
        out.append(layer.text[start:end])
        starts.extend(range(start, end) if layer.starts is None else layer.starts[start:end])
        ends.extend(range(start + 1, end + 1) if layer.ends is None else layer.ends[start:end])

    def put(text: str, spans: list[tuple[int, int]]) -> None:
        out.append(text)
        starts.extend(s for s, _ in spans)
        ends.extend(e for _, e in spans)

    for m in ESCAPE.finditer(layer.text):
        copy(at, m.start())
        if m[0][0] == "%":
            text, i = bytes.fromhex(m[0].replace("%", "")).decode("utf-8", "replace"), m.start()
            spans = []
            for c in text:
                width = 3 * len(c.encode()) if c != "�" else 3
                spans.append(layer.span(min(i, m.end() - 3), min(i + width, m.end())))
                i += width
            put(text, spans)
        else:
            put(chr(int(m[0][2:], 16)), [layer.span(*m.span())])
        at = m.end()
    copy(at, len(layer.text))
    yield Layer("".join(out), starts, ends)


def unpacked(data: bytes) -> Iterator[bytes | None]:
    """The content of compressed data in overlapping parts, through all its members; None where it is damaged.

    Data that is not compressed gives nothing.
    """
    part, fresh = bytearray(), False
    while opener := next((o for magic, o in OPENERS if data.startswith(magic)), None):
        stream = opener()
        try:
            while not stream.eof and (out := stream.decompress(data, PART_BYTES - len(part))):
                data = getattr(stream, "unconsumed_tail", b"")
                part += out
                fresh = True
                if len(part) >= PART_BYTES:
                    yield bytes(part)
                    start = len(part) - OVERLAP_BYTES
                    while part[start] & 0xC0 == 0x80 and start < len(part) - 1:
                        start += 1  # not within a character
                    del part[:start]
                    fresh = False
        except (zlib.error, OSError, ValueError, lzma.LZMAError):
            if part:
                yield None
            break
        data = stream.unused_data.lstrip(b"\0") if stream.eof else b""
    if fresh:
        yield bytes(part)


def unreadable(error: UnicodeError) -> tuple[str, int]:
    return "\n" * (error.end - error.start), error.end


codecs.register_error("unreadable", unreadable)


def readable(data: bytes) -> str | None:
    """The text in ``data``, with a line end for each control character and each byte that is no UTF-8.

    So secrets are found between binary content, and every character keeps its
    place.  None if no stretch of text is long enough for a secret.
    """
    text = data.decode("utf-8", "unreadable").translate(CONTROLS)
    return text if TEXT.search(text) else None


def encoded_runs(text: str) -> Iterator[tuple[str, Sequence[int]]]:
    """What may be base64, and where each of its characters stands: every run alone, and wrapped lines joined.

    Wrapped lines are equally long.  A shorter line after them may be their
    end, and a line before them their beginning behind other text, or neither,
    so they are joined with and without.
    """
    for m in BASE64.finditer(text):
        yield m[0], range(*m.span())
    for m in WRAPPED.finditer(text):
        lines = [line.span() for line in BASE64_LINE.finditer(text, *m.span())]
        width = [end - start for start, end in lines]
        first = 0
        while first < len(lines):
            end = first + 1
            while end < len(lines) and width[end] == width[first]:
                end += 1
            if width[first] >= 16:
                for a in range(max(first - 1, 0), first + 1):
                    for b in range(end, end + 1 + (end < len(lines) and width[end] < width[first])):
                        if b - a > 1:
                            yield "".join(text[x:y] for x, y in lines[a:b]), array("q", chain.from_iterable(range(x, y) for x, y in lines[a:b]))
            first = end


def decoded(layer: Layer) -> Iterator[Layer | None]:
    """A layer for each base64 run that holds text or compressed text, or for each part of it; None for a damaged one."""
    for run, places in encoded_runs(layer.text):
        if run[1:].islower() and run.isalpha():
            continue  # a long word: base64 text of this length without capitals and digits is next to impossible
        try:
            data = base64.b64decode(run[: len(run) - (len(run) % 4 == 1)] + "==", altchars=b"-_" if "-" in run or "_" in run else None)
        except (binascii.Error, ValueError):
            continue
        start, end = layer.span(places[0], places[-1] + 1)
        for part in unpacked(data):
            if part is None:
                yield None
            elif text := readable(part):
                yield Layer(text, array("q", [start]) * len(text), array("q", [end]) * len(text))
        if text := readable(data):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            after = np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
            before = np.concatenate([[0], after[:-1]])
            at = np.asarray(places)
            first, last = at[before * 4 // 3], at[np.minimum(-(-after * 4 // 3), len(run)) - 1]
            if layer.starts is None:
                starts, ends = first, last + 1
            else:
                starts, ends = np.frombuffer(layer.starts, np.int64)[first], np.frombuffer(layer.ends, np.int64)[last]
            yield Layer(text, *(array("q", x.astype(np.int64).tobytes()) for x in (starts, ends)))


def scan(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]], int]:
    """(plain finds, all finds, damaged compressed layers) of a document; finds are (kind, start, end) in order."""
    order = lambda find: (find[1], KINDS.index(find[0]), find[2])
    plain = sorted(found_in(text), key=order)
    if not (ESCAPE.search(text) or BASE64.search(text)):
        return plain, plain, 0
    every, seen, unopened = set(plain), set(), 0
    # Layers are made one at a time, so that only one part of each compressed layer is in memory.
    work = [iter([Layer(text)])]
    while work:
        layer = next(work[-1], work)
        if layer is work:
            work.pop()
            continue
        if layer is None:
            unopened += 1
            continue
        # A layer that unwraps to itself, or is reached twice in one place, is done.
        key = (layer.span(0, len(layer.text)) if layer.text else None, hashlib.sha256(layer.text.encode("utf-8", "replace")).digest())
        if not layer.text or key in seen:
            continue
        seen.add(key)
        if layer.starts is not None:
            every.update((kind, *layer.span(start, end)) for kind, start, end in found_in(layer.text))
        work.append(chain(unescaped(layer), decoded(layer)))
    return plain, sorted(every, key=order), unopened


def listed(finds: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in finds)


def with_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text: counts and checksum of the plain ones, and the spans of all.

    Spans are kind:start:end in code points, end exclusive, by start.  A null
    or empty text has none.  ``unopened`` counts compressed layers that are
    damaged and could be read only in part.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            rows = []
            for text in texts.to_pylist():
                plain, every, unopened = scan(text)
                counts = [sum(kind == k for kind, _, _ in plain) for k in KINDS]
                rows.append((*counts, hashlib.sha256(listed(plain).encode()).hexdigest(), listed(every), unopened))
            yield pa.RecordBatch.from_arrays(
                [keys, *map(pa.array, zip(*rows))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "unopened"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, unopened long"
    )


def masked(text: str, mark: str = "[secret]") -> str:
    """``text`` with every secret, plain or encoded, replaced by ``mark``."""
    out, at = [], 0
    for _, start, end in scan(text)[1]:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in ``column`` masked; a null text stays null."""

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(masked, na_action="ignore")

    return docs.withColumn(column, mask(F.col(column)))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document; see ``with_secrets``."""
    return with_secrets(load(spark, folder, "documents"))
