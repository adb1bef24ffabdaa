"""Document operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import bz2
import gzip
import io
import os
import random
import string
import tarfile
import time
import tracemalloc
import zlib
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import keep_one_of_each_group
from assetrecon.llm.boilerplate import without_repeated_lines
from assetrecon.llm.language import LanguageFilter, fit_languages, judged, with_language
from assetrecon.llm.near_copies import RUN_ROWS, Forest, hub_pairs, links_between_groups, near_copies, shingle_sets, signature
from assetrecon.llm.packing import cut_documents, packed, plan_packs, tokenizer_file
from assetrecon.llm.secret_scan import PART_BYTES, masked, scan, unpacked, with_secrets
from assetrecon.llm.sharding import sharded
from assetrecon.llm.subwords import encoded
from assetrecon.llm.toxicity import fit_severity, with_severity

DOCS = "doc_id long, text string, source string, shard string"
FOREST = Forest.for_links(85)


def words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    changed = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(base), " ".join(changed), " ".join(words(2, 5000)), "two words", "two words", "", None, "\n \n", "日本 é"]
    # The column shard clashes with a name that an operator adds.
    return spark.createDataFrame([(i, t, f"s{i}", "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_copies_join_equal_and_similar_texts_only(docs, nothing):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(docs, 85).collect()}
    assert [got[i][1] for i in range(10)] == [0, 0, 0, 3, 4, 4, 6, 7, 8, 9]
    assert got[0][0] == 196 and got[4][0] == 1 and got[6][0] == got[7][0] == 0
    assert near_copies(nothing, 85).count() == 0


def test_a_group_whose_members_resemble_only_their_origin_is_found_whole(spark):
    base = words(3, 400)
    texts = [" ".join(base)]
    for i in range(60):  # each changes other places, so two members are less alike than either is to the origin
        own = list(base)
        for at in random.Random(i).sample(range(0, 400, 8), 5):
            own[at] = f"w{i}x{at}"
        texts.append(" ".join(own))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_copies(rows, 85).collect()} == {0}


def test_copies_between_80_and_85_percent_alike_are_dropped_from_the_corpus(spark):
    base = words(8, 204)
    changed = [f"new{i}" if i in (30, 70, 110, 150) else w for i, w in enumerate(base)]  # 180 of 220 shingles are shared
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed))], "doc_id long, text string")
    assert near_copies(rows, 85).where("kept").count() == 2
    assert [r.doc_id for r in keep_one_of_each_group(spark, rows, "").collect()] == [1]


def test_links_are_found_across_a_region_of_many_runs(spark):
    base = words(4, 300)
    texts = {0: " ".join(base), 4 * RUN_ROWS: " ".join([*base[:150], "changed", *base[151:]])}
    other = np.random.default_rng(0).integers(0, 1 << 16, (4 * RUN_ROWS + 1, FOREST.values)).astype(np.uint16)
    rows = []
    for i, values in enumerate(other):
        values = signature(next(shingle_sets(pa.array([texts[i]]))), FOREST.values) if i in texts else values
        rows.append((1, i.to_bytes(4, "big"), i, values.tobytes(), i))
    region = spark.createDataFrame(rows, "region long, place binary, doc_id long, signature binary, group long")
    docs = spark.createDataFrame([(i, texts.get(i, f"other {i}")) for i in range(len(rows))], "doc_id long, text string")
    assert [tuple(sorted(r)) for r in links_between_groups(region, docs, FOREST).collect()] == [(0, 4 * RUN_ROWS)]


def test_every_copy_in_a_star_of_many_runs_meets_its_origin(spark):
    base, rows = words(7, 300), []
    for i in range(4 * RUN_ROWS + 1):
        own = list(base)
        for at in random.Random(i).sample(range(0, 300, 6), 4) if i else ():
            own[at] = f"w{i}x{at}"
        rows.append((1, i.to_bytes(4, "big"), i, signature(next(shingle_sets(pa.array([" ".join(own)]))), FOREST.values).tobytes(), i))
    region = spark.createDataFrame(rows, "region long, place binary, doc_id long, signature binary, group long")
    links = spark.createDataFrame([(0, 1), (0, 2)], "a long, b long")
    assert {r.b for r in hub_pairs(region, links, FOREST).where("a = 0").collect()} == set(range(1, len(rows)))


def test_shards_are_even_gapless_and_reproducible(docs, nothing):
    rows = docs.select("doc_id", "text").union(docs.select("doc_id", "text"))
    got = sharded(rows, "doc_id", 3).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(3)}
    assert all(v == list(range(len(v))) for v in slots.values()) and sorted(map(len, slots.values())) == [6, 7, 7]
    assert sorted(map(str, got)) == sorted(map(str, sharded(rows, "doc_id", 3).collect()))
    assert sharded(nothing.select("doc_id"), "doc_id", 3).count() == 0


def test_packs_hold_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    got = packed(cut_documents(docs, tokenizer_file())).collect()
    for i, text in ((r.doc_id, r.text) for r in docs.collect()):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert sum(r.length for r in pieces) == len(ids) == pieces[0].doc_tokens
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
    for sequence in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packed(cut_documents(nothing, tokenizer_file())).count() == 0


def test_planned_packs_place_every_length():
    histogram = {2048: 3, 1500: 10, 600: 7, 500: 9, 3: 1000, 1: 5}
    places = plan_packs(histogram)
    for length, count in histogram.items():
        assert sum(p[2] for p in places if p[0] == length) == count


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in encoded(docs, path).collect()}
    for r in docs.collect():
        assert list(got[r.doc_id].ids) == library.encode(r.text or "") and got[r.doc_id].restores


def test_secrets_are_found_through_layers_and_masked(docs):
    secret = "password=abc123456789"  # made up for the test
    inner = base64.b64encode(gzip.compress(secret.encode())).decode()
    for hidden in (secret, base64.b64encode(secret.encode()).decode(), inner, quote(quote(f"x={secret}", safe=""), safe="")):
        text = f"é before {hidden} after"
        plain, every, unopened = scan(text)
        assert len(every) == 1 and every[0][0] == "assign" and unopened == 0
        assert secret[9:] not in masked(text) and masked(text).endswith(" after")
    assert {r.spans for r in with_secrets(docs).collect()} == {""}


def test_a_key_and_its_escaped_value_are_read_together():
    # The credentials are made up for the test.
    for hidden in ("token: abc%2Bdefgh1234", '"password": "ab\\u002Fcdefgh12', "secret = abcdefgh%2Bijklmnop"):
        text = f"é before {hidden} after"
        assert ("assign", text.index(hidden) + (hidden[0] == '"'), text.index(" after")) in scan(text)[1]
        assert masked(text).endswith("[secret] after")


def test_secrets_in_wrapped_base64_are_found():
    secret = "password=abc123456789"  # made up for the test
    content = " ".join(words(9, 50)).encode() + b" " + secret.encode() + b" " + " ".join(words(10, 50)).encode()
    across = b"x" * 50 + b" " + secret.encode() + b" end"  # a line of 76 holds 57 bytes
    for data in (gzip.compress(content), bz2.compress(content), across):
        for after in ("\nafter all", "after"):
            text = "before\n" + base64.encodebytes(data).decode() + after
            assert {kind for kind, _, _ in scan(text)[1]} == {"assign"}
            assert masked(text).startswith("before\n") and masked(text).endswith(after)


def test_compressed_content_of_any_size_and_all_its_members_are_scanned():
    secret = b" password=abc123456789 "  # made up for the test
    large = zlib.compress(b" " * (PART_BYTES - 10) + secret + b" " * 1000, 9)
    assert [secret in part for part in unpacked(large)] == [False, True]
    text = f"before {base64.b64encode(gzip.compress(b'first') + gzip.compress(secret)).decode().rstrip('=')} after"
    assert [kind for kind, _, _ in scan(text)[1]] == ["assign"] and masked(text) == "before [secret] after"


def test_secrets_between_binary_content_are_found():
    secret = b"password=abc123456789"  # made up for the test
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz") as tar:
        entry = tarfile.TarInfo("settings")
        entry.size = len(secret)
        tar.addfile(entry, io.BytesIO(secret))
    noise = bytes(random.Random(1).randrange(256) for _ in range(300))
    for data in (packed.getvalue(), b"HOME=/\0" + secret + b"\0LANG=C\0", b"\x1b[31m" + secret + b"\x1b[0m", "né à ".encode("latin-1") + secret, noise + b"\n" + secret + b"\n" + noise):
        text = f"é before {base64.b64encode(data).decode().rstrip('=')} after"
        at = data.find(secret)
        span = (9 + at * 4 // 3, 9 - (-(at + len(secret)) * 4 // 3)) if at >= 0 else (9, len(text) - 6)
        assert scan(text)[1] == [("assign", *span)]


def test_a_long_unbroken_run_takes_time_in_proportion():
    data = np.random.default_rng(1).integers(0, 256, 1_500_000, np.uint8).tobytes()
    text = base64.b64encode(data).decode()
    begun = time.process_time()
    scan(text)
    assert time.process_time() - begun < 20  # two million characters; quadratic time would take over half an hour


def test_plain_secrets_equal_a_plain_search():
    rng = random.Random(12)
    parts = ["password", "Secret", "api_key", "apikey", "TOKEN", '"', "'", " ", ":", "=", "AKIA", "ABCD1234", "0123456789abcdef", "xy", "é", "\n", "."]

    def runs(text: str, letters: str, start: str, least: int) -> list[tuple[int, int]]:
        found, at = [], 0
        while at < len(text):
            end = at + len(start) if text.startswith(start, at) else at
            while end < len(text) and (end > at or not start) and text[end] in letters:
                end += 1
            if end - at >= max(least, 1):
                found.append((at, end))
            at = end if end > at else at + 1
        return found

    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))  # made up for the test
        want = {("access", *r) for r in runs(text, string.ascii_uppercase + string.digits, "AKIA", 16)}
        want |= {("hex", *r) for r in runs(text, "0123456789abcdef", "", 32)}
        at = 0
        while at < len(text):
            key = next((k for k in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:].lower().startswith(k)), None)
            end = at + len(key or "")
            if key:
                end += text[end : end + 1] in ("'", '"') and text[end : end + 1] != ""
                end += len(text[end:]) - len(text[end:].lstrip(" "))
                if text[end : end + 1] in (":", "=") and end < len(text):
                    end += 1
                    end += len(text[end:]) - len(text[end:].lstrip(" "))
                    end += text[end : end + 1] in ("'", '"') and end < len(text)
                    stop = end
                    while stop < len(text) and text[stop] in string.ascii_letters + string.digits + "+/_.=-":
                        stop += 1
                    if stop - end >= 8:
                        want.add(("assign", at, stop))
                    if stop > end:
                        at = stop
                        continue
            at += 1
        assert set(scan(text)[0]) == want, text


def test_repeated_lines_stay_in_their_first_document(spark, nothing):
    rows = [(i, f"own {i}\nAll rights reserved.", f"s{i % 12}") for i in range(24)] + [(99, None, None), (100, "", "s1")]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == "own 0\nAll rights reserved." and all(got[i] == f"own {i}" for i in range(1, 24))
    assert got[99] is None and got[100] == ""
    assert without_repeated_lines(nothing).count() == 0


def test_judging_a_language_takes_little_more_memory_than_the_words():
    known = LanguageFilter.build(["a", "b", "c", "d"], np.arange(1000, dtype=np.uint64), np.arange(1000) % 4)
    texts = pa.array(["river stone alpha kept den und " * 100_000])
    tracemalloc.start()
    try:
        judged(known, texts)
        assert tracemalloc.get_traced_memory()[1] < 10 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_languages_and_grades_are_learned(spark, docs):
    rows = [(i, " ".join(words(i, 60, "abcde" if i % 2 else "vwxyz")), "aa" if i % 2 else "zz") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = fit_languages(table.where("doc_id < 60"))
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "zz") for r in with_language(table, known).collect())
    odd = {r.doc_id: (r.lang_pred, r.score) for r in with_language(docs, known).collect()}
    assert odd[6] == odd[7] == odd[8] == ("und", 0.0)

    # A made-up insult marks the toxic texts.
    graded = [(i % 2, " ".join(words(i, 40) + ["zzinsult"] * (i % 2) * 3)) for i in range(200)]
    model = fit_severity(spark.createDataFrame(graded, "grade int, text string"), 3)
    judged = spark.createDataFrame([(1, " ".join(words(900, 400)) + " zzinsult zzinsult zzinsult"), (2, " ".join(words(901, 400))), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.toxic for r in with_severity(judged, model).collect()} == {1: True, 2: False, 3: False}
