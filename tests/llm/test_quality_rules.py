"""Quality rules against plain counting, on small made-up texts with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from assetrecon.llm.quality_rules import judged

# The column kept clashes with a name that the operator returns.
DOCS = "doc_id long, text string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def own_words(i: int, n: int) -> str:
    return " ".join(f"w{i}x{k:x}z" + "abcdefgh"[k % 8] for k in range(n)).replace("0", "o").replace("1", "i")


def expected(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows], DOCS)


def test_measures_equal_plain_counting(spark):
    texts = [None, "", " \n ", "a b c a b c", "a a a a", "x\x0by\x1cz q r", "é|é\n\né|é\r\n", "a b\na b\na  b", "# # #", "a\x85b c", own_words(1, 3000)]
    got = {r.doc_id: r for r in judged(table(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected(text)
    assert [i for i in got if got[i].kept] == [10]


def test_documents_that_are_mostly_template_are_rejected(spark):
    menu = "\n".join(f"Menu entry {own_words(900 + k, 10)}" for k in range(6))
    rows = [(i, f"{menu}\n{own_words(i, 20)}", "a") for i in range(12)]  # mostly menu
    rows += [(100 + i, f"{menu}\n{own_words(100 + i, 200)}", "a") for i in range(3)]  # mostly own words
    rows += [(200 + i, f"{menu}\n{own_words(200 + i, 20)}", "b") for i in range(10)]  # too few on this host
    rows += [(300 + i, own_words(300, 100), "a") for i in range(40)]  # copies of one text
    got = judged(table(spark, rows), most=10).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(1, 12))

    # The same by plain counting of the texts that hold each line.
    holders = defaultdict(dict)
    for i, text, host in rows:
        for line in text.split("\n"):
            holders[host, line].setdefault(text, i)
    for r, (i, text, host) in zip(sorted(got, key=lambda r: r.doc_id), rows):
        gone = sum(len(WORD.findall(x)) for x in text.split("\n") if len(holders[host, x]) > 10 and min(holders[host, x].values()) != i)
        assert r.removed_words == (gone if i < 300 else 0)


def test_repeated_rows_are_each_judged_and_an_empty_table_gives_none(spark):
    rows = table(spark, [(1, own_words(1, 60), "a")] * 3)
    assert [r.kept for r in judged(rows).collect()] == [True] * 3
    assert judged(rows.limit(0)).count() == 0
