"""Near copies and repeated lines against plain Python over made-up documents, odd rows included."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from assetrecon.llm.boilerplate import without_repeated_lines
from assetrecon.llm.near_copies import near_copies


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def grouped(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Each document's shingle count and the smallest document that links lead to, from all pairs."""
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def versions(seed: int) -> dict[int, str | None]:
    """Chains, stars and exact copies of a few texts that all share one long passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    passage, texts = [word() for _ in range(150)], {}
    for _ in range(12):
        own = passage + [word() for _ in range(rng.randrange(10, 80))]
        for _ in range(rng.randrange(1, 14)):
            changed = list(own)
            for _ in range(rng.randrange(0, 7)):
                changed[rng.randrange(len(changed))] = word()
            texts[len(texts)] = rng.choice([" ", "\n", "\t "]).join(changed)
            if rng.random() < 0.5:
                own = changed
    return texts | {900: None, 901: "", 902: " \n", 903: "One Two", 904: "one\ttwo", 905: "one", 906: "É é É é É", 907: "é é é é é"}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, percent):
    texts = versions(percent)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(rows, percent).collect()}
    assert got == grouped(texts, percent)


def test_lines_on_many_sites_are_cut_as_in_a_plain_count(spark):
    rng = random.Random(3)
    lines = [f"line {i}" for i in range(40)] + ["", "  ", "日本"]
    # A line's number decides how often it is drawn, so its sites range from one to all twenty.
    docs = [
        (i, None if i % 97 == 5 else "\n".join(rng.choices(lines, range(1, len(lines) + 1), k=rng.randrange(0, 6))), rng.choice([None, *"abcdefghijklmnopqrs"]))
        for i in range(300)
    ]
    sites, first = {}, {}
    for i, text, site in docs:
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites.setdefault(line.strip(" "), set()).add(site)
                first.setdefault(line.strip(" "), i)
    cut = {line for line, on in sites.items() if len(on) >= 10}
    assert 5 < len(cut) < len(sites) - 5
    want = {
        i: None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in cut or first[x.strip(" ")] == i)
        for i, text, _ in docs
    }
    rows = spark.createDataFrame(docs, "doc_id long, text string, source string")
    assert {r.doc_id: r.text for r in without_repeated_lines(rows).collect()} == want
