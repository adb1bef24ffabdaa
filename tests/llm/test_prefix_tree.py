"""The tree of shared openings against plain dictionaries, on small made-up conversations with odd rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from assetrecon.llm import prefix_tree
from assetrecon.llm.prefix_tree import NodeTable

# The column depth clashes with a name that the operator returns.
TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, others=()):
    turns = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(v)) for c, v in turns.items()}
    members, below = defaultdict(list), defaultdict(set)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[turns[c][:d]].append(c)
            for up in range(d + 1):
                below[turns[c][:up]].add(turns[c][:d])
    inner = {k[:-1] for k in members if k}
    return sorted(
        (
            own[0], len(k), members[k[:-1]][0] if k else None, len(own), sum(len(x) == len(k) + 1 for x in below[k]),
            sum(x not in inner for x in below[k]), sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below[k] if x),
            hashlib.sha256(",".join(str(c) for c in own if turns[c] == k).encode()).hexdigest(),
        )
        for k, own in members.items()
    )


def nodes(spark, rows, others=None):
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    members = others and spark.createDataFrame([(c,) for c in others], "conv_id long")
    return sorted(tuple(r) for r in prefix_tree.prefix_tree(turns, members).collect())


@pytest.fixture()
def conversations():
    # Made-up turns: few different texts, so that conversations share openings.
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", None]) if t else "user", rng.choice(["hi", "é", None])) for c in range(60) for t in range(rng.randrange(1, 7))]
    return rows + [(7, 0, "user", "hi"), (7, None, "user", "hi"), (7, 2, "user", "hi"), (None, 0, "user", "lost"), (5000, 9, "", "")]


def test_nodes_equal_those_of_plain_dictionaries(spark, conversations):
    others = [*range(60), 5000, 9999]
    assert nodes(spark, conversations, others) == expected(conversations, others)


def test_long_conversations_are_cut_into_blocks(spark, conversations, monkeypatch):
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", 2)
    assert nodes(spark, conversations) == expected(conversations)


def test_no_conversation_has_no_tree(spark):
    assert nodes(spark, []) == []


def test_every_digest_has_its_own_slot_and_no_other_is_found():
    a, b = np.random.default_rng(1).integers(0, 1 << 63, (2, 10_000)).astype(np.uint64)
    a[:5000] = 7  # digests that differ in one half only
    table = NodeTable(a[:9000], b[:9000])
    assert sorted(table.slots(a[:9000], b[:9000])) == list(range(9000))
    assert (table.slots(a[9000:], b[9000:]) == -1).all()
