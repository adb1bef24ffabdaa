"""A key holding a third of all rows: results against brute force, and plans that reduce it early.

The hot key, nulls and exact repeats are built here; every operator's result
is compared with a plain-Python computation over the same rows, and its plan
must shrink the hot key inside each task before rows cross the shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from assetrecon.operators.lookup import latest_per_key, text_key
from assetrecon.operators.quality import duplicates, first_per_key, keep_unique

HOT = "HOT"


def _rows():
    rows = []
    for i in range(900):
        # one third of the rows share the hot key
        if i % 3 == 0:
            k = HOT
        elif i % 3 == 1:
            k = f"k{i % 50:02d}"  # small repeated groups
        else:
            k = f"u{i}"  # unique keys
        rows.append((k, f"{i % 7:03d}", i))
    rows += [(None, "001", 1000), (None, "002", 1001), ("u2", "000", 2), ("k01 ", "009", 5)]  # nulls, a repeat, a blank-padded key
    return rows


@pytest.fixture(scope="module")
def hot(spark):
    return spark.createDataFrame(_rows(), "k string, o string, v int").repartition(8)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keep_unique_and_duplicates_match_brute_force(hot):
    counts = Counter(r[0] for r in _rows())
    expected_kept = Counter(r for r in _rows() if counts[r[0]] == 1)
    expected_dups = Counter(r for r in _rows() if counts[r[0]] > 1)
    assert Counter(tuple(r) for r in keep_unique(hot, "k").collect()) == expected_kept
    assert Counter(tuple(r) for r in duplicates(hot, "k").collect()) == expected_dups


def test_duplicate_counts_combine_before_the_shuffle(hot):
    plan = _plan(keep_unique(hot, "k"))
    assert "Window" not in plan
    assert "partial_count" in plan


def test_first_per_key_matches_brute_force(hot):
    best = {}
    for k, o, v in _rows():
        cand = (o is None, o, v is None, v)
        if k not in best or cand < best[k][0]:
            best[k] = (cand, (k, o, v))
    expected = Counter(r for _, r in best.values())
    got = first_per_key(hot, "k", ["o", "v"])
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_first_per_key_combines_before_the_shuffle(hot):
    plan = _plan(first_per_key(hot, "k", ["o", "v"]))
    head = plan.split("Exchange hashpartitioning")[-1]
    assert "partial_min" in head


def test_latest_per_key_matches_brute_force(hot):
    groups = defaultdict(list)
    for k, o, v in _rows():
        groups[None if k is None else k.rstrip(" ")].append((k, o, v))
    expected = Counter()
    for rows in groups.values():
        top = max(o for _, o, _ in rows)
        expected.update(r for r in rows if r[1] == top)
    got = latest_per_key(hot, text_key(F.col("k")), F.col("o"))
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_latest_per_key_limits_each_task_before_the_shuffle(hot):
    plan = _plan(latest_per_key(hot, text_key(F.col("k")), F.col("o")))
    head = plan.split("Exchange hashpartitioning")[-1]
    assert "WindowGroupLimit" in head
