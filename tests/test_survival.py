"""Meter survival against expected rows; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from assetrecon.operators.sequences import with_next
from assetrecon.plans.survival import stays, survival


def test_next_rows_are_found_across_blocks(spark):
    rng = random.Random(3)
    rows = sorted({(rng.choice("ab"), rng.randrange(300)) for _ in range(120)})
    table = spark.createDataFrame([(k, v, v // 40) for k, v in rows], "k string, v int, block int")
    got = {(r.k, r.v): r.then and r.then.v for r in with_next(table, ["k"], "block", ["v"], "then").collect()}
    assert got == {(k, v): min((w for j, w in rows if j == k and w > v), default=None) for k, v in rows}


def test_meters_cut_off_count_up_to_their_age(spark):
    def event(meter, kind, year, month=1, day=1):
        return (meter, kind, 1, year - 2000, month, day, 80000)

    meters = spark.createDataFrame(
        [("M1", "AX", None), ("M2", "AX", "OP"), ("M3", "AX", "AM"), ("M4", "??", ""), ("M5 ", "AX ", "")], "meter_no string, make_code string, warehouse string"
    )
    events = spark.createDataFrame(
        [event("M1", "S", 2010), event("M1", "S", 2010), event("M1", "O", 2012, 6), event("M1", "S", 2024, 1), event("M2", "S", 2020), event("M2", "S", 2021, 6),
         event("M3", "S", 2010), event("M4", "S", 2026, 6), event("M4", "O", 2026, 8), event("M5", "O", 2020), event("M5", "S", 2020), event("M5", "R", 2021)],
        "meter_no string, event_type string, event_cc long, event_yy long, event_mm long, event_dd long, packed_time long",
    )
    codes = spark.createDataFrame([("UT", "MM", "AX", "ARDENFLOW "), ("XX", "MM", "??", "OTHER")], "app string, code_type string, code string, description string")
    ended = stays(meters, events, codes, dt.date(2026, 7, 1))
    assert sorted(map(repr, map(tuple, ended.collect()))) == sorted(map(repr, [
        ("ARDENFLOW", 2, True), ("ARDENFLOW", 2, False), ("ARDENFLOW", 1, False), ("ARDENFLOW", 5, False), ("ARDENFLOW", 6, False), (None, 0, False),
    ]))
    got = {(r.meter_make, r.age_years): (r.at_risk, r.removed, r.survival) for r in survival(ended).collect()}
    assert got == {
        ("ARDENFLOW", 0): (5, 0, 1.0), ("ARDENFLOW", 1): (5, 0, 1.0), ("ARDENFLOW", 2): (4, 1, pytest.approx(0.75)),
        ("ARDENFLOW", 3): (2, 0, pytest.approx(0.75)), ("ARDENFLOW", 4): (2, 0, pytest.approx(0.75)), ("ARDENFLOW", 5): (2, 0, pytest.approx(0.75)),
        ("ARDENFLOW", 6): (1, 0, pytest.approx(0.75)), (None, 0): (1, 0, 1.0),
    }
