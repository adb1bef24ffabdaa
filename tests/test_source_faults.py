"""Source fault reports against expected rows; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from assetrecon.plans.source_faults import agreement_overlaps, change_history, event_sequence_faults, resent_records


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_resent_records(spark):
    feed = spark.createDataFrame(
        [("r1", "A", "1", "20260101000000"), ("r1", "A", "1", "20260101000000"), ("r2", "A", "1", "20260102000000"),
         ("r3", "A", "1", "20260102000000"), ("r4", "A", None, "20260103000000"), ("r5", "", "1", "20260101000000"),
         ("r6", None, "1", "20260102000000"), ("r7", "A", "", "20260104000000"), ("r8", "A", "1", None)],
        "record_id string, radio_id string, meter_number string, record_ts string",
    )
    assert rows(resent_records(feed)) == [
        ("r1", "A", "1", "20260101000000", 1, 0, None),
        ("r2", "A", "1", "20260102000000", 0, 1, "r1"),
        ("r3", "A", "1", "20260102000000", 0, 1, "r1"),
        ("r7", "A", None, "20260104000000", 0, 1, "r4"),
    ]


def test_records_of_one_radio_are_ranked_month_by_month(spark):
    draw = random.Random(2)
    stamps = [f"2026{draw.randrange(1, 5):02}{draw.randrange(1, 4):02}000000" for _ in range(60)]
    feed = spark.createDataFrame([(f"r{i:02}", "A", None, t) for i, t in enumerate(stamps)], "record_id string, radio_id string, meter_number string, record_ts string")
    first = min((t, f"r{i:02}") for i, t in enumerate(stamps))
    want = [(f"r{i:02}", "A", None, t, 0, sum(s < t for s in stamps), first[1]) for i, t in enumerate(stamps) if t > first[0]]
    assert rows(resent_records(feed)) == sorted(want, key=repr)


def test_event_sequence_faults(spark):
    def event(meter, kind, month, day, time=80000):
        return (meter, kind, 1, 20, month, day, time)

    events = spark.createDataFrame(
        [event("M1 ", "S", 1, 5), event("M1", "S", 1, 5), event("M1", "S", 3, 1), event("M1", "O", 3, 1), event("M1", "R", 3, 2),
         event("M1", "S", 3, 9), event("M2", "O", 2, 1), event("M2", "O", 2, 2), event("M2", "S", 0, 2), event("M2", "O", 7, 31)],
        "meter_no string, event_type string, event_cc long, event_yy long, event_mm long, event_dd long, packed_time long",
    )
    assert rows(event_sequence_faults(events)) == [
        ("M1", "INSTALL", "2020-03-09 08:00:00", "2020-03-01 08:00:00"),
        ("M2", "REMOVE", "2020-02-02 08:00:00", "2020-02-01 08:00:00"),
        ("M2", "REMOVE", "2020-07-31 08:00:00", "2020-02-02 08:00:00"),
    ]


def test_agreement_overlaps(spark):
    def held(customer, start, end, location=7, kind="WA", status="A"):
        parts = [(1, d.year - 2000, d.month, d.day) if d else (0, 0, 0, 0) for d in (start, end)]
        return (customer, location, kind, status, *parts[0], *parts[1])

    day = dt.date
    agreements = spark.createDataFrame(
        [held(1, None, day(2026, 1, 1)), held(2, day(2025, 12, 1), None), held(3, day(2026, 1, 1), None, kind="WA "),
         held(3, day(2024, 1, 1), day(2024, 1, 1)), held(4, None, None, status="F"), held(5, None, None, location=8)],
        "customer_id long, location_id long, service_type string, status string, start_cc long, start_yy long, start_mm long, "
        "start_dd long, end_cc long, end_yy long, end_mm long, end_dd long",
    )
    assert rows(agreement_overlaps(agreements)) == [
        (7, "WA", 1, 2, day(2025, 12, 1), day(2026, 1, 1), False),
        (7, "WA", 2, 3, day(2026, 1, 1), None, True),
    ]


def test_change_history(spark):
    changes = [("S", "20260103", "insert"), ("S", "20260101", "retire"), ("S", "20260101", "retire"), ("S", "20260102", "retire"),
               ("S", "20260104", "retire"), ("T", "20260101", "update")]
    saved = spark.createDataFrame(
        [(run, action, service, 1, "M", 1, None) for service, run, action in changes],
        "run_date string, action string, service_id string, object_id long, meter_no string, status long, changed_fields string",
    )
    found = change_history(saved).select("service_id", "run_date", "previous_run_date", "previous_action", "turn", "revivals")
    assert rows(found) == [
        ("S", "20260101", None, None, "retired", 1),
        ("S", "20260102", "20260101", "retire", None, 1),
        ("S", "20260103", "20260102", "retire", "revived", 1),
        ("S", "20260104", "20260103", "insert", "retired", 1),
        ("T", "20260101", None, None, None, 0),
    ]
