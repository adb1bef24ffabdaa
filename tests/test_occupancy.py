"""Holders of services by day against plain counting; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from assetrecon.operators.intervals import holder_periods, join_periods
from assetrecon.plans.occupancy import events_with_holder, service_occupancy

DAY0 = dt.date(2019, 1, 1)


def drawn_periods(draw, n):
    def bound():
        return None if draw.random() < 0.15 else DAY0 + dt.timedelta(draw.randrange(0, 40) * 97)

    return [(draw.randrange(5), draw.choice([1, 2, 3, None]), bound(), bound()) for _ in range(n)]


def holds(period, day):
    return (period[2] is None or period[2] <= day) and (period[3] is None or day < period[3])


def test_days_meet_every_period_that_holds_them(spark):
    draw = random.Random(1)
    periods = drawn_periods(draw, 150)
    days = [(draw.randrange(6), DAY0 + dt.timedelta(draw.randrange(-100, 4500))) for _ in range(80)] + [(1, None)]
    got = join_periods(
        spark.createDataFrame(days, "k int, day date"), spark.createDataFrame(periods, "k int, who int, start date, end date"), ["k"], "day"
    )
    want = []
    for k, day in days:
        held = [(k, day, *p[1:]) for p in periods if day and p[0] == k and holds(p, day)]
        want += held or [(k, day, None, None, None)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    nobody = spark.createDataFrame([], "k int, day date")
    assert join_periods(nobody, spark.createDataFrame(periods, "k int, who int, start date, end date"), ["k"], "day").count() == 0


def test_stretches_cover_all_days_with_their_number_of_holders(spark):
    periods = drawn_periods(random.Random(2), 60) + [(9, None, None, None)]
    got = holder_periods(spark.createDataFrame(periods, "k int, who int, start date, end date"), ["k"], "who").collect()
    for k in {p[0] for p in periods}:
        own = sorted((r for r in got if r.k == k), key=lambda r: r.period_start or dt.date.min)
        assert own[0].period_start is None and own[-1].period_end is None
        assert all(a.period_end == b.period_start and a.holders != b.holders for a, b in zip(own, own[1:]))
        for r in own:
            for day in (r.period_start or dt.date(1900, 1, 1), (r.period_end or dt.date(2100, 1, 2)) - dt.timedelta(1)):
                assert r.holders == len({p[1] for p in periods if p[0] == k and p[1] is not None and holds(p, day)})


def agreement(customer, status, start, end, location=7, kind="WA "):
    parts = [(1, d.year - 2000, d.month, d.day) if d else (0, 0, 0, 0) for d in (start, end)]
    return (customer, location, kind, status, *parts[0], *parts[1])


AGREEMENTS = (
    "customer_id long, location_id long, service_type string, status string, "
    + ", ".join(f"{b}_{p} long" for b in ("start", "end") for p in ("cc", "yy", "mm", "dd"))
)
EVENTS = "meter_no string, event_type string, event_cc long, event_yy long, event_mm long, event_dd long, packed_time long, reading long"
METERS = "meter_no string, location_id long, service_type string, status string"


def test_readings_go_to_the_holder_of_their_day(spark):
    def event(meter, kind, year, month, day, reading=None):
        return (meter, kind, 1, year - 2000, month, day, 80000, reading)

    meters = spark.createDataFrame([("M1 ", 7, "WA", "A"), ("M2", 8, "WA", "A"), ("M3", 9, "WA", "P"), ("M4", 0, "WA", "A")], METERS)
    events = spark.createDataFrame(
        [event("M1", "R", 2019, 5, 1, 5), event("M1", "S", 2020, 1, 1), event("M1", "R", 2020, 2, 1, 10), event("M1 ", "R", 2020, 2, 1, 10),
         event("M1", "R", 2021, 6, 1, 20), event("M1", "R", 2022, 1, 1, 30), event("M2", "S", 2020, 1, 1), event("M2", "O", 2021, 1, 1),
         event("M3", "S", 2020, 1, 1), event("M4", "S", 2020, 1, 1)], EVENTS,
    )
    day = dt.date
    agreements = spark.createDataFrame(
        [agreement(1, "F", None, day(2021, 6, 1)), agreement(2, "A", day(2021, 6, 1), None), agreement(3, "T", day(2022, 1, 1), None),
         agreement(4, "F", day(2020, 1, 1), None), agreement(2, "A", day(2021, 1, 1), None, kind="IR")], AGREEMENTS,
    )
    holders = spark.createDataFrame([(1, " Ann "), (2, " "), (3, "Cy")], "customer_id long, name string")
    got = {(r.event_at.date(), r.event_type, r.reading, r.customer_id, r.customer_name) for r in events_with_holder(meters, events, agreements, holders).collect()}
    assert got == {
        (day(2020, 1, 1), "S", None, 1, "Ann"), (day(2020, 2, 1), "R", 10, 1, "Ann"), (day(2021, 6, 1), "R", 20, 2, None),
        (day(2022, 1, 1), "R", 30, 2, None), (day(2022, 1, 1), "R", 30, 3, "Cy"),
    }
    periods = service_occupancy(meters, agreements).collect()
    assert {tuple(r) for r in periods} == {
        (7, "WA", None, day(2022, 1, 1), 1), (7, "WA", day(2022, 1, 1), None, 2), (8, "WA", None, None, 0),
    }


def test_events_that_nobody_held_do_not_meet_by_their_missing_customer(spark):
    meters = spark.createDataFrame([("M1", 7, "WA", "A")], METERS)
    events = spark.createDataFrame([("M1", "S", 1, 20, 1, 1, 80000, None)], EVENTS)
    agreements = spark.createDataFrame([agreement(1, "A", dt.date(2021, 1, 1), None)], AGREEMENTS)
    holders = spark.createDataFrame([(1, "Ann")], "customer_id long, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = events_with_holder(meters, events, agreements, holders)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # A plan names the last join first: customers are looked up for agreements, before events come in.
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert "_stretch" in joins[0] and any("customer_id" in line.split("], [")[0] for line in joins[1:])
    assert [(r.customer_id, r.customer_name) for r in found.collect()] == [(None, None)]
