"""Scans, extracts and class reports with every expected row written out; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from assetrecon import schemas
from assetrecon.plans import extracts, jobs
from assetrecon.plans.runs import report_folder, write_class_reports
from assetrecon.sources.assets import flatten_layer
from assetrecon.sources.devices import type_device_fields
from assetrecon.sources.snapshots import read_snapshot

DATE_PARTS = ("cc", "yy", "mm", "dd")
SCHEMAS = {
    "meter_master": "meter_no string, location_id long, service_type string, seq_no long, status string, meter_service string, "
    "meter_size string, make_code string, style_code string, warehouse string, "
    + ", ".join(f"{d}_{p} long" for d in ("install", "manufacture") for p in DATE_PARTS),
    "premise_address": "location_id long, part1 string, part2 string, part3 string, part4 string, part5 string, part6 string",
    "service_point": "location_id long, service_type string, seq_no long, place_code string, meter_count long",
    "utility_account": "location_id long, cycle string, route string, jurisdiction string, rate_class string",
    "meter_attribute": "meter_no string, attr_type string, value string",
    "meter_purchase": "meter_no string, packed_date long, po_number string",
    "code_value": "app string, code_type string, code string, description string",
    "service_agreement": "customer_id long, location_id long, service_type string, status string, "
    + ", ".join(f"{d}_{p} long" for d in ("start", "end") for p in DATE_PARTS),
    "account_holder": "customer_id long, name string, mailing_line string",
    "meter_event": "meter_no string, event_type string, event_cc long, event_yy long, event_mm long, event_dd long, packed_time long, reading long",
}
OPEN = (0, 0, 0, 0)


def meter(no, location, warehouse=" ", status="A ", make="01", seq=1, install=(1, 20, 5, 4)):
    return (no, location, "WA ", seq, status, "R ", " 5/8 ", make, "D ", warehouse, *install, 0, 99, 12, 31)


RAW = {
    "meter_master": [
        meter(" M1 ", 7), meter("M2", 8, make="??", seq=123456, install=(1, 20, 2, 30)), meter("M3", 9, status="P"),
        meter("M4", 0, "SW"), meter("M5", 0, "SW"), meter("M6", 0, "OP"), meter("M7", 0, "ZZ"),
    ],
    "premise_address": [(7, "12 ", " N", "", None, "Oak  Hill", "ST "), (8, " ", None, "", " ", "", "")],
    "service_point": [(7, "WA", 1, "F ", 1), (7, "WA", 1, "F ", 1), (7, "IR", 1, "B", 1)],
    "utility_account": [(7, " 07", "0012 ", "CTY", " "), (8, "X7", "0001", " ", "RES1")],
    "meter_attribute": [
        (" M1", "FX", "R9 "), (" M1", "FX", "R10"), (" M1", "ER", "  "), (" M1 ", "TC", "10"), (" M1", "TC", "9"),
        ("M2", "TC", "Infinity"), ("M6", "ER", "E6"), ("M6", "ER", "E6"), ("M6", "ZZ", "?"),
    ],
    "meter_purchase": [("M6", 1191231, None), ("M6 ", 210230, "PO"), ("M4", 0, None)],
    "code_value": [("UT", "ML", "F", "FRONT YARD "), ("UT", "MM", "01", "ARDENFLOW"), ("XX", "MM", "??", "OTHER"), ("UT", "ST", "D", " ")],
    "service_agreement": [
        (1, 7, "WA", "A", *OPEN, *OPEN), (2, 7, "WA", "T", 1, 26, 7, 1, *OPEN), (2, 7, "WA ", "T", 1, 25, 1, 1, *OPEN),
        (3, 7, "WA", "A", *OPEN, 1, 26, 7, 1), (4, 7, "IR", "A", *OPEN, *OPEN), (5, 7, "WA", "F", *OPEN, *OPEN),
    ],
    "account_holder": [(1, " Doe, Jane ", None), (2, "", None)],
    "meter_event": [
        ("M4", "O", 1, 22, 6, 1, 1, None), ("M5", "O", 1, 22, 6, 31, 120000, None), ("M5", "R", 1, 25, 1, 1, 0, 5),
        ("M7", "S", 1, 22, 6, 1, 0, None), ("M6", "S", 1, 20, 1, 1, 75, None), ("M6", "S", 1, 20, 1, 1, 75, None),
    ],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in RAW.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_service_extract_rows(raw):
    names = ["meter_master", "premise_address", "service_point", "utility_account", "meter_attribute", "code_value", "service_agreement", "account_holder"]
    start = ("000000007-WA-00001", "M1", 7, "FRONT YARD", "WA", "5/8", 1, "12 N Oak  Hill ST", 7, dt.datetime(2020, 5, 4), "07-0012", "ARDENFLOW", "R9", None, "CTY", None)
    other = ("000000008-WA-23456", "M2", 8, None, "WA", "5/8", 123456, None, None, None, "X7-0001", None, None, None, None, "RES1", None, "XXXXXM2")
    # Customer 2 has two agreements in force, whose rows are the same.
    assert rows(extracts.service_extract(*(raw[n] for n in names))) == sorted(
        [(*start, "Doe, Jane", "XXXXXM1"), (*start, None, "XXXXXM1"), other], key=repr
    )


INVENTORY = ["meter_master", "meter_purchase", "meter_attribute", "code_value", "service_agreement", "meter_event"]


def expected_inventory():
    made, installed = dt.datetime(1999, 12, 31), dt.datetime(2020, 5, 4)

    def row(no, location, status="ACTIVE", customer=None, service=None, seq=1, multiplier=None, make="ARDENFLOW", warehouse=None,
            install=installed, bought=None, radio=None, register=None, at=None, event=None, kind="?"):
        return (no, customer, location, "WA", service, status, "R ", seq, " 5/8 ", multiplier, make, None, warehouse, install, made, bought, radio, register, at, event, kind)

    stock = {"warehouse": "OP", "register": "E6", "at": dt.datetime(2020, 1, 1, 0, 1, 15), "event": "INSTALL", "kind": "CLEAN-ACTIVE/NEW_INVENTORY"}
    return [
        row("M1", 7, customer=1, service="000000007-WA-00001", multiplier=9.0, radio="R9", kind="CLEAN-ACTIVE/INSTALLED"),
        row("M2", 8, service="000000008-WA-23456", seq=123456, make=None, install=None, kind="CLEAN-ACTIVE/INSTALLED"),
        row("M3", 9, status="PURGED", service="000000009-WA-00001", kind="PURGED/INSTALLED"),
        row("M4", 0, warehouse="SW", at=dt.datetime(2022, 6, 1, 0, 0, 1), event="REMOVE", kind="ACTIVE/INACTIVE_WAREHOUSE"),
        row("M5", 0, warehouse="SW", event="REMOVE", kind="ACTIVE/INACTIVE_WAREHOUSE"),  # moved on 31 June, after the cutoff all the same
        row("M6", 0, bought=dt.datetime(2019, 12, 31), **stock),
        row("M6", 0, **stock),  # bought on 30 February
    ]


def test_inventory_rows_and_scope(raw):
    tables = [raw[n] for n in INVENTORY]
    assert rows(extracts.inventory_extract(*tables)) == sorted(expected_inventory(), key=repr)
    assert rows(extracts.inventory_in_scope(*tables)) == sorted((r[:-1] for r in expected_inventory()), key=repr)


def test_class_reports_hold_their_rows(spark, scratch):
    inventory = spark.createDataFrame(expected_inventory(), schemas.INVENTORY)
    counts = write_class_reports(spark, inventory, scratch)
    assert counts["CLEAN-ACTIVE/NEW_INVENTORY"] == 2 and counts["AUDIT_METER"] == 0
    for group, name in (("info", "CLEAN-ACTIVE/NEW_INVENTORY"), ("problem", "ACTIVE/INACTIVE_WAREHOUSE"), ("problem", "AUDIT_METER")):
        back = read_snapshot(spark, report_folder(scratch, group, name), schemas.INVENTORY)
        assert rows(back) == sorted((r for r in expected_inventory() if r[-1] == name), key=repr)


def test_feed_fields_are_taken_by_position(spark):
    feed = [f"field {i}" for i in range(1, 41)]
    feed[27], feed[29], feed[31] = "2020-05-04 06:07:08.9", " 35.5 ", "-78.25"
    blank = [""] * 40
    table = spark.createDataFrame([tuple(feed), tuple(blank)], [f"c{i}" for i in range(40)])
    assert rows(type_device_fields(table)) == [("field 5", "field 6", dt.datetime(2020, 5, 4, 6, 7, 8), 35.5, -78.25), (None,) * 5]


def test_layer_points_are_split(spark):
    layer = spark.createDataFrame(
        [(1, "g1", "S1", (2.0, 3.0)), (2, "g2", None, None), (3, "g3", "", (None, 4.0))],
        "object_id long, global_id string, service_id string, shape struct<x: double, y: double>",
    )
    flat = flatten_layer(layer)
    assert flat.columns == ["asset_object_id", "asset_service_id", "asset_x", "asset_y"]
    assert rows(flat) == [(1, "S1", 2.0, 3.0), (2, None, None, None), (3, "", None, 4.0)]


def test_codes_and_padded_text_are_normalised(spark, raw, scratch):
    statuses = ["P ", " ", None, "A"]
    raw["meter_master"].limit(0).union(spark.createDataFrame([meter(f" M{i} ", 7, " OP", s) for i, s in enumerate(statuses)], SCHEMAS["meter_master"])).write.parquet(f"{scratch}/meter_master.parquet")
    spark.createDataFrame([("M1 ", k, 1, 20, 1, 1, 0, None) for k in "SOR"], SCHEMAS["meter_event"]).write.parquet(f"{scratch}/meter_event.parquet")
    assert rows(jobs.normalize_codes(spark, scratch)) == sorted(
        [("master", f"M{i}", "WA", "5/8", "OP", code, name) for i, (code, name) in enumerate([("P", "PURGED"), ("", "ACTIVE"), (None, "ACTIVE"), ("A", "ACTIVE")])]
        + [("event", "M1", None, None, None, code, name) for code, name in (("S", "INSTALL"), ("O", "REMOVE"), ("R", None))], key=repr,
    )
