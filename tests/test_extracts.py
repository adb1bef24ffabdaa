"""Billing extracts on small hand-built raw tables with odd rows (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from assetrecon.operators.lookup import effective_on, latest_per_key, pivot_attributes
from assetrecon.plans import extracts
from assetrecon.plans.extracts import classify, latest_install_event

MASTER = (
    "meter_no string, location_id bigint, service_type string, seq_no bigint, status string, meter_service string, "
    "meter_size string, make_code string, style_code string, warehouse string, install_cc bigint, install_yy bigint, "
    "install_mm bigint, install_dd bigint, manufacture_cc bigint, manufacture_yy bigint, manufacture_mm bigint, "
    "manufacture_dd bigint"
)
EVENTS = (
    "meter_no string, event_type string, event_cc bigint, event_yy bigint, event_mm bigint, event_dd bigint, "
    "packed_time bigint, reading bigint"
)


def meter(no, loc, status="A", warehouse="  ", svc="WA ", seq=1):
    return (no, loc, svc, seq, status, "R", "5/8   ", "01", "D ", warehouse, 1, 20, 1, 2, 1, 19, 10, 1)


def test_in_service_filter_drops_purged_stock_and_null_status(spark):
    m = spark.createDataFrame(
        [meter("M1", 10), meter("M2", 0), meter("M3", 11, status="P"), meter("M4", 12, status=None),
         meter("M5", 13, status=" "), meter("M6", 14, status="P ")],
        MASTER,
    )
    assert sorted(r.meter_no for r in extracts.filter_in_service(m).collect()) == ["M1", "M5"]


def test_agreements_in_force_bounds(spark):
    rows = [
        (1, 10, "WA", "A", 1, 26, 7, 1, 0, 0, 0, 0),   # starts on the day: kept
        (2, 10, "WA", "A", 1, 20, 1, 1, 1, 26, 7, 1),  # ends on the day: dropped
        (3, 10, "WA", "T", 0, 0, 0, 0, 0, 0, 0, 0),    # both open: kept
        (4, 10, "WA", "F", 0, 0, 0, 0, 0, 0, 0, 0),    # final: dropped
        (5, 10, "WA", "A", 1, 26, 2, 30, 0, 0, 0, 0),  # impossible start: open, kept
        (6, 10, "WA", "A", 1, 26, 7, 2, 0, 0, 0, 0),   # starts later: dropped
    ]
    a = spark.createDataFrame(
        rows, "customer_id bigint, location_id bigint, service_type string, status string, start_cc bigint, "
        "start_yy bigint, start_mm bigint, start_dd bigint, end_cc bigint, end_yy bigint, end_mm bigint, end_dd bigint",
    )
    kept = effective_on(a, dt.date(2026, 7, 1), ["A", "T"])
    assert sorted(r.customer_id for r in kept.collect()) == [1, 3, 5]


def test_attribute_max_is_text_order(spark):
    eav = spark.createDataFrame(
        [("M1  ", "TC", "9   "), ("M1", "TC", "10"), ("M1", "FX", "R1 "), ("M1", "FX", "R1"), ("M2", "ER", "   ")],
        "meter_no string, attr_type string, value string",
    )
    got = {r.meter_no: r for r in pivot_attributes(eav, {"TC": "tc", "FX": "radio", "ER": "register"}).collect()}
    assert got["M1"].tc == "9" and got["M1"].radio == "R1"
    assert got["M2"].register is None


def test_latest_event_ties_and_type_order(spark):
    ev = spark.createDataFrame(
        [("M1", "S", 1, 24, 3, 5, 120000, None), ("M1", "O", 1, 24, 3, 5, 120000, None),
         ("M2", "S", 1, 24, 3, 5, 75, None), ("M2", "O", 1, 24, 3, 5, 75, None),
         ("M3", "S", 1, 24, 0, 5, 75, None), ("M4 ", "O", 1, 24, 4, 31, 10000, None),
         ("M4", "S", 1, 24, 4, 30, 10000, None), ("M5", "R", 1, 24, 4, 30, 10000, None),
         ("M6", "S", 1, 20, 1, 1, 0, None), ("M6", "S", 1, 20, 1, 1, 0, None)],
        EVENTS,
    )
    got = sorted((r.meter_no.rstrip(), r.last_event_type, r.last_event_at) for r in latest_install_event(ev).collect())
    assert got == [
        ("M1", "INSTALL", dt.datetime(2024, 3, 5, 12)),
        ("M2", "INSTALL", dt.datetime(2024, 3, 5, 0, 1, 15)),
        ("M2", "REMOVE", dt.datetime(2024, 3, 5, 0, 1, 15)),
        ("M4", "REMOVE", None),
        ("M6", "INSTALL", dt.datetime(2020, 1, 1)),
        ("M6", "INSTALL", dt.datetime(2020, 1, 1)),
    ]


def test_classes_keep_blank_and_null_warehouses_apart(spark):
    rows = spark.createDataFrame(
        [("M1", 0, "", "ACTIVE"), ("M2", 0, None, "ACTIVE"), ("M3", 0, "AM", "PURGED"), ("M4", 5, "OP", "ACTIVE"),
         ("M5", 5, "", "ACTIVE"), ("M6", 0, "SW", "PURGED"), ("M7", 0, "UW", "ACTIVE"), ("M8", 0, "ZZ", "ACTIVE"),
         ("M9", 5, None, "PURGED")],
        "meter_no string, location_id bigint, warehouse string, meter_status string",
    )
    got = {r.meter_no: r.inventory_class for r in classify(rows).collect()}
    assert got == {
        "M1": "NOT_INSTALLED/NO_WAREHOUSE", "M2": "UNKNOWN", "M3": "AUDIT_METER", "M4": "ACTIVE/INSTALLED/WAREHOUSE",
        "M5": "CLEAN-ACTIVE/INSTALLED", "M6": "CLEAN-PURGED/SCRAPPED_INVENTORY", "M7": "CLEAN-ACTIVE/USED_INVENTORY",
        "M8": "UNKNOWN", "M9": "PURGED/INSTALLED",
    }


def test_latest_per_key_survives_repartition(spark):
    df = spark.range(2000).select((F.col("id") % 3).alias("k"), (F.col("id") % 17).alias("v"))
    for parts in (1, 5, 16):
        got = latest_per_key(df.repartition(parts), F.col("k"), F.col("v"))
        assert sorted(tuple(r) for r in got.groupBy("k", "v").count().collect()) == [
            (0, 16, 39), (1, 16, 39), (2, 16, 39)
        ]


def test_service_extract_delivers_in_service_id_order(spark, sf0001):
    from assetrecon.plans import jobs

    ids = [r.service_id for r in jobs.service_extract(spark, sf0001).select("service_id").collect()]
    non_null = [i for i in ids if i is not None]
    assert non_null == sorted(non_null) and ids[len(non_null):] == [None] * (len(ids) - len(non_null))


def test_inventory_classes_sum_to_inventory(spark, sf0001):
    from assetrecon.plans import jobs

    inv = jobs.inventory_extract(spark, sf0001)
    total = inv.count()
    by_class = {r.inventory_class: r["count"] for r in inv.groupBy("inventory_class").count().collect()}
    assert sum(by_class.values()) == total and total > 0
