"""Column expressions: keys, masks, dates, clocks, type conforming, projection."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon.functions import conform, derive, geo


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_service_id_keeps_rightmost_digits_and_nulls(spark):
    df = spark.createDataFrame(
        [(42, "WA ", 1), (1234567890, "WA", 1), (7, None, 3), (8, "IR", 123456)],
        "loc bigint, svc string, seq bigint",
    )
    got = [r[0] for r in df.select(derive.service_id(F.col("loc"), F.col("svc"), F.col("seq"))).collect()]
    assert got == ["000000042-WA-00001", "234567890-WA-00001", None, "000000008-IR-23456"]
    inv = [r[0] for r in df.select(derive.inventory_service_id(F.lit(0), F.col("svc"), F.col("seq"))).collect()]
    assert inv == [None] * 4


def test_mask_keeps_last_five_of_trimmed(spark):
    got = one_col(spark, ["40001395       ", " W12", "123456789"], T.StringType(), derive.masked)
    assert got == ["XXXXX01395", "XXXXXW12", "XXXXX56789"]


def test_address_skips_blank_parts(spark):
    df = spark.createDataFrame(
        [("12  ", " N", None, "  ", "APT 3 B", ""), ("", " ", None, None, "", "   ")],
        ",".join(f"p{i} string" for i in range(6)),
    )
    got = [r[0] for r in df.select(derive.joined_address([F.col(f"p{i}") for i in range(6)])).collect()]
    assert got == ["12 N APT 3 B", None]


def test_century_dates(spark):
    df = spark.createDataFrame(
        [(1, 24, 2, 29), (0, 99, 0, 1), (1, 21, 2, 31), (0, 97, 12, 31), (1, 23, 2, 29), (0, 0, 0, 0)],
        "cc bigint, yy bigint, mm bigint, dd bigint",
    )
    got = [r[0] for r in df.select(derive.century_timestamp(*(F.col(c) for c in ["cc", "yy", "mm", "dd"]))).collect()]
    assert got == [dt.datetime(2024, 2, 29), None, None, dt.datetime(1997, 12, 31), None, None]


def test_packed_purchase_dates(spark):
    got = one_col(spark, [1240229, 991231, 0, 1240230, 1241301], T.LongType(), derive.packed_purchase_timestamp)
    assert got == [dt.datetime(2024, 2, 29), dt.datetime(2099, 12, 31), None, None, None]


def test_event_clock_quirk(spark):
    df = spark.createDataFrame(
        [(1, 24, 3, 5, 75, "S"), (1, 24, 3, 5, 120000, "O"), (1, 24, 3, 5, 45, "S"), (1, 24, 3, 5, 250000, "S"),
         (1, 24, 4, 31, 10101, "S"), (1, 24, 0, 5, 10101, "S")],
        "cc bigint, yy bigint, mm bigint, dd bigint, t bigint, ty string",
    )
    parts = [F.col(c) for c in ["cc", "yy", "mm", "dd"]]
    rows = df.select(
        derive.event_timestamp_from_parts(*parts, F.col("t")).alias("at"),
        derive.event_key(*parts, F.col("t"), F.col("ty")).alias("key"),
    ).collect()
    assert [r.at for r in rows] == [
        dt.datetime(2024, 3, 5, 0, 1, 15), dt.datetime(2024, 3, 5, 12), dt.datetime(2024, 3, 5, 0, 0, 45),
        None, None, None,
    ]
    assert [r.key for r in rows] == [
        "2024-03-05 00:01:15", "2024-03-05 12:00:00 O", "2024-03-05 00:00:45 S", "2024-03-05 25:00:00 S",
        "2024-04-31 01:01:01 S", None,
    ]


def test_key_timestamp_nulls_impossible_dates(spark):
    got = one_col(spark, ["2024-04-31 01:01:01 S", "2024-03-05 00:01:15", "2024-03-05 12:00:00 O"],
                  T.StringType(), derive.key_timestamp)
    assert got == [None, dt.datetime(2024, 3, 5, 0, 1, 15), dt.datetime(2024, 3, 5, 12)]


def test_conform_integers(spark):
    got = one_col(spark, [" 12 ", "12.0", "", None, "1_000", "-3"], T.StringType(),
                  lambda c: conform.conform_column(c, T.LongType()))
    assert got == [12, None, None, None, None, -3]


def test_conform_doubles(spark):
    got = one_col(spark, [" 35.5 ", "1d", "1_000", "NaN", "abc", "", "1e2"], T.StringType(),
                  lambda c: conform.conform_column(c, T.DoubleType()))
    assert got[0] == 35.5 and got[1] == 1.0 and got[2] is None and got[3] != got[3]
    assert got[4:] == [None, None, 100.0]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-1-5", dt.datetime(2024, 1, 5)),
        ("20240105010203", dt.datetime(2024, 1, 5, 1, 2, 3)),
        ("2024-01-05 01:02:03.5", dt.datetime(2024, 1, 5, 1, 2, 3)),
        ("2024-01-05 1:2:3.999999", dt.datetime(2024, 1, 5, 1, 2, 3)),
        ("2024-01-05T01:02:03", None),
        ("2024-02-30", None),
        ("2024-01-05 24:00:00", None),
        ("2024-01-05 23:59:60", None),
        ("06/14/2019", None),
        ("2024", None),
        ("0", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ],
)
def test_install_time_layouts(spark, text, expected):
    assert one_col(spark, [text], T.StringType(), conform.parse_install_time) == [expected]


def test_projection_control_points(spark):
    df = spark.createDataFrame(
        [(33.75, -79.0), (35.78, -78.80), (None, -78.8), (float("nan"), -78.8), (95.0, -78.8)], "lat double, lon double"
    )
    x, y = geo.project_columns(F.col("lat"), F.col("lon"))
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert rows[0].x == pytest.approx(2000000.0, abs=0.1) and rows[0].y == pytest.approx(0.0, abs=0.1)
    assert rows[1].x == pytest.approx(2059321.2, abs=0.1) and rows[1].y == pytest.approx(738876.4, abs=0.1)
    assert (rows[2].x, rows[2].y) == (0.0, 0.0)
    assert (rows[3].x, rows[3].y) == (None, None)
    assert (rows[4].x, rows[4].y) == (None, None)
    nx, ny = geo.project_columns(F.col("lat"), F.col("lon"), missing="null")
    assert df.select(nx, ny).collect()[2] == (None, None)


def test_projection_formula_against_published_example():
    # Snyder's worked example: Clarke 1866, parallels 33 and 45 N, origin 23 N 96 W.
    zone = geo.LambertZone(6378206.4, 294.978698214, 33.0, 45.0, 23.0, -96.0, 0.0, 0.0, 1.0)
    x, y = zone.project_point(35.0, -75.0)
    assert x == pytest.approx(1894410.9, abs=0.2) and y == pytest.approx(1564649.5, abs=0.2)


def test_service_area_box_edges_inside(spark):
    df = spark.createDataFrame([(35.63, -78.8), (35.629, -78.8), (None, -78.8), (35.8, float("nan")), (35.91, -78.72)],
                               "lat double, lon double")
    got = [r[0] for r in df.select(geo.outside_box(F.col("lat"), F.col("lon"))).collect()]
    assert got == [False, True, True, True, False]
