"""Customer and code lookups against expected rows; all rows are made up for the tests."""

from __future__ import annotations

from assetrecon.plans.extracts import current_customer
from assetrecon.plans.jobs import decode_codes


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_current_customer(spark):
    meters = spark.createDataFrame(
        [("M1", 1, "WA ", "A"), ("M2", 2, "WA", ""), ("M3", 1, "IR", "A"), ("M4", 1, "WA", "P"), ("M5", 0, "WA", "A")],
        "meter_no string, location_id long, service_type string, status string",
    )
    parts = "start_cc long, start_yy long, start_mm long, start_dd long, end_cc long, end_yy long, end_mm long, end_dd long"
    never = (0, 0, 0, 0)
    agreements = spark.createDataFrame(
        [(10, 1, "WA", "A", 1, 20, 1, 1, *never), (11, 1, "WA", "T", *never, 1, 26, 7, 2), (12, 1, "WA", "A", *never, 1, 26, 7, 1),
         (13, 1, "WA", "F", *never, *never), (14, 1, "WA", "A", 1, 26, 7, 2, *never), (15, 2, "WA", "A", *never, 1, 26, 2, 30)],
        f"customer_id long, location_id long, service_type string, status string, {parts}",
    )
    holders = spark.createDataFrame([(10, " DOE, JANE "), (11, "  "), (15, "ROE")], "customer_id long, name string")
    assert rows(current_customer(meters, agreements, holders)) == [
        ("M1", 1, "WA ", 10, "DOE, JANE"),
        ("M1", 1, "WA ", 11, None),
        ("M2", 2, "WA", 15, "ROE"),
        ("M3", 1, "IR", None, None),
    ]


def test_decode_codes(spark, scratch):
    tables = {
        "meter_master": (
            [("M1", 1, "WA", 1, "AF ", "P1"), ("M2", 2, "WA", 1, "XX", None)],
            "meter_no string, location_id long, service_type string, seq_no long, make_code string, style_code string",
        ),
        "service_point": ([(1, "WA", 1, "FY")], "location_id long, service_type string, seq_no long, place_code string"),
        "code_value": (
            [("UT", "ML", "FY  ", "FRONT YARD  "), ("UT", "MM", "AF", "ARDENFLOW"), ("UT", "ST", "P1", "  "), ("CR", "MM", "XX", "OTHER")],
            "app string, code_type string, code string, description string",
        ),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert rows(decode_codes(spark, scratch)) == [
        ("M1", "FY", "FRONT YARD", "AF ", "ARDENFLOW", "P1", None),
        ("M2", None, None, "XX", None, None, None),
    ]
