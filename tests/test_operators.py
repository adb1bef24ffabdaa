"""Data-quality, matching, change-detection and apply operators on small odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from assetrecon.operators import apply as apply_ops
from assetrecon.operators import changes, match
from assetrecon.operators.quality import duplicates, first_per_key, keep_unique, quarantine_missing
from assetrecon.plans.clean import clean_billing, clean_devices
from assetrecon.plans.reconcile import reconcile
from assetrecon.sources.devices import with_grid_point
from tests.builders import asset_from_billing, assets, billing, billing_row, device_row, devices


def ids(df, col="service_id"):
    return sorted((r[0] for r in df.select(col).collect()), key=lambda v: (v is None, v))


def test_missing_keys_enforce_every_key_and_report_each(spark):
    df = spark.createDataFrame([(None, "G1"), ("R2", ""), ("R3", "G3"), (None, None)], "radio string, register string")
    kept, rejects = quarantine_missing(df, ["radio", "register"])
    assert [tuple(r) for r in kept.collect()] == [("R3", "G3")]
    assert sorted((r.missing_key, r.radio or "", r.register or "") for r in rejects.collect()) == [
        ("radio", "", ""), ("radio", "", "G1"), ("register", "", ""), ("register", "R2", ""),
    ]
    literal, _ = quarantine_missing(df, ["radio", "register"], drop_on=["register"])
    assert sorted((r.radio or "", r.register) for r in literal.collect()) == [("", "G1"), ("R3", "G3")]


def test_duplicates_reported_per_key_removed_cumulatively(spark):
    b = billing(spark, [billing_row("S1", "R1", "G1"), billing_row("S2", "R1", "G2"), billing_row("S3", "R3", "G2")])
    cleaned = clean_billing(b)
    assert ids(cleaned.reports["billing_duplicate_radio"]) == ["S1", "S2"]
    assert ids(cleaned.reports["billing_duplicate_register"]) == ["S2", "S3"]
    assert ids(cleaned.kept) == ["S3"]


def test_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("b",), ("b",)], "k string")
    assert ids(keep_unique(df, "k"), "k") == ["a"]
    assert ids(duplicates(df, "k"), "k") == ["b", "b", None, None]


def test_first_per_key_is_partition_independent(spark):
    rows = [billing_row("S1", "R1", "G1", meter="M2"), billing_row("S1", "R1", "G1", meter="M1"),
            billing_row("S1", None, "G1", meter="M1"), billing_row(None, "R9", "G9", meter="M5"),
            billing_row(None, "R8", "G8", meter="M4")]
    b = billing(spark, rows)
    for parts in (1, 3, 7):
        got = {r.service_id: (r.meter_no, r.radio) for r in first_per_key(b.repartition(parts), "service_id").collect()}
        assert got == {"S1": ("M1", "R1"), None: ("M4", "R8")}


def test_conflicts_and_unmatched(spark):
    b = billing(spark, [billing_row("S1", "R1", "G1"), billing_row("S2", "R7", "G7")])
    d = with_grid_point(devices(spark, [device_row("R1", "G2"), device_row("R2", "G1")]))
    radio = match.conflicts(b, d, on="register", differs="radio")
    register = match.conflicts(b, d, on="radio", differs="register")
    assert [(r.service_id, r.device_radio) for r in radio.collect()] == [("S1", "R2")]
    assert [(r.service_id, r.device_register) for r in register.collect()] == [("S1", "G2")]
    assert match.match_on_both_keys(b, d).count() == 0
    assert ids(match.unmatched_on_any(b, d, ["radio", "register"])) == ["S2"]


def test_null_service_ids_match_null_safe(spark):
    rows = [billing_row(None, "R1", "G1")]
    b = billing(spark, rows)
    a = assets(spark, [asset_from_billing(billing_row(None, "R9", "G9"), 1)])
    d = devices(spark, [device_row("R1", "G1")])
    plan = reconcile(b, d, a)
    assert plan.inserts.count() == 0


def test_revived_asset_and_reason_order(spark):
    b_row = billing_row("S1", "R1", "G1")
    b = billing(spark, [b_row])
    a = assets(spark, [asset_from_billing(b_row, 10, status=2)])
    d = devices(spark, [device_row("R1", "G1")])
    r = reconcile(b, d, a)
    rows = r.updates_with_reasons.collect()
    assert [(x.service_id, x.object_id, x.new_status, x.changed_fields) for x in rows] == [("S1", 10, 0, "status")]


def test_changed_fields_null_safe_and_ordered(spark):
    b_row = billing_row("S1", "R1", "G1", address=None, customer_name="Doe, Jane")
    b = billing(spark, [b_row])
    a = assets(spark, [asset_from_billing(b_row, 10, status=None, x=0.0, y=5.0, address="1 MAIN ST",
                                          customer_name="DOE, JANE", cycle=None)])
    d = devices(spark, [device_row("R1", "G1")])
    r = reconcile(b, d, a)
    (row,) = r.updates_with_reasons.collect()
    assert row.changed_fields == "address,cycle,customer_name,missing_coordinates"
    assert row.new_status is None
    (upd,) = r.updates.collect()
    assert upd.address is None and upd.x is not None and upd.status is None


def test_good_points_never_move(spark):
    b_row = billing_row("S1", "R1", "G1")
    a = assets(spark, [asset_from_billing(b_row, 10, x=7.0, y=5.0)])
    r = reconcile(billing(spark, [b_row]), devices(spark, [device_row("R1", "G1")]), a)
    assert r.updates.count() == 0
    assert changes.coordinate_backfill(r.matched_to_target).count() == 0


def test_retirements_skip_retired_and_take_null_status(spark):
    live = billing_row("S0", "R0", "G0")
    a = assets(spark, [asset_from_billing(live, 1), asset_from_billing(billing_row("S1", "R1", "G1"), 2, status=1),
                       asset_from_billing(billing_row("S2", "R2", "G2"), 3, status=2),
                       asset_from_billing(billing_row("S3", "R3", "G3"), 4, status=None)])
    r = reconcile(billing(spark, [live]), devices(spark, [device_row("R0", "G0")]), a)
    assert sorted((x.service_id, x.object_id, x.status) for x in r.retirements.collect()) == [("S1", 2, 2), ("S3", 4, 2)]


def test_ambiguous_assets_are_left_alone(spark):
    b_row = billing_row("S1", "R1", "G1", address="NEW ADDRESS")
    a = assets(spark, [asset_from_billing(b_row, 1, address="OLD"), asset_from_billing(b_row, 2, address="OLD")])
    r = reconcile(billing(spark, [b_row]), devices(spark, [device_row("R1", "G1")]), a)
    assert (r.inserts.count(), r.updates.count(), r.retirements.count()) == (0, 0, 0)


def test_duplicate_billing_may_update_but_never_inserts_or_retires(spark):
    rows = [billing_row("S1", "R1", "G1", meter="M1", address="NEW"), billing_row("S1", "R2", "G2", meter="M2")]
    a = assets(spark, [asset_from_billing(rows[0], 1, address="OLD")])
    d = devices(spark, [device_row("R1", "G1"), device_row("R2", "G2")])
    r = reconcile(billing(spark, rows), d, a)
    assert r.inserts.count() == 0 and r.retirements.count() == 0
    assert ids(r.updates) == ["S1"]


def test_missing_coordinates_insert_at_origin_or_divert(spark):
    b_row = billing_row("S1", "R1", "G1")
    d = devices(spark, [device_row("R1", "G1", lat=None)])
    a = assets(spark, [asset_from_billing(billing_row("S9", "R9", "G9"), 9)])
    zero = reconcile(billing(spark, [b_row]), d, a)
    assert [(x.x, x.y, x.status) for x in zero.inserts.collect()] == [(0.0, 0.0, 0)]
    assert zero.inserts_without_point.count() == 0
    null = reconcile(billing(spark, [b_row]), d, a, missing="null")
    assert null.inserts.count() == 0 and ids(null.inserts_without_point) == ["S1"]


def test_apply_overwrites_nulls_and_moves_only_to_usable_points(spark):
    b_row = billing_row("S1", "R1", "G1", address=None)
    layer = assets(spark, [asset_from_billing(b_row, 1, address="OLD", x=0.0, y=0.0),
                           asset_from_billing(billing_row("S2", "R2", "G2"), 2)])
    upd = spark.createDataFrame(
        [tuple(dict(zip(["service_id", "meter_no", "location_id", "location_on_property", "service_type", "meter_size",
                         "seq_no", "address", "cycle", "install_date", "cycle_route", "meter_make", "radio", "register",
                         "jurisdiction", "rate_class", "customer_name"], b_row[:17])).values()) + (1, 0, None, 5.0)],
        "service_id string, meter_no string, location_id bigint, location_on_property string, service_type string, "
        "meter_size string, seq_no bigint, address string, cycle bigint, install_date timestamp_ntz, cycle_route string, "
        "meter_make string, radio string, register string, jurisdiction string, rate_class string, customer_name string, "
        "object_id bigint, status bigint, x double, y double",
    )
    out = {r.asset_object_id: r for r in apply_ops.apply_updates(layer, upd).collect()}
    assert out[1].asset_address is None and out[1].asset_status == 0
    assert (out[1].asset_x, out[1].asset_y) == (0.0, 0.0)
    assert out[2].asset_status == 1 and out[2].asset_address == "1 MAIN ST"


def test_plan_then_apply_converges_and_keeps_every_row(spark):
    rows = [billing_row("S1", "R1", "G1", address="NEW"), billing_row("S2", "R2", "G2"), billing_row("S3", "R3", "G3")]
    layer = assets(spark, [asset_from_billing(rows[0], 1, address="OLD", x=None),
                           asset_from_billing(billing_row("S8", "R8", "G8"), 8, status=1),
                           asset_from_billing(rows[2], 3, status=2)])
    d = devices(spark, [device_row("R1", "G1"), device_row("R2", "G2"), device_row("R3", "G3", lat=None)])
    b = billing(spark, rows)
    first = reconcile(b, d, layer)
    plan = first.plan()
    keys = [set(ids(plan.where(F.col("action") == a))) for a in ("insert", "update", "retire")]
    assert keys[0].isdisjoint(keys[1]) and keys[0].isdisjoint(keys[2]) and keys[1].isdisjoint(keys[2])
    nxt = first.next_layer()
    assert nxt.count() == layer.count() + first.inserts.count()
    again = reconcile(b, d, nxt).plan()
    assert again.count() == 0


def test_device_cleaning_reports_suspects_without_removing(spark):
    d = devices(spark, [device_row("R1", "G1", lat=35.0), device_row("R2", "G2"), device_row("R2", "G2")])
    cleaned = clean_devices(d)
    assert cleaned.reports["devices_suspect_coordinates"].count() == 1
    assert ids(cleaned.kept, "radio") == ["R1"]
    assert cleaned.reports["devices_duplicate_radio"].count() == 2


def test_unique_rows_follow_a_file_replaced_outside_spark(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = f"{scratch}/rows.parquet"
    pq.write_table(pa.table({"k": ["a", "b", "b", None], "v": [1, 2, 3, 4]}), path)
    assert sorted(r.v for r in keep_unique(spark.read.parquet(path), "k").collect()) == [1, 4]
    pq.write_table(pa.table({"k": ["x", "y"], "v": [8, 9]}), path)
    after = keep_unique(spark.read.parquet(path), "k")
    assert sorted(r.v for r in after.collect()) == [8, 9]
    assert not after.is_cached


def test_enriched_meters_keep_fan_out_and_unmatched_locations(spark, scratch):
    from assetrecon.plans.jobs import enrich_meters

    # Made-up rows: location 1 has two premises and an account, location 2 only an account, 0 is stock.
    tables = {
        "meter_master": ([("M1 ", 1, "WA", 1), ("M2", 2, "WA", 1), ("M3", 0, "", 0)], "meter_no string, location_id long, service_type string, seq_no long"),
        "premise_address": ([(1, "10"), (1, "12"), (3, "14")], "location_id long, part1 string"),
        "utility_account": ([(1, "01"), (2, "02"), (4, "04")], "location_id long, cycle string"),
        "service_point": ([(1, "WA ", 1, "FY")], "location_id long, service_type string, seq_no long, place_code string"),
        "meter_purchase": ([("M1", 200101), ("M3", 210101), ("M3", 220101)], "meter_no string, packed_date long"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        more = {"premise_address": [f"part{i}" for i in range(2, 7)], "utility_account": ["route", "jurisdiction", "rate_class"]}
        df.selectExpr("*", *[f"cast(null as string) as {c}" for c in more.get(name, [])]).write.parquet(f"{scratch}/{name}.parquet")
    found = enrich_meters(spark, scratch).select("meter_no", "part1", "cycle", "place_code", "packed_date")
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [
        ("M1 ", "10", "01", "FY", 200101),
        ("M1 ", "12", "01", "FY", 200101),
        ("M2", None, "02", None, None),
        ("M3", None, None, None, 210101),
        ("M3", None, None, None, 220101),
    ]
