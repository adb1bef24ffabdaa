"""Layer audits against expected rows; all rows are made up for the tests."""

from __future__ import annotations

import random

import builders as b
from assetrecon.operators.snapshot_diff import snapshot_diff
from assetrecon.plans.layer_audit import changed_assets, missed_changes


def test_snapshot_diff_equals_a_plain_comparison(spark):
    rng = random.Random(9)
    old = {i: (i, rng.choice(["a", None, ""]), rng.choice([1.0, float("nan"), None])) for i in range(400)}
    new = {i: (i, "changed", r[2]) if i % 50 == 0 else r for i, r in old.items() if i % 71} | {900: (900, "a", None)}
    schema = "id long, s string, v double"
    got = snapshot_diff(spark.createDataFrame([*old.values()], schema), spark.createDataFrame([*new.values()], schema), "id", ["id", "s", "v"])
    want = {("removed", i, None) for i in old if i % 71 == 0} | {("added", 900, None)} | {("changed", i, "s") for i in old if i % 50 == 0 and i % 71}
    assert {(r.change, (r.newer or r.older).id, r.changed_columns) for r in got.collect()} == want


def test_changed_assets_name_their_columns_in_order(spark):
    bill = b.billing_row("S1", "A", "1")
    kept, moved, new = (b.asset_from_billing(bill, i, service_id=f"S{i}") for i in (1, 2, 3))
    moved_now = b.asset_from_billing(bill, 2, x=1.0, service_id="S2", radio=None)
    inserted = b.asset_from_billing(bill, None, service_id="S4")
    older = b.assets(spark, [kept, moved])
    got = changed_assets(older, b.assets(spark, [moved_now, kept, new, inserted, inserted])).collect()
    assert sorted(map(tuple, got), key=repr) == [
        ("added", 3, "S3", None), ("added", None, "S4", None), ("added", None, "S4", None), ("changed", 2, "S2", "asset_radio,asset_x"),
    ]
    assert changed_assets(older.union(b.assets(spark, [inserted])), b.assets(spark, [inserted, moved, kept])).count() == 0


def test_missed_changes(spark):
    saved = [
        ("20260101", "retire", "S1", 1, None, 2), ("20260201", "update", "S1", 1, "M1", 1),  # only the latest counts
        ("20260101", "retire", "S2", 2, None, 2), ("20260101", "retire", "S3", 3, None, 2),
        ("20260101", "insert", "S4", None, "M4", 0), ("20260101", "insert", "S5", None, "M5", None),
        ("20260101", "update", "S6", 6, "M6", 1), ("20260101", "update", "S6", 6, "M6", 1),
        ("20260101", "update", "S7", 7, None, 2), ("20260101", "update", "S8", 8, None, 1),
    ]
    layer = [("S1", "M1", 1), ("S2", None, 2), ("S2", None, None), ("S3", None, 2), ("S5", "M5", 2), ("S6", "M6", 1), ("S6", None, 1), ("S7", None, 2), ("S8", "M8", 1), (None, "M4", 0)]
    got = missed_changes(
        spark.createDataFrame(saved, "run_date string, action string, service_id string, object_id long, meter_no string, status long"),
        spark.createDataFrame(layer, "service_id string, meter_no string, status long"),
    )
    assert {(r.service_id, r.run_date, r.fault) for r in got.collect()} == {
        ("S2", "20260101", "not retired"), ("S4", "20260101", "missing"), ("S5", "20260101", "still retired"),
        ("S6", "20260101", "other meter"), ("S8", "20260101", "other meter"),
    }
