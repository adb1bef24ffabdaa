"""Runs over stored tables give the same rows as lazy ones, and move only what they must.  All rows are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

from pyspark.sql import functions as F

from assetrecon import schemas
from assetrecon.operators.apply import apply_change_set
from assetrecon.operators.bitmaps import rows_among, rows_not_among
from assetrecon.operators.snapshot_diff import snapshot_diff
from assetrecon.plans import jobs
from assetrecon.plans.clean import clean_billing
from assetrecon.plans.reconcile import reconcile
from assetrecon.plans.runs import TableStore, save_snapshots
from tests.builders import asset_from_billing, assets, billing, billing_row, device_row, devices


def _inputs(spark):
    bills = [
        billing_row("S1", "R1", "G1"), billing_row("S2", "R2", "G2"), billing_row("S3", "R3", "G3"),
        billing_row("S4", "R4", "G4"), billing_row("S4", "R5", "G5", meter="M0"),  # one service on two rows
        billing_row(None, "R6", "G6"), billing_row(None, "R7", "G7"), billing_row("S8", "R8", "G8"),
        billing_row("S9", "R8", "G9"), billing_row("S10", "R10", "G8"), billing_row("S11", None, "G11"),
        billing_row("S12", "R12", ""), billing_row("S13", "R13", "G13"), billing_row("S14", "R14", "G13"),
        billing_row("S15", "R15", "G15"), billing_row("S16", "R16", "G16"), billing_row("S17", "R17", "G17"),
    ]
    feed = [
        device_row("R1", "G1"), device_row("R2", "GX"), device_row("RX", "G3"), device_row("R5", "G5"), device_row("R6", "G6"),
        device_row("R8", "G8"), device_row("R9", "G9"), device_row("R9", "G10"), device_row(None, "G11"), device_row("R16", "G16", lat=None),
        device_row("R15", "G15"), device_row("R77", "G77"), device_row("R77", "G77"), device_row("R78", "G78"),
    ]
    layer = [asset_from_billing(b, i, status=i % 3) for i, b in enumerate(bills[1:9])]
    layer += [asset_from_billing(billing_row(s, "RA", "GA"), 50 + i) for i, s in enumerate(["S15", "S15", "S99", "S98"])]
    return billing(spark, bills), devices(spark, feed), assets(spark, layer)


def bytes_moved(df):
    """Runs ``df`` with no table small enough to be sent around, and returns the bytes that its shuffles wrote."""
    spark, settings = df.sparkSession, {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = df.select("*")._jdf.queryExecution()
        query.toRdd().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

    def written(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(written(children.apply(i)) for i in range(children.size()))

    return written(query.executedPlan())


def test_a_stored_run_reports_the_rows_of_a_lazy_one(spark, scratch):
    lazy = reconcile(*_inputs(spark))
    stored = reconcile(*_inputs(spark), materialize=TableStore(spark, scratch))
    expected, found = lazy.reports(), stored.reports()
    assert list(found) == list(expected)
    for name, rows in expected.items():
        assert found[name].columns == rows.columns, name
        assert Counter(found[name].collect()) == Counter(rows.collect()), name
    assert Counter(stored.plan().collect()) == Counter(lazy.plan().collect())
    for name in ("radio_conflicts", "register_conflicts", "unmatched_billing", "unmatched_devices", "source_only", "target_only"):
        assert found[name].count() > 0, name


def test_cleaning_stored_billing_moves_no_row(spark, scratch):
    store = TableStore(spark, scratch)
    cleaned = clean_billing(store("billing", _inputs(spark)[0]), store=store)
    for df in (cleaned.kept, cleaned.reports["billing_duplicate_service_id"], cleaned.reports["_duplicate_keys"]):
        assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()


def test_billing_rows_do_not_move_after_the_last_join(spark, sf0001):
    plan = jobs.billing(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("hashpartitioning")


def test_input_snapshots_are_compressed(spark, scratch):
    save_snapshots({"billing": _inputs(spark)[0]}, scratch)
    parts = [f for f in os.listdir(os.path.join(scratch, "inputs", "billing")) if f.startswith("part-")]
    assert parts and all(f.endswith(".csv.gz") for f in parts)


def test_only_assets_with_a_planned_change_move(spark, scratch):
    bills = [billing_row(f"S{i}", f"R{i}", f"G{i}") for i in range(3000)]
    layer = assets(spark, [asset_from_billing(b, i) for i, b in enumerate(bills)] + [asset_from_billing(billing_row(None, "R", "G"), 9000)])
    retired = spark.createDataFrame([("retire", f"S{i}", i, 2) for i in range(0, 3000, 100)], "action string, service_id string, object_id long, status long")
    known = {f.name for f in retired.schema}
    columns = [f for f in schemas.INSERT_COLUMNS + schemas.UPDATE_COLUMNS if f not in known]
    types = {name[len("asset_"):]: kind for name, kind in schemas.ASSET_FIELDS}
    plan = retired.select("*", *(F.lit(None).cast(types.get(c, "string")).alias(c) for c in dict.fromkeys(columns)))
    applied = apply_change_set(TableStore(spark, scratch)("layer", layer), TableStore(spark, scratch)("plan", plan))
    assert {r.asset_object_id for r in applied.where("asset_status = 2").collect()} == set(range(0, 3000, 100))
    assert applied.count() == 3001
    assert bytes_moved(applied) < 30_000


def test_only_differing_rows_of_snapshots_move(spark, scratch):
    store = TableStore(spark, scratch)
    old = store("old", spark.range(20_000).selectExpr("id", "repeat(sha2(cast(id as string), 512), 2) as name"))
    new = store("new", old.selectExpr("id", "if(id % 10 = 0, 'changed', name) as name"))
    diff = snapshot_diff(old, new, "id", ["id", "name"])
    assert diff.count() == 2000
    assert bytes_moved(diff.where("change = 'changed'")) < 2_500_000


def test_rows_that_a_selection_does_not_concern_stay(spark, scratch):
    store = TableStore(spark, scratch)
    rows = store("rows", spark.range(20_000).selectExpr("if(id = 1, null, id) as id", "repeat(sha2(cast(id as string), 512), 2) as name"))
    few = store("few", rows.where("id % 100 = 0").select("id"))
    among, others = rows_among(rows, few, "id"), rows_not_among(rows, few, "id")
    assert {r.id for r in among.collect()} == set(range(0, 20_000, 100))
    assert Counter(r.id for r in others.collect()) == Counter(None if i == 1 else i for i in range(20_000) if i % 100)
    assert among.columns == others.columns == rows.columns
    assert bytes_moved(among) < 300_000 and bytes_moved(others) < 300_000


def test_only_keys_of_services_move_to_the_devices(spark, scratch):
    bills = [billing_row(f"S{i}", f"R{i}", f"G{i}", address=hashlib.sha512(b"%d" % i).hexdigest() * 4) for i in range(3000)]
    feed = [device_row(f"R{i}", f"G{i}") for i in range(3000)]
    store = TableStore(spark, scratch)

    def shared(name, df):
        return df if name == "services_and_assets" else store(name, df)

    run = reconcile(store("bills", billing(spark, bills)), devices(spark, feed), assets(spark, []), materialize=shared)
    assert run.billing_with_devices.where("x is not null").count() == 3000
    assert bytes_moved(run._services_and_assets) < 1_350_000
