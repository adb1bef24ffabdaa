"""Run folders: snapshots round-trip, reports, audit, refusal and replay."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from assetrecon import schemas
from assetrecon.plans import jobs, rules
from assetrecon.plans.reconcile import EmptyBillingError
from assetrecon.plans.runs import execute_run, load_run, replay, save_run, save_snapshots
from assetrecon.sources.snapshots import mark_complete, new_attempt_id, read_snapshot, run_folder, write_csv
from assetrecon.session import work_root
from assetrecon.sources.tables import read_table
from tests.builders import asset_from_billing, assets, billing, billing_row, device_row, devices

DAY = dt.date(2026, 7, 1)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up text with edge blanks, commas, quotes, a line break and accents.
    names = ["  O'NEIL, \"BUD\"  ", "LINE\nBREAK", "Ærø, Ünï", None, " lead", "trail "]
    rows = [billing_row(f"S{i}", f"R{i}", f"G{i}", customer_name=n) for i, n in enumerate(names)]
    b = billing(spark, rows)
    path = os.path.join(scratch, "billing")
    assert write_csv(b, path) == len(rows)
    back = read_snapshot(spark, path, schemas.BILLING)
    assert back.exceptAll(b).count() == 0 and b.exceptAll(back).count() == 0


def test_reordered_header_fails(spark, scratch):
    b = billing(spark, [billing_row("S1", "R1", "G1")])
    path = os.path.join(scratch, "swapped")
    cols = list(schemas.BILLING_COLUMNS)
    cols[0], cols[1] = cols[1], cols[0]
    write_csv(b.select(*cols), path)
    with pytest.raises(Exception):
        read_snapshot(spark, path, schemas.BILLING).collect()


def _inputs(spark, bill_rows):
    layer = assets(spark, [asset_from_billing(billing_row("S9", "R9", "G9"), 9, status=1)])
    inv = spark.createDataFrame([], schemas.INVENTORY)
    return {"billing": billing(spark, bill_rows), "inventory": inv,
            "devices": devices(spark, [device_row("R1", "G1")]), "assets": layer}


def test_empty_billing_is_refused(spark, scratch):
    with pytest.raises(EmptyBillingError):
        execute_run(spark, _inputs(spark, []), scratch, DAY, apply=True)
    assert os.listdir(scratch) == []


def test_a_stopped_run_is_resumed_and_a_finished_one_is_not(spark, scratch):
    old = _inputs(spark, [billing_row("S1", "R1", "G1")])
    new = _inputs(spark, [billing_row("S2", "R1", "G1")])
    stopped = run_folder(scratch, DAY, new_attempt_id())
    save_snapshots(old, stopped)
    mark_complete(spark, os.path.join(stopped, "inputs"))

    def inserted():
        plan = execute_run(spark, new, scratch, DAY, apply=True, resume=True).plan
        return [r.service_id for r in plan.where("action = 'insert'").collect()]

    assert inserted() == ["S1"]
    assert inserted() == ["S2"]


def test_run_writes_every_report_and_replays(spark, scratch):
    result = execute_run(spark, _inputs(spark, [billing_row("S1", "R1", "G1")]), scratch, DAY)
    reports = {r.report: r.rows for r in result.reports.collect()}
    assert len(reports) == 37 and reports["plan_inserts"] == 1 and reports["plan_retirements"] == 1
    audit = {r.name: r.rows for r in result.audit.collect()}
    assert len(audit) == 44 and audit["billing"] == 1 and audit["UNKNOWN"] == 0
    for group, name in rules.report_catalogue():
        folder = os.path.join(result.folder, "reports", f"report_group={group}", f"report={name.replace('/', '_')}")
        assert any(f.endswith(".csv") for f in os.listdir(folder)), name
    again = replay(spark, scratch, DAY)
    assert again.plan.exceptAll(result.plan).count() == 0 and result.plan.exceptAll(again.plan).count() == 0
    assert sorted(again.audit.collect()) == sorted(result.audit.collect())


def test_save_and_load_newest_attempt(spark, scratch):
    first = _inputs(spark, [billing_row("S1", "R1", "G1")])
    save_run(spark, first, scratch, DAY)
    second = _inputs(spark, [billing_row("S1", "R1", "G1"), billing_row("S2", "R2", "G2")])
    save_run(spark, second, scratch, DAY)
    assert load_run(spark, scratch, DAY)["billing"].count() == 2
    with pytest.raises(FileNotFoundError):
        load_run(spark, scratch, dt.date(2020, 1, 1))


def test_sync_then_replan_is_empty(spark, sf0001):
    assert jobs.replan_after_apply(spark, sf0001).count() == 0


def test_headerless_feed_csv_is_read_by_position(spark, scratch, sf0001):
    from assetrecon.sources.devices import read_device_feed, type_device_fields

    feed = read_table(spark, sf0001, "device_feed")
    path = os.path.join(scratch, "feed")
    feed.write.option("header", False).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    got = read_device_feed(spark, path, fmt="csv")
    expected = type_device_fields(feed)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_runs_are_kept_per_source_folder(spark, sf0001, odd):
    from assetrecon.plans.jobs import runs_root

    assert runs_root(spark, sf0001) == runs_root(spark, sf0001 + "/")
    assert runs_root(spark, sf0001) != runs_root(spark, odd)


def test_extracts_and_cleanings_save_their_text(spark, sf0001):
    root = work_root(spark)
    extract = jobs.service_extract(spark, sf0001)
    newest = sorted(os.listdir(os.path.join(root, "extracts")))[-1]
    saved = read_snapshot(spark, os.path.join(root, "extracts", newest, "inputs", "billing"), schemas.BILLING)
    assert saved.count() == extract.count() > 0
    jobs.clean_assets(spark, sf0001)
    newest = sorted(os.listdir(os.path.join(root, "cleanings")))[-1]
    reports = os.listdir(os.path.join(root, "cleanings", newest, "assets"))
    assert sorted(reports) == ["assets_duplicate_service_id", "assets_missing_service_id"]
