"""Named jobs over a folder of raw tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame.  They are the units an operator
schedules and the entry points of the tests; the operators they call take
DataFrames and can be composed freely.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon import schemas
from assetrecon.functions.conform import parse_install_time, to_double
from assetrecon.functions.derive import (
    century_timestamp,
    event_timestamp_from_parts,
    event_type_name,
    inventory_service_id,
    joined_address,
    masked,
    meter_status_name,
    packed_purchase_timestamp,
    service_id,
)
from assetrecon.operators import apply as apply_ops
from assetrecon.operators import changes
from assetrecon.operators import lookup
from assetrecon.operators.quality import first_per_key
from assetrecon.plans import clean, extracts, rules
from assetrecon.plans.clean import Cleaned, public_reports
from assetrecon.plans.reconcile import Reconciliation, reconcile
from assetrecon.plans.runs import (
    RunResult,
    TableStore,
    execute_run,
    load_snapshots,
    replay,
    save_run,
    save_snapshots,
    snapshot_folder,
    write_all,
    write_class_reports,
)
from assetrecon.session import work_root
from assetrecon.sources.snapshots import new_attempt_id, read_snapshot, write_csv
from assetrecon.sources.assets import flatten_layer
from assetrecon.sources.devices import type_device_fields, with_grid_point
from assetrecon.sources.tables import RawTables


def tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


# ---------------------------------------------------------------- inputs


def billing(spark: SparkSession, folder: str) -> DataFrame:
    """The billing service table built from the raw billing tables (unordered)."""
    t = tables(spark, folder)
    return extracts.service_extract(
        t.meter_master, t.premise_address, t.service_point, t.utility_account,
        t.meter_attribute, t.code_value, t.service_agreement, t.account_holder,
    )


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The classified meter inventory built from the raw billing tables."""
    t = tables(spark, folder)
    return extracts.inventory_extract(
        t.meter_master, t.meter_purchase, t.meter_attribute, t.code_value, t.service_agreement, t.meter_event
    )


def devices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed device records of the vendor feed."""
    return type_device_fields(tables(spark, folder).device_feed)


def assets(spark: SparkSession, folder: str) -> DataFrame:
    """The flattened asset layer."""
    return flatten_layer(tables(spark, folder).asset_layer).select(*schemas.ASSET_COLUMNS)


def run(spark: SparkSession, folder: str, missing: str = "zero") -> Reconciliation:
    """The reconciliation of one folder's tables, lazily."""
    t = tables(spark, folder)
    bill = extracts.service_extract(
        t.meter_master, t.premise_address, t.service_point, t.utility_account,
        t.meter_attribute, t.code_value, t.service_agreement, t.account_holder,
    )
    devs = type_device_fields(t.device_feed)
    layer = flatten_layer(t.asset_layer).select(*schemas.ASSET_COLUMNS)
    return reconcile(bill, devs, layer, missing=missing)


# ---------------------------------------------------------------- sources


def scan_device_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed by field position and type radio, register, install time and coordinates."""
    return devices(spark, folder)


def scan_asset_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the layer export: no global id, point split into x and y, columns prefixed."""
    return assets(spark, folder)


def conform_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's raw install-time text next to its normalised whole-second timestamp."""
    feed = tables(spark, folder).device_feed
    raw = F.col(f"`{feed.columns[schemas.DEVICE_FEED_POSITIONS['installed_at'] - 1]}`")
    return feed.select(F.col("record_id"), raw.alias("raw"), parse_install_time(raw).alias("installed_at"))


def reproject_points(spark: SparkSession, folder: str) -> DataFrame:
    """Device records with their state-plane grid point in US survey feet."""
    return with_grid_point(devices(spark, folder))


# ---------------------------------------------------------------- derivations


def compose_service_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Service ids composed from location, service type and sequence (inventory form null at location 0)."""
    m = tables(spark, folder).meter_master
    loc, svc, seq = F.col("location_id"), F.col("service_type"), F.col("seq_no")
    return m.select(
        "meter_no", "location_id",
        service_id(loc, svc, seq).alias("service_id"),
        inventory_service_id(loc, svc, seq).alias("inventory_service_id"),
    )


def assemble_address(spark: SparkSession, folder: str) -> DataFrame:
    """One address line per premise from its six trimmed parts."""
    p = tables(spark, folder).premise_address
    return p.select("location_id", joined_address([F.col(c) for c in extracts.ADDRESS_PARTS]).alias("address"))


def mask_meter_no(spark: SparkSession, folder: str) -> DataFrame:
    """Meter numbers masked for sharing: XXXXX and the last five characters."""
    m = tables(spark, folder).meter_master
    return m.select("meter_no", masked(F.col("meter_no")).alias("masked_meter_no"))


def decode_century_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Install and manufacture dates of each meter from their century-flag parts."""
    m = tables(spark, folder).meter_master
    return m.select(
        "meter_no",
        century_timestamp(F.col("install_cc"), F.col("install_yy"), F.col("install_mm"), F.col("install_dd")).alias(
            "install_date"
        ),
        century_timestamp(
            F.col("manufacture_cc"), F.col("manufacture_yy"), F.col("manufacture_mm"), F.col("manufacture_dd")
        ).alias("manufacture_date"),
    )


def decode_packed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase dates from packed YYMMDD values."""
    p = tables(spark, folder).meter_purchase
    return p.select("meter_no", "packed_date", packed_purchase_timestamp(F.col("packed_date")).alias("purchase_date"))


def decode_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Event timestamps from date parts and packed clocks."""
    e = tables(spark, folder).meter_event
    return e.select(
        "meter_no", "event_type", "packed_time",
        event_timestamp_from_parts(
            F.col("event_cc"), F.col("event_yy"), F.col("event_mm"), F.col("event_dd"), F.col("packed_time")
        ).alias("event_at"),
    )


def normalize_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed meter text with status names, and events with their type names, in one table."""
    t = tables(spark, folder)
    master = t.meter_master.select(
        F.lit("master").alias("source"),
        F.trim(F.col("meter_no")).alias("meter_no"),
        F.trim(F.col("service_type")).alias("service_type"),
        F.trim(F.col("meter_size")).alias("meter_size"),
        F.trim(F.col("warehouse")).alias("warehouse"),
        F.trim(F.col("status")).alias("code"),
        meter_status_name(F.col("status")).alias("name"),
    )
    null_text = F.lit(None).cast(T.StringType())
    events = t.meter_event.select(
        F.lit("event").alias("source"),
        F.trim(F.col("meter_no")).alias("meter_no"),
        null_text.alias("service_type"),
        null_text.alias("meter_size"),
        null_text.alias("warehouse"),
        F.col("event_type").alias("code"),
        event_type_name(F.col("event_type")).alias("name"),
    )
    return master.unionByName(events)


# ---------------------------------------------------------------- lookups


def filter_in_service(spark: SparkSession, folder: str) -> DataFrame:
    """Meters that are in service: not purged and at a real location."""
    return extracts.filter_in_service(tables(spark, folder).meter_master)


def effective_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Agreements with status A or T in force on the default day."""
    a = tables(spark, folder).service_agreement
    return lookup.effective_on(a, rules.DEFAULT_AS_OF, rules.SERVICE_STATUSES).select(
        "customer_id", "location_id", "service_type", "status", "start_date", "end_date"
    )


def current_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-service meter with the customers whose agreement is in force."""
    t = tables(spark, folder)
    return extracts.current_customer(t.meter_master, t.service_agreement, t.account_holder)


def pivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One multiplier, radio and register per meter from the attribute rows."""
    t = tables(spark, folder)
    attrs = lookup.pivot_attributes(
        t.meter_attribute,
        {rules.MULTIPLIER_ATTR: "multiplier_text", rules.RADIO_ATTR: "radio", rules.REGISTER_ATTR: "register"},
    ).withColumnRenamed("meter_no", "_mkey")
    m = t.meter_master
    j = m.join(attrs, F.rtrim(m["meter_no"]) == attrs["_mkey"], "left")
    return j.select(
        F.trim(F.col("meter_no")).alias("meter_no"),
        to_double(F.col("multiplier_text")).alias("multiplier"),
        "radio",
        "register",
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Place on property, make and style of each meter, decoded against the code table."""
    t = tables(spark, folder)
    m = extracts._join_service_point(t.meter_master, t.service_point)
    places = extracts._codes(t.code_value, rules.PLACE_CODES, "location_on_property", "_pl_code")
    makes = extracts._codes(t.code_value, rules.MAKE_CODES, "meter_make", "_mk_code")
    styles = extracts._codes(t.code_value, rules.STYLE_CODES, "meter_style", "_st_code")
    j = m.join(places, F.rtrim(m["place_code"]) == places["_pl_code"], "left")
    j = j.join(makes, F.rtrim(j["make_code"]) == makes["_mk_code"], "left")
    j = j.join(styles, F.rtrim(j["style_code"]) == styles["_st_code"], "left")
    return j.select("meter_no", "place_code", "location_on_property", "make_code", "meter_make", "style_code", "meter_style")


def enrich_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter with its address parts, account, service point and purchases, fan-out kept.

    Premises and accounts meet first, so meters join by location once and
    Spark can split the many at location 0, the warehouse.
    """
    t = tables(spark, folder)
    m = t.meter_master.select("meter_no", "location_id", "service_type", "seq_no")
    premise = t.premise_address.select(F.col("location_id").alias("_pa_loc"), *extracts.ADDRESS_PARTS)
    account = t.utility_account.select(
        F.col("location_id").alias("_ua_loc"), "cycle", "route", "jurisdiction", "rate_class"
    )
    purchases = t.meter_purchase.select(F.rtrim(F.col("meter_no")).alias("_mkey"), "packed_date")
    j = m.withColumn("_mkey", F.rtrim(F.col("meter_no"))).join(purchases, "_mkey", "left")
    places = premise.join(account, premise["_pa_loc"] == account["_ua_loc"], "full").withColumn("_loc", F.coalesce("_pa_loc", "_ua_loc"))
    j = j.join(places, j["location_id"] == places["_loc"], "left")
    j = extracts._join_service_point(j, t.service_point)
    return j.select(
        "meter_no", "location_id", "service_type", "seq_no", *extracts.ADDRESS_PARTS,
        "cycle", "route", "jurisdiction", "rate_class", "place_code", "packed_date",
    )


def latest_install_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each meter's latest install or removal event by text key, ties kept."""
    return extracts.latest_install_event(tables(spark, folder).meter_event)


# ---------------------------------------------------------------- extracts


def saved_extract(spark: SparkSession, name: str, extract: DataFrame) -> DataFrame:
    """Compute an extract once, save its text snapshot from that, and return the stored rows."""
    out = work_root(spark, "extracts", new_attempt_id())
    stored = TableStore(spark, out)(name, extract)
    save_snapshots({name: stored}, out)
    return stored


def service_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The billing service table in service-id order, nulls last; its snapshot is saved as text."""
    return extracts.ordered_by_service_id(saved_extract(spark, "billing", billing(spark, folder)))


def inventory_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The classified meter inventory; its snapshot is saved as text."""
    return saved_extract(spark, "inventory", inventory(spark, folder))


def inventory_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory meters kept by the scope rule (installed, live stock or recently moved)."""
    t = tables(spark, folder)
    return extracts.inventory_in_scope(
        t.meter_master, t.meter_purchase, t.meter_attribute, t.code_value, t.service_agreement, t.meter_event
    )


def classify_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The data-issue class of each inventory meter in scope."""
    t = tables(spark, folder)
    rows = extracts.classified_inventory_rows(
        t.meter_master, t.meter_purchase, t.meter_attribute, t.code_value, t.service_agreement, t.meter_event
    )
    return rows.select(*schemas.INVENTORY_COLUMNS).distinct().select(
        "meter_no", "location_id", "warehouse", "meter_status", "inventory_class"
    )


# ---------------------------------------------------------------- cleaning and reports


def with_reports(spark: SparkSession, name: str, cleaned: Cleaned) -> DataFrame:
    """Write a cleaning's problem reports as text, empty ones included, and return the rows it kept."""
    out = work_root(spark, "cleanings", new_attempt_id(), name)
    write_all({
        report: (lambda df=df, report=report: write_csv(df, os.path.join(out, report), f"r_{report}"))
        for report, df in public_reports(cleaned).items()
    })
    return cleaned.kept


def clean_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Billing rows fit for matching; the rows that are not go to problem reports."""
    # The rows kept and all reports read the extract, so it is computed once.
    extract = TableStore(spark, work_root(spark, "cleanings", new_attempt_id()))("billing", billing(spark, folder))
    return with_reports(spark, "billing", clean.clean_billing(extract))


def clean_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices fit for matching, with grid points; problem rows go to reports."""
    return with_reports(spark, "devices", clean.clean_devices(devices(spark, folder)))


def clean_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Assets fit for matching; problem rows go to reports."""
    return with_reports(spark, "assets", clean.clean_assets(assets(spark, folder)))


def billing_duplicate_service_id(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_billing.reports["billing_duplicate_service_id"]


def billing_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_billing.reports["_missing_keys"]


def billing_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_billing.reports["_duplicate_keys"]


def device_suspect_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_devices.reports["devices_suspect_coordinates"]


def device_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_devices.reports["_missing_keys"]


def device_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_devices.reports["_duplicate_keys"]


def asset_missing_service_id(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_assets.reports["assets_missing_service_id"]


def asset_duplicate_service_id(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).clean_assets.reports["assets_duplicate_service_id"]


# ---------------------------------------------------------------- matching


def first_per_service(spark: SparkSession, folder: str) -> DataFrame:
    return first_per_key(billing(spark, folder), "service_id")


def matched_meters(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).matched_meters


def billing_with_devices(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).billing_with_devices


def radio_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).radio_conflicts


def register_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).register_conflicts


def unmatched_billing(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).unmatched_billing


def unmatched_devices(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).unmatched_devices


def matched_to_target(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).matched_to_target


def source_only(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).source_only


def target_only(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).target_only


# ---------------------------------------------------------------- change detection


def revive_status(spark: SparkSession, folder: str) -> DataFrame:
    return changes.revive_status(run(spark, folder).matched_to_target)


def updates_with_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).updates_with_reasons


def update_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Planned updates per reason tag, all 17 tags, zeros included."""
    reasons = run(spark, folder).updates_with_reasons
    counted = (
        reasons.select(F.explode(F.split(F.col("changed_fields"), ",")).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    catalogue = spark.createDataFrame([(t, i) for i, t in enumerate(schemas.CHANGE_TAGS)], "tag string, _pos int")
    # ``counted`` holds one row per tag, and tags come from the fixed catalogue,
    # so the broadcast side is bounded by its 17 entries whatever the data size.
    return (
        catalogue.join(F.broadcast(counted), "tag", "left")
        .select("tag", F.coalesce(F.col("updates"), F.lit(0)).cast(T.LongType()).alias("updates"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def coordinate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return changes.coordinate_backfill(run(spark, folder).matched_to_target)


def plan_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).inserts


def inserts_without_point(spark: SparkSession, folder: str) -> DataFrame:
    """Unplaceable inserts, computed with a missing device coordinate projected to null."""
    return run(spark, folder, missing="null").inserts_without_point


def plan_updates(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).updates


def plan_retirements(spark: SparkSession, folder: str) -> DataFrame:
    return run(spark, folder).retirements


def reconcile_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: snapshot the inputs, plan from them, write reports and audit; the layer is untouched.

    Refuses when billing is empty.  Outputs go to a new attempt of the
    default run date under the session's shared work folder.
    """
    return dry_run(spark, folder).plan


# ---------------------------------------------------------------- runs

DEFAULT_RUN_DATE = rules.DEFAULT_AS_OF


def runs_root(spark: SparkSession, folder: str) -> str:
    """The run dates of one input folder, under the shared work folder.

    Runs are kept per source (its base name and a hash of its full path), so
    a rerun that reuses a run date's snapshot never picks up another
    folder's inputs.
    """
    path = folder.rstrip("/")
    source = hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]
    return work_root(spark, "runs", f"{os.path.basename(path) or 'root'}-{source}")


def run_inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four inputs of a run, built from one folder of raw tables."""
    return {
        "billing": billing(spark, folder),
        "inventory": inventory(spark, folder),
        "devices": devices(spark, folder),
        "assets": assets(spark, folder),
    }


def dry_run(spark: SparkSession, folder: str, apply: bool = False) -> RunResult:
    # Billing keeps every in-service meter, so it is empty exactly when there is none.
    return execute_run(
        spark, run_inputs(spark, folder), runs_root(spark, folder), DEFAULT_RUN_DATE, apply=apply, resume=apply,
        billing_exists=extracts.filter_in_service(tables(spark, folder).meter_master),
    )


def live_run(spark: SparkSession, folder: str) -> RunResult:
    """Plan and apply; a run that stopped after saving its inputs is taken up from them."""
    return dry_run(spark, folder, apply=True)


def write_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 37 reports of a run under their groups; returns their row counts."""
    return dry_run(spark, folder).reports


def run_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 44-row audit of a run: inputs, clean sets and reports."""
    return dry_run(spark, folder).audit


def sync_asset_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Plan and apply inserts, updates and retirements: the next asset layer snapshot."""
    return live_run(spark, folder).layer


def replan_after_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Planning again against the applied layer with the same billing and devices: expected empty."""
    result = live_run(spark, folder)
    saved = load_snapshots(spark, result.source)
    store = TableStore(spark, work_root(spark, "replans", new_attempt_id()))
    return reconcile(store("billing", saved["billing"]), store("devices", saved["devices"]), result.layer, materialize=store).plan()


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Assets of the synchronised layer awaiting staff review (status 0)."""
    return live_run(spark, folder).layer.where(F.col("asset_status") == 0)


def save_run_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Save the four inputs as header CSV under the run date; returns rows per snapshot."""
    _, counts = save_run(spark, run_inputs(spark, folder), runs_root(spark, folder), DEFAULT_RUN_DATE)
    return counts


def replay_saved_run(spark: SparkSession, folder: str) -> DataFrame:
    """Offline replay of the run date from its saved snapshots (saving them first when none exist)."""
    root = runs_root(spark, folder)
    if snapshot_folder(spark, root, DEFAULT_RUN_DATE) is None:
        save_run(spark, run_inputs(spark, folder), root, DEFAULT_RUN_DATE)
    return replay(spark, root, DEFAULT_RUN_DATE).plan


def scan_csv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The billing table written as header CSV and read back by header name, retyped."""
    path = work_root(spark, "snapshots", new_attempt_id(), "billing")
    write_csv(billing(spark, folder), path, "billing_snapshot")
    return read_snapshot(spark, path, schemas.BILLING)


def inventory_class_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write one CSV report per inventory class under its group; returns rows per class."""
    out = work_root(spark, "class_reports", new_attempt_id())
    counts = write_class_reports(spark, inventory(spark, folder), out)
    return spark.createDataFrame(
        [(g, c, counts[c]) for c, g in rules.INVENTORY_CLASSES], "report_group string, inventory_class string, rows bigint"
    )


# ---------------------------------------------------------------- applying


def apply_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """The asset layer with the planned inserts appended."""
    r = run(spark, folder)
    return apply_ops.apply_inserts(r.assets, r.inserts)


def apply_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The asset layer with the planned updates applied by service id."""
    r = run(spark, folder)
    return apply_ops.apply_updates(r.assets, r.updates)


def apply_retirements(spark: SparkSession, folder: str) -> DataFrame:
    """The asset layer with the planned retirements applied (status 2)."""
    r = run(spark, folder)
    return apply_ops.apply_retirements(r.assets, r.retirements)
