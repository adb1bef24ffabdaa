"""One reconciliation run: snapshot the inputs, plan, report, audit, optionally apply.

A run writes everything under ``<root>/run_date=<day>/attempt=<id>/``:

* ``inputs/<name>/`` - gzipped header-CSV snapshots of billing, inventory, devices and
  assets; the run plans from these, so a replay of the same snapshots gives
  the same change set;
* ``tables/<name>/`` - Parquet copies of the matched inputs and of the frames many
  reports share (repeated keys, clean devices, services with their device and
  asset), written once to cut the lineage;
* ``reports/report_group=<group>/report=<name>/`` - the 37 reports, empty ones
  with a header only;
* ``audit/`` - the 44 row counts; ``plan/`` - the change set;
* ``asset_layer/`` - the next layer snapshot when the plan is applied.

A rerun of a run date writes a new attempt; readers take the newest complete
one, so a rerun replaces only that date's outputs without deleting anything.
A run that was stopped after saving its inputs is taken up again from them;
after a finished run, the next one reads its sources afresh.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon import schemas
from assetrecon.operators.apply import apply_change_set
from assetrecon.plans import rules
from assetrecon.plans.reconcile import Reconciliation, reconcile, require_rows
from assetrecon.sources.snapshots import (
    CSV_WRITE_OPTIONS,
    complete_attempts,
    interrupted_attempt,
    mark_complete,
    new_attempt_id,
    path_exists,
    read_snapshot,
    run_folder,
    write_csv,
)

SNAPSHOT_SCHEMAS: dict[str, T.StructType] = {
    "billing": schemas.BILLING,
    "inventory": schemas.INVENTORY,
    "devices": schemas.DEVICES,
    "assets": schemas.ASSETS,
}
REQUIRED_SNAPSHOTS = ("billing", "devices", "assets")
# Independent writes of a run submitted at once (reports, snapshots).
PARALLEL_WRITES = 8
CLEAN_SETS = ("clean_billing", "clean_devices", "clean_assets")


def report_folder(folder: str, group: str, name: str) -> str:
    """Folder of one report; class names keep their '/' escaped as '_'."""
    return os.path.join(folder, "reports", f"report_group={group}", f"report={name.replace('/', '_')}")


class TableStore:
    """Writes shared frames of a run as Parquet once and hands back the stored copy."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.rows: dict[str, int] = {}

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, "tables", name)
        obs = Observation(f"table_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path, compression="zstd")
        self.rows[name] = int(obs.get.get("rows", 0))
        return self.spark.read.parquet(path)


# ---------------------------------------------------------------- snapshots


def write_all(tasks: dict[str, Callable[[], int]], workers: int = PARALLEL_WRITES) -> dict[str, int]:
    """Run independent write jobs concurrently; Spark schedules them side by side.

    Each task writes one output and returns its row count.  Concurrent jobs
    keep the cluster busy while small outputs pay their fixed job overhead.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def save_snapshots(inputs: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write each input as gzipped header CSV under ``folder/inputs``; returns rows per snapshot.

    A text file with line breaks in its values is read as a whole either way,
    so compressing it costs readers nothing.
    """
    tasks = {}
    for name, df in inputs.items():
        cols = [f.name for f in SNAPSHOT_SCHEMAS[name].fields]
        path = os.path.join(folder, "inputs", name)
        tasks[name] = lambda df=df, cols=cols, path=path, name=name: write_csv(df.select(*cols), path, f"snap_{name}", "gzip")
    return write_all(tasks)


def save_run(
    spark: SparkSession, inputs: dict[str, DataFrame], root: str, run_date: dt.date
) -> tuple[str, DataFrame]:
    """Save a run's inputs under its run date in a new attempt; returns (folder, counts).

    ``counts`` has one row per snapshot: its name, the run date and the rows
    written.
    """
    folder = run_folder(root, run_date, new_attempt_id())
    written = save_snapshots(inputs, folder)
    mark_complete(spark, os.path.join(folder, "inputs"))
    mark_complete(spark, folder)
    counts = spark.createDataFrame(
        [(n, run_date, r) for n, r in written.items()], "snapshot string, run_date date, rows bigint"
    )
    return folder, counts


def snapshot_folder(spark: SparkSession, root: str, run_date: dt.date) -> str | None:
    """The newest complete attempt of a run date that holds a complete input snapshot."""
    for attempt in reversed(complete_attempts(spark, root, run_date)):
        folder = run_folder(root, run_date, attempt)
        if path_exists(spark, os.path.join(folder, "inputs", "_COMPLETE")):
            return folder
    return None


def load_snapshots(
    spark: SparkSession, folder: str, required: tuple[str, ...] = REQUIRED_SNAPSHOTS
) -> dict[str, DataFrame]:
    """Read the input snapshots of one attempt folder back, retyped."""
    out = {}
    for name, schema in SNAPSHOT_SCHEMAS.items():
        path = os.path.join(folder, "inputs", name)
        if not path_exists(spark, path):
            if name in required:
                raise FileNotFoundError(f"snapshot {name!r} is missing from {folder}")
            continue
        out[name] = read_snapshot(spark, path, schema)
    return out


def load_run(
    spark: SparkSession, root: str, run_date: dt.date, required: tuple[str, ...] = REQUIRED_SNAPSHOTS
) -> dict[str, DataFrame]:
    """The saved inputs of a run date (newest complete attempt), read back as typed tables.

    Only that date's folder is read.  Fails when a required snapshot is missing.
    """
    folder = snapshot_folder(spark, root, run_date)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot for run date {run_date.isoformat()} under {root}")
    return load_snapshots(spark, folder, required)


# ---------------------------------------------------------------- reports


def _class_group(col: F.Column) -> F.Column:
    expr = None
    for name, group in rules.INVENTORY_CLASSES:
        expr = F.when(col == name, F.lit(group)) if expr is None else expr.when(col == name, F.lit(group))
    return expr


def write_class_reports(spark: SparkSession, inventory: DataFrame, folder: str) -> dict[str, int]:
    """Route the inventory into one report per class in a single partitioned write.

    Each report holds every inventory column of its class's rows; classes
    without rows get a header-only report.  Returns rows per class.
    """
    metrics = [F.count_if(F.col("inventory_class") == name).alias(f"c{i}") for i, (name, _) in enumerate(rules.INVENTORY_CLASSES)]
    obs = Observation("class_reports")
    tagged = inventory.select(
        *schemas.INVENTORY_COLUMNS,
        _class_group(F.col("inventory_class")).alias("report_group"),
        F.regexp_replace(F.col("inventory_class"), "/", "_").alias("report"),
    )
    (
        tagged.observe(obs, *metrics)
        .write.mode("append")
        .partitionBy("report_group", "report")
        .options(**CSV_WRITE_OPTIONS)
        .csv(os.path.join(folder, "reports"))
    )
    counts = {name: int(obs.get.get(f"c{i}", 0)) for i, (name, _) in enumerate(rules.INVENTORY_CLASSES)}
    empty = spark.createDataFrame([], schemas.INVENTORY)
    for name, group in rules.INVENTORY_CLASSES:
        if counts[name] == 0:
            write_csv(empty.coalesce(1), report_folder(folder, group, name), f"empty_{group}")
    return counts


def write_reports(spark: SparkSession, recon: Reconciliation, inventory: DataFrame, folder: str) -> DataFrame:
    """Write the 37 reports of a run; returns (report_group, report, rows) in catalogue order."""
    named = recon.reports()
    tasks: dict[str, Callable[[], int]] = {"_classes": lambda: 0}
    class_counts: dict[str, int] = {}

    def classes() -> int:
        class_counts.update(write_class_reports(spark, inventory, folder))
        return 0

    tasks["_classes"] = classes
    for group, name in rules.report_catalogue():
        if name in named:
            path = report_folder(folder, group, name)
            tasks[name] = lambda df=named[name], path=path, name=name: write_csv(df, path, f"r_{name}")
    counts = write_all(tasks)
    counts.update(class_counts)
    rows = [(group, name, counts[name]) for group, name in rules.report_catalogue()]
    return spark.createDataFrame(rows, "report_group string, report string, rows bigint")


@dataclass
class RunResult:
    """What a run produced: its folder and the stored change set, reports, audit and layer."""

    folder: str
    source: str
    plan: DataFrame
    reports: DataFrame
    audit: DataFrame
    snapshots: DataFrame
    layer: DataFrame | None = None


def execute_run(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    root: str,
    run_date: dt.date,
    apply: bool = False,
    resume: bool = False,
    source: str | None = None,
    billing_exists: DataFrame | None = None,
) -> RunResult:
    """Snapshot the inputs, plan from the snapshot, write reports, audit and plan; apply if asked.

    Refuses, before writing anything, when billing is empty.  To find that
    out cheaply, ``billing_exists`` may name a table that is empty exactly
    when billing is.  With ``resume`` a run of the date that stopped after
    saving its inputs is taken up from them; ``source`` names the attempt
    folder whose saved inputs to use.  Either way ``inputs`` are not read.
    """
    folder = run_folder(root, run_date, new_attempt_id())
    if source is None and resume:
        source = interrupted_attempt(spark, root, run_date)
    if source is None:
        require_rows(inputs["billing"] if billing_exists is None else billing_exists, "billing")
        save_snapshots(inputs, folder)
        mark_complete(spark, os.path.join(folder, "inputs"))
        source = folder
    saved = load_snapshots(spark, source)
    require_rows(saved["billing"], "billing")
    if "inventory" not in saved:
        saved["inventory"] = spark.createDataFrame([], schemas.INVENTORY)

    # The text snapshots are parsed once; everything below reads typed copies.
    # Only the class reports read the inventory, so it is counted there and not copied.
    store = TableStore(spark, folder)
    stored: dict[str, DataFrame] = {}

    def typed(name: str) -> int:
        stored[name] = store(f"input_{name}", saved[name])
        return store.rows[f"input_{name}"]

    written = write_all({name: (lambda name=name: typed(name)) for name in REQUIRED_SNAPSHOTS})
    counted = Observation("inventory")
    inventory = saved["inventory"].observe(counted, F.count(F.lit(1)).alias("rows"))
    recon = reconcile(stored["billing"], stored["devices"], stored["assets"], materialize=store)
    # The clean sets are independent; what they need is stored side by side.
    clean = write_all({name: (lambda name=name: getattr(recon, name).kept.count()) for name in CLEAN_SETS})
    reports = write_reports(spark, recon, inventory, folder)
    written["inventory"] = int(counted.get.get("rows", 0))

    audit_rows = [(n, written[n]) for n in ("billing", "inventory", "devices", "assets")]
    audit_rows += [(n, clean[n]) for n in CLEAN_SETS]
    audit_rows += [(r.report, r.rows) for r in reports.collect()]
    audit = spark.createDataFrame(audit_rows, "name string, rows bigint")

    def parquet(df: DataFrame, name: str) -> int:
        df.write.mode("errorifexists").parquet(os.path.join(folder, name), compression="zstd")
        return 0

    outputs = {
        "audit": lambda: parquet(audit.coalesce(1), "audit"),
        "report_counts": lambda: parquet(reports.coalesce(1), "report_counts"),
        "plan": lambda: parquet(recon.plan(), "plan"),
    }
    write_all(outputs)
    if apply:
        # The layer takes the change set just written, so it is not derived a second time.
        stored_plan = spark.read.parquet(os.path.join(folder, "plan"))
        parquet(apply_change_set(recon.assets, stored_plan), "asset_layer")
    layer = spark.read.parquet(os.path.join(folder, "asset_layer")) if apply else None
    mark_complete(spark, folder)
    if not path_exists(spark, os.path.join(source, "_COMPLETE")):
        mark_complete(spark, source)
    snapshots = spark.createDataFrame(
        [(n, run_date, r) for n, r in written.items()], "snapshot string, run_date date, rows bigint"
    )
    return RunResult(
        folder=folder,
        source=source,
        plan=spark.read.parquet(os.path.join(folder, "plan")),
        reports=spark.read.parquet(os.path.join(folder, "report_counts")),
        audit=spark.read.parquet(os.path.join(folder, "audit")),
        snapshots=snapshots,
        layer=layer,
    )


def replay(spark: SparkSession, root: str, run_date: dt.date) -> RunResult:
    """Offline replay: plan and report again from a run date's saved inputs; never applies."""
    source = snapshot_folder(spark, root, run_date)
    if source is None:
        raise FileNotFoundError(f"no complete snapshot for run date {run_date.isoformat()} under {root}")
    return execute_run(spark, {}, os.path.join(root, "replays"), run_date, source=source)
