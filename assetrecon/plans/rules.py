"""Meter-specific configuration: parameters, class rules and report catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default day on which agreements are judged to be in force.
DEFAULT_AS_OF = dt.date(2026, 7, 1)
# Meters whose latest install or removal event is after this text key stay in
# the inventory even when stocked elsewhere.
DEFAULT_EVENT_CUTOFF = "2022-06-01 00:00:00"
# Agreement statuses that attach a customer: active or transferring for the
# service table, active only for the inventory.
SERVICE_STATUSES = ("A", "T")
INVENTORY_STATUSES = ("A",)
# Billing application and code types of the shared code table: place on
# property, meter make, meter style.
CODE_APP = "UT"
PLACE_CODES, MAKE_CODES, STYLE_CODES = "ML", "MM", "ST"
# Attribute types of the meter attribute table: multiplier, radio id, register.
MULTIPLIER_ATTR, RADIO_ATTR, REGISTER_ATTR = "TC", "FX", "ER"
# Warehouses that count as live stock for the inventory scope.
LIVE_WAREHOUSES = ("OP", "UW")

# Inventory data-issue classes, in rule order, with their report group.
INVENTORY_CLASSES = [
    ("AUDIT_METER", "problem"),
    ("NOT_INSTALLED/NO_WAREHOUSE", "problem"),
    ("PURGED/INSTALLED", "problem"),
    ("PURGED/ACTIVE_WAREHOUSE", "problem"),
    ("CLEAN-PURGED/SCRAPPED_INVENTORY", "info"),
    ("ACTIVE/INSTALLED/WAREHOUSE", "problem"),
    ("CLEAN-ACTIVE/INSTALLED", "info"),
    ("ACTIVE/INACTIVE_WAREHOUSE", "problem"),
    ("CLEAN-ACTIVE/USED_INVENTORY", "info"),
    ("CLEAN-ACTIVE/NEW_INVENTORY", "info"),
    ("UNKNOWN", "info"),
]
DEFAULT_CLASS = "UNKNOWN"


def class_rules(status: Column, location: Column, warehouse: Column) -> list[tuple[Column, str]]:
    """The ordered (condition, class) rules; the first true condition wins.

    ``warehouse`` is trimmed text in which '' and null differ: a null
    warehouse satisfies neither "is ''" nor "is not ''".
    """
    active, purged = status == "ACTIVE", status == "PURGED"
    installed = location != 0
    return [
        (warehouse == "AM", "AUDIT_METER"),
        ((location == 0) & (warehouse == ""), "NOT_INSTALLED/NO_WAREHOUSE"),
        (purged & installed, "PURGED/INSTALLED"),
        (purged & warehouse.isin("OP", "UW"), "PURGED/ACTIVE_WAREHOUSE"),
        (purged & warehouse.isin("SW", "WW"), "CLEAN-PURGED/SCRAPPED_INVENTORY"),
        (active & installed & (warehouse != ""), "ACTIVE/INSTALLED/WAREHOUSE"),
        (active & installed, "CLEAN-ACTIVE/INSTALLED"),
        (active & warehouse.isin("SW", "WW"), "ACTIVE/INACTIVE_WAREHOUSE"),
        (active & (warehouse == "UW"), "CLEAN-ACTIVE/USED_INVENTORY"),
        (active & (warehouse == "OP"), "CLEAN-ACTIVE/NEW_INVENTORY"),
    ]


def classify_column(status: Column, location: Column, warehouse: Column) -> Column:
    """Chained ``when`` over :func:`class_rules`, ``UNKNOWN`` when none holds."""
    rules = class_rules(status, location, warehouse)
    expr = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, name in rules[1:]:
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_CLASS))


# Report catalogue of a run: (group, report name), in the order they are
# produced.  Class reports take their class name.
BILLING_PROBLEM_REPORTS = [
    "billing_duplicate_service_id",
    "billing_missing_radio",
    "billing_missing_register",
    "billing_duplicate_radio",
    "billing_duplicate_register",
]
DEVICE_PROBLEM_REPORTS = [
    "devices_suspect_coordinates",
    "devices_missing_radio",
    "devices_missing_register",
    "devices_duplicate_radio",
    "devices_duplicate_register",
]
ASSET_PROBLEM_REPORTS = ["assets_missing_service_id", "assets_duplicate_service_id"]
MATCH_PROBLEM_REPORTS = ["radio_conflicts", "register_conflicts", "unmatched_billing", "unmatched_devices"]
MATCH_INFO_REPORTS = [
    "matched_meters",
    "billing_with_devices",
    "source_only",
    "inserts_without_point",
    "matched_to_target",
    "updates_with_reasons",
    "target_only",
]
OUTPUT_REPORTS = ["plan_inserts", "plan_updates", "plan_retirements"]


def report_catalogue() -> list[tuple[str, str]]:
    """Every report of a run as (group, name): 22 problem, 12 info and 3 output."""
    problem_classes = [c for c, g in INVENTORY_CLASSES if g == "problem"]
    info_classes = [c for c, g in INVENTORY_CLASSES if g == "info"]
    return (
        [("problem", r) for r in BILLING_PROBLEM_REPORTS + DEVICE_PROBLEM_REPORTS + ASSET_PROBLEM_REPORTS]
        + [("problem", c) for c in problem_classes]
        + [("problem", r) for r in MATCH_PROBLEM_REPORTS]
        + [("info", c) for c in info_classes]
        + [("info", r) for r in MATCH_INFO_REPORTS]
        + [("output", r) for r in OUTPUT_REPORTS]
    )
