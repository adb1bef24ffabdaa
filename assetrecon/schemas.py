"""Declared schemas of the reconciliation tables.

Names are snake_case with a role prefix where two systems share a name: the
asset layer's columns carry ``asset_`` so they never collide with billing's
under Spark's case-insensitive resolution.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The billing service table (one row per in-service meter and customer).
BILLING_FIELDS: list[tuple[str, T.DataType]] = [
    ("service_id", S),
    ("meter_no", S),
    ("location_id", L),
    ("location_on_property", S),
    ("service_type", S),
    ("meter_size", S),
    ("seq_no", L),
    ("address", S),
    ("cycle", L),
    ("install_date", TS),
    ("cycle_route", S),
    ("meter_make", S),
    ("radio", S),
    ("register", S),
    ("jurisdiction", S),
    ("rate_class", S),
    ("customer_name", S),
    ("masked_meter_no", S),
]
BILLING = _struct(BILLING_FIELDS)
BILLING_COLUMNS = [n for n, _ in BILLING_FIELDS]
# Billing as it takes part in matching: the masked number is dropped first.
BILLING_MATCH_COLUMNS = [c for c in BILLING_COLUMNS if c != "masked_meter_no"]

# Typed device records of the vendor feed, before projection.
DEVICE_FIELDS: list[tuple[str, T.DataType]] = [
    ("radio", S),
    ("register", S),
    ("installed_at", TS),
    ("lat", D),
    ("lon", D),
]
DEVICES = _struct(DEVICE_FIELDS)
DEVICE_COLUMNS = [n for n, _ in DEVICE_FIELDS]
DEVICE_XY_COLUMNS = DEVICE_COLUMNS + ["x", "y"]
# Device columns carried next to billing after a match.
DEVICE_CARRIED = ["installed_at", "lat", "lon", "x", "y"]

# Fields of the vendor feed, in feed order (the feed has no header).
DEVICE_FEED_FIELDS = (
    ["record_type", "record_version", "sender_id", "sender_customer_id", "radio_id", "meter_number",
     "record_ts", "record_id", "operation_type", "purpose", "comment", "commodity", "activity",
     "equipment_type", "manufacturer", "model", "other_meter_number", "identifier", "purchase_date",
     "install_date_legacy", "owner", "field_count"]
    + [f"{kind}{i}" for i in range(1, 10) for kind in ("field", "value")]
)
DEVICE_FEED = _struct([(n, S) for n in DEVICE_FEED_FIELDS])
# 1-based feed positions of the kept fields: radio, register, install time,
# latitude, longitude.
DEVICE_FEED_POSITIONS = {"radio": 5, "register": 6, "installed_at": 28, "lat": 30, "lon": 32}

# The asset layer, flattened and prefixed.
ASSET_FIELDS: list[tuple[str, T.DataType]] = [
    ("asset_object_id", L),
    ("asset_service_id", S),
    ("asset_meter_no", S),
    ("asset_location_id", L),
    ("asset_location_on_property", S),
    ("asset_service_type", S),
    ("asset_meter_size", S),
    ("asset_seq_no", L),
    ("asset_address", S),
    ("asset_cycle", L),
    ("asset_install_date", TS),
    ("asset_meter_make", S),
    ("asset_radio", S),
    ("asset_register", S),
    ("asset_jurisdiction", S),
    ("asset_rate_class", S),
    ("asset_customer_name", S),
    ("asset_status", L),
    ("asset_created_user", S),
    ("asset_created_date", TS),
    ("asset_last_edited_user", S),
    ("asset_last_edited_date", TS),
    ("asset_x", D),
    ("asset_y", D),
]
ASSETS = _struct(ASSET_FIELDS)
ASSET_COLUMNS = [n for n, _ in ASSET_FIELDS]

# The attributes written to the layer and compared against billing, in the
# fixed order of the change reasons.
COMPARED_ATTRIBUTES = [
    "meter_no", "location_id", "location_on_property", "service_type", "meter_size", "seq_no",
    "address", "cycle", "install_date", "meter_make", "radio", "register", "jurisdiction",
    "rate_class", "customer_name",
]
# Every reason tag, in order: the attributes, then the point, then the status.
CHANGE_TAGS = COMPARED_ATTRIBUTES + ["missing_coordinates", "status"]

# The classified meter inventory.
INVENTORY_FIELDS: list[tuple[str, T.DataType]] = [
    ("meter_no", S),
    ("customer_id", L),
    ("location_id", L),
    ("service_type", S),
    ("service_id", S),
    ("meter_status", S),
    ("meter_service", S),
    ("seq_no", L),
    ("meter_size", S),
    ("multiplier", D),
    ("meter_make", S),
    ("meter_style", S),
    ("warehouse", S),
    ("install_date", TS),
    ("manufacture_date", TS),
    ("purchase_date", TS),
    ("radio", S),
    ("register", S),
    ("last_event_at", TS),
    ("last_event_type", S),
    ("inventory_class", S),
]
INVENTORY = _struct(INVENTORY_FIELDS)
INVENTORY_COLUMNS = [n for n, _ in INVENTORY_FIELDS]

# Change sets.
INSERT_COLUMNS = BILLING_MATCH_COLUMNS + ["x", "y", "status"]
UPDATE_COLUMNS = BILLING_MATCH_COLUMNS + ["object_id", "status", "x", "y"]
RETIREMENT_COLUMNS = ["service_id", "object_id", "status"]
PLAN_FIELDS: list[tuple[str, T.DataType]] = (
    [("action", S)]
    + [f for f in BILLING_FIELDS if f[0] != "masked_meter_no"]
    + [("object_id", L), ("status", L), ("x", D), ("y", D)]
)
PLAN = _struct(PLAN_FIELDS)
PLAN_COLUMNS = [n for n, _ in PLAN_FIELDS]
