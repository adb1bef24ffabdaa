"""The two billing extracts: the service table and the classified meter inventory.

Both are single Spark plans over the raw billing tables.  No join carries a
broadcast hint: the planner broadcasts a side (the code tables, typically)
only when its estimated or, under AQE, measured size is below the broadcast
threshold, and otherwise shuffles both sides by key; AQE splits skewed keys
(warehouse stock at location 0, a property manager holding many agreements).
Joins that share a key share one partitioning of the meter rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetrecon import schemas
from assetrecon.functions.conform import blanks_to_null, to_double, to_long
from assetrecon.functions.derive import (
    century_timestamp,
    event_key,
    event_type_name,
    inventory_service_id,
    joined_address,
    key_timestamp,
    masked,
    meter_status_name,
    packed_purchase_timestamp,
    service_id,
    trimmed_text,
)
from assetrecon.operators.lookup import (
    small_dimension,
    code_lookup,
    effective_on,
    latest_per_key,
    pivot_attributes,
    text_key,
)
from assetrecon.plans import rules

ADDRESS_PARTS = ["part1", "part2", "part3", "part4", "part5", "part6"]


def filter_in_service(meters: DataFrame) -> DataFrame:
    """Meters not purged (trimmed status is not P) at a real location (not 0).

    A null status or location drops the row; a blank status is kept.
    """
    return meters.where((F.trim(F.col("status")) != "P") & (F.col("location_id") != 0))


def _codes(code_value: DataFrame, code_type: str, out: str, key: str) -> DataFrame:
    return small_dimension(code_lookup(code_value, rules.CODE_APP, code_type, out, key))


def _service_points(service_point: DataFrame) -> DataFrame:
    """Place code per service; identical copies of a service row collapse."""
    return service_point.select(
        F.col("location_id").alias("_sp_loc"),
        text_key(F.col("service_type")).alias("_sp_svc"),
        F.col("seq_no").alias("_sp_seq"),
        F.col("place_code"),
    ).distinct()


def _join_service_point(meters: DataFrame, service_point: DataFrame) -> DataFrame:
    sp = _service_points(service_point)
    cond = (
        (meters["location_id"] == sp["_sp_loc"])
        & (text_key(meters["service_type"]) == sp["_sp_svc"])
        & (meters["seq_no"] == sp["_sp_seq"])
    )
    return meters.join(sp, cond, "left").drop("_sp_loc", "_sp_svc", "_sp_seq")


def agreements_in_force(agreements: DataFrame, as_of: dt.date, statuses: Sequence[str]) -> DataFrame:
    """Effective agreements projected to their join keys and customer."""
    return effective_on(agreements, as_of, statuses).select(
        F.col("customer_id"),
        F.col("location_id").alias("_ag_loc"),
        text_key(F.col("service_type")).alias("_ag_svc"),
    )


def _join_agreements(meters: DataFrame, agreements: DataFrame) -> DataFrame:
    cond = (meters["location_id"] == agreements["_ag_loc"]) & (
        text_key(meters["service_type"]) == agreements["_ag_svc"]
    )
    return meters.join(agreements, cond, "left").drop("_ag_loc", "_ag_svc")


def current_customer(
    meters: DataFrame,
    agreements: DataFrame,
    holders: DataFrame,
    as_of: dt.date = rules.DEFAULT_AS_OF,
    statuses: Sequence[str] = rules.SERVICE_STATUSES,
) -> DataFrame:
    """Point-in-time match of each in-service meter to the customers whose agreement is in force.

    Overlapping agreements give several rows; none in force gives one row
    with null customer columns.  ``as_of`` is a literal, so this is an
    equi-join on (location, service) and no range join is needed.
    """
    in_force = agreements_in_force(agreements, as_of, statuses)
    named = holders.select(F.col("customer_id").alias("_h_cid"), trimmed_text(F.col("name")).alias("customer_name"))
    with_customer = _join_agreements(filter_in_service(meters), in_force)
    return with_customer.join(named, with_customer["customer_id"] == named["_h_cid"], "left").select(
        "meter_no", "location_id", "service_type", "customer_id", "customer_name"
    )


def meter_attributes(attributes: DataFrame, types: dict[str, str]) -> DataFrame:
    """Pivoted attributes keyed by the right-trimmed meter number in ``_mkey``."""
    return pivot_attributes(attributes, types).withColumnRenamed("meter_no", "_mkey")


def service_extract(
    meter_master: DataFrame,
    premise_address: DataFrame,
    service_point: DataFrame,
    utility_account: DataFrame,
    meter_attribute: DataFrame,
    code_value: DataFrame,
    service_agreement: DataFrame,
    account_holder: DataFrame,
    as_of: dt.date = rules.DEFAULT_AS_OF,
    statuses: Sequence[str] = rules.SERVICE_STATUSES,
) -> DataFrame:
    """The 18-column billing service table: one row per in-service meter and in-force customer.

    Meters that are not purged and sit at a real location get their address,
    account, service point, radio and register attributes, decoded place and
    make, and every customer whose agreement for the service is in force on
    ``as_of``.  Text is trimmed, '' becomes null and identical rows collapse.

    Meters meet their attributes first.  Then everything is dealt out by
    location, so that no join moves the meters again and the long addresses
    never move after they are attached, not even to collapse identical rows.
    """
    meters = filter_in_service(meter_master).select(
        "meter_no", "location_id", "service_type", "meter_size", "seq_no", "make_code",
        century_timestamp(F.col("install_cc"), F.col("install_yy"), F.col("install_mm"), F.col("install_dd")).alias("install_date"),
        text_key(F.col("meter_no")).alias("_mkey"),
    )
    premise = premise_address.select(F.col("location_id").alias("_pa_loc"), *ADDRESS_PARTS)
    account = utility_account.select(
        F.col("location_id").alias("_ua_loc"), "cycle", "route", "jurisdiction", "rate_class"
    )
    attrs = meter_attributes(meter_attribute, {rules.RADIO_ATTR: "radio", rules.REGISTER_ATTR: "register"})
    places = _codes(code_value, rules.PLACE_CODES, "location_on_property", "_pl_code")
    makes = _codes(code_value, rules.MAKE_CODES, "meter_make", "_mk_code")
    in_force = agreements_in_force(service_agreement, as_of, statuses)
    holders = account_holder.select(F.col("customer_id").alias("_h_cid"), F.col("name"))
    customers = in_force.join(holders, in_force["customer_id"] == holders["_h_cid"], "left").select("_ag_loc", "_ag_svc", "name")

    j = meters.join(attrs, "_mkey", "left").drop("_mkey").repartition("location_id")
    j = _join_service_point(j, service_point.repartition("location_id"))
    j = _join_agreements(j, customers.repartition("_ag_loc"))
    j = j.join(account, j["location_id"] == account["_ua_loc"], "left")
    j = j.join(premise, j["location_id"] == premise["_pa_loc"], "left")
    j = j.join(places, text_key(j["place_code"]) == places["_pl_code"], "left")
    j = j.join(makes, text_key(j["make_code"]) == makes["_mk_code"], "left")

    out = j.select(
        service_id(F.col("location_id"), F.col("service_type"), F.col("seq_no")).alias("service_id"),
        F.trim(F.col("meter_no")).alias("meter_no"),
        F.col("location_id"),
        F.col("location_on_property"),
        F.trim(F.col("service_type")).alias("service_type"),
        F.trim(F.col("meter_size")).alias("meter_size"),
        F.col("seq_no"),
        joined_address([F.col(p) for p in ADDRESS_PARTS]).alias("address"),
        to_long(F.trim(F.col("cycle"))).alias("cycle"),
        F.col("install_date"),
        F.concat(F.trim(F.col("cycle")), F.lit("-"), F.trim(F.col("route"))).alias("cycle_route"),
        F.col("meter_make"),
        F.col("radio"),
        F.col("register"),
        F.trim(F.col("jurisdiction")).alias("jurisdiction"),
        F.trim(F.col("rate_class")).alias("rate_class"),
        F.trim(F.col("name")).alias("customer_name"),
        masked(F.col("meter_no")).alias("masked_meter_no"),
    )
    return blanks_to_null(out).distinct().select(*schemas.BILLING_COLUMNS)


def ordered_by_service_id(billing: DataFrame) -> DataFrame:
    """Billing in service-id order, nulls last (for delivery only; it is a global sort)."""
    return billing.orderBy(F.col("service_id").asc_nulls_last())


def install_events(meter_event: DataFrame) -> DataFrame:
    """Install and removal events with their text event key (null when undated)."""
    return meter_event.where(F.col("event_type").isin("S", "O")).select(
        F.col("meter_no"),
        F.col("event_type"),
        event_key(
            F.col("event_cc"), F.col("event_yy"), F.col("event_mm"), F.col("event_dd"),
            F.col("packed_time"), F.col("event_type"),
        ).alias("event_key"),
    )


def _latest_install_rows(meter_event: DataFrame, key: str) -> DataFrame:
    """The latest install or removal rows of each meter, with the right-trimmed number in ``key``.

    The window partitions by that column itself, so a join on it reuses the
    window's partitioning instead of shuffling the result again.
    """
    keyed = install_events(meter_event).withColumn(key, text_key(F.col("meter_no")))
    return latest_per_key(keyed, F.col(key), F.col("event_key"))


def _event_columns() -> list[Column]:
    return [
        F.col("event_key"),
        key_timestamp(F.col("event_key")).alias("last_event_at"),
        event_type_name(F.col("event_type")).alias("last_event_type"),
    ]


def latest_install_event(meter_event: DataFrame) -> DataFrame:
    """Each meter's install or removal events whose text key is the meter's greatest; ties kept.

    Meters group by their right-trimmed number; undated events are dropped.
    """
    return _latest_install_rows(meter_event, "_mkey").select(F.col("meter_no"), *_event_columns())


def _inventory_rows(
    meter_master: DataFrame,
    meter_purchase: DataFrame,
    meter_attribute: DataFrame,
    code_value: DataFrame,
    service_agreement: DataFrame,
    meter_event: DataFrame,
    as_of: dt.date,
    statuses: Sequence[str],
) -> DataFrame:
    """Every meter with purchase, attributes, codes, customer and latest event; keeps ``event_key``."""
    meters = meter_master.withColumn("_mkey", text_key(F.col("meter_no")))
    purchases = meter_purchase.select(text_key(F.col("meter_no")).alias("_mkey"), F.col("packed_date"))
    attrs = meter_attributes(
        meter_attribute,
        {rules.MULTIPLIER_ATTR: "multiplier_text", rules.RADIO_ATTR: "radio", rules.REGISTER_ATTR: "register"},
    )
    events = _latest_install_rows(meter_event, "_mkey").select(F.col("_mkey"), *_event_columns())
    makes = _codes(code_value, rules.MAKE_CODES, "meter_make", "_mk_code")
    styles = _codes(code_value, rules.STYLE_CODES, "meter_style", "_st_code")
    in_force = agreements_in_force(service_agreement, as_of, statuses)

    # Agreements come first, while the rows are narrow.
    j = _join_agreements(meters, in_force)
    j = j.join(purchases, "_mkey", "left").join(attrs, "_mkey", "left").join(events, "_mkey", "left")
    j = j.join(makes, text_key(j["make_code"]) == makes["_mk_code"], "left")
    j = j.join(styles, text_key(j["style_code"]) == styles["_st_code"], "left")
    return j.select(
        F.trim(F.col("meter_no")).alias("meter_no"),
        F.col("customer_id"),
        F.col("location_id"),
        F.trim(F.col("service_type")).alias("service_type"),
        inventory_service_id(F.col("location_id"), F.col("service_type"), F.col("seq_no")).alias("service_id"),
        meter_status_name(F.col("status")).alias("meter_status"),
        F.col("meter_service"),
        F.col("seq_no"),
        F.col("meter_size"),
        to_double(F.col("multiplier_text")).alias("multiplier"),
        F.col("meter_make"),
        F.col("meter_style"),
        F.trim(F.col("warehouse")).alias("warehouse"),
        century_timestamp(F.col("install_cc"), F.col("install_yy"), F.col("install_mm"), F.col("install_dd")).alias(
            "install_date"
        ),
        century_timestamp(
            F.col("manufacture_cc"), F.col("manufacture_yy"), F.col("manufacture_mm"), F.col("manufacture_dd")
        ).alias("manufacture_date"),
        packed_purchase_timestamp(F.col("packed_date")).alias("purchase_date"),
        F.col("radio"),
        F.col("register"),
        F.col("last_event_at"),
        F.col("last_event_type"),
        F.col("event_key"),
    )


def in_inventory_scope(rows: DataFrame, cutoff: str = rules.DEFAULT_EVENT_CUTOFF) -> DataFrame:
    """Installed meters, live-warehouse stock, or meters whose last event key passes ``cutoff``.

    The cutoff compares the first 19 characters of the text key, even for an
    impossible date.
    """
    recent = F.substring(F.col("event_key"), 1, 19) > F.lit(cutoff)
    return rows.where(
        (F.col("location_id") != 0) | F.col("warehouse").isin(*rules.LIVE_WAREHOUSES) | recent
    )


def classify(rows: DataFrame) -> DataFrame:
    """Add ``inventory_class``: the first matching class rule wins.

    Runs on trimmed text in which '' and null warehouses still differ.
    """
    return rows.withColumn(
        "inventory_class", rules.classify_column(F.col("meter_status"), F.col("location_id"), F.col("warehouse"))
    )


def classified_inventory_rows(
    meter_master: DataFrame,
    meter_purchase: DataFrame,
    meter_attribute: DataFrame,
    code_value: DataFrame,
    service_agreement: DataFrame,
    meter_event: DataFrame,
    as_of: dt.date = rules.DEFAULT_AS_OF,
    cutoff: str = rules.DEFAULT_EVENT_CUTOFF,
    statuses: Sequence[str] = rules.INVENTORY_STATUSES,
) -> DataFrame:
    """In-scope, classified inventory rows before '' becomes null (keeps ``event_key``)."""
    rows = _inventory_rows(
        meter_master, meter_purchase, meter_attribute, code_value, service_agreement, meter_event, as_of, statuses
    )
    return classify(in_inventory_scope(rows, cutoff))


def inventory_extract(
    meter_master: DataFrame,
    meter_purchase: DataFrame,
    meter_attribute: DataFrame,
    code_value: DataFrame,
    service_agreement: DataFrame,
    meter_event: DataFrame,
    as_of: dt.date = rules.DEFAULT_AS_OF,
    cutoff: str = rules.DEFAULT_EVENT_CUTOFF,
    statuses: Sequence[str] = rules.INVENTORY_STATUSES,
) -> DataFrame:
    """The 21-column classified inventory of every meter in scope.

    Classification sees '' and null warehouses as different; afterwards ''
    becomes null and identical rows collapse.
    """
    rows = classified_inventory_rows(
        meter_master, meter_purchase, meter_attribute, code_value, service_agreement, meter_event,
        as_of, cutoff, statuses,
    )
    return blanks_to_null(rows.select(*schemas.INVENTORY_COLUMNS)).distinct()


def inventory_in_scope(
    meter_master: DataFrame,
    meter_purchase: DataFrame,
    meter_attribute: DataFrame,
    code_value: DataFrame,
    service_agreement: DataFrame,
    meter_event: DataFrame,
    as_of: dt.date = rules.DEFAULT_AS_OF,
    cutoff: str = rules.DEFAULT_EVENT_CUTOFF,
    statuses: Sequence[str] = rules.INVENTORY_STATUSES,
) -> DataFrame:
    """Inventory rows kept by the scope rule, without their class."""
    rows = _inventory_rows(
        meter_master, meter_purchase, meter_attribute, code_value, service_agreement, meter_event, as_of, statuses
    )
    cols = [c for c in schemas.INVENTORY_COLUMNS if c != "inventory_class"]
    return blanks_to_null(in_inventory_scope(rows, cutoff).select(*cols)).distinct()
