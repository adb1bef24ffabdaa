"""Reconciliation: clean, match and plan the change set of the asset layer.

The wiring is deliberate and asymmetric:

* inserts need clean billing and a device matching on both keys, and are
  checked against the *raw* layer, so an ambiguous asset blocks an insert;
* updates and retirements compare every billing service id (first row per
  id, cleaned or not) with the *clean* layer, so dirty billing never causes a
  retirement and duplicated assets are left untouched.

A single full outer join of billing and assets would therefore be wrong.
Planning runs no action; applying is a separate step (:mod:`operators.apply`)
and refuses a plan built from empty billing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetrecon import schemas
from assetrecon.functions.geo import STATE_PLANE_FEET, LambertZone
from assetrecon.operators import changes, match
from assetrecon.operators.apply import apply_plan
from assetrecon.operators.quality import duplicates, first_per_key
from assetrecon.plans.clean import Cleaned, clean_assets, clean_billing, clean_devices, public_reports

Materialize = Callable[[str, DataFrame], DataFrame]
SERVICE_COLUMNS = schemas.BILLING_COLUMNS + schemas.DEVICE_CARRIED
METER_COLUMNS = schemas.BILLING_MATCH_COLUMNS + schemas.DEVICE_CARRIED


class EmptyBillingError(RuntimeError):
    """Raised instead of applying a plan made from an empty billing extract."""


def require_rows(df: DataFrame, what: str = "billing") -> None:
    """Fail unless ``df`` has at least one row (reads at most one row)."""
    if df.limit(1).count() == 0:
        raise EmptyBillingError(f"{what} has no rows; refusing to plan changes against the asset layer")


class Reconciliation:
    """Every intermediate table, report and change set of one run, built on first use.

    Tables are lazy DataFrames; asking for one builds only the plan it needs.
    ``materialize`` is applied to the frames that many reports share: pass a
    writer that stores them in the run folder to compute each of them once and
    cut the lineage.  It stores the repeated keys, the clean devices and one
    table of all services with their device and asset; everything else is then
    a selection from these.  ``billing`` should be a stored table as well.
    """

    def __init__(
        self,
        billing: DataFrame,
        devices: DataFrame,
        assets: DataFrame,
        zone: LambertZone = STATE_PLANE_FEET,
        missing: str = "zero",
        materialize: Materialize | None = None,
    ) -> None:
        self.billing = billing
        self.devices = devices
        self.assets = assets
        self.zone = zone
        self.missing = missing
        self.materialize = materialize

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        return self.materialize(name, df) if self.materialize else df

    # cleaning
    @cached_property
    def clean_billing(self) -> Cleaned:
        return clean_billing(self.billing, store=self.materialize)

    @cached_property
    def clean_devices(self) -> Cleaned:
        cleaned = clean_devices(self.devices, zone=self.zone, missing=self.missing, store=self.materialize)
        cleaned.kept = self._stored("clean_devices", cleaned.kept)
        return cleaned

    @cached_property
    def clean_assets(self) -> Cleaned:
        return clean_assets(self.assets, store=self.materialize)

    # matching billing and devices
    @cached_property
    def first_per_service(self) -> DataFrame:
        billing = self.billing.select(*schemas.BILLING_COLUMNS)
        if not self.materialize:
            return first_per_key(billing, "service_id")
        # Only services on several rows need a choice.
        service = self.clean_billing.service
        several = duplicates(billing, "service_id", service.repeated)
        return service.among(billing).unionByName(first_per_key(several, "service_id"))

    @cached_property
    def _with_devices(self) -> DataFrame:
        services, devices = self.first_per_service, self.clean_devices.kept
        if not self.materialize:
            return match.match_on_both_keys(services, devices, how="left", found="has_device")
        # Only the keys move to the devices; each service has one row, which its device then joins.
        keys = services.select(F.col("service_id").alias("_service"), "radio", "register")
        found = match.match_on_both_keys(keys, devices, found="has_device").drop("radio", "register")
        rows = services.join(found, services["service_id"].eqNullSafe(found["_service"]), "left")
        return rows.select(*SERVICE_COLUMNS, F.coalesce("has_device", F.lit(False)).alias("has_device"))

    @cached_property
    def _services_and_assets(self) -> DataFrame:
        """Every service with its device next to the clean asset of the same id; either side may be missing."""
        services, assets = self._with_devices.withColumn("in_billing", F.lit(True)), self.clean_assets.kept
        same = services["service_id"].eqNullSafe(assets["asset_service_id"])
        return self._stored("services_and_assets", services.join(assets, same, "full"))

    @cached_property
    def _clean_services(self) -> DataFrame:
        """The stored services whose billing row is clean."""
        return self.clean_billing.among(self._services_and_assets.where("in_billing"))

    @cached_property
    def _without_device(self) -> DataFrame:
        """Clean billing rows that can conflict with a device or match none.

        Radios and registers are unique among clean billing rows and among
        clean devices, so a row and a device that match share no key with others.
        """
        if not self.materialize:
            return self.clean_billing.kept
        return self._clean_services.where("not has_device").select(*schemas.BILLING_MATCH_COLUMNS)

    @cached_property
    def _without_meter(self) -> DataFrame:
        """Clean devices that can conflict with a billing row or match none; see above."""
        devices, meters = self.clean_devices.kept, self.clean_billing.kept
        if not self.materialize:
            return devices
        meters = meters.select(F.col("radio").alias("_radio"), F.col("register").alias("_register"))
        same = devices["radio"].eqNullSafe(meters["_radio"]) & devices["register"].eqNullSafe(meters["_register"])
        return self._stored("devices_without_meter", devices.join(meters, same, "left_anti"))

    @cached_property
    def matched_meters(self) -> DataFrame:
        if not self.materialize:
            return match.match_on_both_keys(self.clean_billing.kept, self.clean_devices.kept)
        return self._clean_services.where("has_device").select(*METER_COLUMNS)

    @cached_property
    def billing_with_devices(self) -> DataFrame:
        services = self._services_and_assets.where("in_billing") if self.materialize else self._with_devices
        return services.select(*SERVICE_COLUMNS)

    @cached_property
    def radio_conflicts(self) -> DataFrame:
        return match.conflicts(self._without_device, self._without_meter, on="register", differs="radio")

    @cached_property
    def register_conflicts(self) -> DataFrame:
        return match.conflicts(self._without_device, self._without_meter, on="radio", differs="register")

    @cached_property
    def unmatched_billing(self) -> DataFrame:
        return match.unmatched_on_any(self._without_device, self._without_meter, ["radio", "register"])

    @cached_property
    def unmatched_devices(self) -> DataFrame:
        return match.unmatched_on_any(self._without_meter, self.clean_billing.kept, ["radio", "register"])

    # matching the layer
    @cached_property
    def matched_to_target(self) -> DataFrame:
        if not self.materialize:
            return match.match_target(self.billing_with_devices, self.clean_assets.kept)
        both = self._services_and_assets.where("in_billing and asset_service_id is not null")
        return both.select(*SERVICE_COLUMNS, *schemas.ASSET_COLUMNS)

    @cached_property
    def source_only(self) -> DataFrame:
        meters = self.matched_meters
        if self.materialize:
            meters = self._clean_services.where("has_device and asset_service_id is null").select(*METER_COLUMNS)
        return self._stored("source_only", match.only_in(meters, self.assets, "service_id", "asset_service_id"))

    @cached_property
    def target_only(self) -> DataFrame:
        if not self.materialize:
            return match.only_in(self.clean_assets.kept, self.billing_with_devices, "asset_service_id", "service_id")
        return self._services_and_assets.where("in_billing is null").select(*schemas.ASSET_COLUMNS)

    # planning
    @cached_property
    def inserts_without_point(self) -> DataFrame:
        """Unplaceable inserts; empty with the default (0, 0) for a missing coordinate."""
        return changes.inserts_without_point(self.source_only)

    @cached_property
    def updates_with_reasons(self) -> DataFrame:
        return changes.updates_with_reasons(self.matched_to_target)

    @cached_property
    def inserts(self) -> DataFrame:
        return changes.plan_inserts(self.source_only)

    @cached_property
    def updates(self) -> DataFrame:
        return changes.plan_updates(self.matched_to_target)

    @cached_property
    def retirements(self) -> DataFrame:
        return changes.plan_retirements(self.target_only)

    def plan(self) -> DataFrame:
        """The change set as one table with an ``action`` column."""
        return changes.change_set(self.inserts, self.updates, self.retirements)

    def reports(self) -> dict[str, DataFrame]:
        """Every non-class report of the run by name (problem, info and output)."""
        out: dict[str, DataFrame] = {}
        for cleaned in (self.clean_billing, self.clean_devices, self.clean_assets):
            out.update(public_reports(cleaned))
        for name in [
            "radio_conflicts", "register_conflicts", "unmatched_billing", "unmatched_devices",
            "matched_meters", "billing_with_devices", "source_only", "inserts_without_point",
            "matched_to_target", "updates_with_reasons", "target_only",
        ]:
            out[name] = getattr(self, name)
        out.update({"plan_inserts": self.inserts, "plan_updates": self.updates, "plan_retirements": self.retirements})
        return out

    def next_layer(self) -> DataFrame:
        """The asset layer with this plan applied (raw layer rows, none removed)."""
        return apply_plan(self.assets, self.inserts, self.updates, self.retirements)


def reconcile(
    billing: DataFrame,
    devices: DataFrame,
    assets: DataFrame,
    zone: LambertZone = STATE_PLANE_FEET,
    missing: str = "zero",
    materialize: Materialize | None = None,
) -> Reconciliation:
    """Clean, match and plan.  Returns every table of the run, lazily."""
    return Reconciliation(billing, devices, assets, zone=zone, missing=missing, materialize=materialize)
