"""Cleaning of the three matching inputs, each with its problem reports.

Each cleaning is a fixed sequence of steps, every step working on the output
of the previous one; every step also reports the rows it judged bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetrecon import schemas
from assetrecon.functions.geo import STATE_PLANE_FEET, LambertZone
from assetrecon.operators.quality import (
    duplicate_keys, duplicate_report, duplicates, keep_unique, missing_report, quarantine_missing, without_duplicates,
)
from assetrecon.sources.devices import suspect_coordinates, with_grid_point

# Stores a frame under a name and returns the stored copy.
Store = Callable[[str, DataFrame], DataFrame]


class LazyReports(Mapping[str, DataFrame]):
    """Named reports whose plans are built on first access."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]) -> None:
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


@dataclass
class Cleaned:
    """Rows kept by a cleaning and its named problem reports.

    With a store, ``among`` picks from other frames the rows that the cleaning
    keeps, and ``service`` is its first step.
    """

    kept: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    among: Callable[[DataFrame], DataFrame] | None = None
    service: UniqueStep | None = None


def _split(report: Callable[[], DataFrame], label: str, prefix: str, keys: list[str]) -> dict[str, Callable[[], DataFrame]]:
    return {f"{prefix}_{k}": (lambda k=k: report().where(F.col(label) == k).drop(label)) for k in keys}


class UniqueStep:
    """The cleaning step that removes every row whose ``key`` occurs more than once in ``rows``.

    With a ``store`` the repeated values are found once and kept there, and
    no row has to move for this step or its report.
    """

    def __init__(self, rows: DataFrame, key: str, store: Store | None, name: str) -> None:
        self.rows, self.key = rows, key
        self.repeated = store(f"repeated_{name}", duplicate_keys(rows, key)) if store else None

    def kept(self) -> DataFrame:
        return keep_unique(self.rows, self.key) if self.repeated is None else self.among(self.rows)

    def among(self, rows: DataFrame) -> DataFrame:
        """Those of other ``rows`` that this step keeps; needs a store."""
        return without_duplicates(rows, self.key, self.repeated)

    def report(self) -> DataFrame:
        return duplicates(self.rows, self.key, self.repeated)


def _unique_keys(with_keys: DataFrame, store: Store | None, name: str) -> tuple[list[UniqueStep], Callable[[], DataFrame]]:
    """The steps for unique radio, then unique register, and the report of both judged on ``with_keys``."""
    radio = UniqueStep(with_keys, "radio", store, f"{name}_radios")
    register = UniqueStep(radio.kept(), "register", store, f"{name}_registers_left")

    def report() -> DataFrame:
        if store is None:
            return duplicate_report(with_keys, ["radio", "register"])
        judged = [radio, UniqueStep(with_keys, "register", store, f"{name}_registers")]
        first, second = (s.report().select(F.lit(s.key).alias("duplicate_key"), *with_keys.columns) for s in judged)
        return first.unionByName(second)

    return [radio, register], report


def clean_billing(billing: DataFrame, store: Store | None = None) -> Cleaned:
    """Unique service id; then required radio and register; then unique radio, then unique register.

    The masked meter number is dropped first.  Every member of a duplicate
    group goes; null service ids count as one group.
    """
    b = billing.select(*schemas.BILLING_MATCH_COLUMNS)
    service = UniqueStep(b, "service_id", store, "service_ids")
    unique_sid = service.kept()
    with_keys, _ = quarantine_missing(unique_sid, ["radio", "register"])
    steps, key_report = _unique_keys(with_keys, store, "billing")

    def among(rows: DataFrame) -> DataFrame:
        rows, _ = quarantine_missing(service.among(rows), ["radio", "register"])
        for step in steps:
            rows = step.among(rows)
        return rows

    builders: dict[str, Callable[[], DataFrame]] = {
        "billing_duplicate_service_id": service.report,
        "_missing_keys": lambda: missing_report(unique_sid, ["radio", "register"]),
        "_duplicate_keys": key_report,
    }
    reports = LazyReports(builders)
    builders.update(_split(lambda: reports["_missing_keys"], "missing_key", "billing_missing", ["radio", "register"]))
    builders.update(_split(lambda: reports["_duplicate_keys"], "duplicate_key", "billing_duplicate", ["radio", "register"]))
    return Cleaned(steps[-1].kept(), reports, among, service)


def clean_devices(
    devices: DataFrame, zone: LambertZone = STATE_PLANE_FEET, missing: str = "zero", store: Store | None = None
) -> Cleaned:
    """Report suspect coordinates; add x and y; require radio and register; unique radio, then register.

    Suspect coordinates are reported, never removed.  Exact repeats of a
    device remove each other.
    """
    d = devices.select(*schemas.DEVICE_COLUMNS)
    projected = with_grid_point(d, zone=zone, missing=missing)
    with_keys, _ = quarantine_missing(projected, ["radio", "register"])
    steps, key_report = _unique_keys(with_keys, store, "device")
    builders: dict[str, Callable[[], DataFrame]] = {
        "devices_suspect_coordinates": lambda: suspect_coordinates(d),
        "_missing_keys": lambda: missing_report(projected, ["radio", "register"]),
        "_duplicate_keys": key_report,
    }
    reports = LazyReports(builders)
    builders.update(_split(lambda: reports["_missing_keys"], "missing_key", "devices_missing", ["radio", "register"]))
    builders.update(_split(lambda: reports["_duplicate_keys"], "duplicate_key", "devices_duplicate", ["radio", "register"]))
    return Cleaned(steps[-1].kept(), reports)


def clean_assets(assets: DataFrame, store: Store | None = None) -> Cleaned:
    """Required service id, then unique service id."""
    a = assets.select(*schemas.ASSET_COLUMNS)
    with_id, _ = quarantine_missing(a, ["asset_service_id"], blank_is_missing=False)
    service = UniqueStep(with_id, "asset_service_id", store, "asset_service_ids")
    reports = LazyReports(
        {
            "assets_missing_service_id": lambda: a.where(F.col("asset_service_id").isNull()),
            "assets_duplicate_service_id": service.report,
        }
    )
    return Cleaned(service.kept(), reports)


def public_reports(cleaned: Cleaned) -> dict[str, DataFrame]:
    """The named reports of a cleaning without its combined helper frames."""
    return {k: v for k, v in cleaned.reports.items() if not k.startswith("_")}
