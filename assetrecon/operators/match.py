"""Matching billing, devices and assets by key.

Every join here is an equi-join with null-safe equality (``<=>``), which Spark
still plans as a hash or sort-merge join.  "No match on either key" is written
as two chained anti joins: one anti join on an OR would plan as a nested loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assetrecon import schemas

_DEVICE_PREFIX = "_dev_"


def _devices(devices: DataFrame) -> DataFrame:
    """Device columns with the keys renamed so they never collide with billing's."""
    return devices.select(
        F.col("radio").alias(_DEVICE_PREFIX + "radio"),
        F.col("register").alias(_DEVICE_PREFIX + "register"),
        *schemas.DEVICE_CARRIED,
    )


def _same(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def match_on_both_keys(billing: DataFrame, devices: DataFrame, how: str = "inner", found: str | None = None) -> DataFrame:
    """Billing rows paired with devices agreeing on register and radio (null-safe).

    Returns billing's columns followed by the device's install time,
    coordinates and grid point.  With ``how='left'`` unmatched billing rows
    keep null device columns, and ``found`` names a column that tells whether
    there is a device.
    """
    d = _devices(devices).withColumn(_DEVICE_PREFIX + "found", F.lit(True))
    cond = _same(billing, d, [("register", _DEVICE_PREFIX + "register"), ("radio", _DEVICE_PREFIX + "radio")])
    told = [F.col(_DEVICE_PREFIX + "found").isNotNull().alias(found)] if found else []
    return billing.join(d, cond, how).select(*billing.columns, *schemas.DEVICE_CARRIED, *told)


def conflicts(billing: DataFrame, devices: DataFrame, on: str, differs: str) -> DataFrame:
    """Pairs that agree on ``on`` but differ, null-safe, on ``differs``.

    Adds ``device_<differs>`` with the device's value, then the device's
    install time, coordinates and grid point.
    """
    d = _devices(devices)
    cond = billing[on].eqNullSafe(d[_DEVICE_PREFIX + on]) & ~billing[differs].eqNullSafe(d[_DEVICE_PREFIX + differs])
    return billing.join(d, cond, "inner").select(
        *billing.columns,
        F.col(_DEVICE_PREFIX + differs).alias("device_" + differs),
        *schemas.DEVICE_CARRIED,
    )


def unmatched_on_any(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` sharing none of ``keys`` with any row of ``right`` (null-safe)."""
    out = left
    for k in keys:
        r = right.select(F.col(k).alias("_other_" + k))
        out = out.join(r, out[k].eqNullSafe(r["_other_" + k]), "left_anti")
    return out


def match_target(source: DataFrame, assets: DataFrame, key: str = "service_id", asset_key: str = "asset_service_id") -> DataFrame:
    """Inner null-safe match of source rows to assets on the service id."""
    return source.join(assets, source[key].eqNullSafe(assets[asset_key]), "inner").select(
        *source.columns, *assets.columns
    )


def only_in(rows: DataFrame, other: DataFrame, key: str, other_key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` equals, null-safe, no ``other_key`` of ``other``."""
    o = other.select(F.col(other_key).alias("_other_key"))
    return rows.join(o, rows[key].eqNullSafe(o["_other_key"]), "left_anti")
