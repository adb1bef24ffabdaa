"""Raw input tables of the billing system, the vendor feed and the GIS layer.

Tables are Parquet datasets named by role under one folder.  Reads are lazy:
Catalyst prunes each scan to the columns and filters a job actually uses.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "meter_master",
    "meter_attribute",
    "meter_purchase",
    "meter_event",
    "service_agreement",
    "service_point",
    "utility_account",
    "account_holder",
    "premise_address",
    "code_value",
    "device_feed",
    "asset_layer",
    "saved_change",
)


def table_path(folder: str, name: str) -> str:
    """Path of a named table under a folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load one raw table by role name."""
    if name not in RAW_TABLES:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(folder, name))


@dataclass
class RawTables:
    """Lazy handles on every raw table of one folder, each opened once."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)
