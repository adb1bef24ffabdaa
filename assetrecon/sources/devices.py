"""The radio vendor's device feed: forty text fields, five of them kept.

The feed is read by field position, never by name: field 5 is the radio,
field 6 the billing register, field 28 the install time and fields 30 and 32
latitude and longitude.  (Field 20 is an older, unrelated install date.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon import schemas
from assetrecon.functions.conform import blank_to_null, parse_install_time, to_double
from assetrecon.functions.geo import STATE_PLANE_FEET, LambertZone, outside_box, project_columns


def _field(df: DataFrame, position: int) -> Column:
    """The feed field at a 1-based position."""
    return F.col(f"`{df.columns[position - 1]}`")


def type_device_fields(df: DataFrame, positions: dict[str, int] | None = None) -> DataFrame:
    """Keep radio, register, install time and coordinates of a feed table and type them.

    Text keeps its blanks; '' becomes null.  Coordinates are decimal text with
    surrounding blanks ignored; anything unparseable is null.  No row is
    dropped and repeats stay.
    """
    pos = positions or schemas.DEVICE_FEED_POSITIONS
    if len(df.columns) < max(pos.values()):
        raise ValueError(f"device feed has {len(df.columns)} fields, needs {max(pos.values())}")
    return df.select(
        blank_to_null(_field(df, pos["radio"])).alias("radio"),
        blank_to_null(_field(df, pos["register"])).alias("register"),
        parse_install_time(blank_to_null(_field(df, pos["installed_at"]))).alias("installed_at"),
        to_double(blank_to_null(_field(df, pos["lat"]))).alias("lat"),
        to_double(blank_to_null(_field(df, pos["lon"]))).alias("lon"),
    )


def read_device_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a landed feed (Parquet, or the vendor's headerless CSV) as typed devices."""
    if fmt == "csv":
        raw = (
            spark.read.schema(schemas.DEVICE_FEED)
            .option("header", False)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    return type_device_fields(raw)


def with_grid_point(
    devices: DataFrame, zone: LambertZone = STATE_PLANE_FEET, missing: str = "zero"
) -> DataFrame:
    """Add the projected ``x`` and ``y`` of each device's coordinates."""
    x, y = project_columns(F.col("lat"), F.col("lon"), zone=zone, missing=missing)
    return devices.withColumns({"x": x, "y": y})


def suspect_coordinates(devices: DataFrame) -> DataFrame:
    """Device rows with a missing, NaN or out-of-area coordinate; removes nothing."""
    return devices.where(outside_box(F.col("lat"), F.col("lon")))
