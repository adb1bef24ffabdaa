"""The GIS asset layer: a point layer exported with one struct point per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon import schemas

ASSET_PREFIX = "asset_"


def flatten_layer(layer: DataFrame, prefix: str = ASSET_PREFIX, drop: tuple[str, ...] = ("global_id",)) -> DataFrame:
    """Drop the layer's global id, split ``shape`` into x and y and prefix every column.

    Values are carried unchanged: a null shape gives null x and y, a null
    ``shape.x`` a null x alone.
    """
    kept = [c for c in layer.columns if c not in drop and c != "shape"]
    cols = [F.col(c).alias(prefix + c) for c in kept]
    cols += [F.col("shape.x").alias(prefix + "x"), F.col("shape.y").alias(prefix + "y")]
    return layer.select(*cols)


def read_asset_layer(spark: SparkSession, path: str) -> DataFrame:
    """Load a layer export and flatten it to the ``asset_`` columns in declared order."""
    return flatten_layer(spark.read.parquet(path)).select(*schemas.ASSET_COLUMNS)
