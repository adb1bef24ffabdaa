"""Change detection between billing (with its device) and the asset layer.

All comparisons are null-safe: null differs from a value and equals null.
Nothing here aborts on a null; it passes through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon import schemas

RETIRED, NEW = 2, 0


def next_status(status: Column) -> Column:
    """A retired asset back in billing returns as new (2 to 0); other statuses stay."""
    return F.when(status == RETIRED, F.lit(NEW).cast(T.LongType())).otherwise(status)


def usable(x: Column, y: Column) -> Column:
    """Both coordinates present and non-zero."""
    return x.isNotNull() & y.isNotNull() & (x != 0) & (y != 0)


def needs_point(x: Column, y: Column, asset_x: Column, asset_y: Column) -> Column:
    """The device point is usable and the asset's is not: null or zero in either coordinate.

    A good asset point never moves, whatever the device says.
    """
    return usable(x, y) & (asset_x.isNull() | asset_y.isNull() | (asset_x == 0) | (asset_y == 0))


def changed_fields(
    attributes: Sequence[str] = schemas.COMPARED_ATTRIBUTES,
    asset_prefix: str = "asset_",
) -> Column:
    """Comma-joined reason tags in fixed order, or null when nothing differs.

    Each attribute is compared null-safe with its ``asset_`` twin; then
    ``missing_coordinates`` when a point would be backfilled; then ``status``
    when the next status differs from the asset's.
    """
    tags = [F.when(~F.col(a).eqNullSafe(F.col(asset_prefix + a)), F.lit(a)) for a in attributes]
    tags.append(
        F.when(
            needs_point(F.col("x"), F.col("y"), F.col(asset_prefix + "x"), F.col(asset_prefix + "y")),
            F.lit("missing_coordinates"),
        )
    )
    tags.append(F.when(~F.col("new_status").eqNullSafe(F.col(asset_prefix + "status")), F.lit("status")))
    present = F.array_compact(F.array(*tags))
    return F.when(F.size(present) > 0, F.array_join(present, ","))


def with_next_status(matched: DataFrame) -> DataFrame:
    return matched.withColumn("new_status", next_status(F.col("asset_status")))


def revive_status(matched: DataFrame) -> DataFrame:
    """Next status of every matched asset."""
    return with_next_status(matched).select("service_id", "asset_object_id", "asset_status", "new_status")


def with_changes(matched: DataFrame) -> DataFrame:
    """Matched rows with ``new_status`` and ``changed_fields`` (null when identical)."""
    return with_next_status(matched).withColumn("changed_fields", changed_fields())


def updates_with_reasons(matched: DataFrame) -> DataFrame:
    """Which matched assets need an update, and why."""
    return (
        with_changes(matched)
        .where(F.col("changed_fields").isNotNull())
        .select("service_id", F.col("asset_object_id").alias("object_id"), "new_status", "changed_fields")
    )


def coordinate_backfill(matched: DataFrame) -> DataFrame:
    """A device point proposed for each matched asset lacking a usable one."""
    return matched.where(
        needs_point(F.col("x"), F.col("y"), F.col("asset_x"), F.col("asset_y"))
    ).select("service_id", "asset_object_id", F.col("x").alias("new_x"), F.col("y").alias("new_y"))


def plan_updates(matched: DataFrame) -> DataFrame:
    """Every matched asset with a difference: billing attributes, object id, new status, backfilled point."""
    backfill = needs_point(F.col("x"), F.col("y"), F.col("asset_x"), F.col("asset_y"))
    return (
        with_changes(matched)
        .where(F.col("changed_fields").isNotNull())
        .select(
            *schemas.BILLING_MATCH_COLUMNS,
            F.col("asset_object_id").alias("object_id"),
            F.col("new_status").alias("status"),
            F.when(backfill, F.col("x")).alias("x"),
            F.when(backfill, F.col("y")).alias("y"),
        )
    )


def plan_inserts(source_only: DataFrame) -> DataFrame:
    """Matched meters missing from the layer that have a point, in the layer's terms, status 0."""
    return source_only.where(F.col("x").isNotNull()).select(
        *schemas.BILLING_MATCH_COLUMNS, "x", "y", F.lit(NEW).cast(T.LongType()).alias("status")
    )


def inserts_without_point(source_only: DataFrame) -> DataFrame:
    """Matched meters missing from the layer whose device gives no point."""
    return source_only.where(F.col("x").isNull() | F.col("y").isNull())


def plan_retirements(target_only: DataFrame) -> DataFrame:
    """Target-only assets not yet retired, marked 2; a null status counts as not retired."""
    return target_only.where(~F.col("asset_status").eqNullSafe(F.lit(RETIRED))).select(
        F.col("asset_service_id").alias("service_id"),
        F.col("asset_object_id").alias("object_id"),
        F.lit(RETIRED).cast(T.LongType()).alias("status"),
    )


def change_set(inserts: DataFrame, updates: DataFrame, retirements: DataFrame) -> DataFrame:
    """The three change sets as one table with an ``action`` column."""
    parts = [
        inserts.withColumn("action", F.lit("insert")),
        updates.withColumn("action", F.lit("update")),
        retirements.withColumn("action", F.lit("retire")),
    ]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.select(*(F.col(n).cast(t).alias(n) for n, t in schemas.PLAN_FIELDS))
