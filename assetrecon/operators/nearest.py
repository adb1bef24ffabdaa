"""Exact nearest points without a cross join or a search radius.

The points are laid out in nested cells, each split eight by eight.
Every query point starts at the outermost cell and follows, level by level,
only the cells that can still hold its nearest point: those no farther than
the farthest corner of its best cell so far.  A level is one equi-join on the
parent cell, so a query far away from everything costs as little as a near one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 5
SPLIT_BITS = 3
# Occupied cells of the outer levels: at most 64, 4,096 and 262,144 rows of six numbers.
BROADCAST_LEVELS = 3
# Feet by which rounding may misplace a bound; a cell is never left out for less.
ROUNDING = 1e-3


def distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.hypot(x1 - x2, y1 - y2)


def in_cells(points: DataFrame) -> DataFrame:
    """``points`` (px, py) with their innermost cell in ``cx`` and ``cy``.

    Cells are narrow around the median point and ever wider outwards, so a few
    points far away don't push all others into a handful of cells.
    """
    quarters = [0.25, 0.5, 0.75]
    found = points.agg(F.percentile_approx("px", quarters), F.percentile_approx("py", quarters)).first()
    x, y = (q or [0.0] * 3 for q in found)
    width = max(x[2] - x[0], y[2] - y[0]) or 1.0
    last = (1 << LEVELS * SPLIT_BITS) - 1

    def cell(value: str, middle: float) -> Column:
        place = F.atan((F.col(value) - middle) / width) / math.pi + 0.5
        return F.least(F.floor(place * (last + 1)), F.lit(last)).cast("long")

    return points.withColumns({"cx": cell("px", x[1]), "cy": cell("py", y[1])})


def nearest_points(queries: DataFrame, points: DataFrame, known: str | None = None) -> DataFrame:
    """For each distinct (x, y) of ``queries``: the (px, py) of ``points`` at the least distance, ties kept.

    ``known`` names a column of ``queries`` with the distance to one of the
    points, whichever; nothing farther away is then looked at.
    Returns x, y, px, py and ``distance``; all coordinates must be finite.
    ``points`` is read once per level, so pass a stored table.  Without any
    point the result is empty.
    """
    placed = in_cells(points.select("px", "py").distinct())
    each = Window.partitionBy("x", "y")
    reach = F.min(known) if known else F.min(F.lit(float("inf")))
    open_cells = queries.groupBy("x", "y").agg(reach.alias("bound")).withColumns(
        {"in_x": F.lit(0).cast("long"), "in_y": F.lit(0).cast("long")}
    )
    near = F.col("closest") <= F.col("bound") + ROUNDING
    for level in range(1, LEVELS + 1):
        inner = SPLIT_BITS * (LEVELS - level)
        cells = (
            placed.groupBy(F.shiftright("cx", inner).alias("cx"), F.shiftright("cy", inner).alias("cy"))
            .agg(F.min("px").alias("west"), F.max("px").alias("east"), F.min("py").alias("south"), F.max("py").alias("north"))
            .withColumns({"in_x": F.shiftright("cx", SPLIT_BITS), "in_y": F.shiftright("cy", SPLIT_BITS)})
        )
        if level <= BROADCAST_LEVELS:
            cells = F.broadcast(cells)
        x, y, zero = F.col("x"), F.col("y"), F.lit(0.0)
        closest = F.hypot(
            F.greatest(F.col("west") - x, x - F.col("east"), zero), F.greatest(F.col("south") - y, y - F.col("north"), zero)
        )
        farthest = F.hypot(
            F.greatest(F.abs(x - F.col("west")), F.abs(x - F.col("east"))),
            F.greatest(F.abs(y - F.col("south")), F.abs(y - F.col("north"))),
        )
        open_cells = (
            open_cells.join(cells, ["in_x", "in_y"])
            .select("x", "y", "cx", "cy", "bound", closest.alias("closest"), farthest.alias("farthest"))
            # What the outer cells rule out is dropped before cells of one query meet.
            .where(near)
            .withColumn("bound", F.least("bound", F.min("farthest").over(each)))
            .where(near)
            .select("x", "y", F.col("cx").alias("in_x"), F.col("cy").alias("in_y"), "bound")
        )
    found = open_cells.join(placed.withColumnsRenamed({"cx": "in_x", "cy": "in_y"}), ["in_x", "in_y"])
    return (
        found.select(
            "x", "y", "px", "py", "bound", distance(F.col("x"), F.col("y"), F.col("px"), F.col("py")).alias("distance")
        )
        .where(F.col("distance") <= F.col("bound") + ROUNDING)
        .drop("bound")
        .withColumn("_least", F.min("distance").over(each))
        .where(F.col("distance") == F.col("_least"))
        .drop("_least")
    )
