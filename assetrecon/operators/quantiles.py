"""Exact quantiles of a column of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many sorted values at most come to the driver; larger ranges are narrowed first.
MOST_VALUES = 10_000
ACCURACY = 10_000


def value_at(values: DataFrame, column: str, place: int, total: int) -> float:
    """The value at ``place``, from 0, among the ``total`` sorted non-null values.

    A mergeable sketch gives two values around the place.  Counting the rows
    below, at, between and above them tells in which part the place lies, and
    only that part is searched further.
    """
    while total > MOST_VALUES:
        share, slack = place / total, 2 / ACCURACY
        low, high = values.agg(F.percentile_approx(column, [max(share - slack, 0.0), min(share + slack, 1.0)], ACCURACY)).first()[0]
        value = F.col(column)
        parts = [value < low, value == low, (value > low) & (value < high), (value == high) & (value > low), value > high]
        for part, size in zip(parts, values.agg(*[F.count_if(p) for p in parts]).first()):
            if place < size:
                values, total = values.where(part), size
                break
            place -= size
        if part is parts[1] or part is parts[3]:
            return low if part is parts[1] else high
    return sorted(r[0] for r in values.select(column).collect())[place]


def quantiles(df: DataFrame, column: str, shares: Sequence[float]) -> list[float] | None:
    """The column's values at ``share * (n - 1)``, interpolated between neighbours; None without any value.

    ``df`` is read several times, so pass a stored table.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    total = values.count()
    if not total:
        return None
    found = []
    for share in shares:
        at = share * (total - 1)
        low = value_at(values, column, math.floor(at), total)
        high = value_at(values, column, math.ceil(at), total) if at % 1 else low
        found.append(low + (high - low) * (at % 1))
    return found
