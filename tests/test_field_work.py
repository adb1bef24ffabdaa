"""Field reports against brute force and expected rows; all rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import builders as b
from assetrecon.operators.nearest import in_cells, nearest_points
from assetrecon.plans.field_work import coverage, nearest_candidate, swapped_pairs
from assetrecon.plans.reconcile import reconcile


def test_nearest_points_equal_brute_force(spark):
    draw = random.Random(5)
    points = [(draw.uniform(0, 1000), draw.uniform(0, 1000)) for _ in range(300)] + [(10.0, 10.0), (10.0, 30.0), (9e8, -4e8)]
    queries = [(draw.uniform(-200, 1200), draw.uniform(-200, 1200)) for _ in range(60)] + [(-50.0, 20.0), (5e9, 1.0), (-1e7, 3e6)]
    found = nearest_points(spark.createDataFrame(queries * 2, "x double, y double"), spark.createDataFrame(points * 2, "px double, py double"))
    expected = set()
    for q in queries:
        least = min(math.dist(q, p) for p in points)
        expected |= {(*q, *p) for p in points if math.dist(q, p) <= least * (1 + 1e-15)}
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(expected)


def test_one_far_off_point_does_not_fill_cells(spark):
    draw = random.Random(6)
    points = [(draw.uniform(0, 1000), draw.uniform(0, 1000)) for _ in range(3000)] + [(1e12, -1e12)]
    cells = in_cells(spark.createDataFrame(points, "px double, py double")).groupBy("cx", "cy").count()
    assert max(r["count"] for r in cells.collect()) <= 3


def test_nearest_candidate_ties_and_none(spark):
    devices = spark.createDataFrame([("A", "1", 0.0, 1.0), ("B", "2", 5000.0, 1.0)], "radio string, register string, x double, y double")
    schema = "service_id string, asset_object_id long, asset_x double, asset_y double"
    assets = spark.createDataFrame([("S2", 2, 3.0, 1.0), ("S1", 1, -3.0, 1.0), ("S3", 3, -3.0, 1.0)], schema)
    assert sorted(tuple(r) for r in nearest_candidate(devices, assets).collect()) == [("A", "1", "S1", 1, 3.0), ("B", "2", "S2", 2, 4997.0)]
    nothing = nearest_candidate(devices, spark.createDataFrame([], schema)).collect()
    assert sorted(tuple(r) for r in nothing) == [("A", "1", None, None, None), ("B", "2", None, None, None)]


def test_swapped_pairs(spark):
    services = spark.createDataFrame(
        [("S2", 1.0, 1.0, 101.0, 1.0), ("S1", 100.0, 1.0, 1.0, 2.0), ("S3", 500.0, 1.0, 500.0, 3.0), ("S4", 499.0, 1.0, 900.0, 3.0)],
        "service_id string, x double, y double, asset_x double, asset_y double",
    )
    assert [tuple(r) for r in swapped_pairs(services).collect()] == [("S1", "S2", math.hypot(99, 1), 1.0, 100.0, 1.0)]


def test_coverage(spark):
    bills = [b.billing_row("S1", "A", "1", "M1"), b.billing_row("S2", "B", "2", "M2"), b.billing_row("S3", "C", "3", "M3", cycle_route=None)]
    devices = b.devices(spark, [b.device_row("A", "1"), b.device_row("B", "2", lat=None)])
    layer = b.assets(spark, [b.asset_from_billing(bills[0], 1, customer_name="ROE, RICHARD"), b.asset_from_billing(bills[2], 3)])
    found = coverage(reconcile(b.billing(spark, bills), devices, layer))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == [("07-0001", 2, 2, 1, 1, 1, 1), (None, 1, 0, 0, 1, 0, 0)]


def test_a_known_distance_changes_no_nearest_point(spark):
    points = [(float(i * 37 % 101), float(i * 53 % 97)) for i in range(60)]
    queries = [(x + 3.0, y - 2.0, 13.0**0.5) for x, y in points]
    near = spark.createDataFrame(queries, "x double, y double, own double"), spark.createDataFrame(points, "px double, py double")
    assert Counter(nearest_points(*near, known="own").collect()) == Counter(nearest_points(*near).collect())
