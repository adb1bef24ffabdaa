"""Mixed-up records against plain comparison; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from assetrecon.operators import quantiles as quantile_search
from assetrecon.operators.components import components
from assetrecon.operators.quantiles import quantiles
from assetrecon.operators.typos import similar_pairs
from assetrecon.plans.mix_ups import out_of_place, renumbered, tangled_groups
from assetrecon.plans.runs import TableStore


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, scratch)


def test_components_join_chains_stars_and_rings(spark, store):
    rng = random.Random(4)
    chain = list(range(100))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(500, i) for i in range(501, 560)] + [(700, 701), (701, 702), (702, 700), (800, 800), (900, None)]
    links += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    group = {i: i for link in links for i in link if i is not None}
    for _ in group:
        for a, b in links:
            if b is not None:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.node: r.group for r in components(spark.createDataFrame(links, "a int, b int"), store).collect()}
    tied = {i for a, b in links if b is not None and a != b for i in (a, b)}
    assert got == {i: group[i] for i in tied}


def test_records_sharing_a_radio_or_register_are_tangled(spark, store):
    billing = spark.createDataFrame(
        [("S1", "A", "1"), ("S2", "A", "2"), ("S3", "C", "3"), ("S3", "C", "3"), ("S4", None, None), ("S5", "D", None), ("S6", "D", None), ("S7", None, "8")],
        "service_id string, radio string, register string",
    )
    devices = spark.createDataFrame([("B", "2"), ("C", "3"), ("A", "8"), (None, None)], "radio string, register string")
    got = defaultdict(set)
    for r in tangled_groups(billing, devices, store).collect():
        got[r.group_id, r.group_records].add((r.service_id, r.radio, r.register))
    assert got == {
        ("register 1", 5): {("S1", "A", "1"), ("S2", "A", "2"), (None, "B", "2"), ("S7", None, "8"), (None, "A", "8")},
        ("radio D", 2): {("S5", "D", None), ("S6", "D", None)},
    }


def typo_apart(a: str, b: str) -> bool:
    letters = sorted(set(a + b))
    forms = {a} | {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + a[i : i + 2][::-1] + a[i + 2 :] for i in range(len(a))}
    for c in letters:
        forms |= {a[:i] + c + a[i:] for i in range(len(a) + 1)} | {a[:i] + c + a[i + 1 :] for i in range(len(a))}
    return b in forms


def test_texts_one_typo_apart_are_paired(spark):
    rng = random.Random(6)
    left = [(i, rng.choice("xy"), "".join(rng.choices("abé", k=rng.randrange(0, 5)))) for i in range(60)] + [(99, "x", None)]
    right = [(i, rng.choice("xy"), "".join(rng.choices("abé", k=rng.randrange(0, 5)))) for i in range(60)] + [(99, "x", None)]
    got = similar_pairs(spark.createDataFrame(left, "a int, kind string, s string"), spark.createDataFrame(right, "b int, kind string, t string"), ["kind"], "s", "t")
    want = {(a, b) for a, k, s in left for b, l, t in right if k == l and s is not None and t is not None and typo_apart(s, t)}
    assert sorted((r.a, r.b) for r in got.collect()) == sorted(want)


def test_renumbered_services_differ_by_a_typo_but_never_in_a_number(spark):
    services = spark.createDataFrame(
        [("S1", "M1", "WA", "12 Elm  St"), ("S2", "M2", "WA", "14 ELM ST"), ("S3", "M3", "IR", "1 OAK AV"), ("S4", None, "WA", None)],
        "service_id string, meter_no string, service_type string, address string",
    )
    assets = spark.createDataFrame(
        [("T1", 1, "M9", "WA", "12 ELM TS"), ("T2", 2, "M3", "WA", "1 OAK AV"), ("T3", 3, None, "WA", None), ("T4", 4, "M2", "WA", " 14 elm st")],
        "asset_service_id string, asset_object_id long, asset_meter_no string, asset_service_type string, asset_address string",
    )
    got = {(r.service_id, r.asset_service_id, r.same_meter, r.same_address) for r in renumbered(services, assets).collect()}
    assert got == {("S1", "T1", False, True), ("S3", "T2", True, False), ("S2", "T4", True, True)}


@pytest.mark.parametrize("shape", ["spread", "repeated", "few"])
def test_quantiles_are_exact_however_the_values_lie(spark, monkeypatch, shape):
    monkeypatch.setattr(quantile_search, "MOST_VALUES", 50)
    rng = np.random.default_rng(8)
    values = {"spread": rng.lognormal(size=4000), "repeated": np.repeat([1.0, 2.0, 5.0], [1500, 2000, 501]), "few": np.array([3.0])}[shape]
    rows = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    shares = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    assert quantiles(rows, "v", shares) == pytest.approx(np.quantile(values, shares))
    assert quantiles(rows.where("v < 0"), "v", shares) is None


def test_devices_far_from_their_asset_stand_out(spark):
    rows = [(f"S{i}", i, "R", 10.0, 10.0, 10.0 + i, 10.0) for i in range(1, 9)] + [("S9", 9, None, 10.0, 10.0, 13.0, 1e6)]
    services = spark.createDataFrame(rows, "service_id string, asset_object_id long, radio string, x double, y double, asset_x double, asset_y double")
    assert [(r.service_id, round(r.distance_ft)) for r in out_of_place(services).collect()] == [("S9", 999990)]
    assert out_of_place(services.limit(0)).count() == 0
