"""Session sizing: shuffle partitions and scan splits follow the input's size."""

from __future__ import annotations

import os

from assetrecon import session

KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    "spark.sql.files.maxPartitionBytes",
)


def _sized(spark, folder):
    saved = {k: spark.conf.get(k, None) for k in KEYS}
    try:
        n = session.size_for_input(spark, folder, ["meter_master", "meter_event"])
        return n, {k: spark.conf.get(k) for k in KEYS}
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_input_bytes_match_the_files(spark, sf0001):
    expected = sum(
        os.path.getsize(os.path.join(root, f)) for root, _, files in os.walk(sf0001) for f in files
    )
    assert session.input_bytes(spark, sf0001) == expected
    assert session.input_bytes(spark, os.path.join(sf0001, "no-such-folder")) == 0


def test_small_input_gets_one_partition_per_core(spark, sf0001):
    n, conf = _sized(spark, sf0001)
    assert n == spark.sparkContext.defaultParallelism
    assert conf["spark.sql.shuffle.partitions"] == str(n)
    assert conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == str(n)


def test_large_input_gets_a_partition_per_256_mib(spark, sf0001, monkeypatch):
    sizes = {"meter_master": 10**12, "meter_event": 2 * 10**12}
    monkeypatch.setattr(session, "input_bytes", lambda s, path: sizes[os.path.basename(path).split(".")[0]])
    n, conf = _sized(spark, sf0001)
    assert n == -(-3 * 10**12 // (256 << 20))
    assert conf["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_huge_input_keeps_the_number_of_shuffle_blocks_workable(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "input_bytes", lambda s, path: 50 * 10**12)
    n, conf = _sized(spark, sf0001)
    assert n == session.MOST_PARTITIONS
    assert conf["spark.sql.files.maxPartitionBytes"] == str(10**9)
