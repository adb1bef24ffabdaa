"""Streams over a table split into arriving files give the batch result, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from assetrecon.plans import jobs
from assetrecon.sources.tables import read_table
from assetrecon.streaming.device_feed import ingest_devices
from assetrecon.streaming.latest_event import compact, follow_latest_events


def _land_in_files(df, folder, parts):
    """Write ``df`` as ``parts`` files in row order, one after another, as a feed would land."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    step = max(1, n // parts + 1)
    for i in range(parts):
        chunk = ordered.where((F.col("_pos") >= i * step) & (F.col("_pos") < (i + 1) * step)).drop("_pos")
        chunk.coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"part={i:03d}"))
    return [os.path.join(folder, f"part={i:03d}") for i in range(parts)]


def test_latest_event_stream_matches_batch_across_restarts(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "meter_event")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    chunks = _land_in_files(events, os.path.join(scratch, "staged"), 4)
    out = os.path.join(scratch, "latest")
    for i, chunk in enumerate(chunks):
        for f in os.listdir(chunk):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunk, f), os.path.join(landing, f"{i:03d}-{f}"))
        got = follow_latest_events(spark, landing, out)
        if i == 1:
            compact(spark, out)
    expected = jobs.latest_install_event(spark, sf0001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_device_stream_keeps_every_row_once(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "device_feed")
    landing = os.path.join(scratch, "feed")
    os.makedirs(landing)
    chunks = _land_in_files(feed, os.path.join(scratch, "staged"), 3)
    out = os.path.join(scratch, "devices")
    for i, chunk in enumerate(chunks):
        for f in os.listdir(chunk):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunk, f), os.path.join(landing, f"{i:03d}-{f}"))
        got = ingest_devices(spark, landing, out)
    got = ingest_devices(spark, landing, out)
    expected = jobs.scan_device_feed(spark, sf0001)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_compaction_cut_short_is_ignored_and_redone(spark, sf0001, scratch):
    from assetrecon.streaming.latest_event import latest_events

    events = read_table(spark, sf0001, "meter_event")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    chunks = _land_in_files(events, os.path.join(scratch, "staged"), 2)
    out = os.path.join(scratch, "latest")

    def land(i):
        for f in os.listdir(chunks[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunks[i], f), os.path.join(landing, f"{i:03d}-{f}"))

    land(0)
    follow_latest_events(spark, landing, out)
    # A compaction that died mid-write: an attempt folder with a partial file and no completion marker.
    broken = os.path.join(out, "compacted", "upto=999999999999", "attempt=cut-short")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as fh:
        fh.write(b"not a whole parquet file")
    assert compact(spark, out) >= 0
    land(1)
    follow_latest_events(spark, landing, out)
    compact(spark, out)
    got = latest_events(spark, out)
    expected = jobs.latest_install_event(spark, sf0001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
