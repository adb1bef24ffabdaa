"""Each meter's latest install or removal event, maintained over a stream of events.

The latest rows of a meter are those whose text event key equals the
meter's greatest key, ties kept.  The greatest key over all batches is the
greatest of the per-batch greatest keys, and every row at that key is a
per-batch leader, so each micro-batch only has to contribute its own leaders:

* ``foreachBatch`` ranks the batch (install and removal events only) and
  writes its leaders under ``leaders/batch_id=<id>/attempt=<uuid>/``, then
  marks the attempt complete; a batch already completed is skipped, so a
  replay after a restart neither loses nor repeats it;
* the result table reads every complete batch once and keeps, per meter, the
  rows at the greatest key.  A late row therefore replaces the kept rows only
  when its key is greater and joins them when equal;
* :func:`compact` folds the batches seen so far into a stored result table.  The
  stream does so every ``BATCHES_PER_BASE`` batches and at its end, so a reader
  opens one table and few batches after it, however long the stream runs.

No state store and no Python per row: ranking is Spark's window with a
partial WindowGroupLimit, so a meter holding a tenth of all events is
reduced in every task before the shuffle.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon.operators.lookup import latest_per_key, text_key
from assetrecon.plans.extracts import install_events
from assetrecon.functions.derive import event_type_name, key_timestamp
from assetrecon.sources.snapshots import list_children, mark_complete, path_exists
from assetrecon.sources.tables import table_path
from assetrecon.streaming.common import FILES_PER_BATCH, parquet_stream, stream_folder

LEADER_SCHEMA = T.StructType(
    [
        T.StructField("meter_no", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_key", T.StringType()),
    ]
)

BATCHES_PER_BASE = 20


def batch_leaders(events: DataFrame) -> DataFrame:
    """The install and removal events of one batch at their meter's greatest key."""
    return latest_per_key(install_events(events), text_key(F.col("meter_no")), F.col("event_key")).select(
        "meter_no", "event_type", "event_key"
    )


def _batch_folder(folder: str, batch_id: int) -> str:
    return os.path.join(folder, "leaders", f"batch_id={batch_id:012d}")


def _complete_attempt(spark: SparkSession, batch_folder: str) -> str | None:
    for child in list_children(spark, batch_folder):
        if child.startswith("attempt=") and path_exists(spark, os.path.join(batch_folder, child, "_COMPLETE")):
            return os.path.join(batch_folder, child)
    return None


def leader_writer(folder: str):
    """The ``foreachBatch`` function writing each batch's leaders idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = _batch_folder(folder, batch_id)
        if _complete_attempt(spark, target) is not None:
            return
        attempt = os.path.join(target, f"attempt={uuid.uuid4().hex}")
        batch_leaders(batch).write.mode("errorifexists").parquet(attempt)
        mark_complete(spark, attempt)
        if (batch_id + 1) % BATCHES_PER_BASE == 0:
            compact(spark, folder)

    return write


def start_event_stream(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int = FILES_PER_BATCH):
    """Start (or resume) the latest-event stream from ``source`` into ``folder``."""
    return (
        parquet_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(leader_writer(folder))
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def _batch_id(child: str) -> int:
    return int(child[len("batch_id="):])


def _latest_base(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """(last batch id folded in, path) of the newest complete compacted base, or (-1, None)."""
    root = os.path.join(folder, "compacted")
    for child in reversed(list_children(spark, root)):
        attempt = _complete_attempt(spark, os.path.join(root, child)) if child.startswith("upto=") else None
        if attempt:
            return int(child[len("upto="):]), attempt
    return -1, None


def current_leaders(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Candidate rows (the newest base and every later complete batch) and the last batch id seen."""
    upto, base = _latest_base(spark, folder)
    batches = os.path.join(folder, "leaders")
    paths = [base] if base else []
    last = upto
    for child in list_children(spark, batches):
        if child.startswith("batch_id=") and _batch_id(child) > upto:
            attempt = _complete_attempt(spark, os.path.join(batches, child))
            if attempt:
                paths.append(attempt)
                last = max(last, _batch_id(child))
    if not paths:
        return spark.createDataFrame([], LEADER_SCHEMA), last
    return spark.read.schema(LEADER_SCHEMA).parquet(*paths), last


def compact(spark: SparkSession, folder: str) -> int:
    """Fold every complete batch into a new base so readers open one table plus later batches.

    Nothing is deleted; the base carries the last batch id it covers and is
    written as a fresh attempt, so a compaction cut short is simply redone.
    Returns that id.
    """
    leaders, last = current_leaders(spark, folder)
    upto, _ = _latest_base(spark, folder)
    if last <= upto:
        return upto
    target = os.path.join(folder, "compacted", f"upto={last:012d}", f"attempt={uuid.uuid4().hex}")
    resolved = latest_per_key(leaders, text_key(F.col("meter_no")), F.col("event_key"))
    resolved.select("meter_no", "event_type", "event_key").write.mode("errorifexists").parquet(target)
    mark_complete(spark, target)
    return last


def latest_events(spark: SparkSession, folder: str) -> DataFrame:
    """The result table: per meter, the rows at its greatest event key over all complete batches."""
    leaders, _ = current_leaders(spark, folder)
    latest = latest_per_key(leaders, text_key(F.col("meter_no")), F.col("event_key"))
    return latest.select(
        "meter_no",
        "event_key",
        key_timestamp(F.col("event_key")).alias("last_event_at"),
        event_type_name(F.col("event_type")).alias("last_event_type"),
    )


def follow_latest_events(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Consume everything available in ``source``, store the latest-event table and return it."""
    start_event_stream(spark, source, folder, max_files_per_trigger).awaitTermination()
    compact(spark, folder)
    return latest_events(spark, folder)


def stream_latest_install_event(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Follow a folder's meter events as a stream; the latest-event table after all input."""
    source = table_path(tables_folder, "meter_event")
    return follow_latest_events(spark, source, stream_folder(spark, "latest_event", source))
