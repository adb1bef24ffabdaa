"""The device feed as a stream of arriving records, typed into a devices table.

Each micro-batch is typed with the same expressions as the batch reader and
appended by Spark's file sink, whose commit log makes the output exactly-once:
a restart after a stop resumes from the checkpoint and neither loses nor
repeats input rows.  Exact re-sends of a record are separate input rows and
stay separate.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from assetrecon import schemas
from assetrecon.sources.devices import type_device_fields
from assetrecon.sources.tables import table_path
from assetrecon.streaming.common import FILES_PER_BATCH, parquet_stream, stream_folder


def start_device_stream(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int = FILES_PER_BATCH):
    """Start (or resume) the typed-devices stream from ``source`` into ``folder/devices``."""
    typed = type_device_fields(parquet_stream(spark, source, max_files_per_trigger))
    return (
        typed.writeStream.format("parquet")
        .option("path", os.path.join(folder, "devices"))
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def devices_table(spark: SparkSession, folder: str) -> DataFrame:
    """The committed rows of the devices table (the sink's log hides uncommitted files)."""
    return spark.read.schema(schemas.DEVICES).parquet(os.path.join(folder, "devices"))


def ingest_devices(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Consume everything available in ``source`` and return the devices table."""
    start_device_stream(spark, source, folder, max_files_per_trigger).awaitTermination()
    return devices_table(spark, folder)


def stream_device_feed(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Ingest a folder's device feed as a stream; the typed devices table after all input."""
    source = table_path(tables_folder, "device_feed")
    return ingest_devices(spark, source, stream_folder(spark, "devices", source))
