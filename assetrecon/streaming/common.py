"""Shared pieces of the streaming jobs: sources and stable checkpoint folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from assetrecon.session import work_root


# Files a micro-batch takes at most; a backlog of many files is read in few batches.
FILES_PER_BATCH = 1000


def stream_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder per (job, source) under the shared work folder.

    The checkpoint and the sink live here, so running the job again on the
    same source resumes where it stopped instead of reading the input twice.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return work_root(spark, "streams", job, digest)


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a Parquet table, in arrival order, some files to each micro-batch.

    The schema is taken from the table as it stands, since a stream source
    needs it up front.
    """
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(stream_path(spark, path))
    )


def stream_path(spark: SparkSession, path: str) -> str:
    """A file-stream source path for ``path``: a folder as is, a single file as a glob.

    File streams watch folders; a table landed as one file is watched through
    a glob that matches exactly that name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    parent, name = os.path.split(path.rstrip("/"))
    return os.path.join(parent, "{" + name + "}")
