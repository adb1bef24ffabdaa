"""Text snapshots and reports: header CSV that round-trips every value.

Writers keep leading and trailing blanks (Spark trims them by default), double
embedded quotes and quote values with line breaks; readers resolve columns by
header name and fail on a reordered or missing header instead of reading by
position.  Nothing here deletes: every run writes into a fresh attempt folder
and readers take the newest complete attempt.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon.functions.conform import all_text, conform_types

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, name: str | None = None, compression: str = "none") -> int:
    """Write ``df`` as header CSV to a new folder and return the rows written.

    The count is observed during the write, so the data is computed once.
    An empty frame still gets a header-only file.
    """
    obs = Observation(name or f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)
    return int(obs.get.get("rows", 0))


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV as text columns named by ``schema``; a mismatched header fails."""
    return spark.read.schema(all_text(schema)).options(**CSV_READ_OPTIONS).csv(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a text snapshot by header name and retype it to ``schema``.

    '' reads as null, integers accept whole-number text only, timestamps
    follow the four accepted layouts.
    """
    return conform_types(read_csv_text(spark, path, schema), schema)


# ---------------------------------------------------------------- run folders


def new_attempt_id(now: dt.datetime | None = None) -> str:
    """A sortable id for one execution: UTC time to the microsecond and a random suffix."""
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(root: str, run_date: dt.date, attempt: str) -> str:
    return os.path.join(root, f"run_date={run_date.isoformat()}", f"attempt={attempt}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker of an attempt folder."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_COMPLETE")), False).close()


def complete_attempts(spark: SparkSession, root: str, run_date: dt.date) -> list[str]:
    """Attempt ids of a run date whose folders carry the completion marker, oldest first."""
    base = os.path.join(root, f"run_date={run_date.isoformat()}")
    out = []
    for child in list_children(spark, base):
        if child.startswith("attempt=") and path_exists(spark, os.path.join(base, child, "_COMPLETE")):
            out.append(child[len("attempt="):])
    return out


def interrupted_attempt(spark: SparkSession, root: str, run_date: dt.date) -> str | None:
    """Folder of a run that stopped after saving its inputs, unless a later run of the date finished."""
    base = os.path.join(root, f"run_date={run_date.isoformat()}")
    for child in reversed(list_children(spark, base)):
        if path_exists(spark, os.path.join(base, child, "_COMPLETE")):
            return None
        if path_exists(spark, os.path.join(base, child, "inputs", "_COMPLETE")):
            return os.path.join(base, child)
    return None


def run_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Run dates that hold at least one complete attempt, oldest first."""
    dates = []
    for child in list_children(spark, root):
        if child.startswith("run_date="):
            d = dt.date.fromisoformat(child[len("run_date="):])
            if complete_attempts(spark, root, d):
                dates.append(d)
    return sorted(dates)


def expired_run_dates(spark: SparkSession, root: str, keep: int) -> list[dt.date]:
    """Run dates older than the newest ``keep``: candidates for the operator's housekeeping.

    The library never deletes run folders itself.
    """
    dates = run_dates(spark, root)
    return dates[:-keep] if len(dates) > keep else []
