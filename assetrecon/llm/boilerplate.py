"""Removing lines that many sites repeat.

How many sites carry a line is counted with HyperLogLog sketches, held as
rows: a site falls into one of 1024 registers, and a register keeps the
largest number of leading zero bits seen.  Such rows merge with ``max``, so a
line on every page of the web is reduced in each task before anything moves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.tables import load, stored, text_or_empty

REGISTERS = 1024
LEAST_SITES = 10
# Four standard errors of a sketch of 1024 registers.
MARGIN = 4 * 1.04 / math.sqrt(REGISTERS)


def line_key(line: Column) -> Column:
    """What equal lines share: a hash of the line without outer blanks; null for an empty line."""
    return F.when(F.trim(line) != "", F.xxhash64(F.trim(line)))


def rank_of(value: Column) -> Column:
    """Number of trailing zero bits of a hash, plus one."""
    return F.bit_count(value.bitwiseAND(-value) - 1) + 1


def estimated_sites() -> Column:
    """The distinct count a line's registers stand for, with linear counting while many are empty."""
    used = F.count(F.lit(1))
    zeros = F.lit(REGISTERS) - used
    raw = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS**2 / (F.sum(F.pow(F.lit(2.0), -F.col("rank"))) + zeros)
    return F.when((raw <= 2.5 * REGISTERS) & (zeros > 0), REGISTERS * F.log(REGISTERS / zeros)).otherwise(raw)


def repeated_lines(docs: DataFrame, site: str, least_sites: int = LEAST_SITES) -> DataFrame:
    """Lines on at least ``least_sites`` distinct sites: ``line`` (its key) and the smallest doc_id that has it.

    Sketches settle the clear cases.  Lines whose estimate lies within the
    sketch's error of the threshold get an exact distinct count.  A null site
    counts as one site of its own.
    """
    lines = docs.select(
        "doc_id", F.coalesce(F.col(site).cast("string"), F.lit("\0")).alias("site"),
        F.explode(F.split(text_or_empty(), "\n")).alias("line"),
    ).select("doc_id", "site", line_key(F.col("line")).alias("line")).where(F.col("line").isNotNull())
    hashed = F.xxhash64("site")
    sketches = lines.groupBy("line", F.pmod(hashed, F.lit(REGISTERS)).alias("register")).agg(
        F.max(rank_of(F.shiftright(hashed, 10))).alias("rank"), F.min("doc_id").alias("first_doc")
    )
    spread = stored(
        sketches.groupBy("line").agg(estimated_sites().alias("sites"), F.min("first_doc").alias("first_doc"))
        .where(F.col("sites") >= least_sites * (1 - MARGIN) - 1),
        "spread",
    )
    clear = F.col("sites") > least_sites * (1 + MARGIN) + 1
    exact = (
        lines.join(spread.where(~clear).select("line"), "line", "left_semi")
        .groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").agg(F.count("one").alias("n")).where(F.col("n") >= least_sites)
    )
    return stored(
        spread.where(clear).select("line", "first_doc")
        .unionByName(spread.join(exact, "line").select("line", "first_doc")),
        "repeated",
    )


def without_repeated_lines(docs: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines cut from ``text``, and ``lines_removed``.

    The document with the smallest doc_id keeps its copy, so no passage is
    lost from the corpus.  Texts without a repeated line, null texts and rows
    with a null doc_id stay as they are.
    """
    repeated = repeated_lines(docs, site, least_sites)
    hits = (
        docs.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
        .join(repeated, "line")
        .where(F.col("doc_id") > F.col("first_doc"))
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line").alias("_lines"))
    )
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("_lines", line_key(x)), F.lit(False)))
    # Sorted by key at every size: the cut lines of a corpus have no bound that would allow a broadcast.
    return (
        docs.join(stored(hits, "hits").hint("merge"), F.col("doc_id") == F.col("_doc"), "left")
        .withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
        .withColumn("lines_removed", F.when(F.col("_kept").isNotNull(), F.size(F.split("text", "\n")) - F.size("_kept")).otherwise(0))
        .withColumn("text", F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_doc", "_lines", "_kept")
    )


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources repeat."""
    docs = load(spark, folder, "documents").select("doc_id", "source", "text")
    return without_repeated_lines(docs).select("doc_id", "text", "lines_removed")
