"""From raw documents to packed training sequences.

Each stage takes and returns a table of documents, except the last, which
returns the pieces of the packed sequences.  A stage's result is written
before the next one reads it, so a run that loses executors repeats one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.boilerplate import without_repeated_lines
from assetrecon.llm.language import fit_languages, in_known_languages
from assetrecon.llm.near_copies import near_copies
from assetrecon.llm.packing import pack_table
from assetrecon.llm.secret_scan import without_secrets
from assetrecon.llm.tables import load, stored
from assetrecon.operators.bitmaps import rows_not_among


def counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with its original columns and the character count of its present text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labelled documents teach."""
    return in_known_languages(docs, fit_languages(docs.select("doc_id", "text", "lang")))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sources repeat; documents that held nothing else go."""
    cut = without_repeated_lines(docs)
    return counted(cut.where((F.col("lines_removed") == 0) | (F.trim("text") != "")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents 80 percent alike or more, keep the one with the smallest id."""
    copies = near_copies(docs, 80).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept").select("doc_id")
    return rows_not_among(docs.where("doc_id is not null"), stored(copies, "copies"), "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials, encoded ones too; every document stays."""
    return counted(without_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_table(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order, from the table ``documents`` in ``folder``."""
    docs = load(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
