"""Severity grades of toxic text by cumulative-link ordinal regression.

One weight per text feature serves all grades; ordered thresholds divide the
score into grades.  P(grade > k) = sigmoid(score - threshold_k).  Features
are character n-grams, so inflected forms of an insult count as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.grams import word_grams
from assetrecon.llm.tables import load, stored
from assetrecon.llm.words import chunks, split_words

WIDTH = 5
BUCKETS = 1 << 20
FIT_ROWS = 20_000
FEATURES = 2048
LEAST_EVIDENCE = 10.0
LATER_WEIGHT = 0.02
STEPS = 400


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the distinct feature numbers and how often each occurs."""
    words, which, ends = split_words(texts)
    grams, counts = word_grams(words, WIDTH)
    buckets = (grams & np.uint64(BUCKETS - 1)).astype(np.int64)
    firsts, begin = np.cumsum(counts) - counts, 0
    for end in ends.tolist():
        own = which[begin:end]
        begin, sizes = end, counts[own]
        at = np.repeat(firsts[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        yield np.unique(buckets[at], return_counts=True)


@dataclass
class SeverityModel:
    """``weights[feature]`` over all buckets, and a threshold below each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score and k."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_thresholds_and_weights(
    rows: list[tuple[int, np.ndarray, np.ndarray]], columns: int, grades: int, steps: int = STEPS, decay: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the summed log loss of the thresholds' yes-or-no questions with Adam.

    The gaps between thresholds are kept positive by fitting their logarithms.
    The first threshold, toxic or not, counts most; the later ones only place
    the grades above it (``LATER_WEIGHT``).
    """
    grade = np.array([r[0] for r in rows])
    sizes = np.array([len(r[1]) for r in rows])
    column = np.concatenate([r[1] for r in rows]).astype(np.int64)
    value = np.log1p(np.concatenate([r[2] for r in rows]).astype(float))
    row = np.repeat(np.arange(len(rows)), sizes)
    weight = LATER_WEIGHT ** np.minimum(np.arange(grades - 1), 1)
    wants = (grade[:, None] > np.arange(grades - 1)[None, :]).astype(float)
    p = np.zeros(columns + grades - 1)
    p[columns] = 1.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[columns + 1 :])
        thresholds = p[columns] + np.concatenate([[0.0], np.cumsum(gaps)])
        score = np.bincount(row, p[column] * value, len(rows))
        miss = (1 / (1 + np.exp(np.clip(thresholds - score[:, None], -50, 50))) - wants) * weight
        by_threshold = -miss.mean(axis=0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        g = np.concatenate([
            np.bincount(column, miss.sum(axis=1)[row] * value, columns) / len(rows) + decay * p[:columns] / columns,
            later[:1], later[1:] * gaps,
        ])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-9)
        p[:columns] = np.maximum(p[:columns], 0)
    return p[:columns], p[columns] + np.concatenate([[0.0], np.cumsum(np.exp(p[columns + 1 :]))])


def fit_severity(labelled: DataFrame, grades: int) -> SeverityModel:
    """Fit on the columns text and grade (0 to ``grades`` - 1), a bounded sample of labelled rows.

    Only features that are more frequent in toxic texts than chance explains
    (``LEAST_EVIDENCE``) get a weight, and none is negative; so a long harmless
    part of a text neither hides an insult nor adds up to one.
    """
    labelled = labelled.select("grade", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for grade, texts in chunks(batches):
            for g, (own, _) in zip(grade.to_pylist(), features(texts)):
                (toxic if g else clean)[own] += 1
        held = np.flatnonzero(toxic + clean)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, toxic[held], clean[held])], names=["feature", "toxic", "clean"])

    counts = (
        labelled.mapInArrow(count, "feature long, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    size = labelled.agg(F.count(F.when(F.col("grade") > 0, 1)), F.count(F.when(F.col("grade") == 0, 1))).first()
    # Twice the log likelihood ratio against a feature spread over both kinds of text alike.
    share, held = (size[0] + 0.5) / (size[0] + size[1] + 1), F.col("toxic") + F.col("clean")
    parts = [(F.col("toxic"), held * share), (F.col("clean"), held * (1 - share))]
    evidence = sum((2 * n * F.log(F.greatest(n, F.lit(0.5)) / expected) for n, expected in parts), F.lit(0.0))
    chosen = (
        counts.where((F.col("toxic") > held * share) & (evidence >= LEAST_EVIDENCE))
        .orderBy(evidence.desc(), "feature").limit(FEATURES).toPandas()["feature"].to_numpy(np.int64)
    )
    place = np.full(BUCKETS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grade, texts in chunks(batches):
            found = [(place[own], n) for own, n in features(texts)]
            yield pa.RecordBatch.from_arrays(
                [grade, pa.array([p[p >= 0] for p, _ in found], pa.list_(pa.int32())),
                 pa.array([n[p >= 0].astype(np.int32) for p, n in found], pa.list_(pa.int32()))],
                names=["grade", "features", "times"],
            )

    table = labelled.mapInArrow(gather, "grade int, features array<int>, times array<int>").toPandas()
    weights = np.zeros(BUCKETS)
    if table.empty:
        return SeverityModel(weights, np.full(grades - 1, 50.0))
    own, thresholds = fit_thresholds_and_weights(list(table.itertuples(index=False, name=None)), len(chosen), grades)
    weights[chosen] = own
    return SeverityModel(weights, thresholds)


def with_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, expected ``severity``, the likeliest ``grade`` and ``toxic`` for every whole text.

    A null or empty text has no features and is judged by the thresholds alone.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            scores = np.array([model.weights[own] @ np.log1p(n) for own, n in features(texts)], float)
            above = model.above(scores)
            chances = -np.diff(np.column_stack([np.ones(len(scores)), above, np.zeros(len(scores))]), axis=1)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(above.sum(axis=1)), pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= 0.5)],
                names=["doc_id", "severity", "grade", "toxic"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        judge, "doc_id long, severity double, grade int, toxic boolean"
    )


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, learned from the labelled ones.

    Grades: 0 clean, 1 toxic, 2 toxic and of poor quality.  About ``FIT_ROWS``
    labelled documents, picked by a hash of doc_id, are used to fit.
    """
    docs, labels = load(spark, folder, "documents"), load(spark, folder, "labels")
    labels = labels.where(F.col("toxic").isNotNull())
    share = FIT_ROWS / max(labels.count(), 1)
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(share, 1.0))).select(
        "doc_id", (F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))).cast("int").alias("grade")
    )
    # The sample's ids are bounded by FIT_ROWS.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("grade", "text")
    return with_severity(docs, fit_severity(stored(labelled, "graded"), 3))
