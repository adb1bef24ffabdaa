"""Whitening of embeddings by shifted CholeskyQR.

The distinct vectors, centred, are the rows of a tall matrix.  Each pass over
them sums small Gram matrices and takes a Cholesky factor; the next pass sees
the rows after a triangular solve with all factors so far, so they come out
more orthogonal each time.  The product R of the factors holds the singular
values and directions of the whole matrix, without the loss of accuracy of a
single covariance matrix.  Only sums and d x d matrices reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetrecon.llm.tables import load, stored

SCALE, OFFSET = 64, 1_000_000
# Larger scaled entries would overflow the exact sums; no embedding holds them.
LARGEST = 1 << 31
PASSES = 3
MOST_COMPONENTS = 16
RESULT = (
    "component int, n long, deviation long, whitened double, explained double, identity_error double"
)


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: exact sums over ``n`` vectors, and the components as columns."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @property
    def scaled(self) -> np.ndarray:
        """Takes a centred vector to its whitened coordinates."""
        return self.components / np.sqrt(self.variances)


def usable(vector: str) -> Column:
    """Whether a vector and all its entries are present, finite and of a size that embeddings have."""
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * SCALE < LARGEST, F.lit(False)))
    return F.coalesce(fits & (F.size(vector) > 0), F.lit(False))


def grid(vector: str) -> Column:
    """The entries as whole numbers: floor(64 c) + 1,000,000."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + F.lit(OFFSET).cast("long"))


def matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n x - S, exact, and the same over n."""
    exact = n * x - sums
    return exact, exact / n


def gram(vectors: DataFrame, model: tuple[int, np.ndarray], change: np.ndarray) -> np.ndarray:
    """The Gram matrix of the centred vectors times ``change``, summed in every task and then by place."""
    size = change.shape[1]
    above = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = centred(matrix(batch.column(0)), *model)[1] @ change
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(above[0])), pa.int32()), pa.array(total[above])], ["place", "value"])

    sums = vectors.select("x").mapInArrow(partial, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas()  # d (d + 1) / 2 numbers
    out = np.zeros((size, size))
    out[above[0][found["place"]], above[1][found["place"]]] = found["value"]
    return np.triu(out) + np.triu(out, 1).T


def fit_whitening(docs: DataFrame, vector: str = "embedding", passes: int = PASSES) -> Whitening | None:
    """Components of the distinct usable vectors, by falling variance; None if there are fewer than two.

    All vectors need the same length.  Directions in which the vectors don't
    vary can't be whitened and are left out.
    """
    distinct = stored(docs.where(usable(vector)).select(grid(vector).alias("x")).distinct(), "distinct")
    sums = distinct.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("s"), F.count(F.lit(1)).alias("n"))
    found = sums.orderBy("place").collect()
    if not found:
        return None
    n, totals = found[0]["n"], np.array([r["s"] for r in found], np.int64)
    if any(r["n"] != n for r in found):
        raise ValueError(f"the vectors of {vector} differ in length")
    size, model, factor = len(totals), (n, totals), np.eye(len(totals))
    for done in range(passes):
        product = gram(distinct, model, np.linalg.inv(factor))
        if not product.any():
            return None  # all vectors are equal
        # The shift keeps the factor regular where columns depend on each other.  Of the first and
        # largest one hardly anything is left in the product of all factors.
        shift = (10 if done else 11 * size) * size * np.finfo(float).eps * product.diagonal().max()
        factor = np.linalg.cholesky(product + shift * np.eye(size)).T @ factor
    _, lengths, directions = np.linalg.svd(factor)
    variances = lengths**2 / n
    varied = variances > variances.sum() * 1e-12
    explained = variances / variances.sum()
    whitening = Whitening(n, totals, directions.T[:, varied], variances[varied], explained[varied])
    error = np.abs(gram(distinct, model, whitening.scaled) / n - np.eye(int(varied.sum()))).max()
    return Whitening(n, totals, whitening.components, whitening.variances, whitening.explained, float(error))


def whitener(model: Whitening, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kept = min(most, len(model.variances))
    scaled, largest = model.scaled[:, :kept], math.sqrt(2**63 / len(model.sums)) - 1

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, near = centred(matrix(batch.column(1)), model.n, model.sums)
            deviation = pa.array((exact * exact).sum(axis=1), mask=np.abs(exact).max(axis=1, initial=0) > largest)
            each = np.repeat(np.arange(len(batch)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1), len(batch)), pa.int32()),
                 pa.array(np.full(len(each), model.n)), deviation.take(pa.array(each)), pa.array((near @ scaled).ravel()),
                 pa.array(np.tile(model.explained[:kept], len(batch))), pa.array(np.full(len(each), model.identity_error))],
                names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whiten


def whitened(rows: DataFrame, model: Whitening | None, key: str = "vec_id", vector: str = "embedding", most: int = MOST_COMPONENTS) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate and the component's figures.

    ``deviation`` is the exact squared distance to the mean, times n squared,
    or null beyond 64 bits.  Rows with a missing, empty or non-finite vector
    take no part, repeated rows are each returned, and other columns are
    ignored.
    """
    kind = rows.schema[key].dataType.simpleString()
    if model is None:
        return rows.sparkSession.createDataFrame([], f"`{key}` {kind}, {RESULT}")
    return rows.where(usable(vector)).select(F.col(key).alias("key"), grid(vector).alias("x")).mapInArrow(
        whitener(model, most), f"key {kind}, {RESULT}"
    ).withColumnRenamed("key", key)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in its 16 strongest whitened components, fitted on all distinct vectors."""
    rows = load(spark, folder, "embeddings")
    return whitened(rows, fit_whitening(rows))
