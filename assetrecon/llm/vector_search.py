"""Exact top-k search by inner product over a paged metric tree.

With one more coordinate that gives every stored vector the same length, the
largest inner product is the smallest distance, so the triangle inequality
holds.  Vectors belong to the nearest of a few routing vectors.  A node is a
run of them in the order of that distance, cut into pages that know their
nearest and farthest member.  A search opens the most promising page first
and stops when no page can hold a better vector.

Queries are searched in blocks: block and node are matched by their bounds
alone, and only pairs that may hold a result meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetrecon.llm.tables import load, stored

SEEDS = 2048
ROUTES = 64
PAGE_ROWS = 512
NODE_ROWS = 4096
BLOCK_ROWS = 1024
SLACK = 1e-6

NODE = "route int, near double, far double, ids binary, vectors binary, distances binary, least binary"


@dataclass
class Routing:
    """Routing vectors and other sampled vectors of one dimension; ``top`` is the largest squared length."""

    ids: np.ndarray
    vectors: np.ndarray
    top: float

    @property
    def routes(self) -> np.ndarray:
        return self.vectors[:ROUTES].astype(float)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """The added coordinate of stored vectors."""
        return np.sqrt(np.maximum(self.top - (vectors.astype(float) ** 2).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray, added: np.ndarray) -> np.ndarray:
        """Distance of each vector, with its added coordinate, to each routing vector."""
        x = np.column_stack([vectors.astype(float), added])
        r = np.column_stack([self.routes, self.lift(self.vectors[:ROUTES])])
        return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (r**2).sum(axis=1)[None] - 2 * x @ r.T, 0))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def stacked(frames: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Consecutive rows with one route, at most ``most`` at a time."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        while len(rest):
            same = int((rest["route"] != rest["route"].iloc[0]).to_numpy().argmax()) or len(rest)
            if same == len(rest) and same < most:
                break
            yield rest.iloc[: min(same, most)]
            rest = rest.iloc[min(same, most) :]
    if rest is not None and len(rest):
        yield rest


def nodes(vectors: DataFrame, routing: Routing, rows: int, k: int, queries: bool) -> DataFrame:
    """Pack (vec_id, vector) into nodes of at most ``rows`` vectors near one routing vector.

    Nodes of queries also hold, for each, a score that its k-th result reaches
    at least: the k-th best among the sampled vectors.
    """

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["vector"])
                d = routing.distances(x, np.zeros(len(x)) if queries else routing.lift(x))
                to = d.argmin(axis=1)
                yield frame.assign(route=to.astype(np.int32), distance=d[np.arange(len(to)), to])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in stacked(frames, rows):
            ids, x = run["vec_id"].to_numpy(np.int64), np.stack(run["vector"]).astype(np.int64)
            d, least = run["distance"].to_numpy(float), np.zeros(0, np.int64)
            if queries:
                scores = x @ routing.vectors.T
                scores[ids[:, None] == routing.ids[None]] = np.iinfo(np.int64).min
                enough = scores.shape[1] > k
                least = np.sort(scores, axis=1)[:, -k] if enough else np.full(len(x), np.iinfo(np.int64).min)
            yield pd.DataFrame({
                "route": [run["route"].iloc[0]], "near": [d.min()], "far": [d.max()], "ids": [ids.tobytes()],
                "vectors": [x.tobytes()], "distances": [d.tobytes()], "least": [least.tobytes()],
            })

    routed = stored(vectors.select("vec_id", "vector").mapInPandas(route, "vec_id long, vector array<long>, route int, distance double"), "routed")
    order = ["route", "distance", "vec_id"]
    packed = routed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pack, NODE)
    return stored(packed.withColumn("node", F.monotonically_increasing_id()), "nodes")


def search(query: np.ndarray, own: int, least: int, node: dict, routing: Routing, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search of one node: (scores, ids) of up to ``k`` vectors that may be in the result."""
    ids, vectors, distances = node["ids"], node["vectors"], node["distances"]
    length = float((query.astype(float) ** 2).sum()) + routing.top
    anchor = node["anchor"]
    away = np.sqrt(max(length - 2 * float(query.astype(float) @ anchor), 0.0))
    starts = np.arange(0, len(ids), PAGE_ROWS)
    ends = np.minimum(starts + PAGE_ROWS, len(ids))
    bounds = np.maximum(np.maximum(away - distances[ends - 1], distances[starts] - away), 0)
    scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for page in np.argsort(bounds, kind="stable"):
        # The farthest that a vector with the least wanted score can be.
        reach = np.sqrt(max(length - 2.0 * least, 0.0)) * (1 + SLACK) + SLACK * (1 + np.sqrt(length))
        if bounds[page] > reach:
            break
        low = np.searchsorted(distances[starts[page] : ends[page]], away - reach) + starts[page]
        high = np.searchsorted(distances[starts[page] : ends[page]], away + reach, side="right") + starts[page]
        more = vectors[low:high] @ query
        good = (more >= least) & (ids[low:high] != own)
        scores, found = np.concatenate([scores, more[good]]), np.concatenate([found, ids[low:high][good]])
        top = best(scores, found, k)
        scores, found = scores[top], found[top]
        if len(scores) == k:
            least = max(least, int(scores[-1]))
    return scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` highest integer inner products with other rows of ``vectors``.

    Both tables have vec_id and vector (array of long, one dimension, no
    nulls); rows with the query's own vec_id are left out.  Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()[0]
    seeds = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SEEDS).toPandas()
    if seeds.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    routing = Routing(seeds["vec_id"].to_numpy(np.int64), np.stack(seeds["vector"]).astype(np.int64), float(longest))
    trees = nodes(vectors, routing, NODE_ROWS, k, queries=False)
    blocks = nodes(queries, routing, BLOCK_ROWS, k, queries=True)

    # Blocks and nodes meet by their bounds first; the table between routes is ROUTES x ROUTES at most.
    between = routing.distances(routing.vectors[:ROUTES], routing.lift(routing.vectors[:ROUTES]))
    apart = F.broadcast(spark.createDataFrame(
        [(int(i), int(j), float(d)) for (i, j), d in np.ndenumerate(between)], "block_route int, route int, apart double"
    ))
    top = routing.top

    @F.pandas_udf("double")
    def reach(vectors_: pd.Series, least: pd.Series) -> pd.Series:
        def farthest(v: bytes, s: bytes) -> float:
            wanted = np.frombuffer(s, np.int64).astype(float)
            x = np.frombuffer(v, np.int64).reshape(len(wanted), -1).astype(float)
            return float(np.sqrt(np.maximum((x**2).sum(axis=1) + top - 2 * wanted, 0)).max()) * (1 + 2 * SLACK) + 1e-3
        return pd.Series([farthest(v, s) for v, s in zip(vectors_, least)])

    heads = stored(blocks.select(
        F.col("node").alias("block"), F.col("route").alias("block_route"), F.col("far").alias("block_far"), reach("vectors", "least").alias("reach")
    ), "heads")
    by_route = heads.join(apart, "block_route")
    nearest = F.greatest(F.col("apart") - F.col("block_far") - F.col("far"), F.col("near") - F.col("apart") - F.col("block_far"))
    pairs = stored(trees.select("node", "route", "near", "far").join(by_route, "route").where(nearest <= F.col("reach")).select("node", "block"), "meetings")
    meetings = pairs.join(trees, "node").join(
        blocks.select(F.col("node").alias("block"), F.col("ids").alias("own"), F.col("vectors").alias("queries"), "least").alias("b"), "block"
    ).select("own", "queries", F.col("b.least").alias("wanted"), "route", "ids", "vectors", "distances")

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                own, ids = np.frombuffer(row.own, np.int64), np.frombuffer(row.ids, np.int64)
                queries_ = np.frombuffer(row.queries, np.int64).reshape(len(own), -1)
                node = {
                    "ids": ids, "vectors": np.frombuffer(row.vectors, np.int64).reshape(len(ids), -1),
                    "distances": np.frombuffer(row.distances, float), "anchor": routing.routes[row.route],
                }
                found = [search(q, i, int(s), node, routing, k) for q, i, s in zip(queries_, own, np.frombuffer(row.wanted, np.int64))]
                yield pd.DataFrame({
                    "query_id": np.repeat(own, [len(s) for s, _ in found]),
                    "vec_id": np.concatenate([i for _, i in found]), "score": np.concatenate([s for s, _ in found]),
                })

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        meetings.mapInPandas(visit, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings.

    Components become floor(256 * x).  Vectors that are null or empty, or hold
    a null or a number that is not finite, take no part.  Vectors of different
    lengths are searched apart.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored(
        load(spark, folder, "embeddings").where(F.coalesce(finite & (F.size("embedding") > 0), F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector")),
        "vectors",
    )
    sizes = [r[0] for r in vectors.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for size in sizes:
        own = vectors.where(F.size("vector") == size)
        result = result.union(top_k(own, own.where(F.col("vec_id") % 50 == 0), 5))
    return result
