"""Vector search against brute force."""

from __future__ import annotations

import numpy as np

from assetrecon.llm.vector_search import nearest_embeddings


def test_search_equals_brute_force_with_ties_copies_and_odd_rows(spark, scratch):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(700, 8)), 1)
    x[100:400] = x[50]  # a third of the rows are copies of one
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")] * 8), (1150, [])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_embeddings(spark, scratch).collect()}
    q = np.floor(x * 256).astype(int)
    expected = {}
    for i in range(0, 700, 50):
        scores = q @ q[i]
        order = [j for j in np.lexsort((np.arange(700), -scores)) if j != i][:5]
        expected.update({(i, k + 1): (j, scores[j]) for k, j in enumerate(order)})
    assert got == expected
