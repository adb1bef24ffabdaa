"""Whitened embeddings against a plain eigenvalue decomposition, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from assetrecon.llm.whitening import fit_whitening, whitened

VECTORS = "vec_id long, embedding array<float>, component string, n string"


def vectors(spark, rows):
    # The columns component and n clash with names that the operator returns.
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(rows)], VECTORS)


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    good += [good[0]] * 50
    odd = [None, [], [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6]
    rows = vectors(spark, [*good, *odd])
    model = fit_whitening(rows)
    got = whitened(rows, model, most=4).toPandas().sort_values(["vec_id", "component"])

    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    rest = (n * fit - sums) / n
    variances, directions = np.linalg.eigh(rest.T @ rest / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    want = (n * x - sums) / n @ directions[:, :4] / np.sqrt(variances[:4])
    values = got.whitened.to_numpy().reshape(-1, 4)
    assert len(values) == len(good) and set(got.n) == {n}
    assert values * np.sign((values * want).sum(axis=0)) == pytest.approx(want, abs=1e-9)
    assert (got.deviation.to_numpy()[::4] == ((n * x - sums) ** 2).sum(axis=1)).all()
    assert got.explained.to_numpy()[:4] == pytest.approx(variances[:4] / variances.sum())
    assert got.identity_error.max() < 1e-10


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(6)
    free = rng.normal(size=(100, 2))
    rows = vectors(spark, np.column_stack([free, np.ones(100), free[:, 0]]).tolist())
    model = fit_whitening(rows)
    assert len(model.variances) == 2 and model.identity_error < 1e-10
    assert whitened(rows, model).count() == 200


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten_gives_no_rows(spark, rows):
    table = vectors(spark, rows)
    assert whitened(table, fit_whitening(table)).count() == 0
