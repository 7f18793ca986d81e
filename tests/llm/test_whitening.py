"""Whitened vectors against a full eigendecomposition, on made-up vectors."""

import math

import numpy as np

from eventlens.llm.whitening import whiten


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(3)


def check(spark, rows, length):
    """Compare all columns with NumPy's on the rows that count."""
    good = {i: v for i, v, _ in rows if v and len(v) == length and all(c is not None and math.isfinite(c) for c in v)}
    x = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in good.items()}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(length, length))
    values, axes = values[::-1], axes[:, ::-1]
    kept = min(4, int((values > 1e-9 * values[0]).sum()))
    got = whiten(table(spark, rows)).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == kept * len(good)
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9
    wide = got.pivot(index="vec_id", columns="component", values="whitened")
    for i, v in x.items():
        part = got[got.vec_id == i]
        assert set(part.n) == {n} and set(part.deviation) == {sum(int(g) ** 2 for g in n * v - total)}
        assert np.allclose(part.explained, values[:kept] / values.sum(), rtol=1e-9)
    simple = [k for k in range(kept) if min(abs(values[k] - np.delete(values, k)), default=1) > 1e-6 * values[0]]
    for k in simple:
        want = np.array([(x[i] - total / n) @ axes[:, k] / np.sqrt(values[k]) for i in wide.index])
        sign = np.sign(want @ wide[k + 1])
        assert np.allclose(wide[k + 1], sign * want, atol=1e-9)
    return simple


def test_components_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=12) * np.linspace(3, 1, 12)).tolist(), 0) for i in range(150)]
    rows += [(200 + i, rows[3][1], 0) for i in range(60)]
    rows += [(300, None, 1), (301, [], 1), (302, [1.0] * 11 + [None], 1), (303, [1.0] * 11 + [math.nan], 1),
             (304, [math.inf] + [0.0] * 11, 1), (305, [1.0, 2.0], 1), (306, [-0.0] * 12, 1)]
    assert check(spark, rows, 12) == [0, 1, 2, 3]


def test_leading_components_of_long_vectors(spark):
    rng = np.random.default_rng(2)
    strong = rng.normal(size=(6, 80)) * np.array([90, 60, 40, 25, 2, 1])[:, None]
    assert check(spark, [(i, (rng.normal(size=6) @ strong + rng.normal(size=80) / 10).tolist(), 0) for i in range(300)], 80) == [0, 1, 2, 3]


def test_equal_variances_and_few_vectors(spark):
    corners = [(2 * i + s, [float((1 - 2 * s) * (3 if k == 4 else 2) * (k == i)) for k in range(5)], 0) for i in range(5) for s in (0, 1)]
    assert check(spark, corners, 5) == [0]
    assert check(spark, [(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 0.0, 1.0], 0), (3, [2.0, 0.0, 1.0], 0)], 3) == [0]
    assert whiten(table(spark, [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)])).count() == 0
    assert whiten(table(spark, [(1, None, 0)])).collect() == []
