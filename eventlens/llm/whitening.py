"""Whitening of embeddings: their leading principal components, each scaled to deviation 1.

The centred vectors are the rows of a matrix X.  Golub-Kahan-Lanczos bidiagonalisation
alternates two products: a left vector u = Xv with an entry per row, and Xᵀu.  Tasks form
both from the rows they hold, so u never leaves them: every u is X times some short
vector w, and only sums as long as one embedding reach the driver.  New directions are
made orthogonal to all earlier ones.  The singular values and vectors of the small
projected matrix give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.storage import stored

#: Share of the largest singular value below which a residual or another singular value counts as zero.
TINY = 1e-12


@dataclass
class Whitening:
    """``axes`` (a column per component) and ``variances`` of ``n`` distinct vectors that sum up to ``total``.

    ``trace`` is the variance over all dimensions.
    """

    n: int
    total: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.total) / self.n

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The exact sums of ``(n * x - total) ** 2``; null where 63 bits can't hold one."""
        gap = self.n * x - self.total
        return pa.array((gap * gap).sum(1), mask=(gap.astype(float) ** 2).sum(1) >= 2.0**63)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The total over all blocks of ``vectors`` of the array that ``part`` makes of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return rows.toPandas().sort_values("place").value.to_numpy()


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Components of the distinct vectors in the one column (``array<long>``, equally long) of ``vectors``.

    Stops once they have settled.  As a run from one direction finds only one component
    of several with equal variance, another of the same length from a random direction
    follows; at most as many steps as there are dimensions are made.  Components without
    variance are left out.
    """
    sums = _sums(vectors, lambda x: np.r_[len(x), (x * x).sum(), x.sum(0)], "long")
    if not len(sums):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, squares, total = int(sums[0]), int(sums[1]), sums[2:]
    size = len(total)
    trace = (n * squares - sum(int(s) ** 2 for s in total)) / n**2
    start = Whitening(n, total, np.zeros((size, 0)), np.zeros(0), trace)

    def products(p: np.ndarray) -> tuple[float, np.ndarray]:
        """Of the left vector u = Xp: its squared length, and Xᵀu."""

        def part(x: np.ndarray) -> np.ndarray:
            x = start.centred(x)
            u = x @ p
            return np.r_[u @ u, u @ x]

        sums = _sums(vectors, part, "double")
        return sums[0], sums[1:]

    random = np.random.default_rng(7)
    # right vectors; what X makes left vectors of; products of these with Xᵀ; the projected matrix
    right, short, back = (np.zeros((size, 0)) for _ in range(3))
    small = np.zeros((size, size))
    v, link, settled = random.normal(size=size), 0.0, None
    for k in range(min(size, n)):
        p = v = v / np.linalg.norm(v)
        right = np.c_[right, v]
        if link:  # by the recurrence, all that Xv shares with earlier left vectors
            p = v - link * short[:, -1]
            small[k - 1, k] = link
        for _ in range(3):
            length, product = products(p)
            shared = short.T @ product
            small[:k, k] += shared
            p = p - short @ shared
            if shared @ shared <= 1e-8 * length:
                break
        scale = np.sqrt(max(length - shared @ shared, 0.0))
        if scale <= TINY * np.sqrt(n * trace):
            break  # left vectors span all there is
        small[k, k] = scale
        short, back = np.c_[short, p / scale], np.c_[back, (product - back @ shared) / scale]

        turn, values, axes = np.linalg.svd(small[: k + 1, : k + 1])
        best = min(components, k + 1)
        residual = back @ turn[:, :best] - right @ axes[:best].T * values[:best]
        done = best == components and np.linalg.norm(residual, axis=0).max(initial=0) <= TINY * values[0]
        if done and settled and k + 1 >= 2 * settled:
            break
        v = _orthogonal(back[:, -1], right)
        link = float(np.linalg.norm(v))
        if link <= TINY * values[0] or done and not settled:
            settled = settled or (k + 1 if done else None)
            v, link = _orthogonal(random.normal(size=size), right), 0.0
    if not short.shape[1]:
        return start
    _, values, axes = np.linalg.svd(small[: short.shape[1], : right.shape[1]])
    kept = np.flatnonzero(values > 1e-8 * values[0])[:components]
    return Whitening(n, total, right @ axes[kept].T, values[kept] ** 2 / n, trace)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4, grid: int = 256) -> DataFrame:
    """Project every vector on the leading components of the distinct ones, scaled to deviation 1.

    Entries are rounded down to multiples of ``1 / grid`` and counted in these, so that sums
    are exact and equal vectors are found.  Returns for each row and component: ``id_col``;
    ``component`` (from 1, by falling variance); ``n`` (distinct vectors); ``deviation``
    (squared distance of ``n`` times the vector from the sum of all; null beyond 63 bits);
    ``whitened``; ``explained`` (the component's share of all variance); ``identity_error``
    (largest difference between the covariance of the whitened distinct vectors and the
    identity).

    Left out are rows whose vector is null or empty, has null or non-finite entries, or isn't
    as long as most distinct vectors.  Without variance there is no component and no row.
    """
    entries = F.transform(vector_col, lambda c: F.floor(c.cast("double") * grid))
    fine = F.size(vector_col) > 0
    fine &= F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(fine).select(F.col(id_col).alias("id"), entries.alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths.length if lengths else 0
    distinct = distinct.where(F.size("x") == length)

    found = fit_whitening(distinct, components)
    kept = len(found.variances)
    covariance = _sums(distinct, lambda x: (found.scores(x).T @ found.scores(x)).ravel(), "double") if kept else np.zeros(0)
    error = float(np.abs(covariance.reshape(kept, kept) / found.n - np.eye(kept)).max(initial=0)) if kept else 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                scores = pa.FixedSizeListArray.from_arrays(pa.array(found.scores(x).ravel()), kept).cast(pa.list_(pa.float64()))
                yield pa.record_batch([batch.column(0), found.deviations(x), scores], ["id", "deviation", "scores"])

    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.where(F.size("x") == (length if kept else -1)).mapInArrow(run, f"id {kind}, deviation long, scores array<double>")
    share = F.array(*(F.lit(float(e / found.trace)) for e in found.variances)) if kept else F.array(F.lit(0.0))
    scored = scored.select("id", "deviation", F.posexplode("scores").alias("place", "whitened"))
    return scored.select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(share, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
