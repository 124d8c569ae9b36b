"""Whitening of embeddings by shifted CholeskyQR.

Whitening turns vectors into components that are uncorrelated and have variance 1.  The covariance matrix itself
squares the spread between strong and weak directions, so its small eigenvalues drown in rounding.  Here the centred
rows A are factored into A = Q R instead, over several passes of the table: each pass sums the small matrix Q'Q on the
executors, its Cholesky factor makes the rows of the next pass closer to orthogonal, and the factors multiply to R.
The singular values and vectors of R are those of A.  A shift keeps the first factorization possible however badly the
columns depend on each other.

Only sums of one row per vector component ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.vectors import grid_vectors, longest, matrix

EPS = float(np.finfo(float).eps)

#: Directions with less than this share of the strongest one's spread count as having none.
LEAST_SPREAD = 1e-9


def solved(rows: np.ndarray, r: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``r``, column by column."""
    out = np.empty_like(rows)
    for j in range(r.shape[0]):
        out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
    return out


@dataclass(frozen=True)
class Centre:
    """The mean of integer vectors, kept as whole part and remainder so that centring loses no digits."""

    n: int
    whole: np.ndarray
    rest: np.ndarray  # sum - n * whole, from 0 to n - 1
    fill: int

    def rows(self, column: pa.Array) -> np.ndarray:
        return (matrix(column, len(self.whole), self.fill) - self.whole).astype(float) - self.rest / self.n

    def deviations(self, column: pa.Array) -> pa.Array:
        """Sum over the components of (n * x - sum)^2, exactly; null where it exceeds 64 bits."""
        y = matrix(column, len(self.whole), self.fill) - self.whole
        with np.errstate(over="ignore"):
            exact = ((self.n * y - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=((float(self.n) * y - self.rest) ** 2).sum(axis=1) > 9.22e18)


def centre(vectors: DataFrame, width: int, fill: int) -> Centre:
    """Count and exact sums of the vectors ``x``."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + matrix(batch.column("x"), width, fill).sum(axis=0)
        yield pa.record_batch({"j": np.arange(-1, width), "total": np.concatenate([[n], total])})

    sums = vectors.select("x").mapInArrow(summed, "j long, total long").groupBy("j").agg(F.sum("total").alias("total"))
    n, *total = [r.total for r in sums.orderBy("j").collect()]
    whole = np.array([t // n for t in total], np.int64)
    return Centre(n, whole, np.array(total, np.int64) - n * whole, fill)


def gram(vectors: DataFrame, mean: Centre, turned: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Q'Q over all vectors, where ``turned`` makes rows of Q from centred rows."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            q = turned(mean.rows(batch.column("x")))
            total += q.T @ q
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    sums = vectors.select("x").mapInArrow(summed, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return np.array([r.total for r in sums.orderBy("i", "j").collect()]).reshape(width, width)


def triangular_factor(vectors: DataFrame, mean: Centre, passes: int = 3) -> np.ndarray:
    """R of A = Q R for the centred vectors A, by repeated Cholesky factorizations of Q'Q."""
    width = len(mean.whole)
    r = np.eye(width)
    for n in range(passes):
        g = gram(vectors, mean, lambda rows, r=r: solved(rows, r), width)
        size = np.linalg.norm(g, 2)
        if not size:
            return g
        # the first shift outweighs all rounding in the sum, the later ones only let directions without spread pass
        shift = 11 * (mean.n * width + width * (width + 1)) * EPS / 2 if n == 0 else width * EPS
        r = np.linalg.cholesky(g + shift * size * np.eye(width)).T @ r
    return r


def whitened(vectors: DataFrame, components: int = 32, *, vec_id: str = "vec_id", embedding: str = "embedding",
             scale: int = 64, offset: int = 0) -> DataFrame:
    """Every vector's whitened components, one row each, on the integer grid of ``grid_vectors``.

    vec_id, component (from 1, by falling variance), n: vectors, deviation: the vector's squared distance from the
    mean times n^2, exact (null over 64 bits), whitened, explained: the component's share of all variance,
    identity_error: the largest difference between the covariance of the result and the identity.

    Vectors that are null or hold null or non-finite components are left out; a short vector counts as filled with
    zeros.  Repeated rows count, and are returned, as often as they occur.  Directions without variance have no
    components, so a table with fewer than two different vectors gives no rows.  The table is read six times.
    """
    rows = grid_vectors(vectors, vec_id, embedding, scale, offset)
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = longest(rows)
    if not width:
        return vectors.sparkSession.createDataFrame([], result)
    mean = centre(rows, width, offset)
    _, spread, axes = np.linalg.svd(triangular_factor(rows, mean))
    kept = min(components, int((spread > spread[0] * LEAST_SPREAD).sum()))
    explained = spread[:kept] ** 2 / (spread**2).sum() if kept else spread[:0]
    axes = axes[:kept] * np.sign(axes[np.arange(kept), np.abs(axes[:kept]).argmax(axis=1)])[:, None]
    turn = axes.T * np.sqrt(mean.n) / spread[:kept]
    error = float(np.abs(gram(rows, mean, lambda a: a @ turn, kept) / mean.n - np.eye(kept)).max()) if kept else 0.0

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.repeat(np.arange(batch.num_rows), kept)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(pa.array(of)),
                "component": pa.array(np.tile(np.arange(1, kept + 1), batch.num_rows), pa.int32()),
                "n": np.full(len(of), mean.n),
                "deviation": mean.deviations(batch.column("x")).take(pa.array(of)),
                "whitened": (mean.rows(batch.column("x")) @ turn).ravel(),
                "explained": np.tile(explained, batch.num_rows),
                "identity_error": np.full(len(of), error),
            })

    return rows.mapInArrow(turned, result)
