"""Whitening of embeddings: principal components of their covariance, scaled to unit variance.

Vectors are first laid on a grid of whole numbers. Sums of whole numbers are
exact in any order, so the covariance does not depend on how Spark deals the
rows out. Its eigenvectors are first found in single precision and then
corrected by matrix products in extended precision (T. Ogita and K. Aishima,
"Iterative refinement for symmetric eigenvalue decomposition", 2018 and 2019);
eigenvalues too close to tell apart are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

#: Grid values beyond this are not exact in double precision.
_WIDEST = 2.0 ** 52


def refine_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, from rough eigenvectors.

    Each step measures how far the columns are from being orthonormal and from
    making the matrix diagonal, and corrects both with a few products in extended
    precision, which doubles the number of right digits. Columns whose
    eigenvalues differ by less than the error so far span the right space but
    may point anywhere in it; the small problem within that space is solved on
    its own, less the mean eigenvalue so that small differences keep their digits.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    eye = np.eye(len(a), dtype=np.longdouble)
    size = np.sqrt((a * a).sum())
    smallest = np.inf
    for _ in range(steps):
        error = eye - x.T @ x
        product = x.T @ (a @ x)
        product = (product + product.T) / 2  # or small gaps would blow up the rounding errors
        values = np.diag(product) / (1 - np.diag(error))
        order = np.argsort(-values, kind="stable")
        x, values, error, product = x[:, order], values[order], error[np.ix_(order, order)], product[np.ix_(order, order)]
        off = product - np.diag(np.diag(product))
        close = 2 * (np.sqrt((off * off).sum()) + size * np.sqrt((error * error).sum()))
        cuts = np.flatnonzero(-np.diff(values) > close) + 1
        cluster = np.searchsorted(cuts, np.arange(len(a)), "right")
        gap = values[None, :] - values[:, None]
        apart = cluster[:, None] != cluster[None, :]
        change = np.where(apart, (product + values[None, :] * error) / np.where(apart, gap, 1), error / 2)
        x = x + x @ change
        for k in np.flatnonzero(np.bincount(cluster) > 1):
            part = x[:, cluster == k]
            middle = values[cluster == k].mean()
            inner = part.T @ (a @ part - middle * part)
            spread = np.abs(inner).max()
            if spread > 0:
                turn = np.linalg.eigh(((inner + inner.T) / (2 * spread)).astype(np.float64))[1][:, ::-1]
                x[:, cluster == k] = part @ turn.astype(np.longdouble)
        moved = float(np.abs(change).max())
        if moved < 1e-18 or (moved < 1e-15 and moved >= smallest):
            break
        smallest = min(smallest, moved)
    x = x + x @ (eye - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


class Whitening(NamedTuple):
    """What a vector's components need: count and sums of the fitted vectors, directions and eigenvalues."""

    n: int
    sums: list[int]
    centre: np.ndarray  # whole numbers next to the means
    rest: list[int]  # sums - n * centre
    directions: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors, a row each."""
        offset = np.array([r / self.n for r in self.rest])
        return ((x - self.centre).astype(np.float64) - offset) @ self.directions / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> np.ndarray:
        """Exact sum over dimensions of (n * x - sum) ** 2."""
        y = x - self.centre
        most = self.n * (int(np.abs(y).max(initial=0)) + 1)
        whole = np.int64 if most * most * len(self.rest) < 1 << 63 else object
        u = y.astype(whole) * self.n - np.array(self.rest, whole)
        return (u * u).sum(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def on_grid(vectors: DataFrame, steps: int, origin: int, id_col: str, vector_col: str) -> DataFrame:
    """Rows (vec_id, x): each entry c as the whole number floor(steps * c) + origin; unusable vectors are left out."""
    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            entries = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # a null entry becomes NaN
            with np.errstate(invalid="ignore", over="ignore"):
                scaled = np.floor(entries * steps)
                good = np.abs(scaled) < _WIDEST
            bad = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~good], minlength=len(sizes)) > 0
            keep = (sizes > 0) & ~bad
            x = scaled[np.repeat(keep, sizes)].astype(np.int64) + origin
            ends = np.concatenate([[0], np.cumsum(sizes[keep])])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep)),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x))], names=["vec_id", "x"])

    return vectors.selectExpr(f"cast({id_col} as bigint) vec_id", f"{vector_col} v").mapInArrow(lay, "vec_id long, x array<long>")


def _summed(fitted: DataFrame, values) -> dict[tuple[int, int], float | Decimal]:
    """Sum of ``values(x)``, a matrix of doubles or of whole numbers, over all batches of grid vectors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(_matrix(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "v"])

    kind = values(np.zeros((1, 1), np.int64)).dtype
    found = fitted.select("x").mapInArrow(add, f"i long, j long, v {'long' if kind == np.int64 else 'double'}")
    value = F.col("v").cast("decimal(38,0)") if kind == np.int64 else F.col("v")
    return {(i, j): v for i, j, v in found.groupBy("i", "j").agg(F.sum(value)).collect()}


def fit_whitening(fitted: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the grid vectors ``x`` of ``fitted``, all of one size; None when they don't vary.

    Each task sums the products of its own vectors, so only matrices as large as
    the covariance are shuffled and reach the driver.
    """
    n = fitted.count()
    # Whole numbers in two halves, whose sums fit 64 bits.
    halves = _summed(fitted, lambda x: np.stack([(x >> 26).sum(axis=0), (x & ((1 << 26) - 1)).sum(axis=0)]))
    size = max((j for _, j in halves), default=-1) + 1
    if n < 2:
        return None
    sums = [(int(halves[0, j]) << 26) + int(halves[1, j]) for j in range(size)]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - centre[:x.shape[1]]).astype(np.float64)
        return y.T @ y

    total = _summed(fitted, products)
    offset = np.array([np.longdouble(r) / n for r in rest])
    covariance = np.array([[np.longdouble(total[i, j]) / n for j in range(size)] for i in range(size)]) - np.outer(offset, offset)
    trace = np.trace(covariance)
    if trace <= 0:
        return None
    scaled = covariance / trace
    rough = np.linalg.eigh(scaled.astype(np.float32))[1][:, ::-1]
    values, vectors = refine_eigenvectors(scaled, rough)
    kept = min(components, int((values > size * np.finfo(np.float64).eps * values[0]).sum()))
    return Whitening(n, sums, centre, rest, vectors[:, :kept].astype(np.float64), (values[:kept] * trace).astype(np.float64),
                     values[:kept].astype(np.float64))


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, origin: int = 1_000_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Whitened principal components of all embeddings.

    Entries become whole numbers, ``steps`` to the unit from ``origin``. The
    covariance is that of the distinct grid vectors, so copies weigh nothing,
    and is divided by their number ``n``. Returns a row per vector and component,
    numbered from 1 by falling eigenvalue: ``vec_id``, ``component``, ``n``,
    ``deviation`` (exact sum over dimensions of (n * x - sum) ** 2; null beyond 64
    bits), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity, measured over the fitted vectors).

    Vectors that are null or empty, or hold null, non-finite or enormous entries
    (2 ** 52 steps or more), give no rows; nor do those of another size than
    most. There are fewer components than asked for when the vectors vary in
    fewer directions, and no rows when they don't vary at all. Repeated rows and
    null ids are whitened like any others, other columns are ignored.
    """
    spark = vectors.sparkSession
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    grid = on_grid(vectors, steps, origin, id_col, vector_col)
    distinct = stored(grid.select("x").distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    of_size = lambda df: df.where(F.size("x") == (usual["size"] if usual else 0))
    fit = fit_whitening(of_size(distinct), components)
    if fit is None:
        return spark.createDataFrame([], schema).withColumn("deviation", F.col("deviation").cast("long"))
    k = len(fit.values)
    moments = _summed(of_size(distinct), lambda x: (z := fit.project(x) if x.shape[1] == len(fit.rest) else np.zeros((1, 1))).T @ z)
    identity_error = max(abs(v / fit.n - (i == j)) for (i, j), v in moments.items())

    def components_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            exact = fit.deviation(x)
            if exact.dtype == object:
                exact = pa.array([Decimal(v) if v < 10 ** 38 else None for v in exact], pa.decimal128(38, 0))
            else:
                exact = pa.array(exact).cast(pa.decimal128(38, 0))
            rows, number = np.repeat(np.arange(len(x)), k), np.tile(np.arange(k), len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)), pa.array((number + 1).astype(np.int32)), pa.array(np.full(len(rows), fit.n)),
                exact.take(pa.array(rows)), pa.array(fit.project(x).ravel()), pa.array(fit.explained[number]),
                pa.array(np.full(len(rows), identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return of_size(grid).mapInArrow(components_of, schema).withColumn("deviation", F.col("deviation").try_cast("long"))
