"""Whitening of embeddings by polarised covariances.

Embeddings become whole numbers, so that every sum is exact whatever the
order in which Spark adds it. Tasks add up squares only: of every dimension,
and of the sum of every two dimensions, both centred. Since
``2 cov(a, b) = var(a + b) - var(a) - var(b)``, these variances give the whole
covariance matrix, whose eigenvectors whiten the data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from .vectors import list_column, longest, matrix_of

#: Exact totals travel in this many parts of ``PART_BITS`` bits each.
PARTS, PART_BITS = 6, 40
LONG_MAX = 2 ** 63 - 1


@dataclass(frozen=True)
class Whitening:
    """What whitening learned from ``n`` distinct vectors of whole numbers.

    ``directions`` has a column for each component, by falling eigenvalue.
    ``explained`` is each one's share of the variance. ``identity_error`` is
    the largest entry by which the covariance of the whitened vectors differs
    from the identity, measured on them.
    """

    scale: int
    width: int
    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n * x - sums`` in exact numbers, and the whitened rows of ``x``."""
        centred = _centred(x, self.n, self.sums)
        spread = np.sqrt(self.eigenvalues)
        weights = np.divide(self.directions, spread, out=np.zeros_like(self.directions), where=spread > 0)
        return centred, (centred / self.n).astype(float) @ weights


def _most(x: np.ndarray) -> int:
    """The largest absolute entry."""
    return max(int(x.max()), -int(x.min())) if x.size else 0


def _up_to(bound: int, x: np.ndarray) -> np.ndarray:
    """``x``, as Python's unbounded numbers if results up to ``bound`` leave the range of a long."""
    return x.astype(object) if bound > LONG_MAX else x


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums`` without overflow."""
    bound = n * _most(x) + max(map(abs, sums))
    return _up_to(bound, x) * n - np.array(sums, dtype=object if bound > LONG_MAX else np.int64)


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * values)`` as long; what lies beyond becomes the nearest long."""
    scaled = np.floor(values * scale)
    inside = np.abs(scaled) < 2.0 ** 63
    return np.where(inside, np.where(inside, scaled, 0).astype(np.int64), np.where(scaled > 0, LONG_MAX, -LONG_MAX - 1))


def _totals(fitted: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Exact sums of the numbers that ``measure`` gives for each block of rows."""

    def add(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                total = total + measure(x).astype(object)
        if isinstance(total, int):
            return
        # the last part keeps the sign
        parts = [np.array([int(t) >> PART_BITS * k & (1 << PART_BITS) - 1 if k < PARTS - 1 else int(t) >> PART_BITS * k for t in total], np.int64)
                 for k in range(PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, parts)], ["k", *(f"p{k}" for k in range(PARTS))])

    names = [f"p{k}" for k in range(PARTS)]
    rows = (fitted.mapInArrow(add, "k long, " + ", ".join(f"{name} long" for name in names))
                  .groupBy("k").agg(*(F.sum(name).alias(name) for name in names)).collect())
    return [sum(row[name] << PART_BITS * k for k, name in enumerate(names)) for row in sorted(rows, key=lambda r: r.k)]


def _squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares of every column, then of the sum of every two columns."""
    x = _up_to(4 * len(x) * _most(x) ** 2, x)
    found = [(x * x).sum(axis=0)]
    for k in range(x.shape[1] - 1):
        pair = x[:, k:k + 1] + x[:, k + 1:]
        found.append((pair * pair).sum(axis=0))
    return np.concatenate(found)


def covariance(squares: list[int], sums: list[int], n: int) -> np.ndarray:
    """The covariance matrix from ``_squares`` and the sums of the same ``n`` rows."""
    width = len(sums)
    first, second = np.triu_indices(width, 1)
    own = [n * square - total * total for square, total in zip(squares, sums)]
    matrix = np.diag([value / (n * n) for value in own]).astype(float)
    for a, b, square in zip(first.tolist(), second.tolist(), squares[width:]):
        both = n * square - (sums[a] + sums[b]) ** 2
        matrix[a, b] = matrix[b, a] = (both - own[a] - own[b]) / (2 * n * n)
    return matrix


def fit_whitening(vectors: DataFrame, components: int = 4, scale: int = 256, column: str = "embedding") -> Whitening | None:
    """Learn whitening from the distinct vectors ``floor(scale * entry)``.

    Vectors that are null or hold null, NaN or infinite entries are left out;
    shorter ones read as if they ended in zeros. None if nothing is left.
    A component without variance has the eigenvalue 0 and whitens to 0.
    """
    width = longest(vectors, column)
    path = new_run_dir(vectors.sparkSession, "whitening")
    _whole_vectors(vectors.select(F.lit(0).alias("id"), column), column, width, scale).select("x").distinct().write.parquet(path)
    fitted = vectors.sparkSession.read.parquet(path)
    n = fitted.count()
    if not n or not width:
        return None
    sums = _totals(fitted, width, lambda x: _up_to(len(x) * _most(x), x).sum(axis=0))
    middle = [total // n for total in sums]
    squares = _totals(fitted, width, lambda x: _squares(_centred(x, 1, middle)))
    matrix = covariance(squares, [total - n * m for total, m in zip(sums, middle)], n)
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = matrix.trace()
    values = np.where(values > trace * 1e-13, values, 0)
    # of both signs, the one whose largest entry is positive
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])])
    fit = Whitening(scale, width, n, sums, values, directions, values / trace if trace > 0 else values)
    return Whitening(**{**vars(fit), "identity_error": _identity_error(fitted, fit)})


def _identity_error(fitted: DataFrame, fit: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    used = np.flatnonzero(fit.eigenvalues)

    def products(batches):
        for batch in batches:
            _, white = fit.whiten(batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, fit.width))
            white = np.column_stack((np.ones(len(white)), white[:, used]))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(white.shape[1] ** 2)), pa.array((white.T @ white).reshape(-1))], ["k", "v"])

    rows = fitted.mapInArrow(products, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).orderBy("k").collect()
    total = np.array([row.v for row in rows]).reshape(len(used) + 1, -1) / fit.n
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(used))).max(initial=0))


def _whole_vectors(rows: DataFrame, column: str, width: int, scale: int) -> DataFrame:
    """The first column of ``rows`` and ``x``, its vector in whole numbers; rows without one are dropped."""
    key = rows.columns[0]

    def scaled(batches):
        for batch in batches:
            values, usable = matrix_of(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(usable)), list_column(_whole(values[usable], scale))], [key, "x"])

    return rows.mapInArrow(scaled, f"{key} {rows.dtypes[0][1]}, x array<long>")


def whiten(vectors: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """``vec_id, deviation, whitened`` for every row with a whole vector.

    ``deviation`` is the sum over dimensions of ``(n * x - sums) ** 2``,
    exact; null where it exceeds a long. ``whitened`` has an entry for each
    component. Repeated rows each give their own.
    """
    kind = dict(vectors.dtypes)["vec_id"]

    def project(batches):
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, fit.width)
            centred, white = fit.whiten(x)
            centred = _up_to(fit.width * _most(centred) ** 2, centred)
            squares = (centred * centred).sum(axis=1)
            deviation = pa.array([int(s) if s <= LONG_MAX else None for s in squares], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, list_column(white)], ["vec_id", "deviation", "whitened"])

    return (_whole_vectors(vectors.select("vec_id", column), column, fit.width, fit.scale)
            .mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>"))
