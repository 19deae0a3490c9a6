"""Near-duplicate embeddings by an exact range join on angles.

Angles between vectors obey the triangle inequality. Every vector lives in
the cell of its nearest pivot, and visits each cell that may hold a vector
within the angle looked for. Cells are joined independently: residents lie in
the order of their angle to the pivot, so that for every visitor some are
neighbours for certain, most of the others cannot be, and only those between
are multiplied out. No pair is missed, and pairs are counted, not listed.

Data without any clusters have no empty space between cells. Then each vector
visits nearly all of them, and the work grows with the square of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir
from .components import connected_components
from .vectors import longest, matrix_of

#: Angles are compared with this margin, and what lies within it is multiplied out.
MARGIN = 1e-6


@dataclass(frozen=True)
class Nearness:
    """Which vectors are linked, and how the work is split.

    Pivots are fitted on ``sample`` vectors. A task holds about
    ``resident_bytes`` of vectors, and about ``visitors`` others pass by it.
    """

    cosine: float = 0.9
    sample: int = 20_000
    most_pivots: int = 512
    resident_bytes: int = 1 << 22
    visitors: int = 1 << 20

    @property
    def angle(self) -> float:
        return math.acos(min(self.cosine, 1.0))


def _unit(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, and which ones can be."""
    values, usable = matrix_of(column, width)
    values[~usable] = 0
    largest = np.abs(values).max(axis=1, initial=0)
    usable &= largest > 0
    values /= np.where(usable, largest, 1)[:, None]  # squares of very large and small entries stay in range
    return values / np.where(usable, np.sqrt((values * values).sum(axis=1)), 1)[:, None], usable


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Angles of every vector to every pivot; always the same for the same two."""
    return np.arccos(np.clip(np.einsum("ij,kj->ik", vectors, pivots), -1, 1))


def choose_pivots(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """Centres of ``count`` groups of unit vectors."""
    pivots = vectors[np.random.default_rng(7).permutation(len(vectors))[:count]]
    for _ in range(rounds):
        nearest = (vectors @ pivots.T).argmax(axis=1)
        total = np.zeros_like(pivots)
        np.add.at(total, nearest, vectors)
        length = np.sqrt((total * total).sum(axis=1))[:, None]
        pivots = np.where(length > 1e-9, total / np.maximum(length, 1e-9), pivots)
    return pivots


@dataclass(frozen=True)
class Cells:
    """Cells by pivot: the angles at which their residents lie, and the number
    of the first of the parts into which they are dealt (one more entry)."""

    pivots: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    first_part: np.ndarray

    def visited(self, angles: np.ndarray, home: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells that may hold somebody within ``reach`` of them.

        A neighbour's angle to any pivot differs from the row's by ``reach``
        at most, and no other pivot is nearer to it than its own.
        """
        own = angles[np.arange(len(angles)), home][:, None]
        near = (angles <= own + 2 * reach) & (angles <= self.farthest + reach) & (angles >= self.nearest - reach)
        return np.nonzero(near)


def _cells(distinct: DataFrame, n: int, width: int, near: Nearness) -> Cells:
    residents = max(near.resident_bytes // (8 * width), 16)
    drawn = distinct.select("vector", "id").orderBy("id").limit(min(near.sample, 16 * residents)).toArrow()
    pivots = choose_pivots(_unit(drawn["vector"], width)[0], min(max(math.ceil(n / residents), 1), near.most_pivots))

    def settle(batches):
        for batch in batches:
            angles = _angles(_unit(batch.column("vector"), width)[0], pivots)
            yield pa.RecordBatch.from_arrays([pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))], ["cell", "angle"])

    rows = (distinct.select("vector").mapInArrow(settle, "cell long, angle double")
                    .groupBy("cell").agg(F.count("*").alias("n"), F.min("angle").alias("low"), F.max("angle").alias("high")).collect())
    size, low, high = np.zeros(len(pivots)), np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    for row in rows:
        size[row.cell], low[row.cell], high[row.cell] = row.n, row.low, row.high
    return Cells(pivots, low, high, np.concatenate(([0], np.cumsum(np.ceil(size / residents)))).astype(np.int64))


def _placed(distinct: DataFrame, n: int, cells: Cells, width: int, near: Nearness) -> DataFrame:
    """A row for each vector where it lives and for each place it visits.

    ``place`` stands for one part of a cell and one slice of its visitors, so
    that neither a large cell nor a much visited one makes a long task.
    """
    slices, parts = math.ceil(n / near.visitors), np.diff(cells.first_part)

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                angles = _angles(_unit(some.column("vector"), width)[0], cells.pivots)
                home, dealt = angles.argmin(axis=1), some.column("dealt").to_numpy()
                home_part = cells.first_part[home] + dealt % parts[home]
                # residents stand in every slice, visitors in one slice of every part
                stay = np.repeat(np.arange(len(home)), slices)
                row, cell = cells.visited(angles, home, near.angle + MARGIN)
                first = np.repeat(cells.first_part[cell] - np.cumsum(parts[cell]) + parts[cell], parts[cell])
                visit, cell = np.repeat(row, parts[cell]), np.repeat(cell, parts[cell])
                part = first + np.arange(len(visit))
                rows = np.concatenate((stay, visit))
                place = np.concatenate((home_part[stay] * slices + np.tile(np.arange(slices), len(home)),
                                        part * slices + dealt[visit] // 1024 % slices))
                visitor = np.arange(len(rows)) >= len(stay)
                angle = angles[rows, np.concatenate((home[stay], cell))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(visitor), pa.array(angle),
                     pa.array(np.concatenate((np.zeros(len(stay), bool), part == home_part[visit]))),
                     *(some.column(c).take(pa.array(rows)) for c in ("id", "copies", "vector"))],
                    ["place", "visitor", "angle", "resident", "id", "copies", "vector"])

    kinds = dict(distinct.dtypes)
    return (distinct.withColumn("dealt", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
                    .mapInArrow(place, f"place long, visitor boolean, angle double, resident boolean, id {kinds['id']}, copies long, vector {kinds['vector']}")
                    .repartition("place").sortWithinPartitions("place", "visitor", "angle"))


class _Residents:
    """Vectors of one place in the order of their angle to its pivot."""

    def __init__(self, rows: pa.Table, width: int, near: Nearness):
        self.near = near
        self.vectors = _unit(rows["vector"], width)[0]
        self.short = self.vectors.astype(np.float32)
        self.angle = rows["angle"].to_numpy()
        self.ids = rows["id"].combine_chunks()
        self.before = np.concatenate(([0], np.cumsum(rows["copies"].to_numpy())))
        self.joined = np.arange(len(rows))  # an earlier neighbour of a neighbour

    def meet(self, angle: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many linked vectors each visitor has here and one of them (-1:
        none), and pairs of residents that visitors link with each other."""
        reach = self.near.angle
        certain = np.searchsorted(self.angle, reach - MARGIN - angle, side="right")
        low = np.searchsorted(self.angle, angle - reach - MARGIN).min()
        low, high = max(low, certain.min()), np.searchsorted(self.angle, angle + reach + MARGIN, side="right").max()
        close = vectors.astype(np.float32) @ self.short[low:high].T
        slack = 1e-6 * (4 + vectors.shape[1] / 8)
        row, column = np.nonzero(close >= self.near.cosine - slack)
        doubt = np.flatnonzero(close[row, column] < self.near.cosine + slack)
        exact = (vectors[row[doubt]] * self.vectors[low + column[doubt]]).sum(axis=1) >= self.near.cosine
        linked = np.ones(len(row), bool)
        linked[doubt] = exact
        linked &= column + low >= certain[row]
        row, column = row[linked], column[linked] + low
        copies = np.diff(self.before)
        count = self.before[certain] + np.bincount(row, copies[column], len(vectors)).astype(np.int64)

        one = np.where(certain > 0, 0, len(self.joined))
        np.minimum.at(one, row, self.joined[column])
        some = np.arange(1, certain.max(initial=0))
        left, right = np.concatenate((self.joined[column], self.joined[some])), np.concatenate((one[row], np.zeros_like(some)))
        np.minimum.at(self.joined, column, one[row])
        self.joined[some] = 0
        pairs = np.unique(np.stack((left, right))[:, left != right], axis=1)
        return count, np.where(one < len(self.joined), one, -1), *pairs


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut where ``place`` or ``visitor`` changes."""
    for batch in batches:
        place, visitor = batch.column("place").to_numpy(), batch.column("visitor").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((place[1:] != place[:-1]) | (visitor[1:] != visitor[:-1])) + 1
        for start, end in zip([0, *cuts], [*cuts, len(place)]):
            if end > start:
                yield batch.slice(start, end - start)


def _joined(placed: DataFrame, width: int, near: Nearness) -> DataFrame:
    """``a, b, n``: linked vectors ``a`` and ``b``, and how many ``a`` found in a place besides itself."""
    kind = dict(placed.dtypes)["id"]

    def join(batches):
        place, waiting, residents = None, [], None
        for run in _runs(batches):
            if run.column("place")[0].as_py() != place:
                place, waiting, residents = run.column("place")[0].as_py(), [], None
            if not run.column("visitor")[0].as_py():
                waiting.append(run)
                continue
            if residents is None and waiting:
                residents, waiting = _Residents(pa.Table.from_batches(waiting), width, near), []
            for start in range(0, run.num_rows if residents else 0, 512):
                some = run.slice(start, 512)
                count, one, left, right = residents.meet(some.column("angle").to_numpy(), _unit(some.column("vector"), width)[0])
                own = some.column("resident").to_numpy(zero_copy_only=False)
                count -= np.where(own, some.column("copies").to_numpy(), 0)
                found = np.flatnonzero((count > 0) & (one >= 0))
                take = lambda rows: residents.ids.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([some.column("id").take(pa.array(found)), take(left)]), pa.concat_arrays([take(one[found]), take(right)]),
                     pa.array(np.concatenate((count[found], np.zeros(len(left), np.int64))))], ["a", "b", "n"])

    return placed.mapInArrow(join, f"a {kind}, b {kind}, n long")


def _written(table: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def near_vector_classes(vectors: DataFrame, near: Nearness = Nearness(), column: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id`` for every row of ``vectors``.

    ``n_links`` counts the other rows whose vector has a cosine of at least
    ``near.cosine`` (above 0) with the row's, in double precision;
    ``component_id`` is the smallest ``vec_id`` that links reach. Vectors that
    are null, zero or hold null, NaN or infinite entries link with nothing;
    shorter ones read as if they ended in zeros. Every row is judged by its own
    vector, so that repeated rows are links of each other.
    """
    width, kind = max(longest(vectors, column), 1), dict(vectors.dtypes)["vec_id"]

    def usable(batches):
        for batch in batches:
            yield batch.filter(pa.array(_unit(batch.column("vector"), width)[1]))

    def checked(batches):
        for batch in batches:
            whole = pa.array(_unit(batch.column("vector"), width)[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, whole], ["vec_id", "vector", "whole"])

    # equal vectors are compared once, under a hash of 128 bits
    code = F.when(F.col("whole"), F.struct(F.xxhash64("vector").alias("x"), F.xxhash64(F.lit(1), "vector").alias("y")))
    rows = (vectors.select("vec_id", F.col(column).alias("vector"))
                   .mapInArrow(checked, f"vec_id {kind}, vector {dict(vectors.dtypes)[column]}, whole boolean").withColumn("id", code))
    members = _written(rows.select("vec_id", "id"), "members")
    distinct = _written(rows.filter("whole").groupBy("id", "vector").agg(F.count("*").alias("copies")), "distinct_vectors")
    n = distinct.count()
    if not n:
        return members.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    links = _written(_joined(_placed(distinct, n, _cells(distinct, n, width, near), width, near), width, near), "vector_links")
    found = links.filter("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    stars = connected_components(links.select("a", "b").distinct())
    classes = (members.filter("id is not null").groupBy("id").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
                      .join(found, "id", "left").join(stars.toDF("id", "star"), "id", "left")
                      .withColumn("star", F.coalesce("star", "id")))
    least = classes.groupBy("star").agg(F.min("first").alias("component_id"))
    of_vector = classes.join(least, "star").select("id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return members.join(of_vector, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
