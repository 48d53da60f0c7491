"""Whiten embeddings: centred, uncorrelated components of unit variance.

The covariance's eigenvectors are found without ever forming the covariance. Each
partition keeps the eigendecomposition of the vectors it has read and brings it up
to date row by row: one more centred row changes the scatter matrix by a matrix of
rank one, whose effect on the eigenvalues follows from a secular equation and on the
eigenvectors from its roots. Decompositions are combined in the same way, one
eigenvector of the other at a time. A last pass over all vectors projects them on
the basis found and solves the small projected problem (Rayleigh-Ritz), which removes
the rounding errors of the many updates.

Vectors are rounded down to a grid of whole numbers first, so that counts, sums and
distances from the mean are exact and do not depend on the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from handin.llm.documents import read_documents

#: Components returned for every vector.
COMPONENTS = 8

#: Grid of the stored vectors: steps per unit, and the whole number that zero becomes.
GRID_STEPS, GRID_ZERO = 1024, 100_000

#: Decompositions of partitions are combined in this many groups, then these into one.
MERGE_GROUPS = 64

#: Components whose variance is below this share of the total are rounding errors.
LEAST_SHARE = 1e-13

SPECTRUM_SCHEMA = "bucket int, n long, sums array<long>, values array<double>, vectors array<double>"


def secular_roots(poles: np.ndarray, squares: np.ndarray, rho: float) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + rho * sum(squares / (poles - x))``, one above each of the ascending ``poles``.

    Returns the roots and a matrix of ``poles[i] - roots[j]`` in row j. Roots are found as
    distances from the nearest pole, which keeps these differences accurate.
    """
    gaps = np.append(poles[1:], poles[-1] + rho * squares.sum()) - poles
    middle = poles + gaps / 2
    right = 1 / rho + (squares / (poles - middle[:, None])).sum(axis=1) < 0
    right[-1] = False
    near = np.arange(len(poles)) + right
    from_near = poles - poles[near][:, None]
    low = np.where(right, -gaps / 2, 0.0)
    high = np.where(right, 0.0, gaps / 2)
    high[-1] = gaps[-1]
    left_pole, right_pole = np.where(right, -gaps, 0.0), np.where(right, 0.0, gaps)
    above = np.arange(len(poles)) > np.arange(len(poles))[:, None]

    x, rounding = (low + high) / 2, len(poles) * np.finfo(float).eps
    for _ in range(60):
        away = from_near - x[:, None]
        terms = squares / away
        value = 1 / rho + terms.sum(axis=1)
        if (np.abs(value) <= rounding * (1 / rho + np.abs(terms).sum(axis=1))).all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / away
        slope_above = (slopes * above).sum(axis=1)
        slope_below = slopes.sum(axis=1) - slope_above
        # Fit a function with poles at both ends of the interval and take its root.
        to_left, to_right = left_pole - x, right_pole - x
        a = (to_left + to_right) * value - to_left * to_right * (slope_below + slope_above)
        b = to_left * to_right * value
        c = value - to_left * slope_below - to_right * slope_above
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = x + step
        x = np.where((new >= low) & (new <= high), new, (low + high) / 2)
    return poles[near] + x, from_near - x[:, None]


@dataclass
class Spectrum:
    """Eigendecomposition of the scatter matrix of ``n`` vectors with exact ``sums``.

    ``values`` ascend; the columns of ``vectors`` are the eigenvectors.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension, dtype=np.int64), np.zeros(dimension), np.eye(dimension))

    def add_rank_one(self, direction: np.ndarray, weight: float) -> None:
        """The decomposition after ``weight * direction * direction'`` is added to the matrix."""
        z = direction @ self.vectors
        size = float(z @ z)
        rho = weight * size
        if not rho > 0:
            return
        z /= np.sqrt(size)
        small = 8 * np.finfo(float).eps * max(self.values[-1], rho)
        meets = np.flatnonzero(rho * np.abs(z) > small)
        if not len(meets):
            return
        if (np.diff(self.values[meets]) <= small).any():
            # Of equal eigenvalues, turn the eigenvectors so that only one meets the update.
            for i, j in zip(meets[:-1], meets[1:]):
                if self.values[j] - self.values[i] <= small:
                    r = np.hypot(z[i], z[j])
                    c, s = z[j] / r, z[i] / r
                    self.vectors[:, [i, j]] = self.vectors[:, [i, j]] @ np.array([[c, s], [-s, c]])
                    z[i], z[j] = 0.0, r
            meets = np.flatnonzero(rho * np.abs(z) > small)

        poles = self.values[meets]
        roots, away = secular_roots(poles, z[meets] ** 2, rho)
        # The weights for which these roots are exact make the new vectors orthogonal.
        between = poles[:, None] - poles
        np.fill_diagonal(between, 1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(away / between, axis=0))), z[meets])
        turned = (exact / away).T
        turned /= np.sqrt((turned**2).sum(axis=0))
        self.vectors[:, meets] = self.vectors[:, meets] @ turned
        self.values[meets] = roots
        if (np.diff(self.values) < 0).any():
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _join(self, n: int, sums: np.ndarray) -> None:
        """Count further vectors, whose own scatter is in already: their mean lies elsewhere."""
        if self.n:
            self.add_rank_one(sums / n - self.sums / self.n, self.n * n / (self.n + n))
        self.n, self.sums = self.n + n, self.sums + sums

    def add(self, matrix: np.ndarray) -> None:
        """Further vectors, one a row.

        Turned by an orthogonal matrix, the centred rows leave no more than one row for each
        entry of a vector with the same scatter, which saves most of the updates.
        """
        n, sums = len(matrix), matrix.sum(axis=0)
        for row in np.linalg.qr((n * matrix - sums) / n, mode="r"):
            self.add_rank_one(row, 1.0)
        self._join(n, sums)

    def merge(self, other: Spectrum) -> None:
        """All vectors of another decomposition."""
        for value, vector in zip(other.values, other.vectors.T):
            self.add_rank_one(vector, value)
        self._join(other.n, other.sums)

    def row(self, bucket: int) -> pa.RecordBatch:
        columns = [[bucket], [self.n], [self.sums], [self.values], [self.vectors.ravel()]]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
        names = [field.split()[0] for field in SPECTRUM_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _matrix(batch: pa.RecordBatch, dimension: int) -> np.ndarray:
    return batch["grid"].flatten().to_numpy().reshape(-1, dimension)


def _spectrum(grid: DataFrame, dimension: int) -> Spectrum | None:
    """The decomposition of all vectors; None if there are none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dimension)
        for batch in batches:
            if batch.num_rows:
                found.add(_matrix(batch, dimension))
        if found.n:
            yield found.row(TaskContext.get().partitionId() % MERGE_GROUPS)

    def merge(parts: pa.Table) -> pa.Table:
        found = Spectrum.empty(dimension)
        for part in parts.to_pylist():
            vectors = np.array(part["vectors"]).reshape(dimension, dimension)
            found.merge(Spectrum(part["n"], np.array(part["sums"]), np.array(part["values"]), vectors))
        return pa.Table.from_batches([found.row(0)])

    parts = grid.select("grid").mapInArrow(read, SPECTRUM_SCHEMA)
    for _ in range(2):
        parts = parts.groupBy("bucket").applyInArrow(merge, SPECTRUM_SCHEMA)
    row = parts.first()
    if row is None:
        return None
    vectors = np.array(row["vectors"]).reshape(dimension, dimension)
    return Spectrum(row["n"], np.array(row["sums"]), np.array(row["values"]), vectors)


def _covariance(grid: DataFrame, fit: Spectrum, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' projections on the columns of ``basis``."""
    n, sums, (dimension, width) = fit.n, fit.sums, basis.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            projected = (n * _matrix(batch, dimension) - sums) / n @ basis
            total += projected.T @ projected
        places = pa.array(np.arange(width * width), pa.int64())
        yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel() / n)], names=["place", "value"])

    sums_by_place = grid.select("grid").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value"))
    found = np.zeros(width * width)
    for place, value in sums_by_place.collect():
        found[place] = value
    return found.reshape(width, width)


def grid_vector(vector: Column, steps: int = GRID_STEPS, zero: int = GRID_ZERO) -> Column:
    """Every entry rounded down to a whole number of ``steps`` per unit, plus ``zero``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(zero).cast("long"))


def whiten(
    table: DataFrame,
    components: int = COMPONENTS,
    steps: int = GRID_STEPS,
    zero: int = GRID_ZERO,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The whitened components of every vector, one row for each.

    Columns: ``id_col``; ``component``, from 1 by falling variance; ``n``, the number of
    vectors; ``deviation``, the exact squared distance of ``n`` times the vector from the
    sum of all, on the grid; ``whitened``; ``explained``, the component's share of the total
    variance; ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    Left out are vectors that are null or empty or hold null or non-finite entries, and
    those of another length than most (of equally common lengths the greater counts).
    Repeated rows count and are returned as often as they occur; null ids are kept. There
    are fewer components than asked for where the vectors do not vary in so many
    directions: none for equal vectors, and then no rows, as for an empty table.
    Other columns are dropped.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    usable = table.filter(vector.isNotNull() & finite & (F.size(vector) > 0))
    common = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    id_type = table.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {id_type}, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    dimension = common["size"] if common else 1
    grid = usable.filter(F.size(vector) == dimension).select(
        F.col(id_col).alias("id"), grid_vector(vector, steps, zero).alias("grid")
    )
    fit = _spectrum(grid, dimension) if common else None
    if fit is None:
        return table.sparkSession.createDataFrame([], schema)

    basis, _ = np.linalg.qr(fit.vectors)
    variances, turn = np.linalg.eigh(_covariance(grid, fit, basis))
    total = variances.sum()
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * total]
    if not kept:
        return table.sparkSession.createDataFrame([], schema)
    scaled = basis @ turn[:, kept] / np.sqrt(variances[kept])
    error = float(np.abs(_covariance(grid, fit, scaled) - np.eye(len(kept))).max())
    n, sums, explained = fit.n, fit.sums, variances[kept] / total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch, dimension) - sums
            # Whole numbers of any size, where 64 bits might not hold the sum of squares.
            wide = apart.astype(object) if dimension * float(np.abs(apart).max(initial=0)) ** 2 > 2**62 else apart
            deviation = [int(d) for d in (wide * wide).sum(axis=1)]
            rows, width = batch.num_rows, len(explained)
            columns = [
                batch["id"].take(pa.array(np.repeat(np.arange(rows), width))),
                pa.array(np.tile(np.arange(1, width + 1), rows), pa.int32()),
                pa.array(np.full(rows * width, n), pa.int64()),
                pa.array([d for d in deviation for _ in range(width)], pa.decimal128(38, 0)),
                pa.array((apart / n @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * width, error)),
            ]
            names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return grid.mapInArrow(run, schema)


def whitening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``whiten`` for all embeddings; ``deviation`` is null where 64 bits cannot hold it."""
    found = whiten(read_documents(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
