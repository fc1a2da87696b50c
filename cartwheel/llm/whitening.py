"""Whitened embeddings: uncorrelated coordinates of unit variance, largest spread first.

Spark adds up the covariance of all distinct vectors. Its eigenvectors are first
found in single precision, which is fast but leaves an error of about 1e-7.
Each refinement step then squares that error with a few matrix products in
extended precision. Directions whose eigenvalues lie too close together for a
step to tell them apart are separated by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.frames import stored

#: Grid coordinates stay within this bound, so that sums over a batch are exact.
LARGEST = 1 << 48


def on_grid(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """(id, x): vectors as whole numbers, ``floor(scale * entry) + shift``.

    Vectors that are null or empty, or hold a null, infinite or undefined entry,
    are left out. Entries beyond 2**48 on the grid count as that.
    """
    entries = F.transform(F.col(f"`{vector_col}`"), lambda c: c.cast("double"))
    usable = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    bounded = F.transform("x", lambda c: F.floor(F.least(F.greatest(c * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))) + shift)
    return (vectors.select(F.col(f"`{id_col}`").alias("id"), entries.alias("x"))
            .filter((F.size("x") > 0) & usable).select("id", bounded.alias("x")))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def exact_sums(vectors: DataFrame) -> list[int]:
    """The sum of each coordinate over all vectors, without rounding."""
    def add(batches):
        for batch in batches:
            sums = matrix(batch).sum(axis=0) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums, pa.int64())], ["at", "part"])

    parts = vectors.select("x").mapInArrow(add, "at int, part long")
    return [int(r[1]) for r in parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)"))).orderBy("at").collect()]


def covariance(vectors: DataFrame, count: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance (divisor ``count``) of the rows that ``centred`` makes of the vectors.

    Every task adds up its own products, so one small matrix a task is shuffled.
    What ``centred`` leaves of the mean is taken off at the end.
    """
    def multiply(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = centred(matrix(batch))
                rows = np.column_stack([rows, np.ones(len(rows))])
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            lines = pa.array([line.tobytes() for line in total], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), lines], ["at", "line"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(line) for line in table.column("line").to_pylist())
        return pa.table({"at": table.column("at")[:1], "line": pa.array([total.tobytes()], pa.binary())})

    parts = vectors.select("x").mapInArrow(multiply, "at int, line binary")
    lines = parts.groupBy("at").applyInArrow(add, "at int, line binary").orderBy("at").collect()
    total = np.array([np.frombuffer(r["line"]) for r in lines]).astype(np.longdouble) / count
    return total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


def eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    Single-precision vectors are refined until a step changes them by less than
    double precision shows. Eigenvectors of equal eigenvalues are any
    orthogonal ones.
    """
    exact = matrix.astype(np.longdouble)
    size = float(np.abs(exact).max()) or 1.0
    exact, one = exact / size, np.eye(len(exact), dtype=np.longdouble)
    vectors = np.linalg.eigh(exact.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(steps):
        skew, seen = one - vectors.T @ vectors, vectors.T @ exact @ vectors
        values = np.diag(seen) / (1 - np.diag(skew))
        order = np.argsort(-values, kind="stable")
        vectors, values, skew, seen = vectors[:, order], values[order], skew[np.ix_(order, order)], seen[np.ix_(order, order)]
        unsure = 2 * (np.linalg.norm((seen - np.diag(values)).astype(float), 2) + np.linalg.norm(skew.astype(float), 2))
        gaps = values[None, :] - values[:, None]
        close = np.abs(gaps) <= unsure
        change = np.where(close, skew / 2, (seen + values * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ change
        cuts = np.flatnonzero(-np.diff(values) > unsure) + 1
        for group in np.split(np.arange(len(values)), cuts):
            if len(group) > 1:
                part = vectors[:, group]
                inner = part.T @ (exact @ part - values[group].mean() * part)
                inner = (inner + inner.T) / 2
                spread = float(np.abs(inner).max())
                if spread > 1e-18:
                    vectors[:, group] = part @ np.linalg.eigh((inner / spread).astype(float))[1][:, ::-1]
        if np.abs(change).max() < 1e-17:
            break
    vectors = vectors + vectors @ (one - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, exact @ vectors) / np.einsum("ij,ij->j", vectors, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """A fit: ``count`` distinct vectors, their coordinate ``sums``, and the directions kept (columns)."""

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean. Whole numbers near the mean go first, so nothing is rounded off."""
        near = [round(s / self.count) for s in self.sums]
        rest = [(s - self.count * m) / self.count for s, m in zip(self.sums, near)]
        return (x - np.array(near)) - np.array(rest)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances)).astype(float)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Squared distance of each vector from the mean, times the squared count, exact."""
        near = [s // self.count for s in self.sums]
        z, rest = x - np.array(near), np.array([s - self.count * m for s, m in zip(self.sums, near)])
        if max(np.abs(z).max(initial=0), 1) * self.count * len(near) >= 1 << 62 or np.abs(z).max(initial=0) >= 1 << 28:
            z, rest = z.astype(object), rest.astype(object)
        squares, mixed, fixed = (z * z).sum(axis=1), (z * rest).sum(axis=1), sum(int(r) ** 2 for r in rest)
        return [self.count**2 * int(a) - 2 * self.count * int(b) + fixed for a, b in zip(squares, mixed)]


def fit_whitening(grid: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on every distinct vector of ``grid`` once; None if there is no vector.

    Vectors of another length than most are left out. Directions without any
    spread are not kept, so few vectors give few components. Only sums and one
    matrix as wide as the vectors reach the driver.
    """
    width = grid.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return None
    distinct = stored(grid.filter(F.size("x") == width["width"]).select("x").distinct(), "distinct-vectors")
    count, sums = distinct.count(), exact_sums(distinct)
    plain = Whitening(count, sums, np.eye(len(sums)), np.ones(len(sums)), np.ones(len(sums)), 0.0)
    spread = covariance(distinct, count, plain.centred)
    values, vectors = eigenvectors(spread)
    total = np.trace(spread)
    kept = [i for i in range(min(components, len(values))) if values[i] > 1e-14 * total]
    share = (values[kept] / total).astype(float) if kept else np.zeros(0)
    fit = Whitening(count, sums, vectors[:, kept], values[kept], share, 0.0)
    if not kept:
        return fit
    error = np.abs(covariance(distinct, count, fit.project) - np.eye(len(kept))).max()
    return Whitening(count, sums, fit.directions, fit.variances, share, float(error))


def whiten(grid: DataFrame, fit: Whitening | None) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    ``whitened`` is the vector's coordinate along the component, in standard
    deviations of the fitted vectors. ``deviation`` is the exact squared
    distance from the mean times ``n * n``. ``explained`` is the component's
    share of the whole variance, and ``identity_error`` the largest difference
    between the covariance measured after whitening and the identity. Vectors
    of another length than the fitted ones give no rows; repeated rows and null
    ids are reported as they come.
    """
    out = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    grid = grid.filter(F.size("x") == (len(fit.sums) if fit else -1))

    def project(batches):
        width = len(fit.variances) if fit else 0
        for batch in batches:
            if not batch.num_rows or not width:
                continue
            x, rows = matrix(batch), batch.num_rows
            deviations = pa.array(fit.deviations(x), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(rows), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows)),
                 pa.array(np.full(rows * width, fit.count)), deviations.take(each), pa.array(fit.project(x).ravel()),
                 pa.array(np.tile(fit.explained, rows)), pa.array(np.full(rows * width, fit.identity_error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grid.mapInArrow(project, f"id {grid.schema['id'].dataType.simpleString()}, {out}")
