"""Whitening: vectors on their strongest directions, uncorrelated and with variance 1.

The directions are learned in one pass. Each task keeps the mean, eigenvalues and eigenvectors of the rows it
has seen and takes in every row by a centred rank-one update: the new eigenvalues are the roots of a secular
equation, and parts that a row doesn't change are left out of it (deflation). The tasks' spectra are put together, some at
a time, by further rank-one updates, one for each direction. A second pass takes the covariance of all rows in that basis,
with exact means, and solves it (Rayleigh-Ritz), which removes what rounding has left in the first.

Rows whose vector is null or has a null or infinite component or NaN are left out. Repeated rows count each time.
Directions without variance, as with one row or equal rows, give 0. Without vectors the result is empty. Other columns
are carried along under any name.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from isolake.llm.vectors import blocks, is_whole, matrix, reduced

EPS = np.finfo(np.float64).eps
#: Precision of roots. Eigenvectors are orthogonal whatever it is, and the second pass makes up for the rest.
ROOT = 1e-9
#: Share of all variance below which a direction counts as having none.
NO_VARIANCE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For poles d (rising, all different) and positive weights w, the roots x of 1 + sum(w / (d - x)) = 0, one
    above each pole: row i has d - x for root i, which keeps its precision where the root lies next to a pole."""
    n = len(poles)
    right = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    half = (right - poles) / 2
    rows = np.arange(n)
    at_middle = 1 + (weights / (poles - (poles + half)[:, None])).sum(1)
    # measure from the nearer pole; the last root has none above it
    upper = (at_middle < 0) & (rows < n - 1)
    apart = poles - np.where(upper, right, poles)[:, None]
    low, high = np.where(upper, -half, 0.0), np.where(upper, 0.0, half)
    low[-1], high[-1] = (half[-1], 2 * half[-1]) if at_middle[-1] < 0 else (0.0, half[-1])
    x = (low + high) / 2
    below = np.tri(n, dtype=bool)
    left_gap, right_gap = apart[rows, rows], np.where(rows < n - 1, np.append(apart[rows[:-1], rows[1:]], 0), right - poles)
    for _ in range(60):
        gaps = apart - x[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(1)
        done = np.abs(value) <= ROOT * (1 + np.abs(terms).sum(1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / gaps
        slope, slope_left = slopes.sum(1), (slopes * below).sum(1)
        # the step to the root of a fraction that has the value and slopes of both sides
        a, b = left_gap - x, right_gap - x
        c = value - a * slope_left - b * (slope - slope_left)
        p, q = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            moved = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        inside = (moved >= low) & (moved <= high) & (moved != 0)
        x = np.where(done, x, np.where(inside, moved, (low + high) / 2))
    return apart - x[:, None]


@dataclass
class Spectrum:
    """Number, mean and scatter (sum of squares about the mean) of rows: vectors @ diag(values) @ vectors.T. Values rise."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of_none(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def rank_one(self, x: np.ndarray) -> None:
        """Add the outer product of x with itself to the scatter."""
        d, z = self.values, x @ self.vectors
        most = max(d[-1], z @ z)
        if most == 0:
            return
        small = 8 * EPS * most
        for i in np.flatnonzero(np.diff(d) <= small):  # equal eigenvalues: turn one direction away from x
            length = np.hypot(z[i], z[i + 1])
            if length > 0:
                s, c = z[i] / length, z[i + 1] / length
                self.vectors[:, [i, i + 1]] = self.vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0.0, length
        active = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > small)
        if not len(active):
            return
        poles, w = d[active], z[active]
        gaps = secular_roots(poles, w**2)
        # the weights whose roots are exactly those found: their eigenvectors are orthogonal
        steps = poles - poles[:, None]
        np.fill_diagonal(steps, 1.0)
        exact = np.sqrt(np.abs(np.prod(gaps / steps, axis=0))) * np.sign(w)
        turn = exact / gaps
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        self.vectors[:, active] = self.vectors[:, active] @ turn.T
        d[active] = poles - np.diagonal(gaps)
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], self.vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in a row."""
        self.n += 1
        away = x - self.mean
        self.mean = self.mean + away / self.n
        self.rank_one(away * np.sqrt((self.n - 1) / self.n))

    def join(self, other: Spectrum) -> None:
        """Take in the rows of another spectrum, a direction at a time."""
        n, away = self.n + other.n, other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            self.rank_one(np.sqrt(max(value, 0.0)) * vector)
        self.rank_one(away * np.sqrt(self.n * other.n / n))
        self.n, self.mean = n, self.mean + away * other.n / n


def _joined(a: bytes, b: bytes) -> bytes:
    (one, sums), (other, more) = pickle.loads(a), pickle.loads(b)
    one.join(other)
    return pickle.dumps((one, sums + more))


def _added(a: bytes, b: bytes) -> bytes:
    return pickle.dumps(pickle.loads(a) + pickle.loads(b))


def whiten(vectors: DataFrame, vector: str, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """(row, n, deviation, whitened, explained) for each vector of ``vectors``.

    ``row`` is a struct of the other columns, ``n`` the number of vectors, ``whitened`` has the vector's place on each of the
    strongest ``components`` directions in standard deviations, and ``explained`` their shares of all variance. Components
    count as x = floor(scale * c) + offset. ``deviation`` is the sum of (n * x - sum of all x)**2, null beyond 64 bits."""
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector])
    whole = vectors.filter(is_whole(F.col(f"`{vector}`"))).select(F.col(f"`{vector}`").alias("vector"), rest.alias("row"))

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, sums = None, 0
        for b in blocks(batches):
            x = matrix(b.column(0), scale, offset)
            seen = seen or Spectrum.of_none(x.shape[1])
            sums = sums + x.sum(0)
            for row in (x - offset).astype(np.float64):
                seen.add(row)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([pickle.dumps((seen, sums))])], ["number", "value"])

    found = reduced(whole.select("vector").mapInArrow(learned, "number long, value binary"), _joined)
    schema = StructType().add("row", whole.schema["row"].dataType).add("n", "long").add("deviation", "long").add("whitened", ArrayType(DoubleType())).add("explained", ArrayType(DoubleType()))
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    spectrum, sums = pickle.loads(found)
    n, basis = spectrum.n, spectrum.vectors
    # sums need not fit a double, so whole parts are taken off first
    whole_mean, part = sums // n, (sums % n) / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(basis), len(basis)))
        for b in blocks(batches):
            y = ((matrix(b.column(0), scale, offset) - whole_mean) - part) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([pickle.dumps(total)])], ["number", "value"])

    covariance = pickle.loads(reduced(whole.select("vector").mapInArrow(products, "number long, value binary"), _added)) / n
    values, turn = np.linalg.eigh(covariance)
    strongest = np.argsort(-values, kind="stable")[:components]
    values, directions, trace = values[strongest], basis @ turn[:, strongest], np.trace(covariance)
    there = values > NO_VARIANCE * max(trace, 0)
    unit = directions * np.where(there, 1 / np.sqrt(np.where(there, values, 1)), 0)
    explained = np.where(there, values / (trace or 1), 0)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            x = matrix(b.column(0), scale, offset)
            y = ((x - whole_mean) - part) @ unit
            away = n * (x - whole_mean) - sums % n
            fits = (away.astype(np.float64) ** 2).sum(1) < 2.0**62
            deviation = pa.array((away**2).sum(1), mask=~fits)
            lists = [pa.ListArray.from_arrays(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32), v.ravel()) for v in (y, np.tile(explained, (len(b), 1)))]
            yield pa.RecordBatch.from_arrays([b.column(1), pa.array(np.full(len(b), n)), deviation, *lists], schema.names)

    return whole.mapInArrow(projected, schema)


def identity_error(whitened: DataFrame) -> DataFrame:
    """(identity_error): the largest difference between the covariance of ``whitened`` and the identity, over the
    directions that have variance."""
    width = F.size("whitened")
    pairs = F.flatten(F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.transform(F.sequence(i, width - 1), lambda j: F.struct(
        i.alias("i"), j.alias("j"), F.get("whitened", i).alias("a"), F.get("whitened", j).alias("b"), ((F.get("explained", i) > 0) & (F.get("explained", j) > 0)).alias("used")))))
    of_pair = whitened.select(F.inline(pairs)).filter("used").groupBy("i", "j").agg(F.covar_pop("a", "b").alias("cov"))
    return of_pair.agg(F.coalesce(F.max(F.abs(F.col("cov") - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))), F.lit(0.0)).alias("identity_error"))
