"""Whitening of vectors by an incremental eigendecomposition.

Whitened vectors have no correlated components, and a variance of one along
each.  The directions come from the eigenvectors of the covariance, which are
found without one process ever holding more than a few small matrices:

1. each partition keeps the spectrum (eigenvalues and eigenvectors) of its own
   scatter around its own mean.  A new vector changes the scatter by a matrix
   of rank one; the new eigenvalues solve a secular equation.  Directions that
   the change does not touch, and all but one of those that share an
   eigenvalue, are deflated: they stay as they are;
2. spectra of partitions are combined in the same way: each eigenvector of one
   is a change of rank one to the other, and so is the distance of their means;
3. rounding errors of these steps are removed by Rayleigh-Ritz steps: the
   covariance within the directions found so far is summed up over all vectors,
   centred exactly, and its small eigenproblem turns the directions into place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.session import ship_package

# Spectra or matrices that one task combines, and vectors that are folded at once.
FAN_IN = 64
FOLD_ROWS = 4096
EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(squares / (poles - x))``: the pole next to each root, and its distance from that pole.

    Poles ascend and differ, squares are positive; there is a root above each
    pole.  Distances from the nearer pole keep all digits of close roots.
    """
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    middle = (poles + upper) / 2
    value = 1 + (squares / (poles - middle[:, None])).sum(axis=1)
    nearest = np.arange(len(poles)) + ((value < 0) & (np.arange(len(poles)) < len(poles) - 1))
    gaps = poles - poles[nearest][:, None]
    low, high = np.where(nearest > np.arange(len(poles)), middle - upper, 0.0), np.where(
        nearest > np.arange(len(poles)), 0.0, np.where(value < 0, upper - poles, middle - poles))
    for _ in range(100):
        at = (low + high) / 2
        if ((at == low) | (at == high)).all():
            break
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (squares / (gaps - at[:, None])).sum(axis=1) > 0
        low, high = np.where(above, low, at), np.where(above, at, high)
    return nearest, (low + high) / 2


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors of ``vectors diag(values) vectors' + change change'``."""
    z = change @ vectors
    scale = max(float(values[-1]), float(z @ z))
    if not scale > 0:
        return values, vectors
    # Of the directions that share an eigenvalue, one takes all of the change.
    shared = np.flatnonzero(np.diff(values) <= 8 * EPSILON * scale)
    if len(shared):
        vectors = vectors.copy()
        for run in np.split(shared, np.flatnonzero(np.diff(shared) > 1) + 1):
            own = np.arange(run[0], run[-1] + 2)
            part = z[own]
            # A reflection that maps the change within these directions onto the last of them.
            mirror = part.copy()
            mirror[-1] += np.copysign(np.linalg.norm(part), part[-1])
            size = mirror @ mirror
            if size > 0:
                vectors[:, own] -= np.outer(vectors[:, own] @ mirror, 2 / size * mirror)
                z[own] = 0
                z[own[-1]] = -np.copysign(np.linalg.norm(part), part[-1])
    active = np.flatnonzero(np.abs(z) > 8 * EPSILON * np.sqrt(scale))
    poles, own = values[active], z[active]
    if not len(active):
        return values, vectors
    nearest, distance = secular_roots(poles, own * own)
    # differences[j, i]: pole j less root i.  The change that has exactly these roots gives orthogonal vectors.
    differences = (poles[:, None] - poles[nearest]) - distance
    spread = poles[:, None] - poles + np.eye(len(poles))
    ratio = -differences / np.where(np.eye(len(poles), dtype=bool), 1.0, -spread)
    exact = np.sqrt(np.abs(ratio.prod(axis=1))) * np.sign(own)
    turn = exact[:, None] / differences
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[active] = poles[nearest] + distance
    vectors[:, active] = vectors[:, active] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenvalues and eigenvectors of their scatter around it."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> "Spectrum":
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def combine(self, n: int, mean: np.ndarray, changes: np.ndarray) -> "Spectrum":
        """With ``n`` more vectors, whose scatter around their ``mean`` is the sum of ``change change'``."""
        total = self.n + n
        apart = (mean - self.mean) * np.sqrt(self.n * n / total)
        values, vectors = self.values, self.vectors
        for change in [apart, *changes]:
            values, vectors = rank_one_update(values, vectors, change)
        return Spectrum(total, self.mean + (mean - self.mean) * (n / total), values, vectors)

    def add(self, rows: np.ndarray) -> "Spectrum":
        """With more vectors, which are first folded into as many as they have components, of equal scatter."""
        mean = rows.mean(axis=0)
        changes = rows - mean
        return self.combine(len(rows), mean, np.linalg.qr(changes, "r") if len(rows) > rows.shape[1] else changes)

    def merge(self, other: "Spectrum") -> "Spectrum":
        return self.combine(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

    def pack(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def unpack(cls, code: bytes) -> "Spectrum":
        numbers = np.frombuffer(code)
        size = int(np.sqrt(len(numbers)) - 1)
        return cls(int(numbers[0]), numbers[1:size + 1], numbers[size + 1:2 * size + 1], numbers[2 * size + 1:].reshape(size, size))


@dataclass
class Whitening:
    """What whitening needs to know about all vectors; components stand by falling variance."""

    n: int
    sums: np.ndarray  # exact, one per dimension
    directions: np.ndarray  # one unit eigenvector of the covariance per column
    variances: np.ndarray
    total_variance: float
    identity_error: float  # the largest entry by which the whitened covariance differs from the identity

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Vectors less the mean; the difference is taken before anything is rounded."""
        whole, rest = self.sums // self.n, self.sums % self.n
        return (rows - whole) - rest / self.n

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _gather(parts: DataFrame, combine) -> bytes | None:
    """Combine the rows (part, code) a few at a time until one is left; ``combine`` takes and gives codes."""

    def some(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [int(rows["part"].min()) // FAN_IN], "code": [combine(rows.sort_values("part")["code"])]})

    parts = stage(parts, "spectra")
    while (count := parts.count()) > 1:
        parts = stage(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(some, "part long, code binary"), "spectra")
    return bytes(parts.first().code) if count else None


def usable_vectors(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """The rows whose vector is neither null nor empty, holds no null, and has the most frequent length; that length."""
    complete = vectors.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull()) & (F.size(column) > 0))
    lengths = complete.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    return complete.where(F.size(column) == size), size


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32, refinements: int = 2) -> Whitening | None:
    """Find the ``components`` directions of greatest variance of all vectors.

    Vectors are arrays of whole numbers (scale and round real ones first), so
    sums and centring are exact.  All vectors of :func:`usable_vectors` count,
    repeated rows each time.  Directions without variance are left out, so equal
    vectors, or a single one, give none.  None if there are no vectors.
    """
    ship_package(vectors.sparkSession)
    rows, size = usable_vectors(vectors.select(F.col(column).cast("array<long>").alias("vector")), "vector")
    if not size:
        return None
    sums = [F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(size)]
    n, *sums = rows.agg(F.count("*"), *sums).first()
    model = Whitening(n, np.array(sums, np.int64), np.eye(size), np.ones(size), 0.0, 0.0)
    whole = model.sums // n

    def spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            # Near the mean, so that no digits are lost.
            near = (_matrix(batch.column(0), size) - whole).astype(float)
            for at in range(0, len(near), FOLD_ROWS):
                spectrum = spectrum.add(near[at:at + FOLD_ROWS])
        if spectrum.n:
            yield _row(spectrum.pack())

    def merge(codes: pd.Series) -> bytes:
        spectrum = Spectrum.empty(size)
        for code in codes:
            spectrum = spectrum.merge(Spectrum.unpack(code))
        return spectrum.pack()

    found = Spectrum.unpack(_gather(rows.mapInArrow(spectra, "part long, code binary"), merge))
    model.directions = np.linalg.qr(found.vectors[:, ::-1])[0]

    def covariance() -> np.ndarray:
        """Covariance of all vectors as the present model whitens them."""
        def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((model.directions.shape[1],) * 2)
            for batch in batches:
                white = model.whiten(_matrix(batch.column(0), size))
                total += white.T @ white
            yield _row(total.tobytes())

        add = lambda codes: sum(np.frombuffer(code) for code in codes).tobytes()
        total = np.frombuffer(_gather(rows.mapInArrow(scatter, "part long, code binary"), add))
        return total.reshape((model.directions.shape[1],) * 2) / n

    for _ in range(refinements):
        model.variances = np.ones(size)
        within = covariance()
        values, turn = np.linalg.eigh((within + within.T) / 2)
        model.directions = np.linalg.qr(model.directions @ turn[:, ::-1])[0]
        model.variances = np.maximum(values[::-1], 0)
    model.total_variance = float(model.variances.sum())
    kept = np.flatnonzero(model.variances > 1e-12 * model.variances[0])[:components]
    model.directions, model.variances = model.directions[:, kept], model.variances[kept]
    if len(kept):
        model.identity_error = float(np.abs(covariance() - np.eye(len(kept))).max())
    return model


def _row(code: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([code], pa.binary())],
                                      ["part", "code"])


def whiten_vectors(vectors: DataFrame, model: Whitening | None, key: str, column: str = "vector") -> DataFrame:
    """Rows (``key``, ``whitened``, ``deviation``) for every usable vector.

    ``whitened`` holds a number per component of the model.  ``deviation`` is
    the exact sum over all dimensions of ``(n * x - S) ** 2``, with the number
    of vectors n and the sum S of the dimension: how far the vector lies from
    the mean.  Unusable vectors (see :func:`usable_vectors`) give no row.
    """
    ship_package(vectors.sparkSession)
    kind = vectors.schema[key].dataType.simpleString()
    rows, size = usable_vectors(vectors.select(F.col(key).alias("key"), F.col(column).cast("array<long>").alias("vector")), "vector")
    if model is None or size != len(model.sums):
        rows, size = rows.limit(0), size or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            matrix = _matrix(batch.column(1), size)
            white = model.whiten(matrix)
            apart = matrix * model.n - model.sums
            if float(np.abs(apart).max()) ** 2 * size < 2**62:
                deviation = (apart * apart).sum(axis=1).tolist()
            else:
                deviation = [sum(x * x for x in row) for row in apart.tolist()]
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                 pa.array(deviation, pa.decimal128(38, 0))], ["key", "whitened", "deviation"])

    return (rows.mapInArrow(run, f"key {kind}, whitened array<double>, deviation decimal(38,0)")
            .withColumnRenamed("key", key))
