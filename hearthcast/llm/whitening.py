"""Whitens embedding vectors along the main directions of their covariance.

The directions are found by Chebyshev-filtered subspace iteration. A block of
trial directions goes through a polynomial of the covariance that damps its
smaller eigenvalues; QR and a Rayleigh-Ritz step then turn the block towards the
leading eigenvectors. The covariance itself is never built: each step of the
polynomial is a pass over the centred vectors in Spark, whose tasks return
sums of one block's size. Rounds end when the residuals are at rounding level
and a fresh random direction, filtered alike, has brought up no larger eigenvalue.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches
from hearthcast.session import checkpoint_dir

#: Vectors stored in one row of the working table.
PACKED = 64

#: Sums of more tasks than this are added up in tasks before the driver gets them.
DIRECT_SUMS = 64


@dataclass(frozen=True)
class Whitening:
    """The fitted transformation and what it rests on.

    ``pivot`` is one of the ``n`` vectors and ``offset`` the sum of all vectors'
    differences from it, which is exact for whole numbers. ``directions`` has a
    column per component, ``eigenvalues`` falls, ``trace`` is the total
    variance. ``identity_error`` is the largest difference between the covariance
    of the whitened vectors and the identity matrix.
    """

    n: int
    pivot: np.ndarray
    offset: np.ndarray
    trace: float
    eigenvalues: np.ndarray
    directions: np.ndarray
    passes: int = 0
    identity_error: float = 0.0

    def apply(self, differences: np.ndarray) -> np.ndarray:
        """Whitened values of vectors given as differences from ``pivot``."""
        return (differences - self.offset / self.n) @ self.directions / np.sqrt(self.eigenvalues)


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < math.inf, F.lit(False)))
    return vectors.where((F.size(vector_col) > 0) & finite)


def _least_eigenvalue(apply: Callable, size: int, rng: np.random.Generator, steps: int = 8) -> float:
    """A lower estimate of the smallest eigenvalue, by a short Lanczos run."""
    basis = np.zeros((size, 0))
    new, diagonal, beside = rng.standard_normal(size), [], []
    for _ in range(min(steps, size)):
        basis = np.column_stack((basis, new / np.linalg.norm(new)))
        new = apply(basis[:, -1:])[:, 0]
        diagonal.append(basis[:, -1] @ new)
        for _ in range(2):
            new = new - basis @ (basis.T @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def _filtered(apply: Callable, block: np.ndarray, applied: np.ndarray, low: float, values: np.ndarray, degree: int):
    """The Chebyshev polynomial that stays within 1 between ``low`` and the last but one of ``values``, times ``block``.

    Values are scaled by the polynomial's own growth at the first eigenvalue. The degree
    is cut where that growth would bury the directions of smaller eigenvalues in rounding errors.
    """
    # The last value may be that of a fresh direction, which tells nothing yet.
    high = values[-2] if len(values) > 1 else values[-1]
    low = min(low, high - (values[0] - high) / 64)
    if values[0] - low <= 1e-13 * values[0]:
        return applied  # all eigenvalues are equal but for rounding: nothing to tell apart
    centre, half = (high + low) / 2, (high - low) / 2
    top = (values[0] - centre) / half
    degree = max(2, min(degree, int(18 / max(math.acosh(max(top, 1.0)), 1e-3))))
    scale = 1 / top
    before, now = block, (applied - centre * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 * top - scale)
        before, now = now, (apply(now) - centre * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def leading_eigenpairs(
    apply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, extra: int = 16, degree: int = 10, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors of a positive semidefinite matrix.

    ``apply`` multiplies the matrix by a block. ``extra`` more directions keep the last wanted
    ones apart from the rest. A matrix no larger than the block is solved in one step.
    """
    rng = np.random.default_rng(7)
    width, wanted = min(size, wanted + extra), min(size, wanted)
    block = np.linalg.qr(rng.standard_normal((size, width)))[0]
    low, last, settled = None, math.inf, None
    for _ in range(rounds):
        applied = apply(block)
        inner = block.T @ applied
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, applied = block @ turn, applied @ turn
        if width == size or values[0] <= 0:
            return values[:wanted], block[:, :wanted]
        residual = np.linalg.norm(applied - block * values, axis=0)[:wanted].max() / values[0]
        same = settled is not None and np.abs(values[:wanted] - settled).max() <= 1e-12 * values[0]
        if same and (residual <= 1e-14 or (residual <= 1e-11 and residual > last / 4)):
            return values[:wanted], block[:, :wanted]
        last, settled = residual, values[:wanted]
        if values[-1] <= 1e-12 * values[0]:
            filtered = applied  # nothing to damp: one product already spans all directions with variance
        else:
            low = _least_eigenvalue(apply, size, rng) if low is None else low
            filtered = _filtered(apply, block, applied, low, values, degree)
        # A fresh direction in place of the last one would bring up an eigenvector that the block has missed.
        block = np.linalg.qr(np.column_stack((filtered[:, :-1], rng.standard_normal(size))))[0]
    raise RuntimeError(f"no {wanted} eigenvectors within {rounds} rounds; the last residual was {last:.1e}")


def _sum_over(packed: DataFrame, tasks: int, size: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function`` over all packed vectors, given to it as matrices with a row per vector."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column(0):
                total = total + np.frombuffer(block.as_buffer())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                joined = np.concatenate([np.frombuffer(block.as_buffer()) for block in batch.column(0)])
                total = total + function(joined.reshape(-1, size))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    sums = packed.mapInArrow(run, "total binary")
    if tasks > DIRECT_SUMS:
        sums = sums.repartition(math.isqrt(tasks)).mapInArrow(add, "total binary")
    return sum(np.frombuffer(r[0]) for r in sums.collect())


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 32) -> Whitening | None:
    """Fit up to ``components`` components on all usable vectors; None if there are none.

    Where lengths differ, vectors of the most frequent length count, of the longest such length if several are. Components
    without variance are left out, so equal vectors have none. The driver holds a few matrices of
    vector length by ``components``; the vectors stay in a working table in the shared checkpoint folder.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors.select(F.col(vector_col).cast("array<double>").alias("vector")), "vector")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths
    rows = rows.where(F.size("vector") == size)
    pivot = np.array(rows.first()[0])

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).flatten().to_numpy().reshape(-1, size) - pivot
        blocks = [values[i : i + PACKED].tobytes() for i in range(0, len(values), PACKED)]
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], ["vectors"])

    folder = f"{checkpoint_dir(spark)}/whitening-{uuid4().hex}"
    map_batches(rows, pack, "vectors binary").write.parquet(folder)
    packed = spark.read.parquet(folder)
    tasks = packed.select(F.spark_partition_id().alias("task")).agg(F.max("task")).first()[0] + 1

    offset = _sum_over(packed, tasks, size, lambda x: x.sum(axis=0))
    shift, passes = offset / n, [1]

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - shift
            return (centred.T @ (centred @ block)).ravel()

        passes[0] += 1
        return _sum_over(packed, tasks, size, product).reshape(block.shape) / n

    trace = float(_sum_over(packed, tasks, size, lambda x: np.array([np.square(x - shift).sum()]))[0]) / n
    values, directions = leading_eigenpairs(covariance_times, size, components)
    varied = values > 1e-12 * max(trace, 1e-300)
    fitted = Whitening(n, pivot, offset, trace, values[varied], directions[:, varied], passes[0] + 2)
    if not varied.any():
        return fitted

    def moments(x: np.ndarray) -> np.ndarray:
        z = fitted.apply(x)
        return np.concatenate((z.sum(axis=0), (z.T @ z).ravel()))

    total, k = _sum_over(packed, tasks, size, moments) / n, int(varied.sum())
    spread = total[k:].reshape(k, k) - np.outer(total[:k], total[:k])
    return Whitening(**{**vars(fitted), "identity_error": float(np.abs(spread - np.eye(k)).max())})


def whiten(vectors: DataFrame, model: Whitening, id_col: str, vector_col: str) -> DataFrame:
    """``id_col``, ``vector_col`` and ``whitened`` (a value per component) of each usable vector of the fitted length."""
    rows = usable_vectors(vectors.select(id_col, vector_col), vector_col).where(F.size(vector_col) == len(model.pivot))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        white = model.apply(values - model.pivot)
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
        return pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return map_batches(rows, run, f"{schema}, whitened array<double>")
