"""Whitening of embedding vectors onto their principal components.

The covariance V of the vectors is never gathered: a pass over the centred vectors X multiplies it
with a narrow block Q, as XᵀXQ / n. Chebyshev-filtered subspace iteration needs nothing else. Each
turn applies a Chebyshev polynomial of V to the block, which stays small over the unwanted part of the
spectrum and grows steeply beyond it, orthonormalizes the block (QR) and finds the best eigenvectors
within it (Rayleigh-Ritz). It ends when the residuals certify them.

Vectors are measured in whole steps of 1/64, so that sums, means and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.common import durable, read

STEPS = 64
#: Added to every step count, which leaves the centred values as they are.
OFFSET = 1_000_000
#: Step counts beyond this (entries beyond 17 thousand million) count as this.
MOST = 2**40
_LIMB = 20


@dataclass
class Components:
    """Unit eigenvectors of the covariance (columns), their eigenvalues, and what the centring needs."""

    n: int
    whole: np.ndarray  # the mean of each dimension in steps, rounded down
    rest: np.ndarray  # n times what the rounding left out
    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float = 0.0


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows whose vector is there and holds finite numbers only.

    If lengths differ, the vectors of the commonest length count (the longest of equally common ones).
    """
    finite = lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x)
    vector = F.col(f"`{column}`")
    found = rows.select("vec_id", vector.alias("vector")).where((F.size(vector) > 0) & F.forall(vector, finite))
    found = durable(found)
    length = F.size("vector")
    most = found.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(length == (most["length"] if most else 0))


def _steps(column: pa.Array) -> np.ndarray:
    """A row of whole steps for each vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(STEPS * flat), -MOST, MOST).astype(np.int64).reshape(len(column), -1)


def _summed(rows: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray | None:
    """The sum of ``partial(steps)`` over all rows: added up in each task, then in a few, then here."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = partial(_steps(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.frombuffer(x, kind) for batch in batches for x in batch.column(0).to_pylist()]
        if parts:
            yield pa.RecordBatch.from_pydict({"total": [np.sum(parts, axis=0).tobytes()]})

    parts = rows.select("vector").mapInArrow(add, "total binary")
    few = max(1, int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)
    found = parts.repartition(few).mapInArrow(merge, "total binary").collect()
    return np.sum([np.frombuffer(r.total, kind) for r in found], axis=0) if found else None


def _centred(steps: np.ndarray, n: int, whole: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Steps less their mean; the whole part is taken off exactly."""
    return (steps - whole) - rest / n


def _means(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray] | None:
    """Count, and each dimension's mean as whole steps and the rest times the count."""
    limbs = lambda x: np.concatenate([[len(x)], (x >> _LIMB).sum(axis=0), (x & ((1 << _LIMB) - 1)).sum(axis=0)])
    found = _summed(rows, limbs, np.int64)
    if found is None:
        return None
    n, (high, low) = int(found[0]), found[1:].reshape(2, -1)
    sums = [(int(h) << _LIMB) + int(x) for h, x in zip(high, low)]
    return n, np.array([s // n for s in sums]), np.array([s % n for s in sums])


def _edges(product: Callable[[np.ndarray], np.ndarray], dims: int, steps: int = 10) -> float:
    """About the least eigenvalue, from a few Lanczos steps."""
    basis = [np.random.default_rng(1).normal(size=dims)]
    basis[0] /= np.linalg.norm(basis[0])
    images = []
    for _ in range(min(steps, dims)):
        images.append(product(basis[-1][:, None])[:, 0])
        left = images[-1].copy()
        for _ in range(2):
            left -= np.array(basis).T @ (np.array(basis) @ left)
        if (size := np.linalg.norm(left)) <= 1e-10 * np.linalg.norm(images[-1]) or len(basis) == dims:
            size = 0.0
            break
        basis.append(left / size)
    basis = np.array(basis[: len(images)])
    values, vectors = np.linalg.eigh((basis @ np.array(images).T + np.array(images) @ basis.T) / 2)
    return max(0.0, values[0] - size * abs(vectors[-1, 0]))


def principal_components(rows: DataFrame, most: int = 32, degree: int = 10, tolerance: float = 1e-13, turns: int = 200) -> Components | None:
    """The eigenvectors with the largest eigenvalues, at most ``most``, for rows from :func:`usable_vectors`.

    Directions in which the vectors do not vary (an eigenvalue of no more than rounding) have no unit
    variance to scale to and are left out. Returns None without rows. Vectors are certified when each residual
    |Vq - eq| is within ``tolerance`` of its eigenvalue e, or when more turns don't lower it and it is within a
    thousand times that of the largest one, where rounding ends; RuntimeError after ``turns`` turns without either.
    """
    means = _means(rows)
    if means is None:
        return None
    n, whole, rest = means
    dims = len(whole)

    def spread(x: np.ndarray) -> np.ndarray:
        return np.square(_centred(x, n, whole, rest)).sum(axis=0)

    def product(block: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            x = _centred(x, n, whole, rest)
            return x.T @ (x @ block)

        return _summed(rows, partial, np.float64).reshape(block.shape) / n

    trace = float(_summed(rows, spread, np.float64).sum() / n)
    most, width = min(most, dims), min(dims, most + max(most // 2, 8))
    none = Components(n, whole, rest, np.zeros((dims, 0)), np.zeros(0), trace)
    if trace == 0:
        return none
    low = _edges(product, dims) if width < dims else 0.0
    block = np.linalg.qr(np.random.default_rng(2).normal(size=(dims, width)))[0]
    best = np.inf
    for _ in range(turns):
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        wanted = values[:most] > 1e-12 * trace
        left = np.linalg.norm(image[:, :most] - block[:, :most] * values[:most], axis=0)[wanted]
        error = (left / values[:most][wanted]).max()
        if error <= tolerance or left.max() <= 1000 * tolerance * values[0] and error > 0.9 * best:
            break
        best = min(best, error)
        block = _filtered(product, block, image, low, values, most, degree)
    else:
        raise RuntimeError(f"eigenvectors not certified after {turns} turns: residual {error:.1e}")
    vectors, values = block[:, :most][:, wanted], values[:most][wanted]
    vectors = vectors * np.where(np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], 0) < 0, -1, 1)
    found = Components(n, whole, rest, vectors, values, trace)
    if len(values):
        scaled = vectors / np.sqrt(values)
        found.identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    return found


def _filtered(product: Callable, block: np.ndarray, image: np.ndarray, low: float, values: np.ndarray, most: int, degree: int) -> np.ndarray:
    """The Chebyshev polynomial of V that damps ``low`` to the least value in the block, times the block; orthonormal.

    ``image`` is V times the block. The degree is lowered where the largest eigenvalue would drown the others.
    """
    high, top = values[-1], values[0]
    half, middle = (high - low) / 2, (high + low) / 2
    if half <= 1e-9 * top:  # nothing but one value is left to damp
        return np.linalg.qr(image - middle * block)[0]
    grows = lambda x: np.arccosh(max(1.0, (x - middle) / half))
    degree = int(np.clip(18 / max(grows(top) - grows(values[most - 1]), 1e-9), 1, degree))
    first = scale = half / (top - middle)
    before, now = block, (image - middle * block) * (scale / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (product(now) - middle * now) * (2 * following / half) - scale * following * before
        scale = following
    return np.linalg.qr(now)[0]


def whiten(rows: DataFrame, found: Components) -> DataFrame:
    """A row for each vector and component: the vector's part along it, scaled to unit variance.

    Also the squared distance of n times the vector from the sum of all (``deviation``, exact; null beyond 64 bits),
    the component's share of the variance, and how far the scaled parts' covariance is from the identity.
    """
    scaled, k = found.vectors / np.sqrt(found.values), len(found.values)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            steps = _steps(batch.column("vector"))
            parts = _centred(steps, found.n, found.whole, found.rest) @ scaled
            apart = found.n * (steps - found.whole) - found.rest
            with np.errstate(over="ignore"):
                exact, about = np.square(apart).sum(axis=1), np.square(found.n * (steps - found.whole).astype(np.float64)).sum(axis=1)
            rows_of = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(rows_of)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(len(rows_of), found.n)),
                    pa.array(exact[rows_of], mask=(about > 9.2e18)[rows_of]),
                    pa.array(parts.ravel()),
                    pa.array(np.tile(found.values / found.trace, len(batch))),
                    pa.array(np.full(len(rows_of), found.identity_error)),
                ],
                schema=pa.schema([("vec_id", pa.int64()), ("component", pa.int32()), ("n", pa.int64()), ("deviation", pa.int64()),
                                  ("whitened", pa.float64()), ("explained", pa.float64()), ("identity_error", pa.float64())]),
            )

    return rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` on the 32 strongest components, scaled to unit variance."""
    rows = usable_vectors(read(spark, tables_dir, "embeddings"))
    found = principal_components(rows)
    if found is None:
        found = Components(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    return whiten(rows, found)
