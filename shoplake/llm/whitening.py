"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever building it.  A pass over the vectors
multiplies the covariance with a thin matrix: every task centres its rows, multiplies them with the matrix
and back, and only these small products are summed.

1. A few Lanczos steps find where the spectrum begins.
2. A Chebyshev polynomial of the covariance, applied by its recurrence with one pass for each degree, damps all directions
   from there up to the smallest value that the subspace holds, and lets the leading ones grow.
3. QR makes the subspace orthonormal again, and Rayleigh-Ritz gives its best eigenpairs.
4. This goes on until every wanted pair fits the covariance up to ``RESIDUAL`` of the largest eigenvalue.

Vectors that are null, hold null or non-finite entries, or are not as long as most others are left out.  Directions
without any spread have no component.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPONENTS = 8
#: Directions that the subspace has beside the wanted ones.
SPARE = 16
LANCZOS_STEPS = 8
#: The highest degree of a filter, and how much more it may lift the largest eigenvalue than damped ones.
DEGREE, LIFT = 10, 1e7
RESIDUAL = 1e-12
#: Filters after which the search counts as failed.
ROUNDS = 200


class Components(NamedTuple):
    n: int
    #: Exact per-dimension sums for whole numbers.
    sums: np.ndarray
    values: np.ndarray
    #: One unit eigenvector in each column.
    vectors: np.ndarray
    #: Sum of all eigenvalues.
    trace: float


def finite(vector: str) -> Column:
    """True for a vector without null, infinite and not-a-number entries."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))), F.lit(False))


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors are finite and as long as most others."""
    rows = rows.filter(finite(vector))
    lengths = rows.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(vector) == (lengths.length if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum of ``measure`` over the matrices of all batches; each task sends one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch[0])) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(total.size, dtype=np.int32)), "value": pa.array(total.ravel())})

    out = np.zeros(math.prod(shape), np.int64 if kind == "long" else np.float64)
    for at, value in rows.select(vector).mapInArrow(add, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect():
        out[at] = value
    return out.reshape(shape)


def _spectrum_begin(apply: Callable[[np.ndarray], np.ndarray], size: int, draw: np.random.Generator) -> float:
    """A value that hardly any eigenvalue lies below, by Lanczos steps from a random vector."""
    basis = [np.linalg.qr(draw.standard_normal((size, 1)))[0]]
    along, across = [], []
    for _ in range(min(LANCZOS_STEPS, size)):
        new = apply(basis[-1])
        along.append(float((basis[-1] * new).sum()))
        for q in (*basis, *basis):
            new = new - q * (q * new).sum()
        across.append(float(np.linalg.norm(new)))
        if across[-1] <= 1e-12 * abs(along[0]):
            break
        basis.append(new / across[-1])
    low = np.linalg.eigvalsh(np.diag(along) + np.diag(across[:-1][:len(along) - 1], 1) + np.diag(across[:-1][:len(along) - 1], -1))[0]
    return max(0.0, float(low) - across[-1])


def _filtered(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, applied: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small from ``low`` to ``high``, times ``block``."""
    centre, half = (high + low) / 2, max((high - low) / 2, 1e-3 * high)
    growth = math.acosh(max((top - centre) / half, 1.0 + 1e-9))
    degree = int(min(DEGREE, max(1, math.log(2 * LIFT) / growth)))
    before, now = block, (applied - centre * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) - centre * now) / half - before
    return now


def fit(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Components:
    """The leading eigenpairs of the covariance of ``vector`` over all ``rows``, which must be ``usable``.

    Every step reads ``rows`` again, so they should be a written table.
    """
    first = rows.select(F.size(vector).alias("size")).first()
    size = first.size if first else 0
    exact = "long" if rows.schema[vector].dataType.elementType.typeName() in ("long", "integer", "short", "byte") else "double"
    n = rows.count()
    sums = _total(rows, vector, lambda x: x.sum(0, dtype=np.int64 if exact == "long" else np.float64), (size,), exact)
    if not size:
        return Components(n, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    mean = sums / n

    def apply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ block)
        return _total(rows, vector, product, block.shape) / n

    trace = float(_total(rows, vector, lambda x: np.square(x - mean).sum(0), (size,)).sum()) / n
    if not trace:
        return Components(n, sums, np.zeros(0), np.zeros((size, 0)), 0.0)
    draw = np.random.Generator(np.random.PCG64(31))
    low = _spectrum_begin(apply, size, draw)
    block = np.linalg.qr(draw.standard_normal((size, min(size, components + SPARE))))[0]
    wanted = min(components, size)
    for _ in range(ROUNDS):
        applied = apply(block)
        small = block.T @ applied
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, applied = block @ turn, applied @ turn
        error = np.linalg.norm(applied - block * values, axis=0)[:wanted]
        if (error <= RESIDUAL * values[0]).all():
            kept = values[:wanted] > 1e-10 * values[0]
            return Components(n, sums, values[:wanted][kept], block[:, :wanted][:, kept], trace)
        block = np.linalg.qr(_filtered(apply, block, applied, min(low, values[-1]), values[-1], values[0]))[0]
    raise ArithmeticError(f"no certified components after {ROUNDS} filters; the largest residual is {error.max():.3g}")


def identity_error(rows: DataFrame, vector: str, found: Components) -> float:
    """How far the covariance of the whitened rows is from the identity: its largest deviation."""
    k = len(found.values)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        white = whitened(x, found)
        return np.vstack([white.sum(0), white.T @ white])
    sums = _total(rows, vector, moments, (k + 1, k)) / found.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(k)).max())


def whitened(x: np.ndarray, found: Components) -> np.ndarray:
    """Rows projected on the components and divided by the spread along them."""
    return (x - found.sums / found.n) @ found.vectors / np.sqrt(found.values)


def whiten(rows: DataFrame, vector: str, found: Components) -> DataFrame:
    """All columns of ``rows`` as struct ``row``, and ``whitened``, one value for each component."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = whitened(_matrix(batch["vector"]), found)
                border = (np.arange(len(white) + 1) * white.shape[1]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"row": batch["row"], "whitened": pa.ListArray.from_arrays(border, pa.array(white.ravel()))})

    rows = rows.select(F.struct("*").alias("row"), F.col(vector).alias("vector"))
    return rows.mapInArrow(project, f"row {rows.schema['row'].dataType.simpleString()}, whitened array<double>")
