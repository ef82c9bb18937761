"""Embedding whitening: leading principal components of vectors, scaled to unit variance.

Components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Each step
multiplies X by a few directions v and its transpose by the results u, in one pass of
Spark tasks over the rows; what they return has the width of a vector, not the length
of the table. Several directions at a time (a block as wide as the number of
components) need fewer passes and also find components that tie. The singular values of the
small bidiagonal matrix of blocks give the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.session import materialize

#: Steps per unit that coordinates are rounded down to, so that sums over any number of vectors are exact.
SCALE = 256
#: A component has converged when its residual is this share of the largest singular value.
TOLERANCE = 1e-13
#: Directions that explain less than this share of the largest deviation are rounding errors, not components.
LEAST_SHARE = 1e-10


@dataclass
class Whitening:
    """Count and coordinate sums of the fitted vectors, components as columns, their variances, and the sum of all variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def usable(vector: str | Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def rounded(vector: str) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def fit_whitening(vectors: DataFrame, vector_col: str = "x", count: int = 4) -> Whitening | None:
    """Mean and up to ``count`` leading components of the distinct vectors, which hold whole numbers.

    All vectors must have the same length. Variances are over the distinct vectors, each
    counted once. There are fewer components if the vectors span fewer dimensions,
    and None comes back for an empty table.
    """
    rows = materialize(vectors.select(F.col(vector_col).alias("x")).distinct())
    first = rows.first()
    if first is None:
        return None
    width = len(first.x)
    total = _summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), width + 1, "bigint")
    n, sums = int(total[-1]), total[:-1]
    mean = sums / n

    def product(directions: np.ndarray) -> np.ndarray:
        """Transposed X times (X times the directions)."""
        part = lambda x: ((x - mean).T @ ((x - mean) @ directions)).ravel()
        return _summed(rows, part, directions.size, "double").reshape(directions.shape)

    found = leading_components(product, width, min(count, width))
    # one more pass gives the variances along the components found, and turns them apart to the last digit
    moments = found.T @ product(found) / n if found.size else np.zeros((0, 0))
    variances, turn = np.linalg.eigh((moments + moments.T) / 2)
    kept = np.argsort(-variances)[: (variances > 0).sum()]
    spread = float(_summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]), 1, "double")[0]) / n
    return Whitening(n, sums, (found @ turn)[:, kept], variances[kept], spread)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """Sum of what ``part`` gives for the rows of each task, added up on the cluster."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch.column("x")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["i", "v"])

    found = rows.mapInArrow(add, f"i bigint, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros(size, np.int64 if kind == "bigint" else np.float64)
    out[found["i"]] = found["v"]
    return out


def matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def leading_components(product: Callable[[np.ndarray], np.ndarray], width: int, count: int, seed: int = 13) -> np.ndarray:
    """The ``count`` leading right singular vectors of a matrix X that is only known by ``product``.

    Each left block u is X times a matrix of ``width`` rows, kept as that matrix: products of
    left blocks then follow from what ``product`` has returned, and the long u are never
    stored. Both sides are orthogonalised against all earlier blocks, twice.
    """
    rng = np.random.default_rng(seed)
    right = np.linalg.qr(rng.standard_normal((width, count)))[0]
    rights, lefts, images = np.zeros((width, 0)), np.zeros((width, 0)), np.zeros((width, 0))
    largest = 0.0
    while True:
        block = right.shape[1]
        rights = np.hstack([rights, right])
        left, image = right, product(right)
        for _ in range(2):
            overlap = lefts.T @ image
            left, image = left - lefts @ overlap, image - images @ overlap
        gram = left.T @ image
        sizes, turn = np.linalg.eigh((gram + gram.T) / 2)
        largest = max(largest, sizes.max(initial=0.0))
        real = sizes > LEAST_SHARE**2 * largest if largest else sizes > 0
        scale = turn[:, real] / np.sqrt(sizes[real])
        lefts, images = np.hstack([lefts, left @ scale]), np.hstack([images, image @ scale])
        # the bidiagonal matrix of blocks: left vectors by X by right vectors
        small = images.T @ rights
        u, deviations, v = np.linalg.svd(small, full_matrices=False)
        rest = images - rights @ small.T
        residuals = np.linalg.norm(rest @ u[:, :count], axis=0)
        if rights.shape[1] == width or (len(deviations) >= count and residuals.max() <= TOLERANCE * deviations[0]):
            solid = deviations[:count] > LEAST_SHARE * deviations.max(initial=0.0)
            return rights @ v[:count].T[:, solid]
        # next directions: what the last left block adds, filled up at random where it adds nothing
        new = np.hstack([rest[:, -int(real.sum()) :] if real.any() else rest[:, :0], rng.standard_normal((width, block)) * 1e-3 * np.sqrt(largest or 1.0)])
        right = _orthogonal(new, rights, min(count, width - rights.shape[1]), np.sqrt(largest))


def _orthogonal(candidates: np.ndarray, basis: np.ndarray, count: int, largest: float) -> np.ndarray:
    """The first ``count`` independent unit vectors that the candidates add to an orthonormal basis."""
    found = basis
    for c in candidates.T:
        size = np.linalg.norm(c)
        if size <= TOLERANCE * largest:
            continue
        c = c / size
        for _ in range(3):
            c = c - found @ (found.T @ c)
            size = np.linalg.norm(c)
            if size < 1e-8:
                break
            c = c / size
        else:
            found = np.column_stack([found, c])
        if found.shape[1] == basis.shape[1] + count:
            break
    return found[:, basis.shape[1] :]


def whiten(vectors: DataFrame, count: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Coordinates of every vector along the leading components, each of mean 0 and variance 1.

    Vectors that are NULL, empty, of another length than most or hold NULL or non-finite
    entries are left out. Entries are rounded down to steps of 1/256, and each distinct vector
    counts once in the fit. Returns one row per vector and component: id, ``component`` (from 1,
    by falling variance), ``n`` distinct vectors, ``deviation`` (sum of squares of n times the vector minus
    the sums, exact; NULL where it exceeds a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``: how far the covariance of the whitened
    values is from the identity, measured on them. Repeated rows are kept. Vectors that span
    fewer dimensions have fewer components; if all are equal there are no rows.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {kind}, component int, n bigint, deviation bigint, whitened double, explained double"
    rows = materialize(vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), rounded(vector_col).alias("x")))
    width = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("x") == (width.width if width else 0))
    fit = fit_whitening(rows, "x", count)
    if fit is None:
        return vectors.sparkSession.createDataFrame([], f"{schema}, identity_error double")
    k = len(fit.variances)

    def project(x: np.ndarray) -> np.ndarray:
        return (x - fit.sums / fit.n) @ fit.components / np.sqrt(fit.variances)

    moments = lambda x: np.concatenate([(y := project(x)).sum(axis=0), (y.T @ y).ravel()])
    total = _summed(materialize(rows.select("x").distinct()), moments, k + k * k, "double") / fit.n
    error = float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max()) if k else 0.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and k:
                x = matrix(batch.column("x"))
                each = pa.array(np.repeat(np.arange(len(x)), k))
                tiled = lambda values: pa.array(np.tile(values, len(x)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(each), tiled(np.arange(1, k + 1, dtype=np.int32)), tiled(np.full(k, fit.n)), _deviations(x, fit).take(each), pa.array(project(x).ravel()), tiled(fit.variances / fit.total)],
                    [id_col, "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(apply, schema).withColumn("identity_error", F.lit(error))


def _deviations(x: np.ndarray, fit: Whitening) -> pa.Array:
    """Exact sums of squares, in whole numbers of any size where a long could overflow."""
    most = float(fit.n) * np.abs(x).max() + np.abs(fit.sums).max()
    if most**2 * x.shape[1] < 2.0**62:
        return pa.array(((fit.n * x - fit.sums) ** 2).sum(axis=1))
    exact = ((fit.n * x.astype(object) - fit.sums.astype(object)) ** 2).sum(axis=1)
    return pa.array([int(d) if d < 2**63 else None for d in exact], pa.int64())
