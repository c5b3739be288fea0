"""Whitening of embeddings: project them on their leading principal components and scale these to unit variance.

The covariance matrix is never formed.  Chebyshev-filtered subspace iteration needs
only products of it with a thin block of vectors, and each of these is one pass over
the centred rows on the executors.  A polynomial recurrence over such passes damps the
part of the spectrum that is not wanted; a QR factorisation and a Rayleigh-Ritz step on
the driver, both of the block's size, then give the components, until their residuals
certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audra.session import cut_lineage
from audra.sources.tables import read_table

COMPONENTS = 8
BLOCK = 4  # vectors iterated for each wanted component; more of them converge faster
DEGREE = 10
BOUND_STEPS = 8
# The filter may stretch the largest component by so much before it drowns the others.
STRETCH = 1e8
# Residual of a certified component, as a share of the largest variance.
TOLERANCE = 1e-13
MOST_ROUNDS = 60


class Whitening(NamedTuple):
    """Rows and their sums per dimension, total variance, and unit components (columns) by falling variance."""

    count: int
    sums: np.ndarray
    total: float
    components: np.ndarray
    variances: np.ndarray


def matrix_of(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over_rows(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum of ``part`` (a matrix of ``shape``) over all blocks of rows of the only column of ``vectors``, added up on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(matrix_of(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(shape[0], dtype=np.int32)), *map(pa.array, total.T.copy())], ["line", *names])

    names = [f"c{k}" for k in range(shape[1])]
    lines = vectors.mapInArrow(add, ", ".join(["line int", *(f"{n} double" for n in names)])).groupBy("line").agg(*(F.sum(n) for n in names))
    out = np.zeros(shape)
    for line in lines.collect():  # as many as the block has, whatever the number of rows
        out[line[0]] = line[1:]
    return out


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Leading principal components of all ``vectors``, whose only column has arrays of finite numbers of one length.

    Components without variance are left out, so there may be fewer than asked for,
    or none.  Of components of equal variance any basis may come out.
    """
    size = vectors.select(F.size(vectors.columns[0])).first()
    dimensions = size[0] if size else 0
    if not dimensions:
        return Whitening(vectors.count(), np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0))
    sums = sum_over_rows(vectors, lambda x: np.column_stack([x.sum(axis=0), np.full(dimensions, len(x))]), (dimensions, 2))
    count, sums = int(sums[0, 1]), sums[:, 0]
    mean = sums / count
    total = sum_over_rows(vectors, lambda x: ((x - mean) ** 2).sum(keepdims=True), (1, 1))[0, 0] / count

    def times(block: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``block``."""

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return sum_over_rows(vectors, part, block.shape) / count

    width = min(dimensions, BLOCK * components)
    least = least_variance(times, dimensions) if width < dimensions else 0.0
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, width)))[0]
    worst = np.inf
    for _ in range(MOST_ROUNDS):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residuals = np.linalg.norm(image - block * values, axis=0)[:components]
        before, worst = worst, residuals.max()
        # Rounding ends the fall of the residuals; whole spaces need no filter.
        if worst <= TOLERANCE * max(values[0], 0) or width == dimensions or worst < 1e-11 * values[0] and worst > before / 2:
            break
        block = np.linalg.qr(damp(times, block, image, values, least))[0]
    else:
        raise RuntimeError(f"components did not converge: residual {worst:.3g} of variance {values[0]:.3g}")
    wanted = np.arange(len(values)) < components
    wanted &= values > 1e-12 * max(total, 0)
    return Whitening(count, sums, total, block[:, wanted], values[wanted])


def least_variance(times: Callable[[np.ndarray], np.ndarray], dimensions: int) -> float:
    """A lower bound of the covariance's spectrum, by a few Lanczos steps."""
    now = np.random.default_rng(1).standard_normal((dimensions, 1))
    now, before, beta, alphas, betas = now / np.linalg.norm(now), 0 * now, 0.0, [], []
    for _ in range(min(BOUND_STEPS, dimensions)):
        image = times(now) - beta * before
        alphas.append((now.T @ image).item())
        image -= alphas[-1] * now
        beta = np.linalg.norm(image)
        betas.append(beta)
        if beta <= 1e-12 * abs(alphas[0]):
            break
        before, now = now, image / beta
    inner = np.diag(alphas) + np.diag(betas[:-1], 1) + np.diag(betas[:-1], -1)
    return max(0.0, np.linalg.eigvalsh(inner)[0] - betas[-1])


def damp(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, image: np.ndarray, values: np.ndarray, least: float) -> np.ndarray:
    """Chebyshev polynomial of the covariance on ``block``, small on variances from ``least`` to the block's least; ``image`` is the first product."""
    least = min(least, values[-1])
    half, middle = max(values[-1] - least, 1e-6 * values[0]) / 2, (values[-1] + least) / 2
    at = (values[0] - middle) / half
    degree = int(np.clip(np.log(STRETCH) / np.log(at + np.sqrt(max(at * at - 1, 0)) + 1e-9), 1, DEGREE))
    before, now = block, (image - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - middle * now) / half - before
    return now


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened``: each vector's centred projections on the components, scaled to unit variance."""
    mean, scaled = model.sums / max(model.count, 1), model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = (matrix_of(batch.column(column)) - mean) @ scaled
            ends = pa.array(np.arange(len(out) + 1, dtype=np.int32) * scaled.shape[1])
            yield batch.append_column("whitened", pa.ListArray.from_arrays(ends, pa.array(out.ravel())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(project, f"{fields}, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry by which the covariance of a column of whitened vectors departs from the identity."""
    if not components:
        return 0.0
    sums = sum_over_rows(whitened, lambda w: np.column_stack([w.T @ w, w.sum(axis=0), np.full(components, len(w))]), (components, components + 2))
    mean, count = sums[:, -2] / sums[0, -1], sums[0, -1]
    return float(np.abs(sums[:, :components] / count - np.outer(mean, mean) - np.eye(components)).max())


def finite_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite numbers, at least one, and the commonest length (of equally common ones the longest)."""
    unusable = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    rows = rows.filter(F.col(column).isNotNull() & (F.size(column) > 0) & ~F.exists(column, unusable))
    length = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(column) == (length.length if length else 0))


def deviation(vector: str, model: Whitening) -> Column:
    """Sum over dimensions of the squared distance to the mean, times the squared number of rows: an exact integer for integer vectors, null beyond a long."""
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    apart = F.zip_with(vector, sums, lambda x, s: x * F.lit(model.count) - s)
    square = F.transform(apart, lambda x: F.try_multiply(x, x))
    return F.aggregate(square, F.lit(0).cast("long"), lambda total, x: F.try_add(total, x))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every usable embedding, one row each, with how well the whole table is whitened.

    Entries are rounded down to multiples of 1/1024 and shifted to positive integers, so that sums over the table are exact.
    """
    rows = finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = cut_lineage(rows.select("vec_id", steps.alias("steps")))
    model = fit_whitening(rows.select("steps"))
    done = cut_lineage(whiten(rows.withColumn("deviation", deviation("steps", model)), "steps", model).drop("steps"))
    error = identity_error(done.select("whitened"), len(model.variances))
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    parts = done.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
