"""Whiten embeddings along the strongest components of their covariance.

The covariance is never formed. A block Jacobi-Davidson iteration needs only its products with
a few columns, and each product is one Spark job over the centred vectors: tasks return sums
of the columns' size, which Spark adds up. Per round the search space gives approximate
components (Rayleigh-Ritz), finished ones are locked, and the others' corrections come from a
projected equation that MINRES solves for all columns at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import Scratch
from airtally.settings import table_path

#: Vector entries become whole numbers: floor(64 c) + 1000000.
SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this size would not leave room for exact sums.
LARGEST_ENTRY = 2.0**31

COMPONENTS = 16
#: MINRES steps for one correction, and the reduction of the residual that ends them early.
INNER_STEPS, INNER_REDUCTION = 8, 0.01
#: Widths of the search space, in blocks of components, at which it restarts.
SEARCH_BLOCKS = 8

#: So many tasks' sums are added up by one task.
MOST_SUMS = 256

Product = Callable[[np.ndarray], np.ndarray]

WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def as_matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """An array column without nulls as one row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def whole_numbers(vector: str = "embedding") -> Column:
    """The vector in whole numbers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + SHIFT)


def is_finite(vector: str = "embedding") -> Column:
    """Whether the vector has entries and all of them are numbers."""
    inside = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST_ENTRY))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & inside


class CentredVectors:
    """Distinct whole-number vectors of one dimension, stored in blocks, and sums over them."""

    def __init__(self, scratch: Scratch, vectors: DataFrame, dimension: int) -> None:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    data = as_matrix(batch.column("x"), dimension).astype(np.int64).tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["data"])

        self.dimension = dimension
        self.blocks = scratch.store(vectors.distinct().mapInArrow(pack, "data binary"), f"vectors-{dimension}")
        # One sum for each task, added up in one go or, from many tasks, in two.
        tasks = self.blocks.rdd.getNumPartitions()
        self.levels = [1] if tasks <= MOST_SUMS else [math.isqrt(tasks), 1]
        self.n, self.near, self.rest = 1, np.zeros(dimension, np.int64), np.zeros(dimension, np.int64)
        sums = self._total(lambda x: np.concatenate(([len(x)], x.sum(axis=0))), np.int64)
        # Vectors count from a whole number near their mean, so that n * x - sums stays small and exact.
        self.n = int(sums[0])
        self.near = sums[1:] // self.n
        self.rest = sums[1:] - self.n * self.near

    def deviations(self) -> Callable[[np.ndarray], np.ndarray]:
        """Function from vectors to ``n`` times their distance from the mean, exactly."""
        n, near, rest = self.n, self.near, self.rest
        return lambda x: n * (x - near) - rest

    def _total(self, of: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
        dimension = self.dimension

        def added(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
            total = None
            for part in parts:
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["data"])

        def arrays(batches: Iterator[pa.RecordBatch], dtype: type) -> Iterator[np.ndarray]:
            return (np.frombuffer(data.as_buffer(), dtype) for batch in batches for data in batch.column("data"))

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return added(of(x.reshape(-1, dimension)).ravel() for x in arrays(batches, np.int64))

        def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return added(arrays(batches, kind))

        sums = self.blocks.mapInArrow(partial, "data binary")
        for groups in self.levels:
            sums = sums.repartition(groups).mapInArrow(combine, "data binary")
        return np.frombuffer(sums.first()["data"], kind)

    def total(self, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Mean over all vectors of what ``of`` sums up for some centred ones."""
        deviations, n = self.deviations(), self.n
        return self._total(lambda x: of(deviations(x) / n), np.float64) / n

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        """The covariance multiplied by ``columns``."""
        return self.total(lambda centred: centred.T @ (centred @ columns)).reshape(columns.shape)


def minres(product: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Approximate solutions of a symmetric system for every column of ``right``; one product a step."""
    size = np.linalg.norm(right, axis=0)
    going = size > 0
    solution, v_old, w_old, w = (np.zeros_like(right) for _ in range(4))
    v = np.divide(right, size, out=np.zeros_like(right), where=going)
    beta, left = size.copy(), size.copy()
    cos_old, cos, sin_old, sin = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    for _ in range(steps):
        ahead = product(v)
        alpha = np.sum(v * ahead, axis=0)
        ahead = ahead - alpha * v - beta * v_old
        beta_next = np.linalg.norm(ahead, axis=0)
        delta = cos * alpha - cos_old * sin * beta
        pivot = np.hypot(delta, beta_next)
        going &= pivot > 0
        pivot = np.where(going, pivot, 1)
        w_old, w = w, (v - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / pivot
        cos_old, cos, sin_old, sin = cos, delta / pivot, sin, beta_next / pivot
        solution += np.where(going, cos * left, 0) * w
        left = -sin * left
        going &= (beta_next > 1e-14 * np.abs(alpha)) & (np.abs(left) > reduction * size)
        if not going.any():
            break
        v_old, v = v, np.divide(ahead, beta_next, out=np.zeros_like(ahead), where=going)
        beta = beta_next
    return solution


def orthonormal(columns: np.ndarray, against: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``against``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    for _ in range(2):  # the second pass removes what rounding left
        columns = columns - against @ (against.T @ columns)
        basis, sizes, _ = np.linalg.svd(columns, full_matrices=False)
        columns = basis[:, sizes > 1e-10 * max(1.0, sizes.max(initial=0))]
    return columns


def largest_components(
    product: Product, dimension: int, components: int, rounds: int = 200, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by columns. Ends when every residual is as small as
    double precision allows, or raises ``RuntimeError`` after ``rounds``.
    """
    wanted = min(components, dimension)
    locked, values = np.zeros((dimension, 0)), np.zeros(0)
    space = orthonormal(np.random.default_rng(seed).standard_normal((dimension, wanted)), locked)
    image = product(space)
    for _ in range(rounds):
        ritz, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_ = min(wanted - len(values), space.shape[1])
        residual = image[:, :open_] - ritz[:open_] * space[:, :open_]
        residual -= locked @ (locked.T @ residual)
        top = max([*values, ritz[0], 0.0])
        close = np.linalg.norm(residual, axis=0) <= max(64, dimension) * np.finfo(float).eps * top
        # With the whole space searched there is nothing to add.
        done = open_ if locked.shape[1] + space.shape[1] >= dimension else int(np.argmin([*close, False]))
        locked, values = np.hstack((locked, space[:, :done])), np.concatenate((values, ritz[:done]))
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz = space[:, done:], image[:, done:], ritz[done:]
        residual, open_ = residual[:, done:], open_ - done
        if space.shape[1] + open_ > SEARCH_BLOCKS * wanted:
            space, image, ritz = (a[..., : 2 * wanted] for a in (space, image, ritz))
        fixed = np.hstack((locked, space[:, :open_]))

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - fixed @ (fixed.T @ columns)
            columns = product(columns) - ritz[:open_] * columns
            return columns - fixed @ (fixed.T @ columns)

        residual -= fixed @ (fixed.T @ residual)
        more = minres(projected, -residual, INNER_STEPS, INNER_REDUCTION)
        known = np.hstack((locked, space))
        more = orthonormal(np.hstack((more, residual)), known)[:, : dimension - known.shape[1]]
        if more.shape[1] == 0:  # what is left of the residuals is rounding
            more = orthonormal(np.random.default_rng(seed + 1).standard_normal((dimension, 1)), known)
        space, image = np.hstack((space, more)), np.hstack((image, product(more)))
    raise RuntimeError(f"{wanted - len(values)} of {wanted} components did not settle in {rounds} rounds")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector of ``embedding`` (with its ``vec_id``) on the strongest components, scaled to variance 1.

    Entries count as whole numbers, floor(64 c) + 1000000. The covariance is that of the
    distinct vectors, ``n`` in number. One row per vector and component, numbered from 1 by
    falling variance: ``deviation`` is the exact squared distance from the mean times n^2 (null
    if beyond 64 bits), ``whitened`` the value on the component, ``explained`` the component's
    share of the variance, and ``identity_error`` how far the covariance of the whitened
    distinct vectors is from the identity.

    Vectors that are null or empty, or hold an entry that is null, not finite or beyond 2^31 in
    size, take no part. Vectors of different length are whitened apart. Components
    without variance cannot be scaled and give no rows, so equal vectors alone give none.
    Repeated rows are reported as often as they stand there; other columns are not read.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    rows = vectors.where(is_finite()).select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers().alias("x"))
    out = spark.createDataFrame([], WHITENED)
    for dimension in sorted(row[0] for row in rows.select(F.size("x")).distinct().collect()):
        own = rows.where(F.size("x") == dimension)
        fit = CentredVectors(scratch, own.select("x"), dimension)
        trace = float(fit.total(lambda centred: np.array([np.sum(centred * centred)]))[0])
        if trace == 0:
            continue
        values, axes = largest_components(fit.covariance_times, dimension, components)
        strong = values > dimension * np.finfo(float).eps * values[0]
        values, scaled = values[strong], axes[:, strong] / np.sqrt(values[strong])
        covariance = fit.total(lambda centred: (centred @ scaled).T @ (centred @ scaled)).reshape(len(values), -1)
        error = float(np.abs(covariance - np.eye(len(values))).max())
        out = out.unionByName(_on_components(own, fit, scaled, values / trace, error))
    return out


def _on_components(
    rows: DataFrame, fit: CentredVectors, scaled: np.ndarray, explained: np.ndarray, error: float
) -> DataFrame:
    deviations, n, dimension, width = fit.deviations(), fit.n, fit.dimension, len(explained)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = deviations(as_matrix(batch.column("x"), dimension))
            squared = (far * far).sum(axis=1).tolist()
            for row in np.flatnonzero((far.astype(np.float64) ** 2).sum(axis=1) > 2.0**62):
                exact = sum(entry * entry for entry in far[row].tolist())
                squared[row] = exact if exact < 2**63 else None
            each = np.repeat(np.arange(batch.num_rows), width)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(len(each), n)), pa.array(squared, pa.int64()).take(pa.array(each)),
                    pa.array((far / n @ scaled).ravel()), pa.array(np.tile(explained, batch.num_rows)),
                    pa.array(np.full(len(each), error)),
                ],
                names=[field.split()[0] for field in WHITENED.split(", ")],
            )

    return rows.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings on their 16 strongest components."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
