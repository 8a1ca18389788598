"""Whitening of vectors on their principal components.

Spark gathers the covariance of the different vectors in two passes: exact
sums first, then products of centred values.  The eigenvectors with the largest
eigenvalues are found interval by interval: a contour integral around an
interval, taken as a few complex shifted solves, projects random vectors onto
its eigenvectors, and a Rayleigh-Ritz step separates these.  Signs of the
shifted matrix's pivots (its inertia) say beforehand how many eigenvalues an
interval holds, so a missed one is noticed.  The matrix has one row per
dimension, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm.common import materialize, read_table

COMPONENTS = 16
#: Eigenvalues that one contour holds, about, and its points above the real axis.
IN_INTERVAL, POINTS = 8, 8
#: Eigenvalues closer than this share of the largest stay in one interval.
LEAST_GAP = 1e-6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and neighbouring diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a, beside = matrix.copy(), np.zeros(max(0, len(matrix) - 1))
    for k in range(len(a) - 1):
        mirror = a[k + 1:, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[k]
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            rest = a[k + 1:, k + 1:]
            across = rest @ mirror
            across -= (mirror @ across) * mirror
            rest -= 2 * (np.outer(mirror, across) + np.outer(across, mirror))
    return a.diagonal().copy(), beside


def count_above(diagonals: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of the shifted matrix."""
    main, beside = diagonals
    tiny = np.finfo(float).tiny ** 0.5
    pivot, above = np.ones_like(shifts), np.zeros(len(shifts), int)
    for value, square in zip(main, np.r_[0, beside ** 2], strict=True):
        pivot = value - shifts - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def interval_bounds(diagonals: tuple[np.ndarray, np.ndarray], count: int) -> list[tuple[float, int]]:
    """Falling bounds of intervals that hold at least the ``count`` largest eigenvalues.

    Each bound comes with the number of eigenvalues above it and lies in the
    middle of a gap; eigenvalues without a gap between them stay together.
    """
    main, beside = diagonals
    size = len(main)
    reach = np.r_[0, np.abs(beside)] + np.r_[np.abs(beside), 0]
    low, high = (main - reach).min(), (main + reach).max()
    margin = max(high - low, abs(high), abs(low)) * 0.01 + np.finfo(float).tiny
    wanted = np.arange(1, size + 1)
    lower, upper = np.full(size, low - margin), np.full(size, high + margin)
    for _ in range(60):
        middle = (lower + upper) / 2
        holds = count_above(diagonals, middle) >= wanted
        lower, upper = np.where(holds, middle, lower), np.where(holds, upper, middle)
    values = np.r_[(lower + upper) / 2, low - margin]
    bounds = [(float(high + margin), 0)]
    for k in range(1, size + 1):
        # A contour that spans magnitudes cannot tell the smaller eigenvalues apart.
        enough = k - bounds[-1][1] >= IN_INTERVAL or k >= count or values[k] < values[bounds[-1][1]] / 2
        if k == size or (enough and values[k - 1] - values[k] > LEAST_GAP * np.abs(values).max()):
            bounds.append((float((values[k - 1] + values[k]) / 2), k))
            if k >= count:
                break
    return bounds


def interval_vectors(matrix: np.ndarray, low: float, high: float, found: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``found`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = (high - low) / 2 * np.exp(0.5j * np.pi * (1 - nodes))
    shifted = ((low + high) / 2 + turn)[:, None, None] * np.eye(size) - matrix
    width = min(size, 2 * found + 2)
    while True:
        basis, before = np.random.default_rng(0).normal(size=(size, width)), np.inf
        for _ in range(12):
            solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (POINTS, *basis.shape)))
            projected = np.einsum("p,pij->ij", weights / 2 * turn, solved).real
            basis, _ = np.linalg.qr(projected)
            values, ritz = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ ritz
            inside = (values > low) & (values < high)
            error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0)
            # Go on while it helps; rounding ends that.
            if inside.sum() == found and error <= 1e-11 * scale and error >= before / 4:
                return values[inside], basis[:, inside]
            before = error
        if width == size:
            raise ArithmeticError(f"{found} eigenvalues lie between {low} and {high}, but {inside.sum()} were reached")
        # Many eigenvalues lie close outside: take them along.
        width = min(size, 4 * width)


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues of a covariance matrix, falling, and their eigenvectors as columns.

    Eigenvalues that rounding could have made, those of directions in which the
    vectors do not vary, are left out.
    """
    least = len(matrix) * np.finfo(float).eps * max(np.trace(matrix), 0) * 4
    diagonals = tridiagonal(matrix)
    count = min(count, int(count_above(diagonals, np.array([least]))[0])) if len(matrix) else 0
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    bounds = interval_bounds(diagonals, count)
    parts = [
        interval_vectors(matrix, low, high, below - above)
        for (high, above), (low, below) in zip(bounds[:-1], bounds[1:], strict=True)
    ]
    values, vectors = np.concatenate([v for v, _ in parts]), np.concatenate([v for _, v in parts], axis=1)
    order = np.argsort(-values)[:count]
    return values[order], vectors[:, order]


def products(vectors: DataFrame, center: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Sums over all vectors of the products of their centred values, dimension by dimension.

    ``vectors`` has one array column.  The center is ``center + rest``; whole
    numbers are taken off first, so that large values lose no digits.
    """
    size = len(center)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (batch.column(0).flatten().to_numpy().reshape(-1, size) - center) - rest
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(size * size), "value": total.ravel()})

    # One row per pair of dimensions reaches the driver.
    cells = vectors.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size * size)
    out[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return out.reshape(size, size)


@dataclass
class Whitening:
    """How vectors are centred and projected.

    ``sums`` are exact, over ``n`` different vectors; ``axes`` holds a component
    per column, divided by its standard deviation; ``explained`` is each
    component's share of the variance.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    @property
    def center(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and what remains."""
        whole = [s // self.n for s in self.sums]
        return np.array(whole, np.int64), np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole, strict=True)])

    def apply(self, vector: Column, spark: SparkSession) -> Column:
        """The whitened values of each vector, an array with one value per component."""
        shared = spark.sparkContext.broadcast((*self.center, self.axes))

        @F.arrow_udf("array<double>")
        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            center, rest, axes = shared.value
            for vectors in batches:
                centred = (vectors.flatten().to_numpy().reshape(-1, len(center)) - center) - rest
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * axes.shape[1]
                yield pa.ListArray.from_arrays(ends, (centred @ axes).ravel())

        return project(vector)


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> tuple[Whitening, float]:
    """Learn from the different vectors in ``vectors``, one column of whole-number
    arrays, and measure the result.

    The second value is the largest difference between the covariance of the
    whitened vectors and the identity.  Of vectors with different lengths, the
    commonest length counts.  There are fewer components than ``count`` where
    the vectors vary in fewer directions, and none for less than two vectors.
    """
    fit = materialize(vectors.toDF("x").distinct(), "whitening-fit")
    sums = fit.select(F.size("x").alias("size"), F.posexplode("x")).groupBy("size", "pos").agg(
        F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")
    ).orderBy(F.col("n").desc(), F.col("size").desc(), "pos")
    # One row per dimension, unless lengths differ.
    held = sums.collect()
    held = [row for row in held if row["size"] == held[0]["size"]]
    if not held:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0)), 0.0
    n = held[0]["n"]
    model = Whitening(n, [row["total"] for row in held], np.zeros((len(held), 0)), np.zeros(0))
    fit = fit.where(F.size("x") == len(held))
    covariance = products(fit, *model.center) / n
    values, axes = largest_eigenpairs(covariance, count)
    if len(values):
        model.axes, model.explained = axes / np.sqrt(values), values / np.trace(covariance)
        nothing = np.zeros(len(values))
        white = products(fit.select(model.apply(F.col("x"), fit.sparkSession)), nothing, nothing) / n
        return model, float(np.abs(white - np.eye(len(values))).max())
    return model, 0.0


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the principal components, one row per component.

    Vectors that are null, hold null or non-finite values, or have another
    length than most take no part.  Repeated rows are all returned.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    rows = read_table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x")
    )
    model, error = fit_whitening(rows.select("x"))
    own = F.array(*[F.lit(s).cast("long") for s in model.sums])
    # Null where the exact sum exceeds a long.
    squares = F.transform(F.zip_with("x", own, lambda x, s: x * model.n - s), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, d: F.try_add(total, d))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return rows.where(F.size("x") == len(model.sums)).select(
        "vec_id", deviation.alias("deviation"), F.posexplode(model.apply(F.col("x"), spark)).alias("_at", "whitened")
    ).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
