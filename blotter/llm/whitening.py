"""Whitening of embeddings by spectral divide and conquer.

Whitened vectors have uncorrelated components of variance 1, so that no direction in
which most embeddings point dominates their distances. The components are eigenvectors
of the covariance of all distinct vectors. They come from polar decompositions: the
orthogonal factor of the covariance less a shift is +1 on the eigenvectors above the shift
and -1 on those below, which splits the space in two; each half is split again until
single vectors remain. Only the small covariance matrix is decomposed on the driver; the
mean and the components are then broadcast to whiten every row.

The polar factor is found by Halley's iteration with dynamic weights (Nakatsukasa and Higham,
"Stable and efficient spectral divide and conquer algorithms", 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm import texts
from blotter.llm.arrays import added_up, matrix
from blotter.sources.storage import stored

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
LARGEST_ENTRY = 2.0 ** 40
COMPONENTS = 16
LONG_LIMIT = 9.2e18
EPSILON = np.finfo(np.float64).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix; singular values down to about 1e-16 of the largest become 1."""
    identity = np.eye(len(a))
    x, least = a / np.linalg.norm(a), EPSILON / len(a)
    for _ in range(30):
        square = least ** 2
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = np.sqrt(1 + d)
        weight_a = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        weight_b = (weight_a - 1) ** 2 / 4
        weight_c = weight_a + weight_b - 1
        if weight_c > 100:  # by QR, which stays exact where the other form would square the condition number
            q, _ = np.linalg.qr(np.vstack([np.sqrt(weight_c) * x, identity]))
            step = q[:len(a)] @ q[len(a):].T / np.sqrt(weight_c)
        else:
            step = np.linalg.solve(identity + weight_c * x.T @ x, x.T).T
        before, x = x, weight_b / weight_c * x + (weight_a - weight_b / weight_c) * step
        least = min(least * (weight_a + weight_b * square) / (1 + weight_c * square), 1 - EPSILON)
        if np.linalg.norm(x - before) <= 1e-14 * np.sqrt(len(a)):
            break
    return x


def eigenvectors(a: np.ndarray, resolution: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and the unit eigenvectors as columns.

    A part whose entries beside the diagonal are below `resolution` (rounding errors of the whole matrix, by
    default) counts as diagonal.
    """
    size = len(a)
    if resolution is None:
        resolution = EPSILON * np.linalg.norm(a)
    values, vectors = np.diag(a).copy(), np.eye(size)
    if np.linalg.norm(a - np.diag(values)) > resolution:
        low, high = _split(a)
        parts = []
        for basis in (high, low):
            inner = basis.T @ a @ basis
            inner_values, inner_vectors = eigenvectors((inner + inner.T) / 2, resolution)
            parts.append((inner_values, basis @ inner_vectors))
        values, vectors = np.concatenate([v for v, _ in parts]), np.hstack([w for _, w in parts])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of the eigenvectors below and above a shift near the mean eigenvalue, neither empty."""
    size, generator = len(a), np.random.default_rng(0)
    mean, spread = np.trace(a) / size, np.linalg.norm(a - np.trace(a) / size * np.eye(size)) / size
    # An eigenvalue that meets the shift has no side; another shift then has to do.
    for away in (0, 0.1, -0.1, 0.01, -0.01, 0.3, -0.3, 0.001, -0.001):
        projector = (polar_factor(a - (mean + away * spread) * np.eye(size)) + np.eye(size)) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            break
    else:
        raise ArithmeticError("no shift separates the eigenvalues")
    start, _ = np.linalg.qr(projector @ generator.standard_normal((size, above)))
    basis, _ = np.linalg.qr(projector @ start, mode="complete")
    return basis[:, above:], basis[:, :above]


@dataclass(frozen=True)
class Whitening:
    """What the fit found: the number of distinct vectors, their sums, and the components as columns."""

    n: int
    sums: np.ndarray       # per dimension, of grid steps from zero
    components: np.ndarray  # each divided by its standard deviation
    explained: np.ndarray  # share of the whole variance, per component

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, per row and dimension, in whole numbers."""
        return steps * self.n - self.sums

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.n @ self.components


def on_grid(vector: Column) -> Column:
    """A vector in whole steps of 1/64, from `OFFSET` at zero."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT).cast("long") + OFFSET)


def usable(frame: DataFrame, column: str) -> DataFrame:
    """The struct `row_` and the grid vector `x` of the rows whose vector counts.

    Null and empty vectors and those with null, non-finite or huge (2^40 and above) entries don't. Where lengths
    differ, the most frequent one counts, the smaller of equally frequent ones.
    """
    vector = F.col(f"row_.`{column}`")
    kept = texts.packed(frame).filter((F.size(vector) > 0) & F.forall(
        vector, lambda c: F.coalesce(F.abs(c) < LARGEST_ENTRY, F.lit(False))))
    lengths = kept.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return kept.filter(F.size(vector) == (lengths["length"] if lengths else 0)).select("row_", on_grid(vector).alias("x"))


def _products(lines: np.ndarray) -> np.ndarray:
    """The sums over all lines of the products of every two columns."""
    return (lines.T @ lines).ravel()


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of distinct grid vectors `x`; None for an empty table.

    Directions without variance (down to rounding errors) are no components, so there may be fewer than asked for.
    """
    first = vectors.first()
    if first is None:
        return None
    size = len(first["x"])
    steps = lambda batch: matrix(batch.column(0)) - OFFSET
    sums = added_up(vectors, lambda batch: np.append(steps(batch).sum(axis=0), batch.num_rows), size + 1, "long")
    n, sums = int(sums[-1]), sums[:-1]
    # Products of whole numbers near the mean add up without rounding, however the rows are spread over tasks.
    centre = np.rint(sums / n).astype(np.int64)
    products = added_up(vectors, lambda batch: _products((steps(batch) - centre).astype(np.float64)), size * size, "double")
    rest = (sums - n * centre) / n
    covariance = products.reshape(size, size) / n - np.outer(rest, rest)
    values, found = eigenvectors(covariance)
    kept = min(components, int((values > size * EPSILON * max(values[0], 0)).sum()))
    return Whitening(n, sums, found[:, :kept] / np.sqrt(values[:kept]), values[:kept] / np.trace(covariance))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened distinct vectors differs from the identity."""
    size = len(model.explained)
    if not size:
        return 0.0
    white = lambda batch: model.apply(matrix(batch.column(0)) - OFFSET)
    mean = added_up(vectors, lambda batch: white(batch).sum(axis=0), size, "double") / model.n
    products = added_up(vectors, lambda batch: _products(white(batch) - mean), size * size, "double")
    return float(np.abs(products.reshape(size, size) / model.n - np.eye(size)).max())


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """The rows of `usable` with `white`, the whitened vector, and `deviation`.

    `deviation` is the squared distance from the mean, times n squared: a whole number, null where it exceeds a long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = matrix(batch.column(1)) - OFFSET
            size = (model.centred(steps.astype(np.float64)) ** 2).sum(axis=1)
            exact = (model.centred(steps) ** 2).sum(axis=1)
            white = model.apply(steps)
            offsets = pa.array(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(exact, mask=size >= LONG_LIMIT), pa.ListArray.from_arrays(offsets, white.ravel())],
                ["row_", "deviation", "white"])

    schema = T.StructType([rows.schema["row_"], T.StructField("deviation", T.LongType()),
                           T.StructField("white", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's leading whitened components, one row each: vec_id, component, n, deviation, whitened,
    explained (the component's share of the variance) and identity_error (how far the whole is from white).

    Equal vectors count once in the fit and all get their rows. An empty table gives an empty result.
    """
    rows = usable(texts.read(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.select(F.struct("row_.vec_id").alias("row_"), "x")
    distinct = stored(rows.select("x").distinct(), "embeddings")
    model = fit(distinct)
    if model is None:
        model = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return whitened(rows, model).select("row_.vec_id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(identity_error(distinct, model)).alias("identity_error"))
