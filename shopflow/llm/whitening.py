"""Whitening of embeddings: uncorrelated components with variance 1.

Vectors are read as whole numbers of small steps, so that sums over them are exact
and don't depend on how rows are dealt to tasks. Spark adds up the vectors and their
products; only the covariance matrix, whose size is that of one vector squared,
reaches the driver. Its components are found by spectral divide and conquer: the
polar factor of the shifted covariance is 1 on the components above the shift and -1
on those below, and so gives a projector on either subspace, which is split in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.tables import read_table

STEPS = 64
BASE = 1_000_000
BLOCK_ROWS = 2048
EPS = np.finfo(float).eps


# -- components of a symmetric matrix ---------------------------------------------

def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted
    Halley iterations. Directions with eigenvalue 0 have none; they come out as 0."""
    size, low = len(a), 1e-16
    x = a / np.linalg.norm(a)
    for _ in range(12):
        square = low * low
        root = np.cbrt(4 * (1 - square) / square ** 2)
        weight = np.sqrt(1 + root)
        weight += np.sqrt(8 - 4 * root + 8 * (2 - square) / (square * weight)) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
            step = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            step = np.linalg.solve(np.eye(size) + c * x.T @ x, x.T).T
        new = b / c * x + (weight - b / c) * step
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        if 1 - low < 10 * EPS and change < np.cbrt(5 * EPS):
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """A basis whose first columns span the components above some shift, and their
    number; None if all eigenvalues are equal."""
    size, middle = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - middle * np.eye(size)) / np.sqrt(size)
    # The mean of the eigenvalues lies between them; it is moved if it hits one.
    for move in (0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        factor = polar_factor(a - (middle + move * spread) * np.eye(size))
        above = round((np.trace(factor) + size) / 2)
        if 0 < above < size and np.linalg.norm(factor @ factor - np.eye(size)) < 1e-8:
            projector = (factor + np.eye(size)) / 2
            basis = np.random.default_rng(0).standard_normal((size, above))
            for _ in range(2):
                basis, _ = np.linalg.qr(projector @ basis)
            return np.linalg.qr(basis, mode="complete")[0], above
    return None


def principal_axes(a: np.ndarray, most: int, least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns. Subspaces that hold only smaller ones aren't split."""
    least = EPS * np.linalg.norm(a) if least is None else least
    parts = None
    if np.linalg.norm(a - np.diag(np.diag(a))) > least:
        parts = _split(a)
    if parts is None:
        order = np.argsort(-np.diag(a), kind="stable")[:most]
        return np.diag(a)[order], np.eye(len(a))[:, order]
    basis, above = parts
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        if sum(map(len, values)) < most:
            inner = part.T @ a @ part
            found, axes = principal_axes((inner + inner.T) / 2, most - sum(map(len, values)), least)
            values.append(found)
            vectors.append(part @ axes)
    return np.concatenate(values), np.hstack(vectors)


# -- sums over vectors ------------------------------------------------------------

def whole_steps(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a vector column that can be used, and their entries in whole steps."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column).cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    fits = lengths == size
    values = values[np.repeat(fits, lengths)].reshape(-1, size) * STEPS
    usable = (np.abs(values) < 2.0 ** 52).all(axis=1)
    return np.flatnonzero(fits)[usable], np.floor(values[usable])


def _products(vectors: DataFrame, size: int, columns: Callable[[np.ndarray], np.ndarray], first: int | None = None) -> np.ndarray:
    """Sums over all vectors of products of their columns, a column of ones in front.

    Row 0 thus holds the number of vectors and the columns' sums. ``first`` limits the
    result to that many rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                found = columns(whole_steps(batch.column(0).slice(at, BLOCK_ROWS), size)[1])
                found = np.hstack([np.ones((len(found), 1)), found])
                total = total + found[:, :first].T @ found
        if np.ndim(total):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, sums in zip(batch.column("line").to_pylist(), batch.column("sums"), strict=True):
                lines[line] = lines.get(line, 0) + sums.values.to_numpy()
        if lines:
            yield pa.record_batch([pa.array(list(lines), pa.int32()), pa.array(list(lines.values()), pa.list_(pa.float64()))], ["line", "sums"])

    schema = "line int, sums array<double>"
    merged = vectors.mapInArrow(add, schema).repartition("line").mapInArrow(merge, schema)
    return np.array([r.sums for r in sorted(merged.collect(), key=lambda r: r.line)])


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``sums`` are those of ``n`` vectors in steps above BASE."""
    n: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.centre - self.rest) @ self.axes / np.sqrt(self.variances)

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """Squared distance from the mean, times n squared: exact, or masked beyond a long."""
        apart = self.n * steps.astype(np.int64) - self.sums
        about = (apart.astype(float) ** 2).sum(axis=1)
        return np.ma.masked_array((apart * apart).sum(axis=1), about > 9.2e18)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 32) -> Whitening | None:
    """Fit on all vectors of the length that most have; None if there are none.

    Vectors that are null or hold null or non-finite entries (or entries beyond 2^46)
    don't count. Components without variance are left out.
    """
    column = vectors.select(F.col(vector_col).alias("vector")).where("size(vector) > 0")
    length = column.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    sums = _products(column, length["size"], lambda steps: steps, first=1) if length else []
    if not len(sums) or not sums[0][0]:
        return None
    size, n = length["size"], int(sums[0][0])
    totals = sums[0][1:].astype(np.int64)
    centre = np.round(totals / n)
    rest = (totals - n * centre.astype(np.int64)) / n
    products = _products(column, size, lambda steps: steps - centre)
    covariance = products[1:, 1:] / n - np.outer(rest, rest)
    variances, axes = principal_axes(covariance, components)
    real = variances > EPS * size * max(variances[0], 0)
    model = Whitening(n, totals, centre, rest, axes[:, real], variances[real], float(np.trace(covariance)))
    if not real.any():
        return model
    products = _products(column, size, model.apply)
    means = products[0, 1:] / n
    error = np.abs(products[1:, 1:] / n - np.outer(means, means) - np.eye(len(means))).max()
    return Whitening(**{**model.__dict__, "identity_error": float(error)})


def whiten(vectors: DataFrame, model: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Components of every usable vector, the strongest first.

    Returns ``vec_id``, ``whitened`` (array of doubles) and ``deviation``, the exact
    sum over entries of (n * x - S) squared, for entries x in steps and their sums S
    (null if it doesn't fit a long). Vectors that can't be used, as
    :func:`fit_whitening` says, have no row; repeated rows stay. Without a model the
    result is empty.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BLOCK_ROWS) for at in range(0, batch.num_rows, BLOCK_ROWS)):
                found, steps = whole_steps(part.column("vector"), len(model.sums))
                values, apart = model.apply(steps), model.deviations(steps)
                ends = pa.array(np.arange(len(found) + 1) * values.shape[1], pa.int32())
                yield pa.record_batch([part.column("vec_id").take(pa.array(found)), pa.ListArray.from_arrays(ends, pa.array(values.ravel())),
                                       pa.array(apart.data, pa.int64(), mask=np.ma.getmaskarray(apart))], ["vec_id", "whitened", "deviation"])

    return rows.mapInArrow(run, schema) if model else vectors.sparkSession.createDataFrame([], schema)


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each vector and component, with the share of variance it explains."""
    model = fit_whitening(vectors, components=components)
    shares = [] if model is None else (model.variances / (model.total_variance or 1)).tolist()
    explained = F.array(*map(F.lit, shares)) if shares else F.array().cast("array<double>")
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error")))


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
