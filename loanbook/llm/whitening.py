"""Whitened principal components of embeddings by shifted Cholesky QR.

The vectors are put on an integer grid first, so equal vectors are equal exactly and their
sums are exact. The distinct vectors, centred, are the rows of a tall matrix A that is never
gathered: a pass over it returns only its Gram matrix, whose size depends on the dimensions
alone. The Cholesky factor R of the Gram matrix orthogonalises A by a triangular solve. One
such step loses the small directions of an ill-conditioned A, so the first factor is taken
of a slightly shifted Gram matrix, which always exists, and further passes orthogonalise what
is left. The product of the factors has the singular values and right singular vectors of A
to full precision, without squaring its condition number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.store import Scratch

#: Entries are rounded down to a multiple of 1 / GRID.
GRID = 256
COMPONENTS = 4

#: Passes over the centred rows that each add a factor: one shifted and two to finish.
PASSES = 3

#: Rows whose products are summed in one go; it bounds the rounding error of a Gram matrix.
BATCH_ROWS = 10_000

#: A component with less than this share of the largest variance is rounding noise.
NEGLIGIBLE = 1e-13


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(rows: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """The sum of part(x) over blocks x of the rows, added up on the executors."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = zero.copy()
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                total += part(_matrix(batch.column("x").slice(start, BATCH_ROWS)))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    kind, shape = zero.dtype, zero.shape
    sums = rows.select("x").mapInArrow(add, "total binary").rdd.map(lambda r: np.frombuffer(r.total, kind).reshape(shape))
    return sums.treeReduce(np.add)


def _cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper triangular R with R'R = gram; a gram without full rank is shifted a little."""
    dims = len(gram)
    shift = 11 * dims * (BATCH_ROWS + dims + 1) * np.finfo(float).eps * np.trace(gram)
    return np.linalg.cholesky(gram + shift * np.eye(dims)).T


def principal_axes(fit: DataFrame, n: int, centre: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The leading unit eigenvectors (as columns) and eigenvalues of the covariance of the
    vectors x in `fit`, and its trace. Directions without variance are left out."""
    dims = len(centre)
    factor = np.eye(dims)
    for number in range(PASSES):
        def gram(x: np.ndarray, factor: np.ndarray = factor) -> np.ndarray:
            rows = np.linalg.solve(factor.T, (x - centre).T)
            return rows @ rows.T

        found = _total(fit, dims, gram, np.zeros((dims, dims)))
        if not number:
            if not np.trace(found):
                return np.zeros((dims, 0)), np.zeros(0), 0.0
            factor = _cholesky(found)
            continue
        try:
            step = np.linalg.cholesky(found).T
        except np.linalg.LinAlgError:
            step = _cholesky(found)
        factor = step @ factor
    _, sizes, axes = np.linalg.svd(factor)
    variances = sizes ** 2 / n
    kept = np.flatnonzero(variances > NEGLIGIBLE * variances[0])[:components]
    return axes[kept].T, variances[kept], float(variances.sum())


def gridded_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The id and the vector x on the integer grid, of vectors with finite entries only."""
    finite = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite).select(
        F.col(id_column).alias("id"),
        F.transform(vector_column, lambda c: F.floor(c.cast("double") * GRID).cast("long")).alias("x"))


def _squares(offsets: np.ndarray, n: int, x: np.ndarray, sums: np.ndarray) -> pa.Array:
    """Exact sums over the dimensions of (n * x - sums)**2; offsets are about x - sums / n."""
    if float(n) ** 2 * (np.abs(offsets).max(initial=0) + 1) ** 2 * x.shape[1] < 2.0 ** 62:
        return pa.array(((n * x - sums) ** 2).sum(1)).cast(pa.decimal128(38, 0))
    exact = (n * x.astype(object) - sums.astype(object)) ** 2
    return pa.array([str(v) for v in exact.sum(1)]).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and leading component: the id, `component` from 1 on, `n`
    (distinct vectors), `deviation` (n**2 times the squared distance from the mean, exact, on
    the grid), `whitened` (the coordinate, scaled to variance 1), `explained` (the component's
    share of the variance) and `identity_error` (how far the covariance of the whitened
    coordinates is from the identity, measured on the data).

    Null and empty vectors and those with a null, NaN or infinite entry are left out. Repeated
    vectors count once in the mean and the covariance. If the vectors span fewer directions
    than `components`, there are only so many components; a table without vectors, or with one
    distinct vector, gives an empty result. Vectors of different lengths raise a ValueError.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    rows = gridded_vectors(vectors, id_column, vector_column)
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, "
              "explained double, identity_error double")
    fit = scratch.write(rows.select("x").distinct(), "distinct")
    n, dims, most = fit.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if dims != most:
        raise ValueError(f"vectors have different lengths, from {dims} to {most}")
    axes, variances, sums, error, total = np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0, 0.0
    if n:
        sums = _total(fit, dims, lambda x: x.sum(0), np.zeros(dims, np.int64))
        axes, variances, total = principal_axes(fit, n, sums / n, components)
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_column)
    centre, count = sums / n, len(variances)
    scaled = axes / np.sqrt(variances)

    def moments(x: np.ndarray) -> np.ndarray:
        """Sums of the coordinates and of their products, below each other."""
        w = (x - centre) @ scaled
        return np.vstack([w.sum(0), w.T @ w])

    measured = _total(fit, dims, moments, np.zeros((count + 1, count))) / n
    error = float(np.abs(measured[1:] - np.outer(measured[0], measured[0]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            offsets = x - centre
            each = pa.array(np.repeat(np.arange(len(x)), count))
            size = len(x) * count
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(size, n)), _squares(offsets, n, x, sums).take(each),
                 pa.array((offsets @ scaled).reshape(-1)), pa.array(np.tile(variances / total, len(x))),
                 pa.array(np.full(size, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_column)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of the embeddings of a folder of tables. A deviation that
    doesn't fit a long is null."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn(
        "deviation", F.expr("try_cast(deviation as long)"))
