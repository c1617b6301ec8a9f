"""Whitens embeddings: projects them on the principal components of their distinct values, each scaled to variance 1.

1. Entries become whole numbers, floor(``SCALE`` * entry). Each distinct vector
   counts once, however often it is repeated.
2. The vectors are centred and multiplied in the tasks; Spark adds up the
   products of all tasks, row by row of the matrix.
3. A Cholesky factorization with pivoting splits this scatter matrix into a
   triangular factor and its transpose. One-sided Jacobi rotations make the
   factor's columns orthogonal. Their squared norms are the eigenvalues and the
   columns at length 1 the components, so the matrix itself is never
   diagonalized and small eigenvalues stay exact.

Rows whose vector is missing or has missing or non-finite entries are left out,
and so are those whose length isn't the most frequent one (of equally frequent
ones the greatest). Components without variance are left out: a table whose
vectors are all equal gives no rows. Rows without id are kept. Entries must be
below 2**31 in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from .tables import stored

SCALE = 256


def usable(vector: Column) -> Column:
    """Whether there is a vector, all of whose entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], kind: str = "<f8") -> np.ndarray:
    """The sum of ``partial`` (a matrix) over batches of ``vectors`` (column x); each of its rows is added up in one place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(_matrix(batch["x"])).astype(kind)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"line": np.arange(len(total)), "sums": pa.array([x.tobytes() for x in total], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        sums = np.sum([np.frombuffer(x, kind) for x in table["sums"].to_pylist()], axis=0, dtype=kind)
        return pa.table({"line": table["line"][:1], "sums": pa.array([sums.tobytes()], pa.binary())})

    schema = "line long, sums binary"
    lines = vectors.select("x").mapInArrow(add, schema).groupBy("line").applyInArrow(merge, schema).orderBy("line").collect()
    return np.array([np.frombuffer(line["sums"], kind) for line in lines])


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to ``matrix``; its rows are triangular in the order of the pivots, its columns as many as the rank."""
    rest = np.diag(matrix).copy()
    factor = np.zeros_like(matrix)
    least = rest.max(initial=0) * len(matrix) * np.finfo(float).eps
    for k in range(len(matrix)):
        pivot = int(np.argmax(rest))
        if rest[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        factor[:, k] = np.where(rest > 0, column, 0) / np.sqrt(rest[pivot])
        factor[pivot, k] = np.sqrt(rest[pivot])
        rest = rest - factor[:, k] ** 2
        rest[pivot] = -np.inf  # done
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal (one-sided Jacobi), by falling norm."""
    a = np.array(factor, float)
    if a.shape[1] % 2:
        a = np.column_stack([a, np.zeros(len(a))])
    n = a.shape[1]
    ring = np.arange(n)
    for _ in range(sweeps):
        off = 0.0
        for _ in range(n - 1):  # each round rotates n / 2 pairs that share no column; after n - 1 all pairs have met
            p, q = ring[:n // 2], ring[n // 2:][::-1]
            alpha, beta, gamma = (np.einsum("ij,ij->j", a[:, x], a[:, y]) for x, y in ((p, p), (q, q), (p, q)))
            size = np.sqrt(alpha * beta)
            turn = np.abs(gamma) > 1e-16 * size
            off = max(off, float(np.max(np.abs(gamma[turn]) / size[turn], initial=0)))
            zeta = (beta - alpha) / (2 * np.where(turn, gamma, 1))
            tangent = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            a[:, p], a[:, q] = cosine * a[:, p] - sine * a[:, q], sine * a[:, p] + cosine * a[:, q]
            ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])
        if off < 1e-15:
            break
    norms = np.linalg.norm(a, axis=0)
    order = np.argsort(-norms, kind="stable")
    return a[:, order[norms[order] > 0]]


def whiten(rows: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each usable row of ``rows`` and component, from 1 up to ``components``.

    Columns are vec_id, component, n (distinct vectors), deviation (squared
    distance from the mean, times n * n; null if over 64 bits), whitened,
    explained (the component's share of all variance) and identity_error (how
    far the covariance of the whitened distinct vectors is from the identity).
    """
    vector = F.col(vector_column)
    vectors = stored(rows.where(usable(vector)).select(
        F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")).alias("x")), "vectors")
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    common = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or not common["size"]:
        return rows.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("x") == common["size"])
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    n, *sums = summed(distinct, lambda x: np.array([[len(x), *x.sum(axis=0)]]), "<i8")[0].tolist()
    mean = np.array([total / n for total in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = summed(distinct, scatter) / n
    turned = orthogonal_columns(pivoted_cholesky(covariance))[:, :components]
    values = (turned ** 2).sum(axis=0)
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    explained = values / np.trace(covariance)
    scaled = turned / values  # columns at length 1, over the root of the eigenvalue

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return white.T @ white

    error = float(np.abs(summed(distinct, products) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = _matrix(batch["x"]), len(values)
            if n * (float(np.abs(x).max()) + max(map(abs, sums)) / n) < 2 ** 31 / np.sqrt(x.shape[1]):
                away = ((n * x - np.array(sums)) ** 2).sum(axis=1).tolist()
            else:
                away = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
            deviation = pa.array([value if value < 2 ** 63 else None for value in away], pa.int64())
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(each), "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n), "deviation": pc.take(deviation, each), "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": np.full(len(each), error)})

    return vectors.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every usable embedding."""
    configure(spark)
    return whiten(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
