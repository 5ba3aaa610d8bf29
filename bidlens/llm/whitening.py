"""Whitening of embeddings from an exact covariance.

1. One pass counts the vectors and adds up each dimension, a second one adds
   up the products of the centred entries. Tasks send sums only. Entries are
   integers, and they are centred by the rounded mean, so the sums are exact.
2. The covariance is factored by a pivoted Cholesky decomposition, which
   stops at its rank.
3. One-sided Jacobi rotations make the columns of the triangular factor
   orthogonal. Their squared lengths are the eigenvalues, their directions
   the components, to full relative accuracy even where eigenvalues are small.

An entry c becomes floor(1024 * c) + 100000, as embeddings are stored in fixed
point. Vectors take part if all their entries are finite and below 2**40, and
if they have the commonest number of entries (of several, the largest).

Defined results: other vectors give no rows. Repeated rows are vectors of
their own. There are at most as many components as the covariance has rank, so
equal vectors give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema
from bidlens.sources.tables import read_table

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
LARGEST = float(1 << 40)
SUM_FIELDS = "i int, j int, total double"


def fixed_point(vectors: pa.Array) -> np.ndarray:
    """A row of integers for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.floor(SCALE * values).astype(np.int64) + OFFSET


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector can take part, with the vector as doubles."""
    vector = F.col(column).cast("array<double>")
    sound = table.withColumn(column, vector).where(
        (F.size(column) > 0) & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    )
    sizes = sound.groupBy(F.size(column).alias("size")).count()
    size = sizes.agg(F.max(F.struct("count", "size"))["size"]).first()[0]
    return sound.where(F.size(column) == F.lit(size))


def _task_sums(vectors: DataFrame, column: str, centre: np.ndarray | None) -> np.ndarray | None:
    """Sums over all vectors: of the entries and, last, the ones; with a centre, of the products of centred entries."""
    schema = arrow_schema(SUM_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = fixed_point(batch.column(0))
                if centre is None:
                    total = total + np.append(rows.sum(0), len(rows))[None].astype(float)
                else:
                    rows = (rows - centre).astype(float)
                    total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], schema=schema)

    found = vectors.select(column).mapInArrow(run, SUM_FIELDS).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if not found:
        return None
    out = np.zeros((max(r.i for r in found) + 1, max(r.j for r in found) + 1))
    for r in found:
        out[r.i, r.j] = r.total
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T equal to a positive semi-definite matrix and as many columns as its rank."""
    size = len(matrix)
    factor, rest = np.zeros((size, size)), np.diag(matrix).astype(float).copy()
    least = size * np.finfo(float).eps * rest.max(initial=0)
    for k in range(size):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            return factor[:, :k]
        factor[:, k] = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(rest[pivot])
        rest -= factor[:, k] ** 2
        rest[pivot] = 0
    return factor


def jacobi_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns after rotations that make them orthogonal, the longest first.

    Each sweep pairs every column with every other once, in rounds of disjoint
    pairs that are rotated together.
    """
    columns = factor.T.copy()
    count = len(columns)
    if count < 2:
        return columns.T
    ring = np.arange(count + count % 2)
    half = len(ring) // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(ring) - 1):
            a, b = ring[:half], ring[half:][::-1]
            real = (a < count) & (b < count)
            a, b = a[real], b[real]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            worst = max(worst, float((np.abs(xy[turn]) / size[turn]).max(initial=0)))
            slope = (yy - xx) / (2 * np.where(turn, xy, 1))
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            sine = cosine * tangent
            columns[a], columns[b] = cosine[:, None] * x - sine[:, None] * y, sine[:, None] * x + cosine[:, None] * y
            ring = np.r_[ring[0], ring[-1], ring[1:-1]]
        if worst < 1e-15:
            break
    return columns[np.argsort(-(columns**2).sum(1), kind="stable")].T


@dataclass
class Whitening:
    """Fitted on ``count`` vectors: sums by dimension, covariance, eigenvalues and, as columns, components."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.eigenvalues / np.trace(self.covariance)

    def identity_error(self, components: int = COMPONENTS) -> float:
        """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
        scaled = (self.components / np.sqrt(self.eigenvalues))[:, :components]
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0))


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """The whitening of usable vectors; None if there are none."""
    sums = _task_sums(vectors, column, None)
    if sums is None:
        return None
    count, sums = int(sums[0, -1]), sums[0, :-1].astype(np.int64)
    centre = np.rint(sums / count).astype(np.int64)
    products = _task_sums(vectors, column, centre)
    # What rounding the mean has left.
    rest = (sums - count * centre) / count
    covariance = products / count - np.outer(rest, rest)
    columns = jacobi_columns(pivoted_cholesky(covariance))
    eigenvalues = (columns**2).sum(0)
    components = columns / np.sqrt(eigenvalues)
    # Either sign would do; the largest entry is positive.
    components = components * np.sign(components[np.abs(components).argmax(0), np.arange(len(eigenvalues))])
    return Whitening(count, sums, covariance, eigenvalues, components)


def _deviations(rows: np.ndarray, model: Whitening) -> list[int | None]:
    """Sum of (count * x - sum)**2 of each row, exact; None where 64 bits can't hold it."""
    exact = np.abs(rows - model.sums / model.count).max(initial=0) * model.count * np.sqrt(rows.shape[1]) < 2.0**31
    offsets = model.count * (rows if exact else rows.astype(object)) - model.sums
    return [int(d) if d < 1 << 63 else None for d in (offsets**2).sum(1).tolist()]


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(id, deviation, whitened) of usable vectors: the first components, each of mean 0 and variance 1."""
    fields = "id long, deviation long, whitened array<double>"
    schema = arrow_schema(fields)
    scaled = (model.components / np.sqrt(model.eigenvalues))[:, :components]
    count, mean, sums = model.count, model.sums // model.count, model.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = fixed_point(batch.column(1))
            # The integer part of the mean is taken off first, so that no digits are lost.
            white = ((rows - mean) - (sums - count * mean) / count) @ scaled
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * scaled.shape[1], pa.int32()), pa.array(white.ravel()))
            columns = [batch.column(0), pa.array(_deviations(rows, model), pa.int64()), lists]
            yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    return vectors.select(F.col(id_column).cast("long"), column).mapInArrow(run, fields).withColumnRenamed("id", id_column)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding.

    One row per vector and component: vec_id, component (from 1), n (vectors
    fitted), deviation, whitened, explained (share of the variance) and
    identity_error (the worst entry of the whitened covariance).
    """
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*[F.lit(float(x)) for x in model.explained[:COMPONENTS]]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error()).alias("identity_error"),
    )
