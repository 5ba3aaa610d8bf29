"""Nearest neighbours by inner product, over several shifted Hilbert curves.

1. Each curve orders the vectors by the Hilbert key of a random projection,
   shifted by a part of a cell. Spark range-partitions them by key; each query
   is compared with the vectors in the key windows around it. The windows of
   all curves together give it a first set of neighbours.
2. The last score of that set is a bound. Stretches of the first curve are
   compact, so the centre and radius of one tell which queries it can still
   serve; these are compared with it exactly. What remains is complete: no
   neighbour is missed, however evenly the vectors are spread.

Queries reach the tasks in blocks of ``QUERY_BLOCK``, against all vectors.

Defined results: vectors that are null, zero or hold null or non-finite
components take no part. Equal scores are ranked by the smaller id. Fewer
vectors than asked for give fewer neighbours. Rows that share an id are
separate vectors, but a query never finds its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.llm.batches import arrow_schema
from bidlens.sources.tables import read_table
from bidlens.workspace import materialize, run_dir

NEIGHBOURS = 20
CURVES = 3
PROJECTED, BITS = 8, 7
WINDOW_ROWS = 1024
QUERY_BLOCK = 50_000
PAIR_FIELDS = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of rows of cell numbers below 2**bits (Skilling, 2004)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            turned = (x[i] & q) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        t ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Keys of one curve: its own random projection of the directions, and its own shift."""
    size = vectors.shape[1]
    rng = np.random.default_rng([curve, size])
    projection = np.linalg.qr(rng.normal(size=(size, size)))[0][:, :PROJECTED]
    points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ projection * np.sqrt(size)
    cells = np.floor((np.clip(points, -3, 3) / 6 + 0.5) * ((1 << BITS) - 2) + curve / CURVES)
    return hilbert_keys(cells, BITS)


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, added up in component order so that equal vectors score alike anywhere."""
    out = np.zeros(len(queries))
    for i in range(queries.shape[1]):
        out += queries[:, i] * vectors[:, i]
    return out


def best_pairs(query_ids, queries, least, vec_ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query, its at most k nearest of the given vectors that score no less than ``least``."""
    rough = queries @ vectors.T
    # A small margin, as matrix products add up in another order than the scores.
    q, v = np.nonzero((rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (query_ids[:, None] != vec_ids))
    if len(q) > k * len(queries):
        kth = np.partition(np.where(query_ids[:, None] != vec_ids, rough, -np.inf), -min(k, rough.shape[1]), 1)[:, -min(k, rough.shape[1])]
        near = rough[q, v] >= (kth - 1e-9 * (1 + np.abs(kth)))[q]
        q, v = q[near], v[near]
    score = _scores(queries[q], vectors[v])
    order = np.lexsort((vec_ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    keep = (rank < k) & (score >= least[q])
    return query_ids[q[keep]], vec_ids[v[keep]], score[keep]


def _window_pairs(ordered: DataFrame, k: int) -> DataFrame:
    """Neighbours of each query within its window and the windows beside it, along one curve."""
    schema = arrow_schema(PAIR_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW_ROWS):
                part = batch.slice(at, WINDOW_ROWS)
                now = (part.column("vec_id").to_numpy(), _matrix(part, "vector"), part.column("is_query").to_numpy(zero_copy_only=False))
                for own, other in [(now, now)] + ([(now, before), (before, now)] if before else []):
                    if own[2].any():
                        ids, rows = own[0][own[2]], own[1][own[2]]
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best_pairs(ids, rows, np.full(len(ids), -np.inf), other[0], other[1], k)], schema=schema)
                before = now

    return ordered.mapInArrow(run, PAIR_FIELDS)


def _complete(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """All pairs of a query block that reach the queries' bounds; stretches that can't are skipped."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, least, np.linalg.norm(queries, axis=1)))
    schema = arrow_schema(PAIR_FIELDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, least, lengths = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW_ROWS):
                part = batch.slice(at, WINDOW_ROWS)
                own, rows = part.column("vec_id").to_numpy(), _matrix(part, "vector")
                centre = rows.mean(0)
                radius = np.linalg.norm(rows - centre, axis=1).max()
                open_ = np.flatnonzero(queries @ centre + lengths * radius >= least - 1e-9 * (1 + np.abs(least)))
                for some in np.array_split(open_, len(open_) // 4096 + 1):
                    if len(some):
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best_pairs(ids[some], queries[some], least[some], own, rows, k)], schema=schema)

    return vectors.select("vec_id", "vector").mapInArrow(run, PAIR_FIELDS)


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors of every row for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding, an array of numbers; all of one length.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "neighbours")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    fields = "vec_id long, vector array<double>, is_query boolean, " + ", ".join(f"key{c} long" for c in range(CURVES))
    schema = arrow_schema(fields)

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = [pa.array(curve_keys(_matrix(batch, "vector"), c)) for c in range(CURVES)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *keys], schema=schema)

    keyed = usable.mapInArrow(with_keys, fields)
    # The id splits vectors that share a key, however many they are.
    along = lambda table, c: table.repartitionByRange(f"key{c}", "vec_id").sortWithinPartitions(f"key{c}", "vec_id")
    stored = materialize(along(keyed, 0), f"{folder}/vectors")
    windows = None
    for curve in range(CURVES):
        found = _window_pairs(along(stored, curve), k)
        windows = found if windows is None else windows.unionByName(found)
    # At most 3 * k pairs for each query, window and curve.
    scores = windows.groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct("score", "vec_id")), asc=False).alias("found"))
    bounds = scores.select("query_id", F.coalesce(F.get(F.col("found"), F.lit(k - 1))["score"], F.lit(float("-inf"))).alias("least"))
    queries = stored.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").join(bounds, "query_id", "left")
    queries = materialize(queries.fillna({"least": float("-inf")}), f"{folder}/queries")

    block: list[tuple] = []
    pairs, blocks = None, 0

    def search() -> DataFrame:
        ids, rows, least = zip(*block, strict=True)
        found = _complete(stored, np.array(ids), np.array(rows), np.array(least, float), k)
        return materialize(found, f"{folder}/pairs{blocks}")

    for row in queries.toLocalIterator():
        block.append(tuple(row))
        if len(block) == query_block:
            pairs, blocks, block = search() if pairs is None else pairs.unionByName(search()), blocks + 1, []
    if block:
        pairs = search() if pairs is None else pairs.unionByName(search())
    if pairs is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20.

    One row per query and neighbour: query_id, rank (from 1), vec_id, score.
    """
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
