"""Nearest neighbours against brute force, with ties, odd vectors and a very common one."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from bidlens.llm.neighbours import hilbert_keys, nearest


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = np.argsort(hilbert_keys(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (600, 6)).astype(float)
    vectors[200:400] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 6), (1040, [float("nan")] * 6), (1060, [None] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest(frame, F.col("vec_id") % 20 == 0, k=7, query_block=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = [i for i, v in enumerate(vectors) if v.any()]
    for q in (i for i in usable if i % 20 == 0):
        scores = vectors @ vectors[q]
        want = sorted((i for i in usable if i != q), key=lambda i: (-scores[i], i))[:7]
        assert got.pop(q) == [(i, scores[i]) for i in want]
    assert not got
    assert nearest(frame.limit(0), F.lit(True)).count() == 0
