from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from patronlake.llm import neighbours


def brute(rows, k):
    good = [(i, np.array(v, dtype=float)) for i, v in rows
            if i is not None and v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for q, v in good:
        if q % 20 == 0:
            out[q] = sorted(((-round(float((v * w).sum()), 9), i) for i, w in good if i != q))[:k]
    return out


def test_neighbours_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    vectors = centres[rng.integers(30, size=3000)] + 0.4 * rng.normal(size=(3000, 8))
    vectors[500:1500] = vectors[500]  # a third of all rows are equal
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(4000, None), (4020, [0.0] * 8), (4040, [float("nan")] * 8), (4060, [None] * 8), (4080, [1.0]), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("*", "1 AS rank").repartition(5)
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, -round(r.score, 9), r.vec_id))
    want = brute(rows, 20)
    assert set(got) == set(want)
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [r for r, _, _ in found] == list(range(1, 21)) and [x[1:] for x in found] == sorted(x[1:] for x in found)
        hits += len({i for _, _, i in found} & {i for _, i in want[q]})
    assert hits >= 0.95 * 20 * len(want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [2.0, 0.0]), (1, [2.0, 1.0])], "vec_id long, vector array<float>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2.0), (0, 2, 2, 2.0)]
    assert neighbours.nearest_neighbours(df.where("false"), F.lit(True)).count() == 0
    assert neighbours.nearest_neighbours(df, F.lit(False)).count() == 0
    assert neighbours.nearest_neighbours(df.where("vec_id = 0"), F.lit(True)).count() == 0
