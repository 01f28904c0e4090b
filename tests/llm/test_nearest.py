"""Nearest neighbours against all cosines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from feedload.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<double>, score double"


def all_cosines(rows: list[tuple], asked: int, count: int) -> list[tuple[int, float]]:
    vectors = {i: np.array(v) / np.abs(v).max() for i, v in rows}
    cosine = lambda a, b: float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))
    found = [(i, cosine(vectors[asked], v)) for i, v in vectors.items() if i != asked]
    return sorted(found, key=lambda x: (-round(x[1], 12), x[0]))[:count]


def test_small_tables_are_exact_whatever_their_rows(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(60)]
    rows += [(i, rows[10][1]) for i in range(100, 140)]  # copies: ties, more than an answer names
    rows += [(200, [1e200] * 6), (201, [1e-200] * 6)]
    bad = [(300, None), (310, [0.0] * 6), (320, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (330, [float("nan")] * 6), (340, [float("inf")] * 6), (350, []), (360, [1.0]), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, 0.5) for r in [*rows, *bad, rows[10], rows[20]]], SCHEMA)
    got: dict[int, list] = {}
    for r in nearest(table, F.col("vec_id") % 10 == 0, count=5).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    assert sorted(got) == [0, 10, 20, 30, 40, 50, 100, 110, 120, 130, 200]
    for asked, found in got.items():
        want = all_cosines(rows, asked, 5)
        assert [i for i, _ in found] == [i for i, _ in want]
        assert np.allclose([s for _, s in found], [s for _, s in want], atol=1e-12)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 0.0), (1, [1.0, 1.0], 0.0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest(two, F.lit(True)).orderBy("query_id").collect()] == [(0, 1), (1, 0)]
    assert nearest(two.limit(0), F.lit(True)).count() == 0
    assert nearest(two.filter("vec_id = 0"), F.lit(True)).count() == 0


def test_recall_over_learned_parts(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    vectors = centres[draw.integers(0, 40, 6000)] + 0.6 * draw.normal(size=(6000, 16))
    table = spark.createDataFrame([(i, v.tolist(), 0.0) for i, v in enumerate(vectors)], SCHEMA)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = [(r.query_id, r.vec_id) for r in nearest(table, F.col("vec_id") % 50 == 0).collect()]
    alike = units[::50] @ units.T
    alike[np.arange(120), np.arange(0, 6000, 50)] = -2
    want = {(50 * q, int(i)) for q, best in enumerate(np.argsort(-alike, axis=1)[:, :5]) for i in best}
    assert len(found) == 600 and len(want & set(found)) >= 0.9 * 600
