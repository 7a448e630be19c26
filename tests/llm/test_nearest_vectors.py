"""Nearest neighbours against all pairs in double precision; all vectors are invented."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkscope.llm import nearest_vectors as nv


def expected(rows, step, k):
    kept = {}
    for i, v in rows:
        if i is not None and v and any(v) and all(x is not None and np.isfinite(x) for x in v):
            kept[i] = max(kept.get(i, v), v)
    out = []
    for i, v in kept.items():
        if i % step == 0:
            scores = [(-float((np.array(v) * np.array(w)).sum()), j) for j, w in kept.items() if j != i and len(w) == len(v)]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("numbers", [1 << 20, 300])
def test_neighbours_match_all_pairs(spark, monkeypatch, numbers):
    monkeypatch.setattr(nv, "QUERY_NUMBERS", numbers)
    monkeypatch.setattr(nv, "STORED_NUMBERS", numbers)
    monkeypatch.setattr(nv, "TILE_QUERIES", 7)
    monkeypatch.setattr(nv, "TILE_VECTORS", 13)
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(180, 8)) * draw.choice([1e-3, 1, 50], size=(180, 1))
    vectors[60:75] = vectors[60]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, None), (205, []), (210, [0.0] * 8), (215, [1.0, None] * 4), (220, [float("nan")] * 8),
             (225, [float("inf")] + [1.0] * 7), (230, [1.0, 2.0]), (231, [2.0, 1.0]), (235, [3.0]), (None, [1.0] * 8),
             (5, vectors[5].tolist()), (10, [9.0] * 8)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string")
    found = sorted(tuple(r) for r in nv.nearest_vectors(table, F.col("vec_id") % 5 == 0, 6).collect())
    wanted = expected(rows, 5, 6)
    assert [r[:3] for r in found] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in found], [r[3] for r in wanted], rtol=1e-13)


def test_bounds_hold_for_long_vectors():
    draw = np.random.default_rng(1)
    a, b = draw.normal(size=(20, 3000)), draw.standard_cauchy(size=(30, 3000))
    product, error = nv.rounded_products(nv.Rounded(a), nv.Rounded(b), slice(0, 20), slice(0, 30))
    assert (np.abs(product - a @ b.T) <= error).all()


def test_no_vectors(spark):
    table = spark.createDataFrame([(0, None), (20, [0.0])], "vec_id long, embedding array<float>")
    assert nv.nearest_vectors(table, F.lit(True)).collect() == []
    assert nv.nearest_vectors(table.limit(0), F.lit(True)).collect() == []
