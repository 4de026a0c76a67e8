"""Nearest neighbours against all exact inner products."""

import numpy as np

from sportsframe.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, score int"


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "TILE_VECTORS", 300)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 20)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 6)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(900, 16)).astype(np.float32)
    base[300:600] = base[5]  # one very frequent vector: ties
    base[7] *= 1e4
    rows = [(i, v.tolist(), 0) for i, v in enumerate(base)]
    odd = [(2000, None, 0), (2020, [0.0] * 16, 0), (2040, [float("nan")] * 16, 0), (2060, [1.0, None] * 8, 0),
           (2080, [float("inf")] * 16, 0), (2100, [], 0), (2120, [1.0, 2.0], 0), rows[0]]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = {}
    for r in nearest.nearest_neighbours(df.where("vec_id % 20 = 0"), df).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = base.astype(float)
    assert sorted(got) == list(range(0, 900, 20))
    for q, found in got.items():
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:20]
        assert [(r, i) for r, i, _ in sorted(found)] == list(enumerate(order, 1))
        assert np.allclose([s for _, _, s in sorted(found)], scores[order], rtol=1e-12)


def test_few_candidates_and_empty_table(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [0.5, 1.0], 1)], SCHEMA)
    got = nearest.nearest_neighbours(df, df).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 1), (1, 1, 0)]
    none = spark.createDataFrame([], SCHEMA)
    assert nearest.nearest_neighbours(none, none).count() == 0
