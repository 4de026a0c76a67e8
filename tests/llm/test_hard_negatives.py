"""Hard negatives against all scores."""

import numpy as np
import pytest

from sportsframe.llm import hard_negatives
from tests.llm.helpers import with_clashes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, positives=5, negatives=5, least=80, most=100):
    out = {}
    for a, u, own in rows:
        if a % 20:
            continue
        scored = sorted(((-int(np.dot(u, v)), i, label) for i, v, label in rows if i != a))
        for p, pid in [(-s, i) for s, i, label in scored if label == own][:positives]:
            near = [(i, -s) for s, i, label in scored if label != own and least * p <= -100 * s <= most * p]
            out |= {(a, pid, r): (i, p, s) for r, (i, s) in enumerate(near[:negatives], 1)}
    return out


@pytest.mark.parametrize("spread", [1.0, 0.1])
def test_matches_all_scores(spark, monkeypatch, spread):
    for name, value in {"TILE_ROWS": 150, "CLUSTER_ANCHORS": 4, "STRIDE": 20, "SEARCHES": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 20
    base = np.floor(centres[rng.integers(0, 6, 500)] + rng.normal(size=(500, 8)) * 20 * spread)
    base[200:320] = base[0]  # one frequent vector: ties
    base[40] = 0
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(base)]
    odd = [(1000, None, 1), (1020, [1.0] * 8, None), (1040, [float("nan")] * 8, 1), (1060, [1.0, None] * 4, 1),
           (1080, [float("-inf")] * 8, 1), (1100, [], 1), (1120, [1.0, 2.0], 1), rows[0]]
    df = with_clashes(spark.createDataFrame(rows + odd, SCHEMA))
    got = hard_negatives.hard_negatives(df.where("vec_id % 20 = 0"), df).collect()
    found = {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score) for r in got}
    assert len(found) == len(got) and found == plain(rows)


def test_lists_end_early():
    rng = np.random.default_rng(6)
    near, far = rng.normal(size=(50, 8)) * 0.1 + 5, rng.normal(size=(500, 8)) * 0.1 - 5
    bound = hard_negatives.upper_bounds(near, np.vstack([near, far]))
    exact = (near / np.linalg.norm(near, axis=1)[:, None]) @ np.vstack([near, far]).T
    assert (bound >= exact.max(axis=0)).all() and bound[50:].max() < 0


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(none, none).count() == 0
