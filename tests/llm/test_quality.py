"""Quality scores: accuracy on labels the model never sees, and odd texts."""

import numpy as np

from sportsframe.llm import quality
from tests.llm.helpers import DOCS, docs, with_clashes


def test_agreement_finds_the_bad_check():
    rng = np.random.default_rng(0)
    truth = rng.random(20_000) < 0.7
    right = np.array([0.95, 0.9, 0.85, 0.5])  # the last check guesses
    cast = np.where(rng.random((len(truth), 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    good = dict(zip(map(tuple, patterns), quality.label_posteriors(patterns, counts)))
    found = np.array([good[tuple(c)] >= 0.5 for c in cast])
    assert (found == truth).mean() > 0.94
    assert abs(good[1, 1, 0, 1] - good[1, 1, 0, 0]) < 0.1


def test_scores_agree_with_held_labels(spark, sf01):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    model = quality.fit_quality(with_clashes(table))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    got = {r.doc_id: r for r in quality.score_quality(with_clashes(table), model).collect()}
    assert len(got) == table.count()
    right = [got[d].keep == bool(q) for d, q in labels.items() if d in got]
    clean = [got[d].keep for d, q in labels.items() if d in got and q]
    assert np.mean(right) > 0.95 and np.mean(clean) > 0.98
    odd = docs(spark, [None, "", " ", "x", "word " * 20_000])
    scores = {r.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert [scores[i] for i in range(3)] == [0, 0, 0] and len(scores) == 5


def test_empty_table(spark):
    assert quality.fit_quality(spark.createDataFrame([], DOCS)) is None
