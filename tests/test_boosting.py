"""Boosted class models on small built rows."""

import numpy as np

from sportsframe.models.boosting import boosted_probabilities


def test_one_round_gives_the_shares_of_the_leaves(spark):
    rows = spark.createDataFrame([(i, [float(i % 4 > 1)], "a" if i % 4 == 0 or i % 4 > 1 else "b") for i in range(80)],
                                 "id long, x array<double>, y string")
    out = {r.id: r.probs for r in boosted_probabilities(rows, ["a", "b"], 1, 2).collect()}
    # Half of the runners on the left are of each class, so their mean of -1 and 1 is 0; on the right all are "a".
    sure = 1 / (1 + np.exp(-2))
    assert np.allclose(out[0], [0.5, 0.5]) and np.allclose(out[2], [sure, 1 - sure])
