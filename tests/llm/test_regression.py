"""The penalised regression: its optimality conditions, and the words that it picks."""

from __future__ import annotations

import numpy as np

from agrispark.llm import regression


def test_weights_meet_the_optimality_conditions():
    rng = np.random.default_rng(3)
    features = rng.random((600, 80)) < 0.2
    labels = (features[:, 0] | features[:, 1] & ~features[:, 2] | (rng.random(600) < 0.05)).astype(float)
    row, place = np.nonzero(features)
    for penalty in (0.02, 0.004):
        weights, intercept = regression.fit_sparse(place, row, labels, 80, penalty)
        rest = 1 / (1 + np.exp(-(features @ weights + intercept))) - labels
        slope = rest @ features / 600
        assert abs(rest.mean()) < 1e-3
        assert np.all(np.abs(slope[weights == 0]) < 1.05 * penalty)
        assert np.allclose(slope[weights != 0], -penalty * np.sign(weights[weights != 0]), atol=0.05 * penalty)


def test_telling_words_are_found(spark):
    """Made-up word lists; one word decides the label, and a rare one must not."""
    rows = [(float(i % 4 == 0), i % 3, ["common", f"w{i % 7}"] + ["bad"] * (i % 4 == 0) + ["rare"] * (i == 0))
            for i in range(240)]
    words, intercept = regression.fit_words(
        spark.createDataFrame(rows, "label double, fold int, words array<string>"), (0.1, 0.001), 3, 5)
    assert max(words, key=words.get) == "bad" and "rare" not in words
    assert intercept < 0 < intercept + words["bad"]
