"""The forest against trees grown one node after another on the same bootstrap samples."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrispark.operators import boosting, forest
from agrispark.operators.forest import ForestPreset

PRESET = ForestPreset(trees=6, depth=4, seed=7)
LEVELS = {"kind": ["a", "b", "c"]}


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(4)
    made = []
    for i in range(400):
        x, z, kind = rng.randint(0, 9) / 2, rng.random(), rng.choice(["a", "b", "c", None])
        made.append((i, x, z, kind, 3 * x + 10 * (kind == "b") + 5 * (z > 0.4) + rng.random()))
    return spark.createDataFrame(made, "id long, x double, z double, kind string, y double").cache()


def _plain(rows: list, weights: np.ndarray, tests: list) -> np.ndarray:
    """Predictions of one tree for all rows; ``weights`` says how often it draws each."""
    y, found = np.array([r.y for r in rows]), np.zeros(len(rows))
    sides = [np.array([test(r) for r in rows]) for test in tests]

    def error(own: np.ndarray) -> float:
        mean = np.average(y[own], weights=weights[own])
        return weights[own] @ (y[own] - mean) ** 2

    def grow(own: np.ndarray, depth: int) -> None:
        best = (error(own) - 1e-7, None)
        for side in sides if depth else []:
            if weights[own & side].sum() and weights[own & ~side].sum():
                left = error(own & side) + error(own & ~side)
                if left < best[0] - 1e-7:
                    best = (left, side)
        if best[1] is None:
            found[own] = np.average(y[own], weights=weights[own])
        else:
            grow(own & best[1], depth - 1)
            grow(own & ~best[1], depth - 1)

    grow(np.ones(len(rows), bool), PRESET.depth)
    return found


@pytest.mark.parametrize("task_rows", [10_000, 150])
def test_forest_is_the_mean_of_plain_trees(spark, table, monkeypatch, task_rows):
    """In one task, and in three: which rows a tree draws does not depend on the tasks."""
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    model = forest.fit_forest(table, "id", "y", ["x", "z"], LEVELS, PRESET, 400)
    found = [r.predictions[0] for r in boosting.predict_trees(table, [model]).orderBy("id").collect()]
    rows = table.withColumn("draw", F.xxhash64(F.lit(PRESET.seed), "id")).orderBy("id").collect()
    tests = [lambda r, c=c, e=e: r[c] > e for c in ("x", "z") for e in model.binning.edges[c]]
    tests += [lambda r, v=v: r["kind"] == v for v in "bc"]
    keys, draws = np.array([r.draw for r in rows]), forest._draws()
    trees = [_plain(rows, forest.bootstrap_weights(keys, t, draws), tests) for t in range(PRESET.trees)]
    assert np.allclose(found, np.mean(trees, axis=0), atol=1e-6)


def test_trees_draw_rows_as_often_as_there_are_rows():
    keys, draws = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 100_000), forest._draws()
    first, second = (forest.bootstrap_weights(keys, tree, draws) for tree in (0, 1))
    assert abs(first.mean() - 1) < 0.02 and abs(first.var() - 1) < 0.03
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_forest_without_rows_predicts_zero(table):
    model = forest.fit_forest(table.limit(0), "id", "y", ["x", "z"], LEVELS, PRESET, 0)
    assert boosting.predict_trees(table.limit(1), [model]).first().predictions == [0.0]
