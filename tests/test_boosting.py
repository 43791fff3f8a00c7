"""Boosted trees against a plain version that grows one node after another."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrispark.operators import boosting
from agrispark.operators.boosting import BoostPreset

LEVELS = {"kind": ["a", "b", "c"], "sole": ["only"]}
PRESETS = [BoostPreset(3, 3, 0.5), BoostPreset(2, 2, 0.3)]


def _plain(rows: list[dict], preset: BoostPreset, tests: list) -> list[float]:
    """Predictions after growing each node by trying every test on all of its rows."""
    made = [sum(r["y"] for r in rows) / len(rows)] * len(rows)

    def grow(own: list[int], rest: list[float], depth: int) -> None:
        total = sum(rest[i] for i in own)
        best = (1e-9, None)
        if depth:
            for test in tests:
                right = [i for i in own if test(rows[i])]
                if 0 < len(right) < len(own):
                    g = sum(rest[i] for i in right)
                    gain = (g * g / (len(right) + 1) + (total - g) ** 2 / (len(own) - len(right) + 1)
                            - total ** 2 / (len(own) + 1))
                    if gain > best[0] + 1e-9:
                        best = (gain, test)
        if best[1] is None:
            for i in own:
                made[i] += preset.rate * total / (len(own) + 1)
        else:
            grow([i for i in own if best[1](rows[i])], rest, depth - 1)
            grow([i for i in own if not best[1](rows[i])], rest, depth - 1)

    for _ in range(preset.rounds):
        grow(list(range(len(rows))), [r["y"] - m for r, m in zip(rows, made)], preset.depth)
    return made


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = []
    for i in range(300):
        x, z, kind = rng.randint(0, 9) / 2, rng.random(), rng.choice(["a", "b", "c", None])
        made.append({"id": i, "x": x, "z": z, "kind": kind, "sole": "only",
                     "y": 3 * x + 10 * (kind == "b") + 5 * (z > 0.4) + rng.random()})
    return made


@pytest.mark.parametrize("task_rows", [10_000, 150])
def test_trees_match_a_plain_version(spark, rows, monkeypatch, task_rows):
    """In one task, and in two that exchange their sums."""
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    table = spark.createDataFrame(rows, "id long, x double, z double, kind string, sole string, y double").cache()
    models = boosting.fit_boosted_trees(table, "y", ["x", "z"], LEVELS, PRESETS, len(rows))
    found = [r.predictions for r in boosting.predict_trees(table, models).orderBy("id").collect()]
    edges = models[0].binning.edges
    tests = [lambda r, c=c, e=e: r[c] > e for c in ("x", "z") for e in edges[c]]
    tests += [lambda r, v=v: r["kind"] == v for v in "bc"]
    for k, preset in enumerate(PRESETS):
        assert np.allclose([p[k] for p in found], _plain(rows, preset, tests), atol=1e-3 if task_rows == 150 else 1e-9)


def test_unknown_categories_and_empty_tables(spark, rows):
    table = spark.createDataFrame(rows, "id long, x double, z double, kind string, sole string, y double")
    models = boosting.fit_boosted_trees(table, "y", ["x", "z"], LEVELS, PRESETS, len(rows))
    odd = table.where("kind is null").withColumn("new", F.lit("never seen"))
    same = boosting.predict_trees(odd, models).select("id", "predictions").collect()
    assert same == boosting.predict_trees(odd.withColumn("kind", F.col("new")), models).select("id", "predictions").collect()
    empty = boosting.fit_boosted_trees(table.limit(0), "y", ["x", "z"], LEVELS, PRESETS, 0)
    assert boosting.predict_trees(table.limit(1), empty).first().predictions == [0.0, 0.0]


def test_tasks_exchange_hundreds_of_sums_in_seconds(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 150)
    table = spark.createDataFrame(rows, "id long, x double, z double, kind string, sole string, y double")
    start = time.monotonic()
    model, = boosting.fit_boosted_trees(table, "y", ["x", "z"], LEVELS, [BoostPreset(100, 3, 0.1)], len(rows))
    assert len(model.cuts) == 100
    assert time.monotonic() - start < 100


def test_sums_go_through_messages_where_the_folder_is_not_local(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, "id long, x double, z double, kind string, sole string, y double").cache()
    alone, = boosting.fit_boosted_trees(table, "y", ["x", "z"], LEVELS, PRESETS[1:], len(rows))
    monkeypatch.setattr(boosting, "work_dir", lambda spark, name: f"store://host/{name}")
    monkeypatch.setattr(boosting, "MESSAGE_TASK_ROWS", 150)
    shared, = boosting.fit_boosted_trees(table, "y", ["x", "z"], LEVELS, PRESETS[1:], len(rows))
    assert all(np.array_equal(a, b) for a, b in zip(alone.cuts, shared.cuts))
    assert np.allclose(np.concatenate(alone.values), np.concatenate(shared.values), atol=1e-3)


def _random_descent(depth: int, rows: int = 5_003):
    """Bins of random rows, a full random tree over them, and the leaf of each row found one by one."""
    rng = np.random.default_rng(depth)
    layout = boosting.Layout(boosting.Binning({"x": np.arange(20.0), "z": np.arange(3.0)}, {"kind": ["a", "b", "c"]}))
    bins = np.stack([rng.integers(0, size, rows) for size in layout.sizes], axis=1).astype(np.uint8)
    cuts = [rng.choice([-1, *np.flatnonzero(layout.allowed)], 1 << level) for level in range(depth)]
    leaves = []
    for row in bins:
        node = 0
        for level in cuts:
            cut = level[node]
            column, bin_ = layout.column[cut], cut - layout.first[layout.column[cut]]
            right = cut >= 0 and (row[column] == bin_ if layout.is_category[cut] else row[column] > bin_)
            node = 2 * node + int(right)
        leaves.append(node)
    return layout, bins, cuts, np.array(leaves)


@pytest.mark.parametrize("depth", [1, 6, 9])
@pytest.mark.parametrize("kept", [1_024, 0])
def test_rows_reach_the_same_leaves_by_bits_and_by_lookup(monkeypatch, depth, kept):
    monkeypatch.setattr(boosting, "KEPT_TESTS", kept)
    layout, bins, cuts, leaves = _random_descent(depth)
    block = boosting.Block(layout, bins)
    drawn = np.arange(len(bins)) % 3 > 0
    descent = boosting.Descent(layout, block.bins, block.tests, drawn)
    for level, tests in enumerate(cuts, 1):
        descent.step(tests)
        marked = np.arange(1 << level) % 2 == 0
        at = leaves >> (depth - level)
        assert np.array_equal(descent.rows(marked), np.flatnonzero(drawn & marked[at]))
    assert np.array_equal(descent.node[drawn], leaves[drawn])


def test_a_tree_of_six_levels_takes_few_passes_over_the_rows():
    """Predicting takes less time than looking up a test for each row and level."""
    layout, bins, cuts, _ = _random_descent(6)
    bins = np.tile(bins, (13, 1))
    trees = 30
    model = boosting.TreeModel("trees", boosting.Binning({"x": np.arange(20.0), "z": np.arange(3.0)}, {"kind": ["a", "b", "c"]}),
                               0.0, [np.concatenate(cuts)] * trees, [np.arange(64.0)] * trees)
    predict = model.predictor()
    columns = np.ascontiguousarray(bins.T)

    def look_up() -> np.ndarray:
        total = np.zeros(len(bins))
        for _ in range(trees):
            node = np.zeros(len(bins), np.int64)
            for level in cuts:
                column, right = layout.tests(level)
                place = column.take(node) * len(bins) + np.arange(len(bins))
                node = 2 * node + right.take(node * (len(right) // len(column)) + columns.ravel().take(place))
            total += node
        return total

    def fastest(run) -> float:
        times = []
        for _ in range(3):
            start = time.perf_counter()
            run()
            times.append(time.perf_counter() - start)
        return min(times)

    assert np.array_equal(predict(bins), look_up())
    assert fastest(lambda: predict(bins)) < 0.7 * fastest(look_up)


def test_tasks_predict_without_the_package_on_their_path(tmp_path):
    code = f"""
import sys
sys.path.insert(0, {str(Path(boosting.__file__).parents[2])!r})
from agrispark.operators.boosting import BoostPreset, fit_boosted_trees, predict_trees
from agrispark.session import build_session
spark = build_session(master="local[1]", shuffle_partitions=1)
rows = spark.range(20).selectExpr("double(id) x", "double(id) y")
print(predict_trees(rows, fit_boosted_trees(rows, "y", ["x"], {{}}, [BoostPreset(2, 2, 0.5)], 20)).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120)
    assert done.stdout.split()[-1:] == ["20"], done.stderr[-2000:]
