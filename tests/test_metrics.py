"""Metric and feature operators on small made-up inputs with known answers."""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd

from agrispark.operators.aggregate import extremes
from agrispark.operators.correlation import _pair_sums, correlation_matrix
from agrispark.operators.distribution import histogram
from agrispark.operators.features import exact_split, one_hot_drop_first, one_hot_vocab
from agrispark.operators.metrics import accuracy, classification_report, regression_metrics
from agrispark.operators.profile import count_duplicates
from agrispark.operators.ranking import dense_codes


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "t double, p double")
    r = regression_metrics(df, "t", "p").collect()[0]
    assert math.isclose(r["mse"], 1 / 3) and math.isclose(r["r2"], 0.5)


def test_accuracy_and_report(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "t string, p string")
    assert accuracy(df, "t", "p").collect()[0]["accuracy"] == 0.5
    rep = {r["class_name"]: r for r in classification_report(df, "t", "p").collect()}
    assert math.isclose(rep["a"]["f1"], 2 / 3) and math.isclose(rep["b"]["f1"], 0.5) and rep["c"]["f1"] == 0
    assert math.isclose(rep["macro avg"]["f1"], 7 / 18)
    assert math.isclose(rep["weighted avg"]["f1"], 0.458333333, rel_tol=1e-6)
    assert rep["accuracy"]["precision"] is None and rep["accuracy"]["support"] == 4


def test_duplicates_extremes_histogram(spark):
    dup = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "x string")
    assert count_duplicates(dup).collect()[0]["duplicates"] == 2
    ex = spark.createDataFrame([(1, "b", 5.0), (2, "a", 5.0), (0, "c", None)], "seq long, crop string, v double")
    got = {r["metric"]: r["crop"] for r in extremes(ex, [("v", "hi", "lo")], "crop", "seq").collect()}
    assert got == {"hi": "b", "lo": "b"}
    h = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r["count"] for r in histogram(h, ["x"], 2).orderBy("bin").collect()] == [1, 2]


def test_codes_indicators_split_and_constant_correlation(spark):
    ids = spark.createDataFrame([("F2",), ("F10",), ("F1",)], "farm_id string")
    codes, _ = dense_codes(ids, "farm_id", "code")
    assert dict(codes.collect()) == {"F1": 0, "F10": 1, "F2": 2}
    seasons = spark.createDataFrame([("Zaid",), ("Kharif",), ("Rabi",)], "season string")
    _, _, labels = one_hot_drop_first(seasons, one_hot_vocab(seasons, ["season"]))
    assert labels == ["season_Rabi", "season_Zaid"]
    eleven = spark.range(11).withColumnRenamed("id", "key")
    assert exact_split(eleven, "key").where("split = 'test'").count() == 3
    flat = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    corr = {(r[0], r[1]): r[2] for r in correlation_matrix(flat, ["x", "y"]).collect()}
    assert corr[("x", "y")] is None and corr[("y", "y")] == 1.0


def test_correlation_looks_for_extremes_once_for_all_columns_without_gaps():
    rng = np.random.default_rng(3)
    one_gap = rng.normal(size=(10_000, 40))
    one_gap[::7, 0] = np.nan
    gaps = np.where(rng.random(one_gap.shape) < 0.1, np.nan, one_gap)

    def fastest(values: np.ndarray) -> float:
        times = []
        for _ in range(3):
            start = time.perf_counter()
            sums = next(_pair_sums([pd.DataFrame(values)], 40, np.zeros(40)))
            times.append(time.perf_counter() - start)
        both = ~np.isnan(values[:, [0]]) & ~np.isnan(values)
        first = sums[sums["a"] == 0]
        assert np.array_equal(first["n"], both.sum(axis=0))
        assert np.array_equal(first["bmin"], np.where(both, values, np.inf).min(axis=0))
        assert np.array_equal(first["amax"], np.where(both, values[:, [0]], -np.inf).max(axis=0))
        return min(times)

    assert fastest(one_gap) < 0.5 * fastest(gaps)
