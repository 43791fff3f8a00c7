"""Distributed ranks and quantiles against pandas and NumPy on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from agrispark.operators.quantiles import exact_quantiles, iqr_fences, remove_outliers_iqr
from agrispark.operators.ranking import dense_codes, kth_smallest, running_total


def test_running_total_matches_cumsum(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.choice(["a", "b", "c"], 400), "v": rng.permutation(400).astype(float),
                        "w": rng.integers(1, 5, 400)})
    # one group holds most rows, like a hot key
    pdf.loc[:250, "g"] = "a"
    df = spark.createDataFrame(pdf)
    got = running_total(df, ["v"], ["g"], "w", "before", "total", partitions=7).toPandas()
    exp = pdf.sort_values(["g", "v"]).copy()
    exp["before"] = exp.groupby("g")["w"].cumsum() - exp["w"]
    exp["total"] = exp.groupby("g")["w"].transform("sum")
    merged = got.merge(exp, on=["g", "v"], suffixes=("", "_e"))
    assert len(merged) == 400
    assert (merged["before"] == merged["before_e"]).all()
    assert (merged["total"] == merged["total_e"]).all()


def test_dense_codes_distributed_equals_local(spark):
    values = [f"F{i}" for i in [2, 10, 1, 10, 3, 2]] + [None, "F1000", "f7", " F8"]
    df = spark.createDataFrame([(v,) for v in values], "farm_id string")
    local, _ = dense_codes(df, "farm_id", "code")
    dist, _ = dense_codes(df, "farm_id", "code", max_local_rows=0)
    exp = {v: i for i, v in enumerate(sorted({v for v in values if v is not None}, key=lambda s: s.encode()))}
    assert dict(local.collect()) == exp
    assert dict(dist.collect()) == exp


def test_kth_smallest_distributed(spark):
    df = spark.range(1000).selectExpr("id", "(id * 7919) % 1000 AS k")
    assert kth_smallest(df, ["k"], 123, n_rows=10**9) == (123,)


@pytest.mark.parametrize("limit", [0, 10**6])
def test_exact_quantiles_both_strategies(spark, limit):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(50, 10, 300).round(1), np.full(200, 42.0), [np.nan, 1e6]])
    pdf = pd.DataFrame({"x": vals, "y": rng.integers(0, 9, len(vals)).astype(float)})
    df = spark.createDataFrame(pdf)
    got = {r["column"]: r for r in exact_quantiles(df, ["x", "y"], [0.25, 0.5, 0.75],
                                                   max_distinct_in_task=limit).collect()}
    for c in ["x", "y"]:
        exp = pdf[c].dropna().quantile([0.25, 0.5, 0.75]).to_list()
        for i, e in enumerate(exp):
            assert math.isclose(got[c][f"q_{i}"], e, rel_tol=1e-12), (c, i)


def test_iqr_small_example_and_sequential_passes(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    f = iqr_fences(df, "x")
    assert (f["q1"], f["q3"], f["lower"], f["upper"]) == (1.75, 4.75, -2.75, 9.25)
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"id": range(500), "a": rng.normal(0, 1, 500), "b": rng.standard_cauchy(500)})
    kept, passes = remove_outliers_iqr(spark.createDataFrame(pdf), ["a", "b"])
    exp = pdf
    for c in ["a", "b"]:
        q1, q3 = exp[c].quantile(0.25), exp[c].quantile(0.75)
        exp = exp[(exp[c] >= q1 - 1.5 * (q3 - q1)) & (exp[c] <= q3 + 1.5 * (q3 - q1))]
    assert sorted(r["id"] for r in kept.collect()) == sorted(exp["id"])
    assert passes[-1]["rows_out"] == len(exp)
