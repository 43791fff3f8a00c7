"""Property tests on small made-up tables: nulls, ties, constant columns and empty input."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agrispark.operators.aggregate import extremes, total_by
from agrispark.operators.distribution import histogram
from agrispark.operators.quantiles import describe, exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3, allow_nan=False)),
                  min_size=0, max_size=40)


@SETTINGS
@given(xs=values, distributed=st.booleans())
def test_quantiles_match_numpy(spark, xs, distributed):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = exact_quantiles(df, ["x"], [0.0, 0.25, 0.5, 0.75, 1.0],
                          max_distinct_in_task=0 if distributed else 10**6).collect()
    present = [x for x in xs if x is not None]
    if not present:
        assert got == []
        return
    exp = np.quantile(np.array(present), [0.0, 0.25, 0.5, 0.75, 1.0])
    for i, e in enumerate(exp):
        assert math.isclose(got[0][f"q_{i}"], e, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(xs=values)
def test_describe_matches_pandas(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    row = describe(df, ["x"]).collect()[0]
    s = pd.Series([x for x in xs if x is not None], dtype=float)
    assert row["count"] == len(s)
    if len(s) == 0:
        assert row["mean"] is None and row["q50"] is None
        return
    assert math.isclose(row["mean"], s.mean(), rel_tol=1e-9, abs_tol=1e-9)
    assert (row["std"] is None) == (len(s) < 2)
    if len(s) >= 2:
        assert math.isclose(row["std"], s.std(), rel_tol=1e-7, abs_tol=1e-9)
    assert math.isclose(row["q25"], s.quantile(0.25), rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(xs=values, bins=st.integers(1, 12))
def test_histogram_counts_every_value_once(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = histogram(df, ["x"], bins).orderBy("bin").collect()
    present = [x for x in xs if x is not None]
    if not present:
        assert rows == []
        return
    assert [r["bin"] for r in rows] == list(range(bins))
    assert sum(r["count"] for r in rows) == len(present)
    # Edges come from lo + i * (hi - lo) / bins, so they match min and max up to rounding.
    span = max(present) - min(present) or 1.0
    assert rows[0]["lower"] <= min(present)
    assert rows[-1]["upper"] >= max(present) - 1e-12 * max(span, abs(max(present)), abs(min(present)))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                               st.one_of(st.none(), st.integers(0, 3).map(float))), max_size=30))
def test_extremes_and_totals(spark, rows):
    data = [(i, label, v) for i, (label, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, label string, v double")
    got = {r["metric"]: (r["label"], r["value"]) for r in extremes(df, [("v", "hi", "lo")], "label", "seq").collect()}
    present = [(s, lab, v) for s, lab, v in data if v is not None]
    if not present:
        assert got == {"hi": (None, None), "lo": (None, None)}
    else:
        hi = max(v for _, _, v in present)
        lo = min(v for _, _, v in present)
        assert got["hi"] == (min((s, lab) for s, lab, v in present if v == hi)[1], hi)
        assert got["lo"] == (min((s, lab) for s, lab, v in present if v == lo)[1], lo)
    totals = {r["label"]: r["v"] for r in total_by(df, ["label"], ["v"]).collect()}
    exp = {}
    for _, lab, v in data:
        if lab is not None:
            exp[lab] = exp.get(lab, 0.0) + (v or 0.0)
    assert totals == exp
