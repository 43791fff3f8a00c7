"""Distribution reports without SQL, against NumPy brute force on the farm table."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from agrispark.plans import farm, yield_models


def farm_pdf(spark, data_dir) -> pd.DataFrame:
    return farm.farm_table(spark, data_dir).toPandas()


def gauss_density(values, xs, h):
    z = (xs[:, None] - values[None, :]) / h
    return np.exp(-0.5 * z * z).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_histograms_by_season_match_numpy_auto_bins(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = farm_pdf(spark, data_dir)
    pdf = pdf[pdf["season"].notna()]
    got = farm.farm_histograms_by_season(spark, data_dir).toPandas()
    for m in farm.SEASON_MEASURES:
        vals = pdf[m].dropna().to_numpy()
        edges = np.histogram_bin_edges(vals, bins="auto")
        sub = got[got["measure"] == m]
        assert sub["bin"].nunique() == len(edges) - 1, m
        for season, grp in pdf.groupby("season"):
            x = grp[m].dropna().to_numpy()
            lo, hi = edges[0], edges[-1]
            b = len(edges) - 1
            idx = np.minimum(np.floor(b * (x - lo) / (hi - lo)), b - 1).astype(int)
            exp = np.bincount(idx, minlength=b)
            rows = sub[sub["season"] == season].sort_values("bin")
            assert rows["count"].tolist() == exp.tolist(), (m, season)


def test_density_reports_match_brute_force(spark, small_dir):
    pdf = farm_pdf(spark, small_dir)
    kde = farm.farm_kde(spark, small_dir).toPandas()
    binned = farm.farm_kde_binned(spark, small_dir).toPandas()
    diag = farm.farm_pair_diagonal_kde(spark, small_dir).toPandas()
    for m in farm.FARM_MEASURES:
        v = pdf[m].dropna().to_numpy()
        n, s = len(v), v.std(ddof=1)
        h = s * n ** -0.2
        xs = v.min() + np.arange(200) * (v.max() - v.min()) / 199
        exp = gauss_density(v, xs, h)
        got = kde[kde["measure"] == m].sort_values("point")
        assert np.allclose(got["density"], exp, rtol=1e-9, atol=1e-15)
        assert np.allclose(got["scaled"], exp * n * (v.max() - v.min()) / 10, rtol=1e-9)
        gb = binned[binned["measure"] == m].sort_values("point")
        assert np.allclose(gb["x"], xs)
        w = (v.max() - v.min()) / 10000
        assert (np.abs(gb["density"].to_numpy() - exp) <= 0.125 * w / h ** 2 + 1e-15).all()
        a, b = v.min() - 3 * h, v.max() + 3 * h
        xd = a + np.arange(200) * (b - a) / 199
        gd = diag[diag["measure"] == m].sort_values("point")
        assert np.allclose(gd["x"], xd) and np.allclose(gd["density"], gauss_density(v, xd, h), rtol=1e-9)


def test_season_density_matches_brute_force(spark, small_dir):
    pdf = farm_pdf(spark, small_dir)
    pdf = pdf[pdf["season"].notna()]
    got = farm.farm_kde_by_season(spark, small_dir).toPandas()
    for m in farm.SEASON_MEASURES:
        allv = pdf[m].dropna().to_numpy()
        xs = allv.min() + np.arange(200) * (allv.max() - allv.min()) / 199
        for season, grp in pdf.groupby("season"):
            v = grp[m].dropna().to_numpy()
            rows = got[(got["measure"] == m) & (got["season"] == season)].sort_values("point")
            if len(v) < 2 or v.std(ddof=1) == 0:
                assert rows.empty
                continue
            exp = gauss_density(v, xs, v.std(ddof=1) * len(v) ** -0.2)
            assert np.allclose(rows["density"], exp, rtol=1e-9, atol=1e-15), (m, season)


def test_approximate_describe_rank_law(spark, odd_dir):
    pdf = farm_pdf(spark, odd_dir)
    got = farm.farm_describe_approx(spark, odd_dir).toPandas().set_index("measure")
    for m in farm.FARM_MEASURES:
        v = np.sort(pdf[m].dropna().to_numpy())
        assert got.loc[m, "count"] == len(v)
        assert math.isclose(got.loc[m, "mean"], v.mean(), rel_tol=1e-9)
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.floor(q * (len(v) - 1))
            positions = np.flatnonzero(v == got.loc[m, col])
            assert len(positions) > 0
            assert np.abs(positions - target).min() <= 0.01 * len(v)


def test_encoded_features_match_pandas(spark, odd_dir):
    pdf = farm_pdf(spark, odd_dir)
    got = yield_models.farm_encoded_features(spark, odd_dir).toPandas()
    ids = sorted(pdf["farm_id"].unique(), key=lambda s: s.encode())
    code = {f: float(i) for i, f in enumerate(ids)}
    expected = {}
    for row in pdf.itertuples():
        expected[(row.seq, "farm_id_code")] = code[row.farm_id]
        for m in farm.FARM_MEASURES:
            v = getattr(row, m)
            expected[(row.seq, m)] = None if pd.isna(v) else v
    for c in farm.FARM_CATEGORIES:
        vocab = sorted(pdf[c].dropna().unique(), key=lambda s: s.encode())[1:]
        for row in pdf[["seq", c]].itertuples(index=False):
            for v in vocab:
                expected[(row[0], f"{c}_{v}")] = 1.0 if row[1] == v else 0.0
    actual = {(r.seq, r.feature): (None if pd.isna(r.value) else r.value) for r in got.itertuples()}
    assert actual == expected
