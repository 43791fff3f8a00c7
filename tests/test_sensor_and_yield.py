"""Sensor messages against Python's Decimal rounding; yield model chain laws."""

from __future__ import annotations

import json
import math
import os
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from agrispark.plans import sensor, yield_models
from tests.conftest import duck_for


def test_sensor_messages(spark, odd_dir):
    got = {r["reading_id"]: json.loads(r["value"]) for r in sensor.sensor_messages(
        sensor.read_table(spark, odd_dir, "sensor_readings")).collect()}
    pdf = pd.read_parquet(os.path.join(odd_dir, "sensor_readings.parquet"))
    assert len(got) == len(pdf)
    for row in pdf.itertuples():
        msg = got[row.reading_id]
        assert set(msg) == {"timestamp", "temperature", "humidity_soil", "air_quality"}
        assert msg["timestamp"] == (None if pd.isna(row.ts) else row.ts.strftime("%Y-%m-%d %H:%M:%S"))
        for m in ["temperature", "humidity_soil", "air_quality"]:
            v = getattr(row, m)
            exp = None if pd.isna(v) else float(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
            assert msg[m] == exp, (m, v, msg[m])


def test_correlation_matches_duckdb(spark, small_dir):
    enc = yield_models.encode_farms(spark, small_dir)
    wide = enc.table.toPandas()
    got = {(r[0], r[1]): r[2] for r in yield_models.farm_correlation_matrix(spark, small_dir).collect()}
    con = duck_for(small_dir)
    con.register("enc", wide)
    for a in enc.columns[:8]:
        for b in enc.columns:
            la, lb = enc.labels[a], enc.labels[b]
            n, cov, va, vb = con.execute(
                f'SELECT count(*), covar_samp("{a}", "{b}"), var_samp("{a}"), var_samp("{b}") FROM enc '
                f'WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL').fetchone()
            exp = None if n < 2 or not va or not vb else cov / math.sqrt(va * vb)
            if exp is None:
                assert got[(la, lb)] is None or abs(got[(la, lb)]) < 1e-6, (la, lb)
            else:
                assert math.isclose(got[(la, lb)], min(1.0, exp), rel_tol=1e-7, abs_tol=1e-9), (la, lb)


def test_yield_split_scaling_and_linear_fit(spark, small_dir):
    split = yield_models.yield_train_test_split(spark, small_dir).toPandas()
    assert (split["split"] == "test").sum() == math.ceil(0.2 * len(split))
    scaled = yield_models.yield_feature_scaling(spark, small_dir).toPandas()
    train = scaled[scaled["split"] == "train"]
    stats = train.groupby("feature")["value"].agg(["mean", "std"])
    assert (stats["mean"].abs() < 1e-9).all()
    preds = yield_models.yield_linear_regression(spark, small_dir).toPandas()
    wide = scaled.pivot(index="seq", columns="feature", values="value").sort_index()
    target = preds.set_index("seq").sort_index()
    tr = target[target["split"] == "train"].index
    x = np.column_stack([np.ones(len(tr)), wide.loc[tr].to_numpy()])
    coef, *_ = np.linalg.lstsq(x, target.loc[tr, "yield_tons"].to_numpy(), rcond=None)
    fitted = np.column_stack([np.ones(len(wide)), wide.to_numpy()]) @ coef
    assert np.allclose(fitted, target["prediction"].to_numpy(), rtol=1e-6, atol=1e-6)


def test_forest_beats_mean(spark, small_dir):
    preds = yield_models.yield_forest_regression(spark, small_dir)
    train_mean = preds.where("split = 'train'").agg(F.avg("yield_tons")).collect()[0][0]
    test = preds.where("split = 'test'").toPandas()
    mse = ((test["yield_tons"] - test["prediction"]) ** 2).mean()
    assert mse < ((test["yield_tons"] - train_mean) ** 2).mean()


def test_sensor_repeated_readings(spark, odd_dir):
    pdf = pd.read_parquet(os.path.join(odd_dir, "sensor_readings.parquet"))
    key = pdf[["ts", "temperature", "humidity_soil", "air_quality"]].astype(str).agg("|".join, axis=1)
    first = pdf.assign(key=key).groupby("key")["reading_id"].transform("min")
    expected = {(r, f) for r, f in zip(pdf["reading_id"], first) if r != f}
    got = {(r[0], r[1]) for r in sensor.sensor_repeated_readings(spark, odd_dir).collect()}
    assert got == expected


def test_scaling_of_indicators_comes_from_counts(spark, small_dir, monkeypatch):
    """Only numeric columns are averaged over the rows, however many categories there are."""
    averaged, fit = [], yield_models.fit_standard_scaler
    monkeypatch.setattr(yield_models, "fit_standard_scaler", lambda df, cols: averaged.extend(cols) or fit(df, cols))
    rows = yield_models.model_rows_of(spark, small_dir)
    features = np.array([r.features.toArray() for r in rows.with_features(rows.train).select("features").collect()])
    assert averaged == yield_models.NUMERIC_FEATURES
    assert np.allclose(features.mean(axis=0), 0, atol=1e-9)
    assert np.allclose(features.std(axis=0)[features.any(axis=0)], 1)
