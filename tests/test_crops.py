"""Crop job: sheet cleaning and outlier passes against pandas; split, model and report laws."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from agrispark.plans import crops

DEC = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")
FEATURES = ["N", "P", "K", "temperature", "humidity", "ph", "rainfall"]


def pandas_clean(data_dir):
    lines = pd.read_parquet(os.path.join(data_dir, "soil_csv.parquet")).sort_values("line_id")
    rows = []
    for line_id, line_no, line in zip(lines.line_id, lines.line_no, lines.line):
        if line_no == 0:
            continue
        line = line[:-1] if line.endswith("\r") else line
        if line.strip(" \t") == "":
            continue
        parts = re.split(r";[ \t]*", line)
        f = [(parts[i] if i < len(parts) and parts[i] != "" else None) for i in range(8)]
        ints = [int(x) if x is not None and re.fullmatch(r"\s*[+-]?\d+\s*", x) else None for x in f[:3]]
        meas = [float(x.replace(",", ".")) if x is not None and DEC.fullmatch(x.replace(",", ".")) else None
                for x in f[3:7]]
        label = f[7].replace(",", ".") if f[7] is not None else None
        rows.append([line_id, *ints, *meas, label])
    df = pd.DataFrame(rows, columns=["line_id", *FEATURES, "label"]).dropna()
    return df.drop_duplicates(subset=[*FEATURES, "label"], keep="first")


def pandas_outliers(df):
    for c in FEATURES:
        q1, q3 = df[c].quantile(0.25), df[c].quantile(0.75)
        df = df[(df[c] >= q1 - 1.5 * (q3 - q1)) & (df[c] <= q3 + 1.5 * (q3 - q1))]
    return df


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_clean_and_outliers_match_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    clean = pandas_clean(data_dir)
    job = crops.CropJob(spark, data_dir)
    got = job.clean.toPandas().sort_values("line_id")
    assert got["line_id"].tolist() == clean["line_id"].tolist()
    assert got["label"].tolist() == clean["label"].tolist()
    for c in FEATURES:
        assert got[c].astype(float).tolist() == clean[c].astype(float).tolist()
    kept = pandas_outliers(clean)
    assert sorted(r["line_id"] for r in job.kept.collect()) == sorted(kept["line_id"])
    fences = job.passes
    assert [p["column_name"] for p in fences] == FEATURES
    assert fences[-1]["rows_out"] == len(kept)


def test_crop_job_laws(spark, small_dir):
    job = crops.CropJob(spark, small_dir)
    split = job.split.select("line_id", "split").toPandas()
    m = len(split)
    assert (split["split"] == "test").sum() == math.ceil(0.2 * m)
    again = crops.CropJob(spark, small_dir).split.select("line_id", "split").toPandas()
    assert split.sort_values("line_id").values.tolist() == again.sort_values("line_id").values.tolist()
    preds = job.predictions.toPandas()
    assert len(preds) == math.ceil(0.2 * m)
    train_labels = job.split.where("split = 'train'").toPandas()["label"]
    majority = train_labels.value_counts().idxmax()
    assert (preds["label"] == preds["predicted_label"]).mean() > (preds["label"] == majority).mean()
    reloaded = job.save_and_reload().transform(job.test_rows).select("line_id", "predicted_label").toPandas()
    merged = preds.merge(reloaded, on="line_id", suffixes=("", "_reloaded"))
    assert len(merged) == len(preds)
    assert (merged["predicted_label"] == merged["predicted_label_reloaded"]).all()
    report = {r["class_name"]: r for r in crops.classification_report(job.predictions, "label",
                                                                      "predicted_label").collect()}
    classes = set(preds["label"]) | set(preds["predicted_label"])
    assert set(report) == classes | {"accuracy", "macro avg", "weighted avg"}
    assert sum(report[c]["support"] for c in classes) == len(preds)
    assert math.isclose(report["accuracy"]["f1"], (preds["label"] == preds["predicted_label"]).mean())
