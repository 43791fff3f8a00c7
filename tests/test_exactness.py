"""Results that must not depend on table size, storage or text details."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrispark.operators import quantiles
from agrispark.operators.models import training_partitions
from agrispark.operators.quantiles import exact_quantiles, remove_outliers_iqr, selected_quantiles
from agrispark.operators.ranking import running_total
from agrispark.plans import farm, feeds
from agrispark.sources.sheets import write_delimited


@pytest.fixture(scope="module")
def many_values(spark):
    return spark.range(120_000).select((F.xxhash64("id") % 10**9 / 7.0).alias("v")).persist()


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_distributed_quantiles_match_numpy(spark, many_values, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = many_values.toPandas()["v"].to_numpy()
        row = exact_quantiles(many_values, ["v"], [0.25, 0.5, 0.9], max_distinct_in_task=0).first()
        assert [row.q_0, row.q_1, row.q_2] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.9]), rel=1e-12)
        small = exact_quantiles(many_values, ["v"], [0.25, 0.5, 0.9]).first()
        assert (row.q_0, row.q_1, row.q_2) == (small.q_0, small.q_1, small.q_2)
        ranks = running_total(many_values.distinct(), ["v"]).select("rank_before").toPandas()["rank_before"]
        assert sorted(ranks) == list(range(len(np.unique(values))))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_outlier_passes_do_not_depend_on_size(many_values):
    large, passes = remove_outliers_iqr(many_values, ["v"], k=0.1, max_distinct_in_task=0)
    small, expected = remove_outliers_iqr(many_values, ["v"], k=0.1)
    assert passes == expected and 0 < large.count() == small.count() < 120_000


def test_outlier_passes_over_many_values_do_not_sort_them_all(many_values, monkeypatch):
    monkeypatch.setattr(quantiles, "running_total", None)
    _, (found,) = remove_outliers_iqr(many_values, ["v"], max_distinct_in_task=0)
    values = many_values.toPandas()["v"].to_numpy()
    assert [found["q1"], found["q3"]] == pytest.approx(np.quantile(values, [0.25, 0.75]), rel=1e-12)


def test_selected_quantiles_of_odd_columns(spark, many_values):
    """Missing values, a value that a third of all rows have, few rows, and none."""
    v = F.when(F.rand(1) < 0.1, None).when(F.rand(2) < 0.1, float("nan")).when(F.rand(3) < 0.3, 5.0).otherwise(F.col("v"))
    odd = spark.createDataFrame(many_values.select(v.alias("v")).collect(), "v double").persist()
    values = [r.v for r in odd.collect() if r.v is not None and not math.isnan(r.v)]
    probs = [0.0, 0.25, 0.5, 0.5001, 1.0]
    rows, found = selected_quantiles(odd, "v", probs)
    assert rows == 120_000 and found == pytest.approx(np.quantile(values, probs), rel=1e-12)
    few = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert selected_quantiles(few, "v", [0.25, 0.75]) == (5, [1.75, 4.75])
    assert selected_quantiles(few.where("v is null"), "v", [0.5]) == (1, None)


def test_written_text_keeps_outer_spaces(spark, tmp_path):
    rows = [(1, "rice"), (2, "rice "), (3, " rice")]
    path = write_delimited(spark.createDataFrame(rows, "n int, label string"), str(tmp_path / "out"))
    lines = [r.value for r in spark.read.text(path).collect()]
    assert sorted(x for x in lines if x != "n;label") == ["1;rice", "2;rice ", "3; rice"]


def test_climate_summary_has_only_latitude_bands(spark, tmp_path):
    # Lines made up for the test: one climate record, one soil record, one header.
    climate = "1990;1;35-40N;" + ";".join(["1,5"] * 15)
    soil = "90;42;43;20,8;82,0;6,5;202,9;rice"
    feed = spark.createDataFrame(
        [(1, "data", 0, 1, None, f"year;month;lat\n{climate}\n{soil}".encode())],
        "msg_id long, topic string, kafka_partition int, kafka_offset long, msg_ts timestamp_ntz, value binary")
    feed.write.parquet(str(tmp_path / "climate_feed.parquet"))
    rows = feeds.climate_band_summary(spark, str(tmp_path)).collect()
    assert {r.lat for r in rows} == {"35-40N"} and len(rows) == 15 and all(r["mean"] == 1.5 for r in rows)


LOG = ("seq long, written_at timestamp, farm_id string, crop_type string, farm_area_acres double, "
       "irrigation_type string, fertilizer_used_tons double, pesticide_used_kg double, yield_tons double, "
       "soil_type string, season string, water_usage_cubic_meters double")


def _write(seq, farm_id, crop, area, tons, season="Rabi"):
    return (seq, None, farm_id, crop, area, None, None, None, tons, None, season, None)


def test_yield_per_acre_by_hand(spark, tmp_path):
    rows = [_write(1, "F1", "Rice", 2.0, 2.0), _write(2, "F2", "Rice", 2.0, 4.0), _write(3, "F3", "Rice", 1.0, 4.0),
            _write(4, "F1", "Rice", 1.0, 0.0), _write(5, "F4", "Rice", 0.0, 9.0), _write(6, "F5", "Rice", 1.0, math.nan),
            _write(7, "F6", "rice", -1.0, 1.0), _write(8, "F7", None, 1.0, 1.0)]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "farm_log.parquet"))
    found = {r.crop_type: tuple(r)[2:] for r in farm.yield_by_crop_season(spark, str(tmp_path)).collect()}
    assert found == {"Rice": (3, 2.0, 1.0, 2.0, 3.0), "rice": (0, None, None, None, None)}


def test_compacted_log_stands_in_for_the_log(spark, tmp_path):
    crops = ["Rice", "rice", " Rice", "", "1", "a/b=%", "é"]
    rows = [_write(i, f"F{i % 5}", crops[i % 7], float(i), math.nan if i % 3 else None) for i in range(100)]
    log = spark.createDataFrame(rows, LOG)
    whole = spark.read.parquet(farm.compact_log(log, str(tmp_path / "whole")))
    part = spark.read.parquet(farm.compact_log(log.where("seq < 60"), str(tmp_path / "part")))
    both = spark.read.parquet(farm.compact_log(part.drop("crop_part").union(log.where("seq >= 60")),
                                               str(tmp_path / "both")))
    assert whole.count() == 35 and {r.crop_type for r in whole.collect()} == set(crops)
    assert sorted(map(str, whole.collect())) == sorted(map(str, both.collect()))


def test_training_partitions_grow_with_the_table():
    assert [training_partitions(n, 10, 8) for n in (0, 4_000, 4_001, 4_000_000)] == [1, 1, 2, 8]
    assert training_partitions(10**10, 10, 8) == 11_921
