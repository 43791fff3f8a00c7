"""Whole jobs with all they write, and farm reports worked out by hand on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agrispark.operators.aggregate import mean_by
from agrispark.operators.distribution import pair_histograms
from agrispark.operators.features import one_hot_drop_first, one_hot_vocab
from agrispark.operators.metrics import best_model
from agrispark.operators.profile import category_shares, count_missing, count_unique, table_info, value_counts
from agrispark.operators.ranking import top_by_group
from agrispark.plans import crops, farm, farm_job, yield_models


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        [("a", "x", 1.0, 0.0), ("a", "y", 3.0, 10.0), ("b", "x", float("nan"), 10.0), (None, "x", 3.0, None),
         ("a", "x", 5.0, 4.0)], "crop string, soil string, v double, w double")


def test_profiles_by_hand(rows):
    assert [tuple(r) for r in table_info(rows).select("column_name", "non_null", "row_count").collect()] == [
        ("crop", 4, 5), ("soil", 5, 5), ("v", 4, 5), ("w", 4, 5)]
    assert count_missing(rows).first().missing == 3
    assert {r.column_name: r.distinct for r in count_unique(rows).collect()} == {"crop": 2, "soil": 2, "v": 3, "w": 3}
    assert {(r.value, r["count"], r["rank"]) for r in value_counts(rows, ["crop"]).collect()} == {("a", 3, 1), ("b", 1, 2)}
    assert {(r.value, r.percent) for r in category_shares(rows, ["crop"]).collect()} == {("a", 75.0), ("b", 25.0)}


def test_means_and_lowest_picks_by_hand(rows):
    means = mean_by(rows.where("not isnan(v)"), ["crop", "soil"], "v", "mean")
    assert {tuple(r) for r in means.collect()} == {("a", "x", 3.0), ("a", "y", 3.0)}
    lowest = top_by_group(means, ["crop"], "soil", "mean", highest=False).collect()
    assert [(r.crop, r.soil) for r in lowest] == [("a", "x")]


def test_pair_histogram_by_hand(rows):
    cells = pair_histograms(rows, ["v", "w"], 2).where("count > 0").collect()
    assert {(r.bin_x, r.bin_y, r["count"]) for r in cells} == {(0, 0, 1), (1, 1, 1), (1, 0, 1)}


def test_best_model_takes_the_first_of_equals(spark):
    scores = spark.createDataFrame([("c", 3, 1.0), ("b", 2, 1.0), ("a", 1, 2.0)], "model string, position int, mse double")
    assert best_model(scores).first().model == "b"


def test_categories_may_have_many_levels(spark):
    many = spark.range(1200).select(F.format_string("v%05d", "id").alias("c"))
    table, names, labels = one_hot_drop_first(many, one_hot_vocab(many, ["c"]))
    assert labels[0] == "c_v00001" and len(names) == 1199
    assert table.select(F.sum(names[0]), F.sum(names[-1])).first() == (1.0, 1.0)


def test_farm_analysis_writes_every_report(spark, small_dir):
    index = {r.report: r for r in farm_job.analyze_farms(spark, small_dir).collect()}
    assert set(farm_job.TABLE_REPORTS) | {"farm_correlation_matrix", "yield_model_comparison"} < set(index)
    for name, row in index.items():
        if name != "best_yield_model":
            assert spark.read.parquet(row.path).count() == row.rows > 0, name
    scores = spark.read.parquet(index["yield_model_comparison"].path).collect()
    assert len(scores) == 5 and index["best_yield_model"].path == min(scores, key=lambda r: (r.mse, r.position)).model
    boosted = yield_models.yield_boosted_regression(spark, small_dir).toPandas()
    assert boosted.preset.nunique() == 3
    for _, rows in boosted.groupby("preset"):
        test, mean = rows[rows.split == "test"], rows[rows.split == "train"].yield_tons.mean()
        assert ((test.prediction - test.yield_tons) ** 2).mean() < ((mean - test.yield_tons) ** 2).mean()


def test_crop_job_as_a_whole(spark, small_dir):
    report = {r.class_name: r for r in crops.recommend_crops(spark, small_dir).collect()}
    kept = crops.CropJob(spark, small_dir).kept.count()
    assert report["weighted avg"].support == -(-kept // 5)
    assert report["accuracy"].f1 > 0.5


def test_missing_yields_are_predicted_better_than_by_their_mean(spark, small_dir, tmp_path):
    """Blanks a fifth of the known yields, and compares the predictions with them."""
    log = spark.read.parquet(f"{small_dir}/farm_log.parquet")
    hide = F.xxhash64("farm_id", "crop_type", "season") % 5 == 0
    log.withColumn("yield_tons", F.when(~F.coalesce(hide, F.lit(False)), F.col("yield_tons"))).write.parquet(
        f"{tmp_path}/farm_log.parquet")
    found = yield_models.predict_missing_yields(spark, str(tmp_path)).toPandas()
    assert found.model.nunique() == 1 and found.predicted_yield.notna().all() and found.seq.is_unique
    known = farm.farm_table(spark, small_dir).select("seq", "yield_tons").dropna().toPandas()
    both = found.merge(known, on="seq")
    rest = known[~known.seq.isin(found.seq)].yield_tons.mean()
    assert len(both) > 50
    assert ((both.predicted_yield - both.yield_tons) ** 2).mean() < ((both.yield_tons - rest) ** 2).mean()


def test_irrigation_is_recommended_where_it_alone_matters(spark, tmp_path):
    """Made-up farms whose harvest depends on the irrigation type only."""
    types = F.array(*map(F.lit, ["Drip", "Flood", "manual"]))
    farms = spark.range(600).select(
        F.col("id").alias("seq"), F.lit("2025-01-01").cast("timestamp").alias("written_at"),
        F.format_string("F%d", "id").alias("farm_id"), F.lit("Rice").alias("crop_type"), F.lit("Rabi").alias("season"),
        F.lit("Clay").alias("soil_type"), F.when(F.col("id") % 10 > 0, types[(F.col("id") % 3).cast("int")]).alias("irrigation_type"),
        *((F.xxhash64("id", F.lit(c)) % 50 + 60.0).alias(c) for c in (
            "farm_area_acres", "fertilizer_used_tons", "pesticide_used_kg", "water_usage_cubic_meters")))
    farms = farms.withColumn("yield_tons", F.when(F.col("irrigation_type") == "Flood", 50.0).otherwise(10.0))
    farms.write.parquet(f"{tmp_path}/farm_log.parquet")
    found = yield_models.recommend_irrigation(spark, str(tmp_path)).toPandas()
    assert len(found) == 600 and set(found.recommended_type) == {"Flood"}
    own = found.dropna(subset=["irrigation_type"])
    assert (own.gain >= 0).all() and ((own.gain == 0) == (own.irrigation_type == "Flood")).all()
    assert found[found.irrigation_type.isna()].gain.isna().all()
