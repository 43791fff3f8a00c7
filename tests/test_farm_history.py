"""Cleaning and history of the farm log, by hand and by their laws. All rows are made up for the tests."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from agrispark.plans import farm, farm_history
from tests.test_exactness import LOG, _write


def test_clean_table_by_hand(spark, tmp_path):
    rows = [_write(1, "F1", "Cotton", 1.0, 5.0), _write(2, "F1", "cotton ", -1.0, math.inf),
            _write(3, "F2", "Cotton", 2.0, math.nan), _write(4, "F2", "rice", 0.0, 1.0),
            _write(5, "F3", "Rice", 1.0, 1.0), _write(6, None, "rice", 1.0, 1.0), _write(7, "F4", None, 1.0, 1.0)]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "farm_log.parquet"))
    found = farm_history.clean_farm_table(spark, str(tmp_path))
    assert sorted((r.seq, r.farm_id, r.crop_type, r.farm_area_acres, r.yield_tons) for r in found.collect()) == [
        (2, "F1", "Cotton", None, None), (3, "F2", "Cotton", 2.0, None), (4, "F2", "rice", 0.0, 1.0),
        (5, "F3", "rice", 1.0, 1.0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cleaning_twice_changes_nothing(spark, request, folder):
    once = farm_history.clean_farm_table(spark, request.getfixturevalue(folder)).persist()
    spellings = farm_history.category_spellings(once, farm_history.FARM_CATEGORIES)
    assert spellings.where("spelling != replacement").isEmpty()
    twice = farm_history.clean_farm_log(once, spellings)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_versions_by_hand(spark, tmp_path):
    areas = [1.0, 1.0, math.nan, math.nan, None, None, 1.0]
    rows = [_write(i, "F1", "Rice", a, 1.0) for i, a in enumerate(areas)] + [_write(9, "F1", None, 1.0, 1.0)]
    spark.createDataFrame(rows, LOG).write.parquet(str(tmp_path / "farm_log.parquet"))
    found = farm_history.farm_change_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r.version, r.from_seq, r.to_seq) for r in found] == [(1, 0, 2), (2, 2, 4), (3, 4, 6), (4, 6, None)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_holds_the_table_as_of_any_write(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = farm_history.farm_change_history(spark, data_dir).toPandas()
    log = farm.farm_log(spark, data_dir).toPandas().dropna(subset=["farm_id", "crop_type", "season"])
    columns = [c for c in history.columns if c in farm.FARM_COLUMNS]
    for seq in log["seq"].quantile([0.1, 0.5, 1.0]).astype(int):
        then = history[(history.from_seq <= seq) & (history.to_seq.isna() | (history.to_seq > seq))]
        table = log[log.seq <= seq].sort_values("seq").drop_duplicates(["farm_id", "crop_type", "season"], keep="last")
        keys = ["farm_id", "crop_type", "season"]
        pd.testing.assert_frame_equal(then[columns].sort_values(keys).reset_index(drop=True),
                                      table[columns].sort_values(keys).reset_index(drop=True), check_dtype=False)
