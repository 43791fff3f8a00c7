"""A stored table that takes small updates: what changes, what stays, and what readers see."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from agrispark.plans import streams
from agrispark.sources.snapshots import LEAST_BUCKETS, SnapshotTable

SCHEMA = "farm string, year int, tons double"


@pytest.fixture
def table(spark, tmp_path):
    made = SnapshotTable(spark, str(tmp_path / "table"), SCHEMA, ["farm", "year"])
    made.update(spark.createDataFrame([(f"F{i}", 2020, float(i)) for i in range(500)], SCHEMA))
    return made


def _files(table):
    return {f: f.stat().st_mtime_ns for f in Path(table.path, "rows").rglob("*.parquet")}


def test_small_update_leaves_other_buckets_alone(spark, table):
    before, first = _files(table), table.snapshot()
    assert first.buckets == LEAST_BUCKETS and len(before) == len(first.folders)
    table.update(spark.createDataFrame([("F1", 2020, 99.0), ("F2", 2020, 2.0), ("F1", 2021, None)], SCHEMA))
    after, second = _files(table), table.snapshot()
    assert before.items() <= after.items() and 1 <= len(after) - len(before) <= 3
    assert sum(second.folders[b] != f for b, f in first.folders.items()) <= 3
    changes = {(r.farm, r.year): (r.tons, r.change) for r in table.read_changes().collect()}
    assert len(changes) == 501 and changes[("F1", 2020)] == (99.0, "changed") and changes[("F2", 2020)] == (2.0, "same")
    assert changes[("F1", 2021)] == (None, "added") and changes[("F3", 2020)] == (3.0, "untouched")


def test_null_and_nan_replace_values_and_equal_only_themselves(spark, table):
    odd = spark.createDataFrame([("F1", 2020, None), ("F2", 2020, math.nan)], SCHEMA)
    table.update(odd)
    assert {r.change for r in table.read_changes().where("farm in ('F1', 'F2')").collect()} == {"changed"}
    table.update(odd)
    found = {r.farm: r for r in table.read_changes().where("farm in ('F1', 'F2')").collect()}
    assert {r.change for r in found.values()} == {"same"}
    assert found["F1"].tons is None and math.isnan(found["F2"].tons)


def test_readers_never_see_an_update_that_broke_off(spark, table):
    before = sorted(table.read().collect())
    breaks = spark.createDataFrame([("F1", 2020, 5.0)], SCHEMA).withColumn(
        "tons", F.raise_error(F.lit("broken for the test")).cast("double"))
    with pytest.raises(Exception, match="broken for the test"):
        table.update(breaks)
    # Rows that were written, but never published.
    spark.createDataFrame([("F1", 2020, 7.0, "changed")], f"{SCHEMA}, change string").write.parquet(
        f"{table.path}/rows/2-unpublished/bucket=0")
    assert sorted(table.read().collect()) == before
    table.update(spark.createDataFrame([("F1", 2020, 5.0)], SCHEMA))
    assert table.read().where("farm = 'F1'").first().tons == 5.0 and table.read().count() == 500


def test_empty_updates(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "empty"), SCHEMA, ["farm", "year"])
    nothing = spark.createDataFrame([], SCHEMA)
    table.update(nothing)
    assert table.read().collect() == [] and table.read().columns == ["farm", "year", "tons"]
    table.update(spark.createDataFrame([("F1", 2020, 5.0)], SCHEMA))
    table.update(nothing)
    assert [tuple(r) for r in table.read_changes().collect()] == [("F1", 2020, 5.0, "untouched")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_farm_table_after_its_feed(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key = ("farm_id", "crop_type", "season")
    stored = {tuple(r[c] for c in key): r for r in streams.farm_latest_state(spark, data_dir).collect()}
    feed = {tuple(r[c] for c in key): r for r in streams.ingest_farm_stream(spark, data_dir).collect()}
    found = {tuple(r[c] for c in key): r for r in streams.refresh_farm_table(spark, data_dir).collect()}
    assert found.keys() == stored.keys() | feed.keys()
    for k, row in found.items():
        source = feed.get(k, stored.get(k))
        assert all(str(row[c]) == str(source[c]) for c in row.asDict() if c != "change")
        same = k in feed and k in stored and all(str(feed[k][c]) == str(stored[k][c]) for c in feed[k].asDict())
        assert row.change == ("untouched" if k not in feed else "added" if k not in stored
                              else "same" if same else "changed")
