"""Jobs over whole feeds and both crop tables. All lines and readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agrispark.operators.features import exact_split, split_key
from agrispark.plans import crop_advice, crops, farm_history, feeds, sensor, streams
from agrispark.sources.keyed_store import KeyedStore

FEED = "msg_id long, topic string, kafka_partition int, kafka_offset long, msg_ts timestamp_ntz, value binary"


def _feed(spark, folder, name, *payloads):
    rows = [(i, "data", 0, i, dt.datetime(2024, 1, 1, 0, i), p.encode()) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, FEED).write.parquet(str(folder / f"{name}.parquet"))


def _climate(year, value, lat="35-40N"):
    return f"{year};1;{lat};{value}" + ";" * 14


def test_climate_trend_by_hand(spark, tmp_path):
    lines = [_climate(1990, "1,0"), _climate(2000, "3,0"), _climate(2010, "5,0")]
    _feed(spark, tmp_path, "climate_feed", "year;month;lat\n" + "\n".join(lines), lines[2],
          _climate(1990, "2,0", "0-5S") + "\n\n90;42;43;20,8;82,0;6,5;202,9;rice")
    found = {r.lat: tuple(r)[1:] for r in feeds.climate_trend_by_latitude(spark, str(tmp_path)).collect()}
    assert found == {"35-40N": (3, 1990, 2010, 3.0, pytest.approx(2.0)), "0-5S": (1, 1990, 1990, 2.0, None)}


def test_every_line_is_accounted_for(spark, tmp_path):
    farm_line = "F1,Rice,1,Drip,1,1,{},Clay,Rabi,1"
    _feed(spark, tmp_path, "farm_feed", farm_line.format(1) + "\n" + farm_line.format(2), "farm_id,crop_type\n\nF2,Rice")
    soil = "90;42;43;20,8;82,0;6,5;202,9;rice"
    _feed(spark, tmp_path, "soil_feed", soil + "\n" + _climate(1990, "1,0"), soil + "\n-1;2;3\n")
    _feed(spark, tmp_path, "climate_feed", "year;month;lat\n" + _climate(1990, "1,0") + "\n" + soil)
    found = {(r.feed, r.target): (r.lines, r.stored) for r in streams.ingest_all_feeds(spark, str(tmp_path)).collect()}
    assert found == {
        ("farm_feed", "farm"): (2, 1), ("farm_feed", "rejects"): (3, 3),
        ("soil_feed", "soil"): (2, 2), ("soil_feed", "climate"): (1, 1), ("soil_feed", "rejects"): (2, 2),
        ("climate_feed", "climate"): (1, 1), ("climate_feed", "soil"): (1, 1), ("climate_feed", "rejects"): (1, 1)}


def test_sensor_hours_by_hand(spark, tmp_path):
    at = dt.datetime(2024, 3, 31, 2, 30, 1, 500)
    rows = [(1, at, 10.0, 20.0, None), (2, at, 10.001, 20.0, None), (3, at.replace(minute=59), 20.0, float("nan"), None),
            (4, None, 1.0, 1.0, 1.0)]
    spark.createDataFrame(rows, "reading_id long, ts timestamp_ntz, temperature double, humidity_soil double, "
                                "air_quality double").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    hour = dt.datetime(2024, 3, 31, 2)
    assert {tuple(r) for r in sensor.sensor_hourly_summary(spark, str(tmp_path)).collect()} == {
        (hour, "temperature", 2, 15.0, 10.0, 20.0), (hour, "humidity_soil", 1, 20.0, 20.0, 20.0),
        (hour, "air_quality", 0, None, None, None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_crop_profiles_count_every_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = crop_advice.crop_profiles(spark, data_dir).toPandas()
    assert found["soil_samples"].sum() == crops.CropJob(spark, data_dir).clean.count()
    assert found["farm_rows"].sum() == crop_advice.farm_latest_state(spark, data_dir).count()
    assert found["crop"].is_unique and (found["crop"] == found["crop"].str.lower().str.strip(" ")).all()


def test_advice_for_the_feed(spark, small_dir):
    found = crop_advice.recommend_crops_for_feed(spark, small_dir).toPandas()
    samples = feeds.parse_soil_lines(spark, small_dir).where("n >= 0").drop("label").dropna().count()
    assert len(found) == samples > 0 and not found.duplicated(["msg_id", "line_pos"]).any()
    trained = {r.label for r in crops.crop_label_counts(spark, small_dir).collect()}
    assert set(found["recommended_crop"]) <= trained
    known = found[found["label"].isin(trained)]
    assert (known["label"] == known["recommended_crop"]).mean() > known["label"].value_counts(normalize=True).max()


def test_written_splits_hold_every_row(spark, small_dir):
    job = crops.CropJob(spark, small_dir)
    written = spark.read.parquet(job.write_splits())
    assert sorted(map(tuple, written.select("line_id", "split").collect())) == sorted(
        map(tuple, job.split.select("line_id", "split").collect()))
    means = written.agg(*[F.avg(c).alias(c) for c in crops.SHEET_FEATURES]).first()
    assert list(means) == pytest.approx([0.0] * 7, abs=1e-9) and written.where("code is null").isEmpty()


@pytest.mark.parametrize("n", [0, 1, 7, 30_000])
def test_split_takes_the_first_rows_in_hash_order(spark, n):
    rows = exact_split(spark.range(n), "id").select("id", "split", split_key(42, "id").alias("h")).collect()
    ordered = sorted(rows, key=lambda r: (r.h, r.id))
    cut = -(-n // 5)
    assert [r.split for r in ordered] == ["test"] * cut + ["train"] * (n - cut)


def test_keyed_store_options():
    options = KeyedStore("db", "agri", options={"ttl": "1"}).table_options("farm")
    assert options == {"spark.cassandra.connection.host": "db", "spark.cassandra.connection.port": "9042",
                       "keyspace": "agri", "table": "farm", "ttl": "1"}


def test_climate_years_against_normal_by_hand(spark, tmp_path):
    january, july = [_climate(1990, "1,0"), _climate(2000, "3,0")], _climate(2000, "20,0").replace(";1;", ";7;", 1)
    _feed(spark, tmp_path, "climate_feed", "year;month;lat\n" + "\n".join([*january, july]), january[0],
          _climate(1990, "8,0", "0-5S") + "\n" + _climate("", "9,0") + "\n90;42;43;20,8;82,0;6,5;202,9;rice")
    found = {(r.lat, r.year): tuple(r)[2:] for r in feeds.climate_year_against_normal(spark, str(tmp_path)).collect()}
    assert found == {("35-40N", 1990): (1, 1.0, 2.0), ("35-40N", 2000): (2, 11.5, 11.0), ("0-5S", 1990): (1, 8.0, 8.0)}


def test_dry_spells_match_a_plain_loop(spark, tmp_path):
    start = dt.datetime(2024, 3, 31)
    moist = [29.9, 30.0, 10.0, None, 12.0, float("nan"), 5.0, 31.0, 31.0, 3.0, float("inf"), 4.0]
    rows = [(i, start + dt.timedelta(hours=i), m) for i, m in enumerate(moist)]
    rows += [(20, start + dt.timedelta(hours=7), 28.0), (21, start + dt.timedelta(hours=9), 3.0), (22, None, 50.0)]
    spark.createDataFrame(rows[::-1], "reading_id long, ts timestamp_ntz, humidity_soil double").write.parquet(
        str(tmp_path / "sensor_readings.parquet"))
    lowest = {}
    for _, ts, m in rows:
        if ts is not None and m is not None and abs(m) < float("inf"):
            lowest[ts] = min(m, lowest.get(ts, m))
    spells, spell = [], None
    for ts, m in sorted(lowest.items()):
        if m < 30:
            spell = [spell[0], ts, None, spell[3] + 1, min(m, spell[4])] if spell else [ts, ts, None, 1, m]
        elif spell:
            spells.append((*spell[:2], ts, *spell[3:]))
            spell = None
    expected = [*spells, tuple(spell)] if spell else spells
    assert sorted(map(tuple, sensor.sensor_dry_spells(spark, str(tmp_path)).collect())) == expected and len(expected) == 3


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_peer_ranks_match_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = farm_history.farm_peer_ranking(spark, data_dir).toPandas().set_index("seq").sort_index()
    rows = farm_history.clean_farm_table(spark, data_dir).toPandas().set_index("seq").sort_index()
    rows = rows[rows["yield_tons"].notna() & (rows["farm_area_acres"] > 0)]
    rows["value"] = rows["yield_tons"] / rows["farm_area_acres"]
    peers = rows.groupby(["crop_type", "season"])["value"]
    assert list(found.index) == list(rows.index) and len(rows)
    assert (found["yield_per_acre"] == rows["value"]).all()
    assert (found["rank"] == peers.rank(method="min", ascending=False)).all()
    assert (found["peers"] == peers.transform("size")).all()
    assert found["peer_median"].to_numpy() == pytest.approx(peers.transform("median").to_numpy())
