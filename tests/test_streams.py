"""Streaming ingest: restart safety and agreement with batch parsing."""

from __future__ import annotations

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from agrispark.plans import feeds
from agrispark.sources.feeds import FeedSource
from agrispark.streaming.ingest import (
    ingest_clean_samples,
    ingest_climate,
    ingest_farm,
    ingest_soil,
    latest_summary,
    read_log,
)


def test_restart_adds_no_rows(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    source = FeedSource(path=os.path.join(small_dir, "farm_feed.parquet"))
    ingest_farm(spark, source, out, console=False).wait()
    first = read_log(spark, f"{out}/farm_log").count()
    ingest_farm(spark, source, out, console=False).wait()
    assert read_log(spark, f"{out}/farm_log").count() == first
    parsed = feeds.farm_accepted(feeds.farm_lines_parsed(feeds.read_table(spark, small_dir, "farm_feed")))
    assert first == parsed.where("crop_type IS NOT NULL AND season IS NOT NULL").count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_soil_stream_outputs_match_batch(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest_soil(spark, FeedSource(path=os.path.join(small_dir, "soil_feed.parquet")), out, console=False).wait()
    parsed = feeds.soil_lines_parsed(feeds.read_table(spark, small_dir, "soil_feed"))
    kept = parsed.where("n >= 0")
    table = read_log(spark, f"{out}/soil_table")
    assert table.count() == kept.count()
    assert table.select("id").distinct().count() == table.count()
    audit = read_log(spark, f"{out}/null_audit")
    assert audit.count() == feeds.soil_null_audit(spark, small_dir).count()
    summary = {r["column_name"]: r for r in latest_summary(spark, f"{out}/summary").collect()}
    batch = kept.agg(F.count("p").alias("c"), F.avg("p").alias("m"), F.min("p").alias("lo")).collect()[0]
    assert summary["p"]["count"] == batch["c"] and summary["p"]["min"] == batch["lo"]
    assert abs(summary["p"]["mean"] - batch["m"]) < 1e-9


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_climate_stream_keeps_every_line(spark, request, folder):
    small_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="ingest-")
    ingest_climate(spark, FeedSource(path=os.path.join(small_dir, "climate_feed.parquet")), out,
                   console=False).wait()
    lines = feeds.feed_lines(feeds.read_table(spark, small_dir, "climate_feed")).count()
    assert read_log(spark, f"{out}/climate_table").count() == lines


def _land(spark, folder, msg_id, text):
    spark.createDataFrame(
        [(msg_id, "data", 0, msg_id, None, text.encode())],
        "msg_id long, topic string, kafka_partition int, kafka_offset long, msg_ts timestamp_ntz, value binary"
    ).coalesce(1).write.mode("append").parquet(folder)


def test_clean_samples_come_once_across_restarts(spark, tmp_path):
    # Soil lines made up for the test; the feed grows while the job is down.
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    rice, maize = "90;42;43;20,8;82,0;6,5;202,9;rice", "10;-4;43;-0,0;82;6;202;maize"
    _land(spark, feed, 1, f"n;p;k\n{rice}\n90;42;43;20,80;82;6.5;202,9;rice\n-1;42;43;20;82;6;202;rice\n\n{maize}")
    ingest_clean_samples(spark, FeedSource(path=feed), out).wait()
    first = read_log(spark, f"{out}/samples").collect()
    assert sorted((r.n, r.p, r.temperature, r.label) for r in first) == [(10, -4, 0.0, "maize"), (90, 42, 20.8, "rice")]
    _land(spark, feed, 2, f"{maize}\n{rice} \n1;2;3;4;5;6;7;\n1;2;3;4;5;6;;rice\n{rice.replace('rice', 'Rice')}")
    _land(spark, feed, 3, f"10;-4;43;0;82;6;202;maize\n1990;1;35-40N;{';'.join(['1'] * 15)}")
    ingest_clean_samples(spark, FeedSource(path=feed), out).wait()
    both = read_log(spark, f"{out}/samples").collect()
    assert sorted(r.label for r in both) == ["Rice", "maize", "rice", "rice "] and set(first) <= set(both)
    ingest_clean_samples(spark, FeedSource(path=feed), str(tmp_path / "again")).wait()
    assert set(read_log(spark, str(tmp_path / "again/samples")).collect()) == set(both)
