"""Source and sink settings: Kafka subscription options, file feeds, message folders."""

from __future__ import annotations

import json
import os
import tempfile

from agrispark.plans import sensor
from agrispark.sources.feeds import FeedSource, _stream_path, kafka_options, read_messages


def test_kafka_subscription_options():
    opts = kafka_options(FeedSource(topic="agriculture_farming", bootstrap_servers="broker:9092",
                                    options={"maxOffsetsPerTrigger": "100000"}))
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "agriculture_farming",
                    "startingOffsets": "earliest", "failOnDataLoss": "false", "maxOffsetsPerTrigger": "100000"}


def test_single_landed_file_is_watched_through_a_glob(small_dir):
    path = os.path.join(small_dir, "farm_feed.parquet")
    assert _stream_path(path) == path[:-1] + "[t]"
    assert _stream_path(small_dir) == small_dir


def test_batch_and_stream_feeds_share_columns(spark, small_dir):
    source = FeedSource(path=os.path.join(small_dir, "farm_feed.parquet"))
    batch = read_messages(spark, source, streaming=False)
    stream = read_messages(spark, source)
    assert stream.isStreaming and batch.columns == stream.columns


def test_published_messages_land_as_text(spark, small_dir):
    messages = sensor.sensor_messages(sensor.read_table(spark, small_dir, "sensor_readings"))
    out = os.path.join(tempfile.mkdtemp(prefix="messages-"), "sensor")
    sensor.publish(messages, out)
    lines = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    assert len(lines) == messages.count()
    assert all(set(m) == {"timestamp", "temperature", "humidity_soil", "air_quality"} for m in lines)


def test_read_delimited_and_ensure_table(spark):
    from pyspark.sql import types as T

    from agrispark.sources.sheets import read_delimited
    from agrispark.streaming.ingest import ensure_table

    folder = tempfile.mkdtemp(prefix="csv-")
    # made-up sample rows for the test
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("N;P;label\n80; 40; rice\n12;7;maize\n")
    df = read_delimited(spark, folder)
    assert df.columns == ["N", "P", "label"]
    assert sorted(tuple(r) for r in df.collect()) == [(12, 7, "maize"), (80, 40, "rice")]
    schema = T.StructType([T.StructField("farm_id", T.StringType()), T.StructField("seq", T.LongType())])
    path = os.path.join(tempfile.mkdtemp(prefix="table-"), "farm")
    assert ensure_table(spark, path, schema).count() == 0
    spark.createDataFrame([("F1", 1)], schema).write.mode("append").parquet(path)
    assert ensure_table(spark, path, schema).count() == 1
