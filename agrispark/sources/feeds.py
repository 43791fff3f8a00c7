"""Message feeds: Kafka topics, or files of landed messages with the same columns.

Both forms give a streaming (or batch) DataFrame with ``msg_id``, ``topic``,
``kafka_partition``, ``kafka_offset``, ``msg_ts`` and the binary ``value``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampNTZType()),
    T.StructField("value", T.BinaryType()),
])


#: Landed files that one micro-batch reads at most; later batches read the others.
MAX_FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class FeedSource:
    """Where a feed comes from: a Kafka topic, or a folder or file of landed messages."""
    path: str | None = None
    topic: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def kafka_options(source: FeedSource) -> dict:
    """Subscribe from the earliest offset and keep going when offsets were lost."""
    return {"kafka.bootstrap.servers": source.bootstrap_servers, "subscribe": source.topic,
            "startingOffsets": "earliest", "failOnDataLoss": "false", **source.options}


def _stream_path(path: str) -> str:
    # A file stream watches a folder; a single landed file is watched through a
    # glob that matches only itself.
    if os.path.isfile(path.removeprefix("file:")):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_messages(spark: SparkSession, source: FeedSource, streaming: bool = True) -> DataFrame:
    """The feed as a DataFrame of messages (streaming by default)."""
    if source.is_kafka:
        reader = spark.readStream if streaming else spark.read
        raw = reader.format("kafka").options(**kafka_options(source)).load()
        return raw.select(
            F.xxhash64("topic", "partition", "offset").alias("msg_id"), "topic",
            F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"), "value")
    if streaming:
        return (spark.readStream.schema(FEED_SCHEMA)
                .options(**{"maxFilesPerTrigger": MAX_FILES_PER_BATCH} | source.options)
                .parquet(_stream_path(source.path)))
    return spark.read.schema(FEED_SCHEMA).parquet(source.path)
