"""Sensor readings published as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.functions import round_half_even_exact
from agrispark.operators.ranking import running_total
from agrispark.plans.tables import read_table
from agrispark.schemas import SENSOR_MEASURES, SENSOR_TIME_FORMAT
from agrispark.session import work_dir
from agrispark.streaming.ingest import ingest_sensor_messages, read_log


def sensor_messages(readings: DataFrame, time_col: str = "ts", id_col: str = "reading_id") -> DataFrame:
    """``(id, value)``: one JSON object per reading with its time to the second and
    each measure rounded to 0.01 (exact value, ties to even); nulls stay JSON null."""
    body = F.struct(F.date_format(F.col(time_col), SENSOR_TIME_FORMAT).alias("timestamp"),
                    *[round_half_even_exact(F.col(m), 2).alias(m) for m in SENSOR_MEASURES])
    return readings.select(id_col, F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def publish(messages: DataFrame, path: str | None = None, kafka_servers: str | None = None,
            topic: str | None = None) -> None:
    """Send keyless messages to a Kafka topic, or write them as text files."""
    if kafka_servers:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save())
    else:
        messages.select("value").write.text(path)


def publish_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON messages of all sensor readings, also written to a text folder."""
    messages = sensor_messages(read_table(spark, data_dir, "sensor_readings"))
    publish(messages, f"{work_dir(spark, 'sensor_messages')}/messages")
    return messages


def sensor_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that repeat an earlier reading's time and measures under a new id.

    Each group of identical readings keeps its smallest id as the original;
    every other id in the group is listed with the id it repeats. The group
    minimum is a partial aggregate, so even a hot group of copies reaches the
    join as one row per task.
    """
    cols = ["ts", *SENSOR_MEASURES]
    readings = read_table(spark, data_dir, "sensor_readings")
    originals = readings.groupBy(*cols).agg(F.min("reading_id").alias("repeats_reading_id"))
    joined = readings.join(originals, [readings[c].eqNullSafe(originals[c]) for c in cols])
    return (joined.where(F.col("reading_id") != F.col("repeats_reading_id"))
            .select("reading_id", "repeats_reading_id"))


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Per hour and measure: count, mean, min and max; equal readings count once."""
    hour = F.concat(F.substring(F.col("timestamp").cast("string"), 1, 13), F.lit(":00:00"))  # free of time zones
    long = (readings.select("timestamp", *SENSOR_MEASURES).distinct()
            .select(hour.cast("timestamp_ntz").alias("hour_start"), *SENSOR_MEASURES)
            .unpivot(["hour_start"], SENSOR_MEASURES, "measure", "value"))
    return long.groupBy("hour_start", "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def sensor_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings, consume the messages as a stream, and summarise each hour.

    The parsed readings are a typed table; messages without a time go to a reject
    output. The summary reads the table, so a late message counts in its own hour.
    """
    out = work_dir(spark, "sensor_summary")
    publish(sensor_messages(read_table(spark, data_dir, "sensor_readings")), f"{out}/messages")
    run = ingest_sensor_messages(spark, f"{out}/messages", out)
    run.wait()
    return hourly_summary(read_log(spark, run.path("readings")))


def sensor_dry_spells(spark: SparkSession, data_dir: str, limit: float = 30.0) -> DataFrame:
    """Spells during which the soil stayed drier than ``limit`` percent, and the reading that ended each.

    Of readings at one time the driest counts. The moist readings before a reading,
    counted over all tasks, number its spell: all dry readings of a spell share this
    number with the moist one that ends it.
    """
    moisture = F.col("humidity_soil")
    readings = (read_table(spark, data_dir, "sensor_readings")
                .where(F.col("ts").isNotNull() & (F.abs(moisture) < float("inf")))
                .groupBy("ts").agg(F.min(moisture).alias("moisture")))
    numbered = running_total(readings.withColumn("moist", (F.col("moisture") >= limit).cast("long")), ["ts"],
                             weight_col="moist", out_col="spell", total_col=None)
    dry = F.col("moist") == 0
    spells = numbered.groupBy("spell").agg(
        F.min(F.when(dry, F.col("ts"))).alias("start_ts"), F.max(F.when(dry, F.col("ts"))).alias("last_ts"),
        F.min(F.when(~dry, F.col("ts"))).alias("end_ts"), F.count_if(dry).alias("readings"),
        F.min(F.when(dry, F.col("moisture"))).alias("lowest"))
    return spells.where("readings > 0").drop("spell")
