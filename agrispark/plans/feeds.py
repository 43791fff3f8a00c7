"""Batch reports over the raw message feeds (the same parsing the streams use)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrispark.functions import full_match
from agrispark.operators.cleaning import any_null, filter_pattern
from agrispark.operators.keyed import latest_per_key
from agrispark.operators.lines import message_lines, parse_delimited
from agrispark.operators.ranking import top_by_group
from agrispark.operators.aggregate import mean_by
from agrispark.plans.tables import read_table
from agrispark.schemas import (
    CLIMATE_BANDS,
    CLIMATE_FIELDS,
    CLIMATE_SEPARATOR,
    FARM_FIELDS,
    FARM_ID_PATTERN,
    FARM_KEY,
    FARM_SEPARATOR,
    FEED_ORDER,
    SOIL_COLUMNS,
    SOIL_FIELDS,
    SOIL_SEPARATOR,
)

# Message columns carried next to every line: its id and its arrival position.
FEED_KEEP = ["msg_id", "msg_ts", "kafka_partition", "kafka_offset"]


def feed_lines(feed: DataFrame) -> DataFrame:
    """Lines of a feed with their message id and arrival columns."""
    return message_lines(feed, FEED_KEEP)


def farm_lines_parsed(feed: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every farm line typed into the ten farm fields by position."""
    lines = feed_lines(feed)
    keep = [*FEED_KEEP, "line_pos"] + (["line"] if keep_line else [])
    return parse_delimited(lines, FARM_FIELDS, FARM_SEPARATOR, keep=keep)


def farm_accepted(parsed: DataFrame) -> DataFrame:
    """Lines whose farm id is ``F`` and digits (headers, blanks and bad ids drop out)."""
    return filter_pattern(parsed, "farm_id", FARM_ID_PATTERN)


def farm_keyed_from_feed(feed: DataFrame) -> DataFrame:
    """The keyed farm table built from raw messages: last line per key in arrival order."""
    accepted = farm_accepted(farm_lines_parsed(feed))
    latest = latest_per_key(accepted, FARM_KEY, FEED_ORDER)
    return latest.select(*[name for name, _ in FARM_FIELDS])


def farm_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per text line of every farm message, blanks and replays included."""
    return feed_lines(read_table(spark, data_dir, "farm_feed", spread=True)).select("msg_id", "line_pos", "line")


def parse_farm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every farm line typed into the ten fields, without filtering."""
    parsed = farm_lines_parsed(read_table(spark, data_dir, "farm_feed", spread=True))
    return parsed.select("msg_id", "line_pos", *[n for n, _ in FARM_FIELDS])


def farm_ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a valid farm id but a null crop_type or season (not storable by key)."""
    parsed = farm_accepted(farm_lines_parsed(read_table(spark, data_dir, "farm_feed", spread=True), keep_line=True))
    return (parsed.where(any_null(["crop_type", "season"]))
            .select("msg_id", "line_pos", "line", *[n for n, _ in FARM_FIELDS]))


def soil_lines_parsed(feed: DataFrame) -> DataFrame:
    """Every soil line typed into the eight soil fields by position."""
    return parse_delimited(feed_lines(feed), SOIL_FIELDS, SOIL_SEPARATOR, keep=[*FEED_KEEP, "line_pos"])


def parse_soil_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every soil line typed into the eight fields, without filtering."""
    parsed = soil_lines_parsed(read_table(spark, data_dir, "soil_feed", spread=True))
    return parsed.select("msg_id", "line_pos", *SOIL_COLUMNS)


def soil_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed soil lines with a null in any field, before the ``n`` filter."""
    parsed = soil_lines_parsed(read_table(spark, data_dir, "soil_feed", spread=True))
    return parsed.where(any_null(SOIL_COLUMNS)).select("msg_id", "line_pos", *SOIL_COLUMNS)


def top_soil_by_fertilizer_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw farm messages: per crop, the soil type with the highest mean fertilizer."""
    table = farm_keyed_from_feed(read_table(spark, data_dir, "farm_feed", spread=True))
    means = mean_by(table, ["crop_type", "soil_type"], "fertilizer_used_tons", "mean_fertilizer")
    means = means.withColumn("mean_fertilizer", F.col("mean_fertilizer"))
    return top_by_group(means, ["crop_type"], "soil_type", "mean_fertilizer", highest=True)


def climate_lines_parsed(feed: DataFrame) -> DataFrame:
    """Every climate line typed into year, month, latitude band and fifteen longitude bands."""
    return parse_delimited(feed_lines(feed), CLIMATE_FIELDS, CLIMATE_SEPARATOR, keep=[*FEED_KEEP, "line_pos"])


#: A latitude band: two degrees and a hemisphere.
LATITUDE_BAND = r"^\s*\d+-\d+[NS]\s*$"


def climate_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latitude band and longitude band: count, mean, minimum and maximum reading.

    Only climate records count: lines with a year, a month and a latitude band
    such as ``35-40N``. Headers, blanks and stray soil lines on the shared topic,
    whose third field is a number, drop out;
    each band uses its non-null readings. One aggregate pass with partial
    aggregation over the unpivoted bands.
    """
    parsed = climate_lines_parsed(read_table(spark, data_dir, "climate_feed", spread=True))
    records = parsed.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                           & F.col("lat").rlike(LATITUDE_BAND))
    long = (records.select("lat", *CLIMATE_BANDS)
            .unpivot(["lat"], CLIMATE_BANDS, "band", "value")
            .where(F.col("value").isNotNull()))
    return long.groupBy("lat", "band").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def farm_feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm messages whose payload repeats an earlier message, with the message they repeat.

    "Earlier" is arrival order (message time, partition, offset). The first
    arrival of each payload is found with a grouped ``min_by`` over a hash of
    the payload (partial aggregation keeps a payload replayed many times to
    one row per task), then joined back on the hash and payload.
    """
    feed = read_table(spark, data_dir, "farm_feed", spread=True).select(
        "msg_id", "msg_ts", "kafka_partition", "kafka_offset", "value",
        F.xxhash64("value").alias("_h"))
    order = F.struct("msg_ts", "kafka_partition", "kafka_offset")
    first = feed.groupBy("_h", "value").agg(
        F.min_by(F.struct("msg_id", "kafka_partition", "kafka_offset"), order).alias("_first"),
        F.min(order).alias("_first_order"))
    joined = feed.join(first, ["_h", "value"])
    return (joined.where(order > F.col("_first_order"))
            .select("msg_id", "kafka_partition", "kafka_offset",
                    F.col("_first.msg_id").alias("replays_msg_id"),
                    F.col("_first.kafka_partition").alias("replays_partition"),
                    F.col("_first.kafka_offset").alias("replays_offset")))


def climate_trend_by_latitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latitude band: readings, years, mean, and change per decade of the least-squares line.

    Lines with equal text count once, so a replayed message changes nothing. All
    longitude bands of a line are readings of its year. The change is null where
    all readings are of one year.
    """
    lines = feed_lines(read_table(spark, data_dir, "climate_feed", spread=True)).select("line").distinct()
    parsed = parse_delimited(lines, CLIMATE_FIELDS, CLIMATE_SEPARATOR, keep=[])
    records = parsed.where(F.col("year").isNotNull() & full_match("lat", "[0-9]+-[0-9]+[NS]"))
    readings = (records.select("lat", "year", *CLIMATE_BANDS)
                .unpivot(["lat", "year"], CLIMATE_BANDS, "band", "value").where("value is not null"))
    first, last = F.min("year"), F.max("year")
    return readings.groupBy("lat").agg(
        F.count("*").alias("readings"), first.alias("first_year"), last.alias("last_year"),
        F.avg("value").alias("mean"),
        F.when(first < last, 10 * F.regr_slope("value", "year")).alias("change_per_decade"))


def climate_year_against_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latitude band and year: readings, their mean, and what is normal for the same places and months.

    The normal of a reading is the mean over all years of its latitude band,
    longitude band and month. Lines with equal text count once. Readings are summed
    per place, month and year first, so only these sums are compared across years.
    """
    lines = feed_lines(read_table(spark, data_dir, "climate_feed", spread=True)).select("line").distinct()
    parsed = parse_delimited(lines, CLIMATE_FIELDS, CLIMATE_SEPARATOR, keep=[])
    records = parsed.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                           & full_match("lat", "[0-9]+-[0-9]+[NS]"))
    months = (records.select("lat", "year", "month", *CLIMATE_BANDS)
              .unpivot(["lat", "year", "month"], CLIMATE_BANDS, "band", "value").where("value is not null")
              .groupBy("lat", "band", "month", "year").agg(F.count("*").alias("n"), F.sum("value").alias("total")))
    place = Window.partitionBy("lat", "band", "month")
    normal = F.sum("total").over(place) / F.sum("n").over(place)
    readings = F.sum("n")
    return months.withColumn("normal", normal).groupBy("lat", "year").agg(
        readings.alias("readings"), (F.sum("total") / readings).alias("mean"),
        (F.sum(F.col("normal") * F.col("n")) / readings).alias("normal"))
