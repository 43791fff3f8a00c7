"""Streaming ingest: feed messages to keyed tables, side outputs and console copies.

Each job parses a feed once per micro-batch inside ``foreachBatch`` and writes
every output of that batch into a folder named by the batch id, replacing it
if the batch runs again after a failure. With one checkpoint per query, a
restart resumes from the recorded offsets and never doubles or loses rows.
A console copy prints the first rows of each micro-batch as a separate query.

Keyed tables are append logs of rows with their arrival position; reading a
log through :func:`agrispark.operators.keyed.latest_per_key` gives the
upserted table (the last write per key wins).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from agrispark.functions import derived_uuid, full_match, integer_part
from agrispark.operators.cleaning import any_null, filter_non_negative, filter_pattern
from agrispark.operators.keyed import latest_per_key
from agrispark.operators.lines import message_lines, parse_delimited
from agrispark.schemas import (
    CLIMATE_FIELDS,
    CLIMATE_SEPARATOR,
    FARM_FIELDS,
    FARM_ID_PATTERN,
    FARM_KEY,
    FARM_SEPARATOR,
    FEED_ORDER,
    SENSOR_MEASURES,
    SOIL_COLUMNS,
    SOIL_FIELDS,
    SOIL_SEPARATOR,
)
from agrispark.sources.feeds import FeedSource, read_messages

FEED_KEEP = ["msg_id", "msg_ts", "kafka_partition", "kafka_offset"]
FARM_COLUMNS = [n for n, _ in FARM_FIELDS]
CLIMATE_COLUMNS = [n for n, _ in CLIMATE_FIELDS]


@dataclass
class IngestRun:
    """Folders of one ingest job and the queries it started."""
    out_dir: str
    queries: list[StreamingQuery]

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def wait(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception():
                raise q.exception()


def _batch_writer(outputs: dict, out_dir: str):
    """A ``foreachBatch`` function writing each named output of a batch to ``<name>/batch=<id>``.

    A batch that runs again after a failure replaces only the folder of its
    own batch id, which an earlier attempt of the same query wrote; this is
    what makes the outputs exactly-once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, make in outputs.items():
            make(batch).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        batch.unpersist()
    return write


def _start(df: DataFrame, name: str, out_dir: str, writer=None, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/{name}").outputMode(output_mode)
    w = w.trigger(availableNow=True) if available_now else w
    if writer is None:
        # Only the printed rows reach the driver.
        return w.foreachBatch(lambda batch, _: batch.show(truncate=False)).start()
    return w.foreachBatch(writer).start()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows written to an output folder (every batch)."""
    return spark.read.parquet(path).drop("batch")


def parsed_farm_lines(messages: DataFrame) -> DataFrame:
    lines = message_lines(messages, FEED_KEEP)
    return parse_delimited(lines, FARM_FIELDS, FARM_SEPARATOR, keep=[*FEED_KEEP, "line_pos"])


def ingest_farm(spark: SparkSession, source: FeedSource, out_dir: str, console: bool = True,
                available_now: bool = True) -> IngestRun:
    """Farm feed to the keyed farm log and a reject output, plus a console copy.

    Kept lines have a farm id of ``F`` and digits; those with a null
    ``crop_type`` or ``season`` cannot be stored by key and go to ``rejects``.
    """
    parsed = filter_pattern(parsed_farm_lines(read_messages(spark, source)), "farm_id", FARM_ID_PATTERN)
    storable = any_null(FARM_KEY)
    outputs = {"farm_log": lambda b: b.where(~storable), "rejects": lambda b: b.where(storable)}
    queries = [_start(parsed, "farm_table", out_dir, _batch_writer(outputs, out_dir),
                      available_now=available_now)]
    if console:
        queries.append(_start(parsed.select(*FARM_COLUMNS), "farm_console", out_dir, None, "update",
                              available_now))
    return IngestRun(out_dir, queries)


def farm_table_from_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The keyed farm table: the last line per key in arrival order."""
    return latest_per_key(read_log(spark, log_path), FARM_KEY, FEED_ORDER).select(*FARM_COLUMNS)


def parsed_soil_lines(messages: DataFrame) -> DataFrame:
    lines = message_lines(messages, FEED_KEEP)
    parsed = parse_delimited(lines, SOIL_FIELDS, SOIL_SEPARATOR, keep=[*FEED_KEEP, "line_pos"])
    return parsed.withColumn("id", derived_uuid("msg_id", "line_pos"))


def soil_summary(kept: DataFrame) -> DataFrame:
    """Running count, mean, sample deviation, min and max of n, p and k (one row)."""
    aggs = []
    for c in ["n", "p", "k"]:
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(c).alias(f"{c}_mean"),
                 F.stddev_samp(c).alias(f"{c}_stddev"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return kept.agg(*aggs)


def summary_rows(wide: DataFrame) -> DataFrame:
    """The one-row summary as one row per column."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_count").cast("long").alias("count"),
                               F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_stddev").alias("stddev"),
                               F.col(f"{c}_min").cast("int").alias("min"), F.col(f"{c}_max").cast("int").alias("max"))
                      for c in ["n", "p", "k"]])
    return wide.select(F.inline(items))


def ingest_soil(spark: SparkSession, source: FeedSource, out_dir: str, console: bool = True,
                available_now: bool = True) -> IngestRun:
    """Soil feed to the soil table (rows with a non-negative ``n``) and a null audit,
    a running n/p/k summary as a second query, plus a console copy."""
    parsed = parsed_soil_lines(read_messages(spark, source))
    cols = ["msg_id", "line_pos", "id", *SOIL_COLUMNS]
    outputs = {"soil_table": lambda b: filter_non_negative(b, "n").select(*cols),
               "null_audit": lambda b: b.where(any_null(SOIL_COLUMNS)).select(*cols)}
    kept = filter_non_negative(parsed, "n")
    summary_writer = _batch_writer({"summary": lambda b: b}, out_dir)
    queries = [_start(parsed, "soil_table", out_dir, _batch_writer(outputs, out_dir),
                      available_now=available_now),
               _start(soil_summary(kept), "soil_summary", out_dir, summary_writer, "complete", available_now)]
    if console:
        queries.append(_start(kept.select(*cols), "soil_console", out_dir, None, "update", available_now))
    return IngestRun(out_dir, queries)


def ingest_clean_samples(spark: SparkSession, source: FeedSource, out_dir: str,
                         available_now: bool = True) -> IngestRun:
    """Complete soil samples of the feed, each of them once, to ``samples``.

    A sample repeats an earlier one if all its fields are equal, in whatever message
    and however late it comes. The query's state therefore keeps every sample seen; a
    feed with more of them than executors can hold needs Spark's RocksDB state store.
    Ids derive from the fields, so they don't depend on the order of messages.
    """
    parsed = filter_non_negative(parsed_soil_lines(read_messages(spark, source)), "n")
    complete = parsed.where(~any_null(SOIL_COLUMNS) & (F.col("label") != "")).select(*(
        # -0.0 and 0.0 are one value.
        F.when(F.col(name) == 0, 0.0).otherwise(F.col(name)).alias(name) if kind == "decimal_comma" else name
        for name, kind in SOIL_FIELDS))
    samples = complete.dropDuplicates(SOIL_COLUMNS).select(derived_uuid(*SOIL_COLUMNS).alias("id"), *SOIL_COLUMNS)
    return IngestRun(out_dir, [_start(samples, "samples", out_dir, _batch_writer({"samples": lambda b: b}, out_dir),
                                      available_now=available_now)])


def latest_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    """The summary written by the most recent micro-batch."""
    snapshots = spark.read.parquet(summary_path)
    last = snapshots.agg(F.max("batch").alias("batch"))
    return summary_rows(snapshots.join(F.broadcast(last), "batch").drop("batch"))


def ingest_climate(spark: SparkSession, source: FeedSource, out_dir: str, console: bool = True,
                   available_now: bool = True) -> IngestRun:
    """Climate feed, unfiltered, to the climate table with derived ids, plus a console copy."""
    lines = message_lines(read_messages(spark, source), FEED_KEEP)
    parsed = parse_delimited(lines, CLIMATE_FIELDS, CLIMATE_SEPARATOR, keep=[*FEED_KEEP, "line_pos"])
    parsed = parsed.withColumn("id", derived_uuid("msg_id", "line_pos"))
    cols = ["msg_id", "line_pos", "id", *CLIMATE_COLUMNS]
    queries = [_start(parsed, "climate_table", out_dir,
                      _batch_writer({"climate_table": lambda b: b.select(*cols)}, out_dir),
                      available_now=available_now)]
    if console:
        queries.append(_start(parsed.select(*cols), "climate_console", out_dir, None, "update", available_now))
    return IngestRun(out_dir, queries)


def ensure_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Create an empty Parquet table with ``schema`` at ``path`` unless one exists; return it.

    Keyed tables here are append logs in folders, so creating a table means
    writing an empty Parquet file set with the declared types. A folder that
    exists is left as it is, and one that can't be read is an error.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def recommend_for_soil_feed(spark: SparkSession, source: FeedSource, model: PipelineModel, out_dir: str,
                            available_now: bool = True) -> IngestRun:
    """Score every complete soil sample of the feed; its own label plays no part."""
    parsed = filter_non_negative(parsed_soil_lines(read_messages(spark, source)), "n")
    measures = [c for c in SOIL_COLUMNS if c != "label"]
    samples = parsed.where(~any_null(measures)).select(
        "msg_id", "line_pos", F.col("n").alias("N"), F.col("p").alias("P"), F.col("k").alias("K"), *measures[3:],
        F.col("label").alias("own_label"), F.lit("").alias("label"))

    def recommend(batch: DataFrame) -> DataFrame:
        return model.transform(batch).select("msg_id", "line_pos", F.col("own_label").alias("label"),
                                             F.col("predicted_label").alias("recommended_crop"))

    return IngestRun(out_dir, [_start(samples, "recommendations", out_dir,
                                      _batch_writer({"recommendations": recommend}, out_dir),
                                      available_now=available_now)])


def ingest_sensor_messages(spark: SparkSession, path: str, out_dir: str, available_now: bool = True) -> IngestRun:
    """JSON sensor messages of a text folder to a typed table; those without a time to ``rejects``.

    Measures that are not finite count as missing.
    """
    schema = "timestamp string, " + ", ".join(f"{m} double" for m in SENSOR_MEASURES)
    body = spark.readStream.option("maxFilesPerTrigger", 1000).text(path).select(
        "value", F.from_json("value", schema).alias("m"))
    parsed = body.select(
        "value", F.col("m.timestamp").try_cast("timestamp_ntz").alias("timestamp"),
        *[F.when(F.abs(F.col(f"m.{m}")) < float("inf"), F.col(f"m.{m}")).alias(m) for m in SENSOR_MEASURES])
    outputs = {"readings": lambda b: b.where("timestamp is not null").drop("value"),
               "rejects": lambda b: b.where("timestamp is null").select("value")}
    return IngestRun(out_dir, [_start(parsed, "sensor_messages", out_dir, _batch_writer(outputs, out_dir),
                                      available_now=available_now)])


#: Tables of the whole ingest, with the fields of a line of each.
TABLES = {"farm": (FARM_FIELDS, FARM_SEPARATOR), "soil": (SOIL_FIELDS, SOIL_SEPARATOR),
          "climate": (CLIMATE_FIELDS, CLIMATE_SEPARATOR)}
REJECTS = "rejects"


def line_targets(lines: DataFrame, feed: str) -> DataFrame:
    """Add ``target``: the table that each line belongs to, or ``rejects``.

    Soil and climate share a topic, so there the line decides, not its feed: a
    latitude band such as ``35-40N`` in third place makes it a climate line.
    """
    if feed == "farm_feed":
        part = F.split("line", FARM_SEPARATOR, -1)
        crop, season = (F.get(part, [n for n, _ in FARM_FIELDS].index(c)) for c in ("crop_type", "season"))
        stored = full_match(F.get(part, 0), FARM_ID_PATTERN) & crop.isNotNull() & season.isNotNull()
        return lines.withColumn("target", F.when(stored, "farm").otherwise(REJECTS))
    part = F.split("line", SOIL_SEPARATOR, -1)
    return lines.withColumn("target", F.when(full_match(F.get(part, 2), "[0-9]+-[0-9]+[NS]"), "climate")
                            .when(integer_part(F.get(part, 0)) >= 0, "soil").otherwise(REJECTS))


def _table_rows(table: str, feed: str):
    fields, separator = TABLES[table]

    def make(batch: DataFrame) -> DataFrame:
        rows = parse_delimited(batch.where(F.col("target") == table), fields, separator, keep=[*FEED_KEEP, "line_pos"])
        return rows.withColumn("id", derived_uuid(F.lit(feed), "msg_id", "line_pos"))

    return make


def ingest_all(spark: SparkSession, sources: dict[str, FeedSource], out_dir: str,
               available_now: bool = True) -> IngestRun:
    """Create the farm, soil and climate tables, then stream each feed's lines to where they belong.

    Tables are folders ``<table>/feed=<feed>``; ids are unique across feeds. Lines
    that belong to no table go to ``rejects`` as they are.
    """
    for table, (fields, separator) in TABLES.items():
        empty = spark.createDataFrame([], "msg_id long, msg_ts timestamp_ntz, kafka_partition int, "
                                          "kafka_offset long, line_pos int, line string")
        typed = _table_rows(table, "")(empty.withColumn("target", F.lit(table)))
        ensure_table(spark, f"{out_dir}/{table}/feed=none/batch=0", typed.schema)
    queries = []
    for feed, source in sources.items():
        tables = ["farm"] if feed == "farm_feed" else ["soil", "climate"]
        outputs = {f"{t}/feed={feed}": _table_rows(t, feed) for t in tables}
        outputs[f"{REJECTS}/feed={feed}"] = lambda b: b.where(F.col("target") == REJECTS).drop("target")
        lines = line_targets(message_lines(read_messages(spark, source), FEED_KEEP), feed)
        queries.append(_start(lines, feed, out_dir, _batch_writer(outputs, out_dir), available_now=available_now))
    return IngestRun(out_dir, queries)


def ingest_account(spark: SparkSession, run: IngestRun) -> DataFrame:
    """Per feed and target: lines sent there, and rows that the target holds from them."""
    counts = []
    for target in [*TABLES, REJECTS]:
        rows = spark.read.parquet(run.path(target))
        lines = rows.groupBy("feed").agg(F.count("*").alias("lines"))
        if target == "farm":
            held = latest_per_key(rows, FARM_KEY, FEED_ORDER).groupBy("feed").agg(F.count("*").alias("stored"))
            lines = lines.join(held, "feed")
        else:
            lines = lines.withColumn("stored", F.col("lines"))
        counts.append(lines.select("feed", F.lit(target).alias("target"), "lines", "stored"))
    return reduce(DataFrame.unionByName, counts)
