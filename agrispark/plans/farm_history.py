"""The farm write log cleaned for analysis, and as a history of every farm row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrispark.operators.keyed import latest_per_key
from agrispark.operators.quantiles import exact_quantiles_long
from agrispark.operators.ranking import running_total
from agrispark.plans.farm import farm_log
from agrispark.schemas import FARM_CATEGORIES, FARM_COLUMNS, FARM_KEY, FARM_MEASURES
from agrispark.session import materialize, work_dir


def folded(column):
    """Text in lower case without outer spaces: what two spellings of one value share."""
    return F.trim(F.lower(column))


def category_spellings(log: DataFrame, cols: list[str]) -> DataFrame:
    """Every spelling in ``cols``: ``(column_name, spelling, replacement, rows)``.

    The replacement is the spelling that most rows use among those that differ
    only in case or outer spaces; ties go to the first in code-point order.
    """
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in cols])
    counts = (log.select(F.inline(items)).where("spelling is not null")
              .groupBy("column_name", "spelling").agg(F.count("*").alias("rows"))
              .withColumn("folded", folded("spelling")))
    best = counts.groupBy("column_name", "folded").agg(
        F.min_by("spelling", F.struct(-F.col("rows"), F.col("spelling"))).alias("replacement"))
    return counts.join(best, ["column_name", "folded"]).select("column_name", "spelling", "replacement", "rows")


def clean_farm_log(log: DataFrame, spellings: DataFrame) -> DataFrame:
    """One row per farm, crop and season, with one spelling per category and only possible measures."""
    for c in FARM_CATEGORIES:
        # The list of spellings is a written table, so Spark knows whether it is small enough to broadcast.
        changed = spellings.where((F.col("column_name") == c) & (F.col("spelling") != F.col("replacement")))
        log = (log.join(changed.select(F.col("spelling").alias(c), "replacement"), c, "left")
               .withColumn(c, F.coalesce("replacement", c)).drop("replacement"))
    possible = {m: F.when((F.col(m) >= 0) & (F.col(m) < float("inf")), F.col(m)) for m in FARM_MEASURES}
    return latest_per_key(log.withColumns(possible).select("seq", *FARM_COLUMNS), FARM_KEY, ["seq"])


def clean_farm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The farm table cleaned for analysis; it and the list of replaced spellings are written."""
    log = farm_log(spark, data_dir)
    out = work_dir(spark, "clean_farm_table")
    spellings = materialize(category_spellings(log, FARM_CATEGORIES), "farm_spellings")
    spellings.where("spelling != replacement").write.parquet(f"{out}/replaced_spellings")
    clean_farm_log(log, spellings).write.parquet(f"{out}/farm_table")
    return spark.read.parquet(f"{out}/farm_table")


def row_versions(log: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Each key's runs of writes that agree in ``cols``, numbered from 1.

    ``from_<order>`` is the write that starts a version and ``to_<order>`` the one
    that ends it (null for the current version). Null equals null and NaN equals
    NaN. Both windows use one shuffle by key.
    """
    writes = Window.partitionBy(*keys).orderBy(order)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.lag(c).over(writes)) for c in cols])
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    starts = (log.where(present).withColumn("__starts", (F.row_number().over(writes) == 1) | changed)
              .where("__starts").drop("__starts"))
    return starts.withColumns({"version": F.row_number().over(writes), f"from_{order}": F.col(order),
                               f"to_{order}": F.lead(order).over(writes)})


def farm_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every farm row, so that the table can be seen as of any write."""
    values = [c for c in FARM_COLUMNS if c not in FARM_KEY]
    versions = row_versions(farm_log(spark, data_dir), FARM_KEY, "seq", values)
    return versions.select(*FARM_KEY, "version", "from_seq", "to_seq", "written_at", *values)


def farm_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each farm row's harvest per acre, ranked among all farms with the same crop and season.

    Equal harvests share a rank. Ranks come from counts of equal values, summed over
    all tasks, so a crop that most farms grow isn't sorted in one of them.
    """
    peers = ["crop_type", "season"]
    rows = (clean_farm_table(spark, data_dir).where("yield_tons is not null and farm_area_acres > 0")
            .select("seq", "farm_id", *peers, (F.col("yield_tons") / F.col("farm_area_acres")).alias("yield_per_acre")))
    counts = rows.groupBy(*peers, (-F.col("yield_per_acre")).alias("below")).agg(F.count("*").alias("equal"))
    ranked = running_total(counts, ["below"], peers, "equal", "higher", "peers").select(
        *peers, (-F.col("below")).alias("yield_per_acre"), (F.col("higher") + 1).alias("rank"), "peers")
    medians = exact_quantiles_long(rows, [0.5], peers, "yield_per_acre").withColumnRenamed("q_0", "peer_median")
    return rows.join(ranked, [*peers, "yield_per_acre"]).join(medians, peers).select(
        "seq", "farm_id", *peers, "yield_per_acre", "rank", "peers", "peer_median")
