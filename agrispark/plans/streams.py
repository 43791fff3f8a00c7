"""The ingest jobs run over a data folder's landed feeds until the feed is drained.

Each function starts the job with an ``availableNow`` trigger in a fresh
output folder under the shared checkpoint root, waits for its queries, and
returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agrispark.plans.farm import farm_latest_state
from agrispark.plans.tables import table_path
from agrispark.schemas import FARM_COLUMNS, FARM_FIELDS, FARM_KEY
from agrispark.session import work_dir
from agrispark.sources.feeds import FeedSource
from agrispark.sources.snapshots import SnapshotTable
from agrispark.streaming.ingest import (
    farm_table_from_log,
    ingest_account,
    ingest_all,
    ingest_clean_samples,
    ingest_climate,
    ingest_farm,
    ingest_soil,
    latest_summary,
    read_log,
)


def ingest_farm_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed farm table built by the streaming ingest of ``farm_feed``."""
    run = ingest_farm(spark, FeedSource(path=table_path(data_dir, "farm_feed")), work_dir(spark, "ingest_farm"))
    run.wait()
    return farm_table_from_log(spark, run.path("farm_log"))


def ingest_soil_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil table (non-negative ``n``) built by the streaming ingest of ``soil_feed``."""
    run = ingest_soil(spark, FeedSource(path=table_path(data_dir, "soil_feed")), work_dir(spark, "ingest_soil"))
    run.wait()
    return read_log(spark, run.path("soil_table"))


def ingest_clean_soil_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete soil samples of ``soil_feed``, each of them once, ready for training."""
    run = ingest_clean_samples(spark, FeedSource(path=table_path(data_dir, "soil_feed")),
                               work_dir(spark, "ingest_clean_samples"))
    run.wait()
    return read_log(spark, run.path("samples"))


def refresh_farm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored farm table after the farm feed was folded in, and what the feed did to each row."""
    out_dir = work_dir(spark, "refresh_farm_table")
    run = ingest_farm(spark, FeedSource(path=table_path(data_dir, "farm_feed")), f"{out_dir}/feed", console=False)
    schema = ", ".join(f"{name} {kind}" for name, kind in FARM_FIELDS)
    table = SnapshotTable(spark, f"{out_dir}/farm_table", schema, FARM_KEY)
    table.update(farm_latest_state(spark, data_dir, FARM_COLUMNS))
    run.wait()
    table.update(farm_table_from_log(spark, run.path("farm_log")))
    return table.read_changes()


def soil_running_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the running n/p/k summary of the soil stream."""
    run = ingest_soil(spark, FeedSource(path=table_path(data_dir, "soil_feed")),
                      work_dir(spark, "soil_summary"), console=False)
    run.wait()
    return latest_summary(spark, run.path("summary"))


def ingest_climate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate table built by the streaming ingest of ``climate_feed``."""
    run = ingest_climate(spark, FeedSource(path=table_path(data_dir, "climate_feed")),
                         work_dir(spark, "ingest_climate"))
    run.wait()
    return read_log(spark, run.path("climate_table"))


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds streamed into their tables, with an account of every line."""
    feeds = ("farm_feed", "soil_feed", "climate_feed")
    run = ingest_all(spark, {f: FeedSource(path=table_path(data_dir, f)) for f in feeds},
                     work_dir(spark, "ingest_all"))
    run.wait()
    return ingest_account(spark, run)
