"""What each crop grows in and yields, and crop advice for soil samples as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.plans.crops import CropJob, clean_sheet, read_soil_sheet
from agrispark.plans.farm import farm_latest_state
from agrispark.plans.farm_history import folded
from agrispark.plans.tables import table_path
from agrispark.schemas import SHEET_FEATURES, SHEET_LABEL
from agrispark.session import work_dir
from agrispark.sources.feeds import FeedSource
from agrispark.streaming.ingest import read_log, recommend_for_soil_feed


def crop_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop: mean soil and weather of its samples, and the yield per acre of its farms.

    Crop names that differ only in case or outer spaces are one crop. Both sides
    are reduced to one row per crop before they meet.
    """
    samples = clean_sheet(read_soil_sheet(spark, data_dir)).groupBy(folded(SHEET_LABEL).alias("crop")).agg(
        F.count("*").alias("soil_samples"), *[F.avg(c).alias(f"mean_{c.lower()}") for c in SHEET_FEATURES])
    tons, acres = F.col("yield_tons"), F.col("farm_area_acres")
    usable = (F.abs(tons) < float("inf")) & (acres > 0) & (acres < float("inf"))
    farms = (farm_latest_state(spark, data_dir, ["yield_tons", "farm_area_acres"])
             .groupBy(folded("crop_type").alias("crop"))
             .agg(F.count("*").alias("farm_rows"),
                  F.try_divide(F.sum(F.when(usable, tons)), F.sum(F.when(usable, acres))).alias("yield_per_acre")))
    return samples.join(farms, "crop", "full").select(
        "crop", F.coalesce("soil_samples", F.lit(0)).alias("soil_samples"),
        *[f"mean_{c.lower()}" for c in SHEET_FEATURES],
        F.coalesce("farm_rows", F.lit(0)).alias("farm_rows"), "yield_per_acre")


def recommend_crops_for_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """A crop for every complete soil sample of the feed, by the saved and reloaded recommender."""
    model = CropJob(spark, data_dir).save_and_reload()
    run = recommend_for_soil_feed(spark, FeedSource(path=table_path(data_dir, "soil_feed")), model,
                                  work_dir(spark, "crop_advice"))
    run.wait()
    return read_log(spark, run.path("recommendations"))
