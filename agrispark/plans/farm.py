"""Farm analysis reports over the keyed farm table.

The farm table is the write log ``farm_log`` read as a keyed table: the last
write (largest ``seq``) per ``(farm_id, crop_type, season)`` wins, rows with
a null key part are dropped, and NaN measures count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.operators.aggregate import collect_by, extremes, mean_by, total_by
from agrispark.operators.cleaning import nans_to_nulls
from agrispark.operators.distribution import histogram, histogram_by, kde, pair_histograms
from agrispark.operators.keyed import latest_per_key
from agrispark.operators.profile import (
    category_shares,
    count_duplicates,
    count_missing,
    count_unique,
    table_info,
    value_counts,
)
from agrispark.operators.quantiles import describe, exact_quantiles_long, fits_in_task
from agrispark.operators.ranking import head, top_by_group
from agrispark.plans.tables import read_table
from agrispark.schemas import FARM_CATEGORIES, FARM_COLUMNS, FARM_KEY, FARM_MEASURES
from agrispark.session import work_dir

# Measures of the per-season plots, in plot order.
SEASON_MEASURES = ["fertilizer_used_tons", "yield_tons", "pesticide_used_kg", "water_usage_cubic_meters"]

# Extremes report: measure, name of its highest row, name of its lowest row.
EXTREME_METRICS = [
    ("yield_tons", "highest_yield", "lowest_yield"),
    ("fertilizer_used_tons", "highest_fertilizer_used", "lowest_fertilizer_used"),
    ("pesticide_used_kg", "highest_pesticide_used", "lowest_pesticide_used"),
    ("water_usage_cubic_meters", "highest_water_usage", "lowest_water_usage"),
    ("farm_area_acres", "highest_farm_area", "lowest_farm_area"),
]


def farm_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "farm_log")


def farm_latest_state(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The keyed farm table as stored: last write per key, NaN and nulls as written.

    With ``columns``, only those columns (plus the key and ``seq``) are read and
    carried through the shuffle: the winning row of a key does not depend on
    the other columns, and the row struct of ``max_by`` cannot be pruned later.
    """
    log = farm_log(spark, data_dir)
    if columns is not None:
        keep = ["seq", *FARM_KEY, *[c for c in columns if c not in FARM_KEY and c != "seq"]]
        log = log.select(*keep)
    return latest_per_key(log, FARM_KEY, ["seq"])


def compact_log(log: DataFrame, path: str) -> str:
    """Write the keyed table of ``log`` to the new folder ``path``, partitioned by crop.

    The result has the log's columns, so it can stand in for the log: followed
    by newer writes, it gives the same table as the whole log. The partition
    key ``crop_part`` is the crop's text in hex, which keeps case, spaces,
    empty and number-like names apart in folder names.
    """
    latest = latest_per_key(log.drop("crop_part"), FARM_KEY, ["seq"])
    (latest.withColumn("crop_part", F.concat(F.lit("x"), F.hex(F.encode("crop_type", "UTF-8"))))
     .write.partitionBy("crop_part").parquet(path))
    return path


def farm_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The farm log rewritten with one row per key, so that reports need not reduce it again."""
    path = compact_log(farm_log(spark, data_dir), f"{work_dir(spark, 'farm_log_compaction')}/farm_log.parquet")
    return spark.read.parquet(path).drop("crop_part")


def yield_by_crop_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop and season: count, mean and exact quartiles of the yield per acre.

    Only rows with a finite yield and a finite, positive area have a value; a
    crop and season without any keeps its row, with count 0.
    """
    infinite = [F.lit(float("inf")), F.lit(float("-inf")), F.lit(float("nan"))]
    usable = ~F.col("yield_tons").isin(infinite) & ~F.col("farm_area_acres").isin(infinite) & (
        F.col("farm_area_acres") > 0)
    table = farm_latest_state(spark, data_dir, ["yield_tons", "farm_area_acres"]).select(
        "crop_type", "season", F.when(usable, F.try_divide("yield_tons", "farm_area_acres")).alias("value"))
    groups = ["crop_type", "season"]
    quartiles = exact_quantiles_long(table.where("value is not null"), [0.25, 0.5, 0.75], groups)
    return (table.groupBy(*groups).agg(F.count("value").alias("count"), F.avg("value").alias("mean"))
            .join(quartiles, groups, "left")
            .select(*groups, "count", "mean", F.col("q_0").alias("q25"), F.col("q_1").alias("q50"),
                    F.col("q_2").alias("q75")))


def analysis_table(latest: DataFrame) -> DataFrame:
    """The keyed table prepared for analysis: NaN measures become null."""
    return nans_to_nulls(latest, FARM_MEASURES)


def farm_table(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The keyed farm table for analysis (optionally only some columns)."""
    latest = farm_latest_state(spark, data_dir, columns)
    return nans_to_nulls(latest, [m for m in FARM_MEASURES if m in latest.columns])


# Reports over the analysis table, by name. Each takes the table and returns a DataFrame.
TABLE_REPORTS = {
    "farm_head": lambda t: head(t.select("seq", *FARM_COLUMNS), 10, ["seq"]),
    "farm_table_info": lambda t: table_info(t, FARM_COLUMNS),
    "farm_describe": lambda t: describe(t, FARM_MEASURES, name_col="measure"),
    "farm_describe_approx": lambda t: describe(t, FARM_MEASURES, name_col="measure", with_std=False,
                                               approx_accuracy=10_000),
    "farm_missing_cells": lambda t: count_missing(t, FARM_COLUMNS),
    "farm_unique_counts": lambda t: count_unique(t, FARM_COLUMNS),
    "farm_category_counts": lambda t: value_counts(t, FARM_CATEGORIES),
    "farm_category_shares": lambda t: category_shares(t, FARM_CATEGORIES),
    "farm_extremes": lambda t: extremes(t, EXTREME_METRICS, "crop_type", "seq"),
    "farm_ids_by_crop": lambda t: collect_by(t, "crop_type", "farm_id", "seq", "farm_ids"),
    "farm_area_by_crop": lambda t: total_by(t, ["crop_type"], ["farm_area_acres"], ["total_area"]),
    "farm_totals_by_irrigation": lambda t: total_by(
        t, ["irrigation_type"], ["yield_tons", "fertilizer_used_tons", "pesticide_used_kg",
                                 "water_usage_cubic_meters"],
        ["total_yield", "total_fertilizer", "total_pesticide", "total_water"]),
    "farm_pesticide_by_crop_season": lambda t: total_by(t, ["crop_type", "season"], ["pesticide_used_kg"],
                                                        ["total_pesticide"]),
    "farm_mean_fertilizer_by_crop_soil": lambda t: mean_by(t, ["crop_type", "soil_type"],
                                                           "fertilizer_used_tons", "mean_fertilizer"),
    "farm_mean_pesticide_by_crop_season": lambda t: mean_by(t, ["crop_type", "season"], "pesticide_used_kg",
                                                            "mean_pesticide"),
    "top_soil_by_fertilizer": lambda t: top_by_group(
        mean_by(t, ["crop_type", "soil_type"], "fertilizer_used_tons", "mean_fertilizer"),
        ["crop_type"], "soil_type", "mean_fertilizer", highest=True),
    "bottom_soil_by_fertilizer": lambda t: top_by_group(
        mean_by(t, ["crop_type", "soil_type"], "fertilizer_used_tons", "mean_fertilizer"),
        ["crop_type"], "soil_type", "mean_fertilizer", highest=False),
    "top_season_by_pesticide": lambda t: top_by_group(
        mean_by(t, ["crop_type", "season"], "pesticide_used_kg", "mean_pesticide"),
        ["crop_type"], "season", "mean_pesticide", highest=True),
    "bottom_season_by_pesticide": lambda t: top_by_group(
        mean_by(t, ["crop_type", "season"], "pesticide_used_kg", "mean_pesticide"),
        ["crop_type"], "season", "mean_pesticide", highest=False),
    "farm_histograms": lambda t: histogram(t, FARM_MEASURES, 10),
    "farm_kde": lambda t: kde(t, FARM_MEASURES, points=200, scale_bins=10),
    "farm_kde_binned": lambda t: kde(t, FARM_MEASURES, points=200, prebin=10_000),
    "farm_histograms_by_season": lambda t: histogram_by(t, SEASON_MEASURES, "season"),
    "farm_kde_by_season": lambda t: kde(t, SEASON_MEASURES, points=200, by="season"),
    "farm_pair_histograms": lambda t: pair_histograms(t, FARM_MEASURES, 10),
    "farm_pair_diagonal_kde": lambda t: kde(t, FARM_MEASURES, points=200, extend=3.0),
}


# Columns each report reads (the key and seq are always kept).
_ALL = FARM_COLUMNS
_MEANS = ["fertilizer_used_tons", "pesticide_used_kg", "soil_type"]
REPORT_COLUMNS = {
    "farm_extremes": FARM_MEASURES,
    "farm_ids_by_crop": [],
    "farm_area_by_crop": ["farm_area_acres"],
    "farm_totals_by_irrigation": ["irrigation_type", "yield_tons", "fertilizer_used_tons", "pesticide_used_kg",
                                  "water_usage_cubic_meters"],
    "farm_pesticide_by_crop_season": ["pesticide_used_kg"],
    "farm_mean_fertilizer_by_crop_soil": _MEANS,
    "farm_mean_pesticide_by_crop_season": _MEANS,
    "top_soil_by_fertilizer": _MEANS,
    "bottom_soil_by_fertilizer": _MEANS,
    "top_season_by_pesticide": _MEANS,
    "bottom_season_by_pesticide": _MEANS,
    "farm_describe": FARM_MEASURES,
    "farm_describe_approx": FARM_MEASURES,
    "farm_histograms": FARM_MEASURES,
    "farm_kde": FARM_MEASURES,
    "farm_kde_binned": FARM_MEASURES,
    "farm_histograms_by_season": FARM_MEASURES,
    "farm_kde_by_season": FARM_MEASURES,
    "farm_pair_histograms": FARM_MEASURES,
    "farm_pair_diagonal_kde": FARM_MEASURES,
    "farm_category_counts": FARM_CATEGORIES,
    "farm_category_shares": FARM_CATEGORIES,
}


# Reports that rank values exactly, and the measures they rank.
_EXACT_QUANTILES = {"farm_describe": FARM_MEASURES, "farm_histograms_by_season": SEASON_MEASURES}


def _report(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    table = farm_table(spark, data_dir, REPORT_COLUMNS.get(name, _ALL))
    if name in _EXACT_QUANTILES:
        # The keyed table's values are a subset of the log's, so a sketch over
        # the log's columns (a scan, no shuffle) bounds them without building
        # the keyed table twice.
        small = fits_in_task(farm_log(spark, data_dir), _EXACT_QUANTILES[name])
        if name == "farm_describe":
            return describe(table, FARM_MEASURES, name_col="measure", in_task=small)
        # Seasons of the keyed table are those of log rows with a complete key.
        keyed_rows = farm_log(spark, data_dir).where(F.col("farm_id").isNotNull() & F.col("crop_type").isNotNull())
        return histogram_by(table, SEASON_MEASURES, "season", in_task=small,
                            facets=keyed_rows)
    return TABLE_REPORTS[name](table)


def farm_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten rows of the farm table in arrival order, as stored."""
    return TABLE_REPORTS["farm_head"](farm_latest_state(spark, data_dir))


def farm_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts, and each farm column's type and non-null count."""
    return _report("farm_table_info", spark, data_dir)


def farm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles, max of each measure."""
    return _report("farm_describe", spark, data_dir)


def farm_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, min, max with sketch-based quartiles, for very large tables."""
    return _report("farm_describe_approx", spark, data_dir)


def farm_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or NaN cells over the ten farm columns."""
    return _report("farm_missing_cells", spark, data_dir)


def farm_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes in the log that repeat an earlier write in all ten farm fields."""
    return count_duplicates(farm_log(spark, data_dir), FARM_COLUMNS)


def farm_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of each farm column."""
    return _report("farm_unique_counts", spark, data_dir)


def farm_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of each categorical column, ranked most frequent first."""
    return _report("farm_category_counts", spark, data_dir)


def farm_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of rows per value of each categorical column."""
    return _report("farm_category_shares", spark, data_dir)


def farm_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest value of five measures and the crop of the row holding it."""
    return _report("farm_extremes", spark, data_dir)


def farm_ids_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm ids per crop in arrival order, one entry per farm-table row."""
    return _report("farm_ids_by_crop", spark, data_dir)


def farm_area_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total farm area per crop."""
    return _report("farm_area_by_crop", spark, data_dir)


def farm_totals_by_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total yield, fertilizer, pesticide and water per irrigation type."""
    return _report("farm_totals_by_irrigation", spark, data_dir)


def farm_pesticide_by_crop_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total pesticide per crop and season."""
    return _report("farm_pesticide_by_crop_season", spark, data_dir)


def farm_mean_fertilizer_by_crop_soil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fertilizer per crop and soil type."""
    return _report("farm_mean_fertilizer_by_crop_soil", spark, data_dir)


def farm_mean_pesticide_by_crop_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pesticide per crop and season."""
    return _report("farm_mean_pesticide_by_crop_season", spark, data_dir)


def top_soil_by_fertilizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop, the soil type with the highest mean fertilizer."""
    return _report("top_soil_by_fertilizer", spark, data_dir)


def bottom_soil_by_fertilizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop, the soil type with the lowest mean fertilizer."""
    return _report("bottom_soil_by_fertilizer", spark, data_dir)


def top_season_by_pesticide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop, the season with the highest mean pesticide."""
    return _report("top_season_by_pesticide", spark, data_dir)


def bottom_season_by_pesticide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crop, the season with the lowest mean pesticide."""
    return _report("bottom_season_by_pesticide", spark, data_dir)


def farm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per measure."""
    return _report("farm_histograms", spark, data_dir)


def farm_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density on 200 points over each measure's range, with its ten-bin histogram scale."""
    return _report("farm_kde", spark, data_dir)


def farm_kde_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density from values moved to the centres of 10,000 bins (bounded work per measure)."""
    return _report("farm_kde_binned", spark, data_dir)


def farm_histograms_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season histograms on shared, automatically sized bins."""
    return _report("farm_histograms_by_season", spark, data_dir)


def farm_kde_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-season density, each season with its own bandwidth, on a shared grid."""
    return _report("farm_kde_by_season", spark, data_dir)


def farm_pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 10-by-10 counts of every pair of measures."""
    return _report("farm_pair_histograms", spark, data_dir)


def farm_pair_diagonal_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density of each measure extended three bandwidths past its range."""
    return _report("farm_pair_diagonal_kde", spark, data_dir)
