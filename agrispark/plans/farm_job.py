"""The whole farm analysis job: every farm report and the yield model comparison.

The keyed farm table is built once from the write log and checkpointed to the
shared checkpoint folder; every report reads that copy. Reports are written as
Parquet under one output folder; the job returns an index of what it wrote
together with the best yield model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.operators.profile import count_duplicates
from agrispark.plans.farm import TABLE_REPORTS, analysis_table, farm_latest_state, farm_log
from agrispark.plans.yield_models import (
    best_yield_model_of,
    encode_table,
    encoded_correlations,
    model_comparison_of,
)
from agrispark.schemas import FARM_COLUMNS
from agrispark.session import checkpoint_root, materialize, work_dir


def analyze_farms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every farm report and the model comparison; return ``(report, rows, path)`` rows.

    The last row, ``best_yield_model``, names the chosen regressor in ``path``.
    """
    checkpoint_root(spark)
    out = work_dir(spark, "analyze_farms")
    table = materialize(analysis_table(farm_latest_state(spark, data_dir)), "farm_table")
    index = []
    reports = dict(TABLE_REPORTS)
    for name, build in reports.items():
        path = f"{out}/{name}"
        build(table).write.parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    dup_path = f"{out}/farm_duplicate_rows"
    count_duplicates(farm_log(spark, data_dir), FARM_COLUMNS).write.parquet(dup_path)
    index.append(("farm_duplicate_rows", 1, dup_path))
    encoded = encode_table(table)
    correlations = encoded_correlations(encoded)
    correlations.write.parquet(f"{out}/farm_correlation_matrix")
    index.append(("farm_correlation_matrix", spark.read.parquet(f"{out}/farm_correlation_matrix").count(),
                  f"{out}/farm_correlation_matrix"))
    comparison = model_comparison_of(encoded)
    comparison.write.parquet(f"{out}/yield_model_comparison")
    index.append(("yield_model_comparison", comparison.count(), f"{out}/yield_model_comparison"))
    best = best_yield_model_of(spark.read.parquet(f"{out}/yield_model_comparison")).collect()[0]
    index.append(("best_yield_model", 1, best["model"]))
    return spark.createDataFrame(index, "report string, rows long, path string").withColumn(
        "rows", F.col("rows").cast("long"))
