"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Full scan of one table; column pruning and filters reach the Parquet reader.

    With ``spread``, a table stored in fewer splits than the session's
    parallelism (a single small file, say) is spread round-robin first, so
    heavy per-row work pipelined after the scan (message feeds expand every
    row into many parsed lines) does not stay in that many tasks. Large
    tables already have more splits than cores and are read as they are.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df
