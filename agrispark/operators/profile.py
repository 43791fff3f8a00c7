"""Table profiles: shape, types, missing cells, duplicates, distinct values, category counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from agrispark.functions import nan_to_null


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if _is_float(df, c) else col.isNotNull()


def _type_name(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def table_info(df: DataFrame, cols: Sequence[str] | None = None,
               with_column_count: bool = True) -> DataFrame:
    """One row per column: name, 1-based position, type, non-null count, and the row count.

    NaN counts as missing. A single aggregate pass; the per-column rows are
    produced from its one result row with ``inline``.
    """
    cols = list(cols or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_present(df, c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(_type_name(df, c)).alias("data_type"),
                 F.col(f"_nn{i}").cast("long").alias("non_null"))
        for i, c in enumerate(cols)])
    out = agg.select(F.inline(rows), F.col("_rows").cast("long").alias("row_count"))
    if with_column_count:
        out = out.withColumn("column_count", F.lit(len(cols)))
    return out


def count_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row, ``missing``: the number of null or NaN cells over ``cols``."""
    cols = list(cols or df.columns)
    total = sum((F.count_if(~_present(df, c)) for c in cols), F.lit(0))
    return df.agg(total.cast("long").alias("missing"))


def count_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row, ``duplicates``: rows that repeat an earlier row over ``cols``.

    Nulls equal nulls and NaN equals NaN (Spark groups them together). Grouping
    with partial aggregation turns a hot group of copies into one row per task.
    """
    cols = list(cols or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicates"))


def count_unique(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``distinct`` values that are neither null nor NaN.

    Doubles compare by value, so 0.0 and -0.0 are one value.
    """
    cols = list(cols or df.columns)
    cleaned = df.select(*[nan_to_null(c).alias(c) if _is_float(df, c) else F.col(c) for c in cols])
    agg = cleaned.agg(*[F.count_distinct(c).alias(f"_d{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias("distinct"))
                     for i, c in enumerate(cols)])
    return agg.select(F.inline(rows))


def _category_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], list(cols), "column_name", "value")
            .where(F.col("value").isNotNull()))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per distinct non-null value of each column, most frequent first.

    ``rank`` is 1 for the most frequent value of a column, ties broken by value
    in code-point order. The window runs per column over its distinct values.
    """
    counts = _category_long(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def category_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Percentage of non-null rows per value of each column (unrounded)."""
    counts = _category_long(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("column_name")
    return counts.withColumn("percent", F.lit(100.0) * F.col("count") / F.sum("count").over(w))
