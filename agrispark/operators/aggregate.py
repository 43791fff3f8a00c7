"""Grouped totals, means, lists and extremes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys_present(keys: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def total_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
             names: Sequence[str] | None = None) -> DataFrame:
    """Sum of non-null values per group; 0 when a group has none. Null keys are dropped."""
    names = list(names or measures)
    return (df.where(_keys_present(keys)).groupBy(*keys)
            .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(n) for m, n in zip(measures, names)]))


def mean_by(df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Mean of non-null values per group (null when there are none). Null keys are dropped."""
    return (df.where(_keys_present(keys)).groupBy(*keys)
            .agg(F.avg(measure).alias(name or measure)))


def collect_by(df: DataFrame, key: str, col: str, order_col: str, out_col: str) -> DataFrame:
    """Per ``key``, the list of ``col`` values ordered by ``order_col`` (repeats kept).

    The list of a group is assembled in one task by definition, so its size
    grows with the group; partial lists are built map-side first.
    """
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct(order_col, col))).alias("_items"))
            .select(key, F.transform("_items", lambda s: s[col]).alias(out_col)))


def extremes(df: DataFrame, measures: Sequence[tuple[str, str, str]], label: str,
             order_col: str) -> DataFrame:
    """Highest and lowest value of each measure with the ``label`` of its row.

    ``measures`` holds ``(column, highest_metric_name, lowest_metric_name)``.
    Ties go to the row with the smallest ``order_col``; null values are masked
    so they never win. One aggregate pass; the result rows come from ``inline``.
    Output: ``(metric, <label>, value)``.
    """
    aggs = []
    rows = []
    for i, (m, hi_name, lo_name) in enumerate(measures):
        v = F.col(m)
        pick = F.struct(F.col(label).alias("label"), v.alias("value"))
        hi_order = F.when(v.isNotNull(), F.struct(v, -F.col(order_col)))
        lo_order = F.when(v.isNotNull(), F.struct(v, F.col(order_col)))
        aggs += [F.max_by(pick, hi_order).alias(f"_hi{i}"), F.min_by(pick, lo_order).alias(f"_lo{i}")]
        rows += [F.struct(F.lit(hi_name).alias("metric"), F.col(f"_hi{i}.label").alias(label),
                          F.col(f"_hi{i}.value").alias("value")),
                 F.struct(F.lit(lo_name).alias("metric"), F.col(f"_lo{i}.label").alias(label),
                          F.col(f"_lo{i}.value").alias("value"))]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))
