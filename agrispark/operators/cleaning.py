"""Row filters and repairs used by the ingest and cleaning jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from agrispark.functions import full_match, nan_to_null


def filter_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose ``col`` matches ``pattern`` in full; null never matches."""
    return df.where(full_match(col, pattern))


def filter_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Keep rows where ``col`` is not null and ``>= 0``."""
    return df.where(F.col(col) >= 0)


def any_null(cols: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def rows_with_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``cols`` (an audit of incomplete records)."""
    return df.where(any_null(cols))


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (default: all columns)."""
    cols = list(cols or df.columns)
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    cond = reduce(lambda a, b: a & b,
                  [nan_to_null(c).isNotNull() if c in floats else F.col(c).isNotNull() for c in cols])
    return df.where(cond)


def nans_to_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN by null in the floating-point columns among ``cols``."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
              and (cols is None or f.name in cols)]
    return df.select(*[nan_to_null(c).alias(c) if c in floats else F.col(c) for c in df.columns])


def drop_duplicates_first(df: DataFrame, cols: Sequence[str], order_col: str) -> DataFrame:
    """Keep, for each distinct combination of ``cols``, the row with the smallest ``order_col``.

    Written as a grouped ``min`` so that partial aggregation collapses a hot
    group of copies inside each map task before the shuffle; nulls compare
    equal, like pandas ``drop_duplicates``.
    """
    return (df.groupBy(*cols).agg(F.min(order_col).alias(order_col))
            .select(order_col, *cols))
