"""Keyed tables kept as append logs: the last write per key wins on read."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per non-null key: the row that is last in ``order_by`` order.

    Rows with a null key part are dropped (a keyed store cannot hold them).
    This is ``max_by`` over a struct of the row, a partial aggregate: every map
    task reduces each key to its latest row before the shuffle, so a key that
    holds a third of all writes costs one row per task, not a third of the
    data in one reducer. ``order_by`` must identify rows uniquely within a key.
    """
    cols = df.columns
    order = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    return (keyed.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), order).alias("_latest"))
            .select(*[F.col("_latest")[c].alias(c) for c in cols]))
