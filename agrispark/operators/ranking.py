"""Distributed ranks and running totals over a whole table.

A window ordered over a whole table (or over one huge group) runs in a single
task. The operators here keep the work spread out instead:

1. range-partition the rows on ``(group, order)`` and sort each partition;
2. in each partition, compute running totals of every contiguous segment of
   a group (vectorised with pandas over Arrow batches);
3. total each segment (one small row per partition and group), turn those
   totals into offsets with a window over that small table, and add the
   offsets back with a broadcast join whose size is bounded by the number of
   partitions plus the number of groups.

Segments are identified by their first key rather than by partition number,
so the result does not depend on how Spark numbers partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrispark.session import materialize

# Tables at or below this many rows are ranked with a plain window in one task.
LOCAL_RANK_MAX_ROWS = 200_000


def _segment_prefix(batches, group_cols, order_cols, weight_col, seg_cols, out_col):
    """Exclusive running totals per contiguous group segment of one sorted partition."""
    prev_group = None
    prev_total = 0
    prev_first = None
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue
        w = (pdf[weight_col].to_numpy(dtype=np.int64) if weight_col
             else np.ones(n, dtype=np.int64))
        starts = np.zeros(n, dtype=bool)
        starts[0] = True
        for c in group_cols:
            v = pdf[c].to_numpy()
            starts[1:] |= v[1:] != v[:-1]
        first_group = tuple(pdf[c].iloc[0] for c in group_cols)
        continues = prev_group is not None and first_group == prev_group
        seg = np.cumsum(starts) - 1
        csum = np.cumsum(w)
        start_idx = np.flatnonzero(starts)
        base = (csum - w)[start_idx]
        before = (csum - w) - base[seg]
        firsts = {c: pdf[c].to_numpy()[start_idx][seg] for c in order_cols}
        if continues:
            in_first = seg == 0
            before = np.where(in_first, before + prev_total, before)
            for c, fv in zip(order_cols, prev_first):
                firsts[c] = firsts[c].copy()
                firsts[c][in_first] = fv
        out = pdf.copy()
        out[out_col] = before.astype(np.int64)
        for c, s in zip(order_cols, seg_cols):
            out[s] = firsts[c]
        last_seg_start = start_idx[-1]
        last_total = int(csum[-1] - (csum - w)[last_seg_start])
        if continues and len(start_idx) == 1:
            prev_total = prev_total + last_total
        else:
            prev_total = last_total
            prev_first = tuple(pdf[c].iloc[last_seg_start] for c in order_cols)
        prev_group = tuple(pdf[c].iloc[n - 1] for c in group_cols)
        yield out


def running_total(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                  weight_col: str | None = None, out_col: str = "rank_before",
                  total_col: str | None = "group_total", partitions: int | None = None) -> DataFrame:
    """Add the exclusive running total of ``weight_col`` (1 per row if None).

    Rows are ordered by ``order_cols`` within each ``group_cols`` group; with
    unit weights the result is the 0-based row number. ``(group, order)`` must
    be unique and non-null (aggregate repeated values into a weight first, which
    also keeps a hot value from landing in one range partition). ``total_col``
    receives the group's total weight.
    """
    spark = df.sparkSession
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    seg_cols = [f"_seg_{i}" for i in range(len(order_cols))]
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(out_col, T.LongType(), False)]
        + [T.StructField(s, df.schema[c].dataType, True) for c, s in zip(order_cols, seg_cols)])
    fn = partial(_segment_prefix, group_cols=group_cols, order_cols=order_cols,
                 weight_col=weight_col, seg_cols=seg_cols, out_col=out_col)
    # Stored once: range bounds come from a sample, so a second evaluation could cut
    # the segments elsewhere, and rows would miss their offsets in the join.
    local = materialize(df.repartitionByRange(n_parts, *keys)
                        .sortWithinPartitions(*keys)
                        .mapInPandas(fn, schema), "segment-totals")
    weight = F.col(weight_col) if weight_col else F.lit(1)
    seg_totals = local.groupBy(*group_cols, *seg_cols).agg(F.sum(weight).alias("_seg_total"))
    by_group = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    offsets = seg_totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_seg_total").over(
            by_group.orderBy(*seg_cols).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_seg_total").over(by_group))
    offsets = offsets.drop("_seg_total")
    joined = local.join(F.broadcast(offsets), on=group_cols + seg_cols, how="inner")
    extra = [total_col] if total_col else []
    return joined.select(*df.columns, (F.col(out_col) + F.col("_offset")).alias(out_col), *extra)


def row_rank(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
             out_col: str = "rank", max_local_rows: int = LOCAL_RANK_MAX_ROWS,
             n_rows: int | None = None) -> DataFrame:
    """0-based row number by ``order_cols`` within groups; keys must be unique.

    The table size (``n_rows`` when the caller knows it) is checked first: a
    small table is ranked with one window, a large one with :func:`running_total`.
    """
    if n_rows is None:
        n_rows = df.limit(max_local_rows + 1).count()
    if n_rows <= max_local_rows:
        w = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy(*order_cols)
        return df.withColumn(out_col, (F.row_number().over(w) - 1).cast("long"))
    return running_total(df, order_cols, group_cols, None, out_col, None)


def dense_codes(df: DataFrame, col: str, out_col: str = "code",
                max_local_rows: int = LOCAL_RANK_MAX_ROWS) -> tuple[DataFrame, int | None]:
    """Code table ``(col, out_col)``: 0-based rank of each distinct non-null value.

    Values are ordered by code point (Spark's binary string order). Returns
    the table and its row count when that is at most ``max_local_rows``.
    """
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct()
    n = distinct.limit(max_local_rows + 1).count()
    codes = row_rank(distinct, [col], (), out_col, max_local_rows, n_rows=n).withColumn(
        out_col, F.col(out_col).cast("int"))
    return codes, (n if n <= max_local_rows else None)


def kth_smallest(df: DataFrame, order_cols: Sequence[str], k: int, n_rows: int | None = None):
    """The key tuple of the row with 0-based rank ``k`` (keys unique), or None."""
    if k < 0:
        return None
    ranked = row_rank(df.select(*order_cols), order_cols, (), "_rank", n_rows=n_rows)
    rows = ranked.where(F.col("_rank") == k).select(*order_cols).collect()
    return tuple(rows[0]) if rows else None


def top_by_group(df: DataFrame, group: Sequence[str], choice: str, measure: str,
                 highest: bool = True) -> DataFrame:
    """Per group, the ``choice`` with the highest (or lowest) non-null ``measure``.

    Ties go to the smallest ``choice``. The input is one row per (group,
    choice), so each window partition holds at most the number of choices.
    """
    order = F.desc(measure) if highest else F.asc(measure)
    w = Window.partitionBy(*group).orderBy(order, F.asc(choice))
    return (df.where(F.col(measure).isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def head(df: DataFrame, n: int, order_by: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order_by`` with a 1-based rank column.

    ``orderBy().limit()`` becomes a per-partition top-n plus a merge of at most
    ``n`` rows per partition.
    """
    first = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return first.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns)

