"""Exact and approximate quantiles, describe tables and IQR outlier passes.

Quantiles interpolate linearly between the sorted values at ``q * (n - 1)``
(pandas' and NumPy's default). Two exact strategies sit behind a size check:

* when every group has at most ``max_distinct_in_task`` distinct values,
  Spark's ``percentile`` aggregate (a map of distinct value to count, merged
  across tasks) answers in one pass;
* beyond that, the distinct values are counted, ranked with a distributed
  running total (:func:`agrispark.operators.ranking.running_total`), and only
  the few rows holding the wanted ranks are kept.

The outlier passes need two quartiles of one column at a time. Beyond that size they
rank only the values close to these (:func:`selected_quantiles`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrispark.functions import nan_to_null
from agrispark.operators.ranking import running_total

MAX_DISTINCT_IN_TASK = 500_000
# A sketch of this accuracy is off by less than a bracket's half width, both as shares of all rows.
SKETCH_ACCURACY = 10_000
BRACKET = 0.00025


def long_values(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (),
                name_col: str = "column", value_col: str = "value") -> DataFrame:
    """Unpivot ``cols`` to ``(group..., name_col, value_col)``; nulls and NaN dropped."""
    cast = df.select(*group_cols, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    return (cast.unpivot(list(group_cols), list(cols), name_col, value_col)
            .where(F.col(value_col).isNotNull()))


def _max_distinct(long: DataFrame, keys: Sequence[str], value_col: str) -> int:
    row = (long.groupBy(*keys).agg(F.approx_count_distinct(value_col, 0.02).alias("d"))
           .agg(F.max("d").alias("m")).collect())
    return int(row[0]["m"] or 0)


def fits_in_task(df: DataFrame, cols: Sequence[str], max_distinct_in_task: int = MAX_DISTINCT_IN_TASK) -> bool:
    """Whether every column of ``cols`` has at most ``max_distinct_in_task`` distinct values.

    Run it on the cheapest table whose values include the ones to be ranked
    (for a keyed table, its write log): a plain scan with a sketch per column.
    """
    return _max_distinct(long_values(df, cols), ["column"], "value") <= max_distinct_in_task


def exact_quantiles_long(long: DataFrame, probs: Sequence[float], keys: Sequence[str],
                         value_col: str = "value",
                         max_distinct_in_task: int = MAX_DISTINCT_IN_TASK,
                         in_task: bool | None = None) -> DataFrame:
    """Exact quantiles per ``keys`` group of a long table: ``(keys..., q_0, q_1, ...)``.

    Output columns are named ``q_<i>`` for the i-th probability. ``in_task``
    says whether each group's distinct values fit one task (see
    :func:`fits_in_task`); when None it is checked on ``long`` itself.
    """
    probs = [float(p) for p in probs]
    names = [f"q_{i}" for i in range(len(probs))]
    if in_task is None:
        in_task = _max_distinct(long, keys, value_col) <= max_distinct_in_task
    if in_task:
        agg = long.groupBy(*keys).agg(F.percentile(value_col, F.array(*[F.lit(p) for p in probs])).alias("_p"))
        return agg.select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    return _distributed_quantiles(long, probs, keys, value_col, names)


def _distributed_quantiles(long, probs, keys, value_col, names) -> DataFrame:
    counts = long.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_w"))
    ranked = running_total(counts, [value_col], keys, "_w", "_before", "_n")
    lo_hi = []
    conds = []
    for i, q in enumerate(probs):
        pos = F.lit(q) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        has_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("_w"))
        has_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("_w"))
        lo_hi.append((F.max(F.when(has_lo, F.col(value_col))).alias(f"_lo{i}"),
                      F.max(F.when(has_hi, F.col(value_col))).alias(f"_hi{i}"),
                      F.first(pos - lo).alias(f"_t{i}"), F.first(lo + 1 - pos).alias(f"_u{i}")))
        conds.append(has_lo | has_hi)
    picked = ranked.where(reduce(lambda a, b: a | b, conds))
    agg = picked.groupBy(*keys).agg(*[e for parts in lo_hi for e in parts])
    # The same expression as Spark's percentile, so both ways agree to the last digit.
    out = [F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(
        F.col(f"_u{i}") * F.col(f"_lo{i}") + F.col(f"_t{i}") * F.col(f"_hi{i}")) for i in range(len(probs))]
    return agg.select(*keys, *[o.alias(n) for o, n in zip(out, names)])


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                    group_cols: Sequence[str] = (), name_col: str = "column",
                    max_distinct_in_task: int = MAX_DISTINCT_IN_TASK) -> DataFrame:
    """Exact quantiles of each column in ``cols`` (per group): ``(group..., name_col, q_i...)``."""
    long = long_values(df, cols, group_cols, name_col)
    return exact_quantiles_long(long, probs, [*group_cols, name_col], "value", max_distinct_in_task)


def describe(df: DataFrame, cols: Sequence[str], name_col: str = "column",
             with_std: bool = True, approx_accuracy: int | None = None,
             max_distinct_in_task: int = MAX_DISTINCT_IN_TASK, in_task: bool | None = None) -> DataFrame:
    """count, mean, std (n-1), min, q25, q50, q75, max per column over non-null values.

    With ``approx_accuracy`` the quartiles come from ``percentile_approx`` (values
    present in the data, rank error at most ``n / accuracy``) and need no sort.
    Every column gets a row; all but ``count`` are null without values.
    ``in_task`` is as for :func:`exact_quantiles_long`.
    """
    long = long_values(df, cols, (), name_col)
    stats = [F.count("value").alias("count"), F.avg("value").alias("mean")]
    if with_std:
        stats.append(F.stddev_samp("value").alias("std"))
    stats += [F.min("value").alias("min"), F.max("value").alias("max")]
    if approx_accuracy:
        stats.append(F.percentile_approx("value", [0.25, 0.5, 0.75], approx_accuracy).alias("_pa"))
        agg = long.groupBy(name_col).agg(*stats)
        agg = agg.select("*", *[F.col("_pa")[i].alias(f"q_{i}") for i in range(3)]).drop("_pa")
    elif in_task if in_task is not None else _max_distinct(long, [name_col], "value") <= max_distinct_in_task:
        # Small enough for the in-memory exact percentile: one aggregate pass.
        stats.append(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_p"))
        agg = long.groupBy(name_col).agg(*stats)
        agg = agg.select("*", *[F.col("_p")[i].alias(f"q_{i}") for i in range(3)]).drop("_p")
    else:
        qs = exact_quantiles_long(long, [0.25, 0.5, 0.75], [name_col], "value", max_distinct_in_task=0)
        agg = long.groupBy(name_col).agg(*stats).join(qs, name_col, "left")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                            f"{name_col} string, _pos int")
    out = F.broadcast(names).join(agg, name_col, "left")
    std = [F.col("std")] if with_std else []
    return out.select(
        name_col, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean", *std, "min",
        F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"),
        "max", "_pos").orderBy("_pos").drop("_pos")


def iqr_fences(df: DataFrame, col: str, k: float = 1.5,
               max_distinct_in_task: int = MAX_DISTINCT_IN_TASK) -> dict:
    """Exact Q1, Q3, IQR and the fences ``Q1 - k*IQR``, ``Q3 + k*IQR`` of one column.

    Returns a small dict (these numbers feed the next filter as literals).
    """
    q = exact_quantiles(df.select(col), [col], [0.25, 0.75],
                        max_distinct_in_task=max_distinct_in_task).collect()
    if not q:
        return {"q1": None, "q3": None, "iqr": None, "lower": None, "upper": None}
    return _fences(q[0]["q_0"], q[0]["q_1"], k)


def selected_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> tuple[int, list[float] | None]:
    """The number of rows, and the exact quantiles of one column; None if it has no values.

    For tables of many distinct values, in two passes that move next to nothing:
    a sketch brackets each quantile closely, then only values inside the brackets
    are kept and ranked, about a thousandth of all, while the others are counted.
    """
    value = nan_to_null(F.col(col).cast("double"))
    near = [min(1.0, max(0.0, q + side)) for q in probs for side in (-BRACKET, BRACKET)]
    first = df.agg(F.count(F.lit(1)).alias("rows"), F.count(value).alias("n"),
                   F.percentile_approx(value, near, SKETCH_ACCURACY).alias("near")).first()
    n = first["n"]
    if not n:
        return first["rows"], None
    places = [q * (n - 1) for q in probs]
    ranks = sorted({rank for place in places for rank in (math.floor(place), math.ceil(place))})
    # Every other value becomes the next one that ends a bracket, or none above them all.
    low, high = first["near"][::2], first["near"][1::2]
    inside = reduce(lambda a, b: a | b, [F.col("v").between(F.lit(a), F.lit(b)) for a, b in zip(low, high)])
    above = F.array_min(F.filter(F.array(*map(F.lit, low)), lambda end: end > F.col("v")))
    counts = (df.select(value.alias("v")).where("v is not null")
              .select(F.when(inside, F.col("v")).otherwise(above).alias("v"), inside.alias("inside"))
              .groupBy("v", "inside").agg(F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.orderBy(F.asc_nulls_last("v"), "inside"))
    wanted = [(F.col("upto") > rank) & (F.col("upto") - F.col("n") <= rank) for rank in ranks]
    found = counts.withColumn("upto", upto).where(reduce(lambda a, b: a | b, wanted)).collect()
    if not all(r["inside"] for r in found):  # The sketch was further off than it promises.
        exact = exact_quantiles(df.select(col), [col], probs, max_distinct_in_task=0).first()
        return first["rows"], [exact[f"q_{i}"] for i in range(len(probs))]
    at = {rank: r["v"] for rank in ranks for r in found if r["upto"] - r["n"] <= rank < r["upto"]}
    quantiles = []
    for place in places:
        before, after = at[math.floor(place)], at[math.ceil(place)]
        part = place - math.floor(place)
        # The same expression as Spark's percentile, so all ways agree to the last digit.
        quantiles.append(before if before == after else (math.floor(place) + 1 - place) * before + part * after)
    return first["rows"], quantiles


def _fences(q1: float, q3: float, k: float) -> dict:
    iqr = q3 - q1
    return {"q1": q1, "q3": q3, "iqr": iqr, "lower": q1 - k * iqr, "upper": q3 + k * iqr}


def remove_outliers_iqr(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                        max_distinct_in_task: int = MAX_DISTINCT_IN_TASK):
    """Sequential IQR filtering: one pass per column, each on the survivors of the last.

    Fences of a pass depend on the rows kept by earlier passes, so the passes
    cannot be merged. The input is cached; one distinct-count check covers all
    columns (filtering only removes values). Each pass is then one aggregate
    over the survivors giving their count and the column's exact quartiles (two
    where values are many, see :func:`selected_quantiles`), and the fences join the filter as literals (both ends inclusive). Returns
    ``(kept, passes)``: ``kept`` is the input lazily filtered by all fences,
    ``passes`` lists per column the rows in, quartiles, fences and rows out.
    """
    base = df.persist()
    small = _max_distinct(long_values(base, cols), ["column"], "value") <= max_distinct_in_task
    passes = []
    conditions = []
    current = base
    for i, c in enumerate(cols):
        if small:
            row = current.agg(F.count(F.lit(1)).alias("n"),
                              F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("q")
                              ).collect()[0]
            rows_in = row["n"]
            q = row["q"] if rows_in else None
        else:
            rows_in, q = selected_quantiles(current, c, [0.25, 0.75])
        if passes:
            passes[-1]["rows_out"] = rows_in
        if not rows_in or q is None:
            passes.append({"pass": i + 1, "column_name": c, "rows_in": rows_in, "q1": None, "q3": None,
                           "iqr": None, "lower": None, "upper": None, "rows_out": 0})
            continue
        f = _fences(q[0], q[1], k)
        cond = F.col(c).between(F.lit(f["lower"]), F.lit(f["upper"]))
        conditions.append(cond)
        current = current.where(cond)
        passes.append({"pass": i + 1, "column_name": c, "rows_in": rows_in, **f, "rows_out": None})
    if passes and passes[-1]["rows_out"] is None:
        passes[-1]["rows_out"] = current.count()
    base.unpersist()
    kept = df.where(reduce(lambda a, b: a & b, conditions)) if conditions else df
    return kept, passes
