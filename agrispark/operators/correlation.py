"""Pearson correlation matrix with pairwise-complete rows.

Every partition turns its rows into a matrix ``X`` (missing values masked)
and computes, for all column pairs at once, the counts and sums over the rows
where both columns are present: with the 0/1 presence matrix ``M`` and
``X0 = X`` zero-filled, these are ``M'M``, ``X0'M``, ``X0'X0`` and
``(X0*X0)'M``. The partial sums (one row per column pair per partition) are
added up by a grouped aggregate, so the work is spread over the table and the
shuffle carries ``K^2`` rows per partition for ``K`` columns. Values are
shifted by each column's mean first, which keeps the sums well conditioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAIR_SCHEMA = ("a int, b int, n long, sa double, sb double, sab double, saa double, sbb double, "
                "amin double, amax double, bmin double, bmax double")


def _q(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def _pair_sums(batches, k: int, shift: np.ndarray):
    n_tot = np.zeros((k, k))
    sa = np.zeros((k, k))
    sab = np.zeros((k, k))
    saa = np.zeros((k, k))
    amin = np.full((k, k), np.inf)
    amax = np.full((k, k), -np.inf)
    seen = False
    for pdf in batches:
        if len(pdf) == 0:
            continue
        seen = True
        x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
        m = ~np.isnan(x)
        mf = m.astype(np.float64)
        x0 = np.where(m, x - shift, 0.0)
        n_tot += mf.T @ mf
        sa += x0.T @ mf                 # sa[a, b] = sum of x_a over rows with a and b present
        sab += x0.T @ x0
        saa += (x0 * x0).T @ mf
        low, high = np.where(m, x, np.inf), np.where(m, x, -np.inf)
        # All columns without a gap see the same rows, so their extremes are found once.
        whole = m.all(axis=0)
        amin[:, whole] = np.minimum(amin[:, whole], low.min(axis=0)[:, None])
        amax[:, whole] = np.maximum(amax[:, whole], high.max(axis=0)[:, None])
        for b in np.flatnonzero(~whole & m.any(axis=0)):
            amin[:, b] = np.minimum(amin[:, b], low[m[:, b]].min(axis=0))
            amax[:, b] = np.maximum(amax[:, b], high[m[:, b]].max(axis=0))
    if not seen:
        return
    ia, ib = np.triu_indices(k)
    yield pd.DataFrame({
        "a": ia.astype(np.int32), "b": ib.astype(np.int32), "n": n_tot[ia, ib].astype(np.int64),
        "sa": sa[ia, ib], "sb": sa.T[ia, ib], "sab": sab[ia, ib], "saa": saa[ia, ib], "sbb": saa.T[ia, ib],
        "amin": amin[ia, ib], "amax": amax[ia, ib], "bmin": amin.T[ia, ib], "bmax": amax.T[ia, ib]})


def correlation_matrix(df: DataFrame, cols: Sequence[str], labels: dict[str, str] | None = None) -> DataFrame:
    """``(feature_a, feature_b, corr)`` for every ordered pair of ``cols``, diagonal included.

    Each pair uses the rows where both values are present; ``corr`` is null
    with fewer than two such rows or when either side is constant on them.
    ``labels`` renames columns in the output.
    """
    cols = list(cols)
    labels = labels or {}
    names = [labels.get(c, c) for c in cols]
    k = len(cols)
    values = df.select(*[F.nanvl(_q(c).cast("double"), F.lit(None).cast("double")).alias(f"c{i}")
                         for i, c in enumerate(cols)])
    means = values.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)]).collect()[0]
    shift = np.array([means[f"c{i}"] if means[f"c{i}"] is not None else 0.0 for i in range(k)])
    partial_sums = values.mapInPandas(partial(_pair_sums, k=k, shift=shift), _PAIR_SCHEMA)
    s = partial_sums.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"), F.sum("sab").alias("sab"),
        F.sum("saa").alias("saa"), F.sum("sbb").alias("sbb"), F.min("amin").alias("amin"),
        F.max("amax").alias("amax"), F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"))
    n = F.col("n")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    varies = (F.col("amin") < F.col("amax")) & (F.col("bmin") < F.col("bmax"))
    corr = F.when((n >= 2) & varies,
                  F.when(F.col("a") == F.col("b"), F.lit(1.0))
                  .otherwise(F.try_divide(cov, F.sqrt(va) * F.sqrt(vb))))
    lookup = F.array(*[F.lit(x) for x in names])
    la, lb = F.element_at(lookup, F.col("a") + 1), F.element_at(lookup, F.col("b") + 1)
    both = F.array(F.struct(la.alias("feature_a"), lb.alias("feature_b"), corr.alias("corr")),
                   F.struct(lb.alias("feature_a"), la.alias("feature_b"), corr.alias("corr")))
    one = F.array(F.struct(la.alias("feature_a"), lb.alias("feature_b"), corr.alias("corr")))
    pairs = s.select(F.inline(F.when(F.col("a") == F.col("b"), one).otherwise(both)))
    grid = df.sparkSession.createDataFrame(
        [(names[i], names[j]) for i in range(k) for j in range(k)], "feature_a string, feature_b string")
    return F.broadcast(grid).join(pairs, ["feature_a", "feature_b"], "left")
