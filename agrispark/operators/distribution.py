"""The tables behind histograms, density curves and pair plots.

Every operator works on a long table ``(name, value)`` (see
:func:`agrispark.operators.quantiles.long_values`) and joins per-column
statistics back as a broadcast table whose size is the number of columns (or
column and facet pairs). Density curves first reduce the values to narrow cells,
whose number depends on the spread of the values and hardly on their count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrispark.operators.quantiles import exact_quantiles_long, long_values
from agrispark.session import materialize

_SQRT_2PI = math.sqrt(2.0 * math.pi)
# Width of a cell in bandwidths, and terms of its series: what is left out is below
# 1e-15 of a kernel's peak.
CELL_WIDTH, CELL_TERMS = 0.25, 12


def _widened(lo: Column, hi: Column):
    """Bin range: min and max, widened by 0.5 on each side when they are equal."""
    same = lo == hi
    return F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi)


def bin_index(x: Column, lo: Column, hi: Column, bins) -> Column:
    """Equal-width bin of ``x`` in ``[lo, hi]``; the maximum goes to the last bin."""
    b = bins if isinstance(bins, Column) else F.lit(bins)
    return F.least(F.floor(b * (x - lo) / (hi - lo)), b - 1).cast("int")


def _bin_rows(stats: DataFrame, keys: Sequence[str], bins_col: str) -> DataFrame:
    """Every bin of every group: ``(keys..., bin, lower, upper)``."""
    grid = stats.select(*keys, "_lo", "_hi", bins_col,
                        F.explode(F.sequence(F.lit(0), F.col(bins_col) - 1)).alias("bin"))
    width = F.col("_hi") - F.col("_lo")
    return grid.select(*keys, F.col("bin").cast("int").alias("bin"),
                       (F.col("_lo") + F.col("bin") * width / F.col(bins_col)).alias("lower"),
                       (F.col("_lo") + (F.col("bin") + 1) * width / F.col(bins_col)).alias("upper"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int, name_col: str = "measure") -> DataFrame:
    """Equal-width histogram of each column from its min to its max.

    Output ``(name_col, bin, lower, upper, count)`` with every bin present;
    a column without values has no rows.
    """
    long = long_values(df, cols, (), name_col)
    stats = long.groupBy(name_col).agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    lo, hi = _widened(F.col("_min"), F.col("_max"))
    stats = stats.select(name_col, lo.alias("_lo"), hi.alias("_hi"), F.lit(bins).alias("_bins"))
    counts = (long.join(F.broadcast(stats), name_col)
              .select(name_col, bin_index(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .groupBy(name_col, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = _bin_rows(stats, [name_col], "_bins")
    return (grid.join(counts, [name_col, "bin"], "left")
            .select(name_col, "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def auto_bin_count(n: Column, lo: Column, hi: Column, iqr: Column) -> Column:
    """NumPy's automatic bin count for ``n`` values spanning ``[lo, hi]``.

    width = min(max(Freedman-Diaconis, sqrt-rule / 2), Sturges); one bin when
    the width is zero.
    """
    r = hi - lo
    fd = F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    sqrt_half = r / F.sqrt(n) / 2.0
    sturges = r / (F.log2(n) + 1.0)
    width = F.least(F.greatest(fd, sqrt_half), sturges)
    return F.when(width > 0, F.ceil(r / width)).otherwise(F.lit(1)).cast("int")


def histogram_by(df: DataFrame, cols: Sequence[str], by: str, name_col: str = "measure",
                 bins: int | None = None, in_task: bool | None = None,
                 facets: DataFrame | None = None) -> DataFrame:
    """Per-facet histograms on edges shared by all facets of a column.

    Only rows with a non-null ``by`` take part. With ``bins=None`` the bin
    count is NumPy's automatic choice over all facets' values (which needs
    the exact interquartile range; ``in_task`` is as for
    :func:`agrispark.operators.quantiles.exact_quantiles_long`). Every bin
    appears for every facet present in ``by`` (of ``facets``, if the caller has a cheaper table).
    """
    rows = df.where(F.col(by).isNotNull())
    long = long_values(rows, cols, [by], name_col)
    stats = long.groupBy(name_col).agg(F.count(F.lit(1)).alias("_n"), F.min("value").alias("_min"),
                                       F.max("value").alias("_max"))
    if bins is None:
        q = exact_quantiles_long(long.select(name_col, "value"), [0.25, 0.75], [name_col], in_task=in_task)
        stats = stats.join(q, name_col)
        count = auto_bin_count(F.col("_n"), F.col("_min"), F.col("_max"), F.col("q_1") - F.col("q_0"))
    else:
        count = F.lit(bins)
    lo, hi = _widened(F.col("_min"), F.col("_max"))
    stats = F.broadcast(stats.select(name_col, lo.alias("_lo"), hi.alias("_hi"), count.alias("_bins")))
    counts = (long.join(stats, name_col)
              .select(name_col, by, bin_index(F.col("value"), F.col("_lo"), F.col("_hi"),
                                             F.col("_bins")).alias("bin"))
              .groupBy(name_col, by, "bin").agg(F.count(F.lit(1)).alias("count")))
    present = (facets if facets is not None else rows).select(by).where(F.col(by).isNotNull()).distinct()
    present = present.select(by, F.explode(F.array(*[F.lit(c) for c in cols])).alias(name_col))
    keyed_grid = _bin_rows(stats, [name_col], "_bins").join(present, name_col)
    return (keyed_grid.join(counts, [name_col, by, "bin"], "left")
            .select(name_col, by, "bin", "lower", "upper",
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def pair_histograms(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """10-by-10 (``bins``-by-``bins``) joint counts for each ordered pair of columns.

    For the pair ``(a, b)`` (a before b in ``cols``) only rows where both are
    non-null count, and each side is binned over those rows' min and max.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    structs = [F.struct(F.lit(a).alias("measure_x"), F.lit(b).alias("measure_y"),
                        F.nanvl(F.col(a).cast("double"), F.lit(None).cast("double")).alias("x"),
                        F.nanvl(F.col(b).cast("double"), F.lit(None).cast("double")).alias("y"))
               for a, b in pairs]
    long = (df.select(F.inline(F.array(*structs)))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    keys = ["measure_x", "measure_y"]
    stats = long.groupBy(*keys).agg(F.min("x").alias("_xmin"), F.max("x").alias("_xmax"),
                                    F.min("y").alias("_ymin"), F.max("y").alias("_ymax"))
    xlo, xhi = _widened(F.col("_xmin"), F.col("_xmax"))
    ylo, yhi = _widened(F.col("_ymin"), F.col("_ymax"))
    stats = stats.select(*keys, xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))
    counts = (long.join(F.broadcast(stats), keys)
              .select(*keys, bin_index(F.col("x"), F.col("_xlo"), F.col("_xhi"), bins).alias("bin_x"),
                      bin_index(F.col("y"), F.col("_ylo"), F.col("_yhi"), bins).alias("bin_y"))
              .groupBy(*keys, "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count")))
    cells = F.sequence(F.lit(0), F.lit(bins - 1))
    grid = (stats.select(*keys, F.explode(cells).alias("bin_x"))
            .select(*keys, "bin_x", F.explode(cells).alias("bin_y")))
    return (grid.join(counts, [*keys, "bin_x", "bin_y"], "left")
            .select(*keys, F.col("bin_x").cast("int").alias("bin_x"), F.col("bin_y").cast("int").alias("bin_y"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _density_sums(values: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    """Per group, the Gaussian kernel sum at each grid point: ``(keys, _n, _h, point, x, _sum)``.

    ``values`` holds ``(keys..., value, _min, _a, _b, _h, _n)``: a value, the least
    of its group, the grid ends, the bandwidth and the count. With ``t`` and ``z``
    the distances of a value and of a grid point from the centre of the value's
    cell, in bandwidths, the kernel is ``exp(-z*z/2) * exp(-t*t/2) * exp(z*t)``. The
    last factor is expanded in powers of ``z*t``, so a cell needs only a few
    sums over its values, and no value meets the grid.
    """
    width = F.col("_h") * F.lit(CELL_WIDTH)
    centre = F.col("_min") + (F.floor((F.col("value") - F.col("_min")) / width) + F.lit(0.5)) * width
    placed = values.withColumn("_c", centre).withColumn("_t", (F.col("value") - F.col("_c")) / F.col("_h"))
    term, sums = F.exp(F.lit(-0.5) * F.col("_t") * F.col("_t")), []
    for i in range(CELL_TERMS):
        sums.append(F.sum(term).alias(f"_m{i}"))
        term = term * F.col("_t") / F.lit(float(i + 1))
    cells = placed.groupBy(*keys, "_n", "_h", "_a", "_b", "_c").agg(*sums)
    x = F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a")) / F.lit(points - 1)
    grid = (cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
            .withColumn("_z", (x - F.col("_c")) / F.col("_h")))
    series = F.col(f"_m{CELL_TERMS - 1}")
    for i in range(CELL_TERMS - 2, -1, -1):
        series = series * F.col("_z") + F.col(f"_m{i}")
    total = grid.groupBy(*keys, "_n", "_h", "_a", "_b", "point").agg(
        F.sum(F.exp(F.lit(-0.5) * F.col("_z") * F.col("_z")) * series).alias("_sum"))
    return total.select(*keys, "_n", "_h", "point", x.alias("x"), "_sum")


def kde(df: DataFrame, cols: Sequence[str], points: int = 200, by: str | None = None,
        extend: float = 0.0, name_col: str = "measure", scale_bins: int | None = None,
        prebin: int | None = None) -> DataFrame:
    """Gaussian kernel density of each column with Scott's bandwidth ``h = s * n^(-1/5)``.

    * The grid has ``points`` points from ``min - extend*h`` to ``max + extend*h``.
    * With ``by``, each facet gets its own ``n``, ``s`` and ``h`` on a grid
      spanning the column's values over all facets (rows with non-null ``by``).
    * ``scale_bins`` adds ``scaled = density * n * (max - min) / scale_bins``,
      the curve drawn over a histogram of that many bins.
    * ``prebin`` moves each value to the centre of its bin among ``prebin``
      equal bins first, which bounds the work per column; ``h`` still comes
      from the exact count and deviation.

    Groups with fewer than two values or zero deviation have no rows.
    """
    groups = [by] if by else []
    rows = df.where(F.col(by).isNotNull()) if by else df
    long = long_values(rows, cols, groups, name_col)
    keys = [name_col, *groups]
    stats = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("value").alias("_s"),
                                    F.min("value").alias("_min"), F.max("value").alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    if by:
        span = long.groupBy(name_col).agg(F.min("value").alias("_gmin"), F.max("value").alias("_gmax"))
        stats = stats.join(F.broadcast(span), name_col)
    else:
        stats = stats.withColumn("_gmin", F.col("_min")).withColumn("_gmax", F.col("_max"))
    stats = (stats.withColumn("_a", F.col("_gmin") - F.lit(extend) * F.col("_h"))
             .withColumn("_b", F.col("_gmax") + F.lit(extend) * F.col("_h")))
    # One row per column is a proven bound. With facets the table is written, so
    # that Spark knows its size when it chooses the join.
    stats = materialize(stats, "density-statistics") if by else F.broadcast(stats)
    values = long.join(stats.select(*keys, "_a", "_b", "_h", "_n", "_min", "_max"), keys)
    if prebin:
        lo, hi = _widened(F.col("_min"), F.col("_max"))
        b = bin_index(F.col("value"), lo, hi, prebin)
        values = values.withColumn("value", lo + (b + F.lit(0.5)) * (hi - lo) / F.lit(prebin))
    dens = _density_sums(values, keys, points)
    density = F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(_SQRT_2PI))
    out = [*keys, F.col("point").cast("int").alias("point"), "x", density.alias("density")]
    if scale_bins:
        dens = dens.join(stats.select(*keys, "_min", "_max"), keys)
        scaled = density * F.col("_n") * ((F.col("_max") - F.col("_min")) / F.lit(scale_bins))
        out.append(scaled.alias("scaled"))
    return dens.select(*out)
