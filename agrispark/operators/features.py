"""Feature preparation: codes, drop-first indicators, standard scaling, seeded splits."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrispark.operators.ranking import dense_codes, kth_smallest

# Joins against a code table broadcast it only below this many rows; larger
# tables use a shuffle join (AQE splits skewed keys).
BROADCAST_MAX_ROWS = 2_000_000


def qcol(name: str):
    """Column reference that tolerates dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def join_codes(df: DataFrame, codes: DataFrame, on: str, max_broadcast_rows: int = BROADCAST_MAX_ROWS,
               known_rows: int | None = None) -> DataFrame:
    """Left-join a code table, broadcasting it only when its checked size allows."""
    rows = known_rows if known_rows is not None else codes.limit(max_broadcast_rows + 1).count()
    return df.join(F.broadcast(codes) if rows <= max_broadcast_rows else codes, on, "left")


def one_hot_vocab(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each categorical column, in one pass.

    The vocabulary defines output columns, so the caller names only columns
    whose values are categories.
    """
    items = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in df.select(F.inline(items)).where(F.col("v").isNotNull()).distinct().collect():
        vocab[r["c"]].append(r["v"])
    return {c: sorted(values, key=lambda v: v.encode("utf-8")) for c, values in vocab.items()}


def one_hot_drop_first(df: DataFrame, vocab: dict[str, list[str]],
                       prefix: str = "_ind") -> tuple[DataFrame, list[str], list[str]]:
    """Replace each column by 0/1 indicators, without its smallest value.

    Indicator ``{col}_{value}`` is 1.0 when the column equals the value and
    0.0 otherwise (also for null). Category text is kept exactly, so labels
    can differ only in case; the frame therefore uses positional column names
    and returns ``(frame, column_names, labels)``.
    """
    names, labels, exprs = [], [], []
    for c in df.columns:
        if c in vocab:
            for v in vocab[c][1:]:
                name = f"{prefix}{len(names)}"
                names.append(name)
                labels.append(f"{c}_{v}")
                exprs.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
        else:
            exprs.append(qcol(c))
    return df.select(*exprs), names, labels


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column (one small aggregate)."""
    row = df.agg(*[F.avg(qcol(c)).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(qcol(c)).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def scaled_column(c: str, mean: float | None, sd: float | None):
    """``(x - mean) / sd``, or 0 when the deviation is 0."""
    if mean is None or sd is None:
        return F.lit(None).cast("double")
    if sd == 0:
        return F.when(qcol(c).isNotNull(), F.lit(0.0))
    return (qcol(c) - F.lit(mean)) / F.lit(sd)


def standard_scale(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Apply fitted scaling statistics to their columns; other columns pass through."""
    return df.select(*[scaled_column(c, *stats[c]).alias(c) if c in stats else qcol(c)
                       for c in df.columns])


def scaling_sql(stats: dict[str, tuple[float, float]], out_suffix: str = "") -> str:
    """The scaling as a ``SQLTransformer`` statement, so a saved model carries it."""
    def lit(v: float) -> str:
        return repr(float(v))
    parts = []
    for c, (mean, sd) in stats.items():
        ref = "`" + c.replace("`", "``") + "`"
        out = "`" + (c + out_suffix).replace("`", "``") + "`"
        if sd == 0:
            parts.append(f"CASE WHEN {ref} IS NULL THEN NULL ELSE 0.0D END AS {out}")
        else:
            parts.append(f"({ref} - {lit(mean)}D) / {lit(sd)}D AS {out}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def split_key(seed: int, key_col: str):
    """A seeded 64-bit hash of the row key: the random order of a split."""
    return F.xxhash64(F.lit(seed), F.col(key_col))


def exact_split(df: DataFrame, key_col: str, test_fraction: float = 0.2, seed: int = 42,
                split_col: str = "split") -> DataFrame:
    """Label exactly ``ceil(test_fraction * m)`` rows 'test' and the rest 'train'.

    Rows are ordered by a seeded hash of ``key_col`` (ties by the key), so the
    split depends only on the seed and the rows, never on partitioning or
    reruns. Rows are counted per range of the hash, and only the range that
    holds the cut is ranked. The cut is applied as a literal comparison, so no
    row moves to decide its side.
    """
    keyed = df.withColumn("_h", split_key(seed, key_col))
    place = F.shiftright("_h", 52)  # 4,096 ranges in hash order
    ranges = keyed.groupBy(place.alias("place")).agg(F.count("*").alias("n")).orderBy("place").collect()
    k = math.ceil(test_fraction * sum(r["n"] for r in ranges))
    cut, before = None, 0
    for r in ranges:
        if before < k <= before + r["n"]:
            cut = kth_smallest(keyed.where(place == r["place"]), ["_h", key_col], k - 1 - before, n_rows=r["n"])
        before += r["n"]
    if cut is None:
        side = F.lit("train")
    else:
        h, key = cut
        is_test = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col(key_col) <= F.lit(key)))
        side = F.when(is_test, F.lit("test")).otherwise(F.lit("train"))
    return keyed.withColumn(split_col, side).drop("_h")
