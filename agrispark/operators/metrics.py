"""Model scores computed as aggregates over prediction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: ``n``, ``mse`` and ``r2 = 1 - SSE / SST`` over the rows given."""
    err = F.col(truth) - F.col(pred)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                  F.sum(err * err).alias("_sse"), F.var_pop(truth).alias("_var")) \
        .select("n", "mse", F.when(F.col("_var") > 0,
                                   F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"))


def accuracy(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """One row: ``n_test``, ``correct`` (exact matches) and ``accuracy``."""
    hit = F.col(truth).eqNullSafe(F.col(pred))
    return df.agg(F.count(F.lit(1)).alias("n_test"), F.count_if(hit).alias("correct")) \
        .select(F.col("n_test").cast("long"), F.col("correct").cast("long"),
                F.try_divide(F.col("correct"), F.col("n_test")).cast("double").alias("accuracy"))


def classification_report(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted rows.

    Classes are the values seen as truth or prediction. Per class: ``tp`` from
    the diagonal of the confusion counts, ``tp+fp`` from the prediction totals,
    ``tp+fn`` (the support) from the truth totals; a zero denominator gives 0.
    The confusion counts are a grouped aggregate, so only one row per
    (truth, prediction) pair reaches the final steps.
    """
    pairs = df.groupBy(F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("c"))
    by_truth = pairs.groupBy(F.col("t").alias("class_name")).agg(F.sum("c").alias("support"))
    by_pred = pairs.groupBy(F.col("p").alias("class_name")).agg(F.sum("c").alias("predicted"))
    diag = pairs.where(F.col("t") == F.col("p")).select(F.col("t").alias("class_name"), F.col("c").alias("tp"))
    per = (by_truth.join(by_pred, "class_name", "full").join(diag, "class_name", "left")
           .select("class_name",
                   F.coalesce("tp", F.lit(0)).alias("tp"),
                   F.coalesce("predicted", F.lit(0)).alias("predicted"),
                   F.coalesce("support", F.lit(0)).alias("support")))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.select("class_name", "tp", "support", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(F.lit(0.0))
    per = per.withColumn("f1", f1)
    w = Window.partitionBy()
    per = (per.withColumn("_total", F.sum("support").over(w))
           .withColumn("_classes", F.count(F.lit(1)).over(w))
           .withColumn("_correct", F.sum("tp").over(w)))
    classes = per.select("class_name", "precision", "recall", "f1", F.col("support").cast("long"))
    summary = per.agg(
        F.first("_total").alias("total"), F.first("_correct").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    tot = F.col("total")

    def row(name, p, r, f):
        return F.struct(F.lit(name).alias("class_name"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        tot.cast("long").alias("support"))
    none = F.lit(None)
    extra = summary.select(F.inline(F.array(
        row("accuracy", none, none, F.try_divide(F.col("correct"), tot)),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", F.try_divide(F.col("wp"), tot), F.try_divide(F.col("wr"), tot),
            F.try_divide(F.col("wf"), tot)))))
    return classes.unionByName(extra)


def best_model(metrics: DataFrame, order: Sequence[str] = ("mse", "position")) -> DataFrame:
    """The row with the lowest ``mse``; ties go to the earliest declared model."""
    return metrics.orderBy(*order).limit(1)
