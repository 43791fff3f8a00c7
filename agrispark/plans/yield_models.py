"""Yield modelling over the keyed farm table.

Encoding: ``farm_id`` becomes its rank among distinct farm ids; each category
becomes drop-first 0/1 indicators. Model rows are encoded rows without a
missing feature or target. Exactly ``ceil(0.2 * m)`` of them are held out by
a seeded hash order; features are standardised with training statistics only;
five regressors are fitted on the same stored split and scored on the
held-out rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.operators.boosting import TreeModel, fit_boosted_trees, predict_trees
from agrispark.operators.correlation import correlation_matrix
from agrispark.operators.features import (
    exact_split,
    fit_standard_scaler,
    join_codes,
    one_hot_drop_first,
    one_hot_vocab,
    qcol,
    standard_scale,
)
from agrispark.operators.forest import fit_forest
from agrispark.operators.metrics import best_model, regression_metrics
from agrispark.operators.models import (
    BOOST_PRESETS,
    YIELD_FOREST,
    linear_regression,
)
from agrispark.operators.ranking import dense_codes
from agrispark.plans.farm import farm_table
from agrispark.plans.farm_history import clean_farm_table
from agrispark.session import checkpoint_root, materialize
from agrispark.schemas import FARM_CATEGORIES, FARM_MEASURES, FARM_TARGET

SEED = 42
TEST_FRACTION = 0.2
NUMERIC_FEATURES = ["farm_id_code", *(c for c in FARM_MEASURES if c != FARM_TARGET)]

#: Appends a ``prediction`` to rows of the coded farm table.
Predictor = Callable[[DataFrame], DataFrame]


@dataclass
class Encoded:
    """The encoded farm table, its column names and the feature label of each column."""
    table: DataFrame          # seq plus every encoded column
    columns: list[str]        # encoded columns, target included
    labels: dict[str, str]    # column name -> feature label ('{col}_{value}' for indicators)
    never_null: list[str]     # columns that cannot be null (codes and indicators)
    coded: DataFrame          # the farm table with its farm codes, categories as text
    vocab: dict[str, list[str]]  # levels of each category, sorted

    @property
    def features(self) -> list[str]:
        return [c for c in self.columns if c != FARM_TARGET]


def encode_farms(spark: SparkSession, data_dir: str) -> Encoded:
    """Encode the farm table. The keyed table feeds several passes (vocabulary,
    id codes, the encoding itself), so it is checkpointed once to the shared
    checkpoint folder instead of being rebuilt from the write log each time."""
    checkpoint_root(spark)
    return encode_table(materialize(farm_table(spark, data_dir), "farm_table"))


def encode_table(table: DataFrame) -> Encoded:
    """Encode an analysis-ready farm table (see :func:`encode_farms`)."""
    vocab = one_hot_vocab(table, FARM_CATEGORIES)
    codes, n_codes = dense_codes(table, "farm_id", "farm_id_code")
    coded = join_codes(table, codes, "farm_id", known_rows=n_codes)
    wide = coded.select("seq", F.col("farm_id_code").cast("double").alias("farm_id_code"),
                        *FARM_MEASURES, *FARM_CATEGORIES)
    wide, indicators, indicator_labels = one_hot_drop_first(wide, vocab)
    cols = ["farm_id_code", *FARM_MEASURES, *indicators]
    labels = {c: c for c in ["farm_id_code", *FARM_MEASURES]} | dict(zip(indicators, indicator_labels))
    coded = coded.select("seq", "farm_id", F.col("farm_id_code").cast("double").alias("farm_id_code"),
                         *FARM_MEASURES, *FARM_CATEGORIES)
    return Encoded(wide, cols, labels, ["farm_id_code", *indicators], coded, vocab)


def farm_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded farm table in long form: one row per (seq, feature)."""
    enc = encode_farms(spark, data_dir)
    rows = F.array(*[F.struct(F.lit(enc.labels[c]).alias("feature"), qcol(c).cast("double").alias("value"))
                     for c in enc.columns])
    return enc.table.select("seq", F.inline(rows))


def farm_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of encoded columns over pairwise-complete rows."""
    return encoded_correlations(encode_farms(spark, data_dir))


def encoded_correlations(enc: Encoded) -> DataFrame:
    return correlation_matrix(enc.table, enc.columns, labels=enc.labels)


def model_rows(enc: Encoded) -> DataFrame:
    complete = reduce(lambda a, b: a & b, [qcol(c).isNotNull() for c in enc.columns])
    return enc.table.where(complete)


def split_of(enc: Encoded) -> DataFrame:
    """Model rows with a 'split' column."""
    return exact_split(model_rows(enc), "seq", TEST_FRACTION, SEED)


def split_rows(spark: SparkSession, data_dir: str):
    """``(encoded, rows with a 'split' column)`` for the yield models."""
    enc = encode_farms(spark, data_dir)
    return enc, split_of(enc)


def yield_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'test' for exactly ceil(0.2 m) model rows chosen by a seeded hash, else 'train'."""
    _, rows = split_rows(spark, data_dir)
    return rows.select("seq", "split")


def scaled_of(enc: Encoded) -> DataFrame:
    """Model rows with features scaled by training-row statistics."""
    rows = split_of(enc)
    stats = fit_standard_scaler(rows.where(F.col("split") == "train"), enc.features)
    return standard_scale(rows, stats)


def scaled_rows(spark: SparkSession, data_dir: str):
    """``(encoded, rows with features scaled by training-row statistics)``."""
    enc = encode_farms(spark, data_dir)
    return enc, scaled_of(enc)


def yield_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled model features in long form: one row per (seq, feature)."""
    enc, scaled = scaled_rows(spark, data_dir)
    items = F.array(*[F.struct(F.lit(enc.labels[c]).alias("feature"), qcol(c).alias("value"))
                      for c in enc.features])
    return scaled.select("seq", "split", F.inline(items))


def _predictor(model: TreeModel) -> Predictor:
    return lambda rows: (predict_trees(rows, [model]).withColumn("prediction", F.col("predictions")[0])
                         .drop("predictions"))


@dataclass
class ModelRows:
    """The model rows with their split, written once, and what turns them into features.

    ``table`` has seq, split, the farm code, the measures and the categories as
    text; indicators and scaling are expressions over these.
    """
    table: DataFrame
    vocab: dict[str, list[str]]

    @classmethod
    def of(cls, enc: Encoded) -> ModelRows:
        complete = enc.coded.dropna(subset=["farm_id_code", *FARM_MEASURES])
        return cls(materialize(exact_split(complete, "seq", TEST_FRACTION, SEED), "model-rows"), enc.vocab)

    @property
    def train(self) -> DataFrame:
        return self.table.where(F.col("split") == "train")

    @cached_property
    def n_train(self) -> int:
        return self.train.count()

    @cached_property
    def _scaled_features(self) -> Column:
        """All features, scaled by the training rows, as one vector."""
        columns = [F.col(c) for c in NUMERIC_FEATURES]
        columns += [F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0) for c in FARM_CATEGORIES for v in self.vocab[c][1:]]
        stats = [*fit_standard_scaler(self.train, NUMERIC_FEATURES).values(), *self._indicator_stats()]
        return array_to_vector(F.array(*(
            (c - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)
            for c, (mean, deviation) in zip(columns, stats))))

    def _indicator_stats(self) -> list[tuple[float, float]]:
        """Mean and population deviation of each indicator, from how many training rows have its value."""
        values = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in FARM_CATEGORIES))
        counts = (self.train.groupBy(*FARM_CATEGORIES).count().select("count", F.inline(values))
                  .groupBy("name", "value").agg(F.sum("count").alias("n")).collect())
        found = {(r["name"], r["value"]): r["n"] for r in counts}
        shares = [found.get((c, v), 0) / max(1, self.n_train) for c in FARM_CATEGORIES for v in self.vocab[c][1:]]
        return [(share, math.sqrt(share * (1 - share))) for share in shares]

    def with_features(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("features", self._scaled_features)

    def fit_linear(self) -> Predictor:
        model = linear_regression(FARM_TARGET).fit(self.with_features(self.train))
        return lambda rows: model.transform(self.with_features(rows)).drop("features")

    def fit_forest(self) -> Predictor:
        return _predictor(fit_forest(self.train, "seq", FARM_TARGET, NUMERIC_FEATURES, self.vocab, YIELD_FOREST,
                                     self.n_train))

    def fit_boosted(self) -> list[TreeModel]:
        """One model per preset, trained side by side."""
        return fit_boosted_trees(self.train, FARM_TARGET, NUMERIC_FEATURES, self.vocab, BOOST_PRESETS, self.n_train)

    def fit_all(self) -> dict[str, Predictor]:
        """The five regressors by name, in declared order."""
        return {"linear_regression": self.fit_linear(), "random_forest": self.fit_forest(),
                **{model.name: _predictor(model) for model in self.fit_boosted()}}

    def compare(self, models: dict[str, Predictor]) -> DataFrame:
        """Test MSE and R² of each model."""
        test = self.table.where(F.col("split") == "test")
        scores = []
        for position, (name, predict) in enumerate(models.items(), 1):
            m = regression_metrics(predict(test), FARM_TARGET, "prediction").first()
            scores.append((name, position, m["mse"], m["r2"], int(m["n"])))
        return self.table.sparkSession.createDataFrame(
            scores, "model string, position int, mse double, r2 double, n_test long")


def model_rows_of(spark: SparkSession, data_dir: str) -> ModelRows:
    return ModelRows.of(encode_farms(spark, data_dir))


def yield_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares predictions of yield for every model row."""
    rows = model_rows_of(spark, data_dir)
    return rows.fit_linear()(rows.table).select("seq", "split", FARM_TARGET, "prediction")


def yield_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest predictions of yield for every model row."""
    rows = model_rows_of(spark, data_dir)
    return rows.fit_forest()(rows.table).select("seq", "split", FARM_TARGET, "prediction")


def yield_boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree predictions of yield for every model row, for each preset."""
    rows = model_rows_of(spark, data_dir)
    models = rows.fit_boosted()
    named = F.arrays_zip(F.array(*(F.lit(m.name) for m in models)).alias("preset"),
                         F.col("predictions").alias("prediction"))
    return predict_trees(rows.table, models).select("seq", "split", FARM_TARGET, F.inline(named)).select(
        "preset", "seq", "split", FARM_TARGET, "prediction")


def yield_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MSE and R² of the five regressors fitted on one stored split."""
    rows = model_rows_of(spark, data_dir)
    return rows.compare(rows.fit_all())


def model_comparison_of(enc: Encoded) -> DataFrame:
    """:func:`yield_model_comparison` over an encoded farm table."""
    rows = ModelRows.of(enc)
    return rows.compare(rows.fit_all())


def best_yield_model_of(comparison: DataFrame) -> DataFrame:
    return best_model(comparison).select("model", "mse", "r2")


def best_yield_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regressor with the lowest test MSE (ties to the first declared) and its scores."""
    return best_yield_model_of(yield_model_comparison(spark, data_dir))


def _best(rows: ModelRows) -> tuple[str, float, Predictor]:
    """Name, test MSE and predictor of the best of all models."""
    models = rows.fit_all()
    best = best_yield_model_of(rows.compare(models)).first()
    return best["model"], best["mse"], models[best["model"]]


def predict_missing_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best model's prediction for every farm row without a yield but with all other measures.

    Farm codes and indicators come from the whole farm table, so each such farm
    and category has the code that it has in training.
    """
    enc = encode_farms(spark, data_dir)
    name, _, predict = _best(ModelRows.of(enc))
    known = [c for c in FARM_MEASURES if c != FARM_TARGET]
    rows = enc.coded.where(F.col(FARM_TARGET).isNull()).dropna(subset=["farm_id_code", *known])
    return predict(rows).select("seq", "farm_id", "crop_type", "season", F.lit(name).alias("model"),
                                F.col("prediction").alias("predicted_yield"))


def recommend_irrigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every farm row, the irrigation type with the largest predicted harvest, and what it gains.

    Uses the farm table with one spelling per category and only possible
    measures. Rows may lack a yield or an irrigation type, but no other measure.
    """
    enc = encode_table(materialize(clean_farm_table(spark, data_dir), "clean-farm-table"))
    _, _, predict = _best(ModelRows.of(enc))
    rows = enc.coded.dropna(subset=["farm_id_code", *(c for c in FARM_MEASURES if c != FARM_TARGET)])
    types = F.array(*map(F.lit, enc.vocab["irrigation_type"])).cast("array<string>")
    tried = predict(rows.withColumnRenamed("irrigation_type", "own").withColumn("irrigation_type", F.explode(types)))
    # The first of these in order: the largest harvest, then the own type, then the least name.
    best = F.struct(-F.col("prediction"), ~F.coalesce(F.col("own") == F.col("irrigation_type"), F.lit(False)),
                    F.col("irrigation_type").alias("name"), F.col("prediction").alias("tons"))
    return tried.groupBy("seq").agg(
        *(F.first(c).alias(c) for c in ("farm_id", "crop_type", "season")), F.first("own").alias("irrigation_type"),
        F.min(best).alias("best"),
        F.max(F.when(F.col("own") == F.col("irrigation_type"), F.col("prediction"))).alias("now")).select(
            "seq", "farm_id", "crop_type", "season", "irrigation_type",
            F.col("best.name").alias("recommended_type"), F.col("best.tons").alias("predicted_yield"),
            (F.col("best.tons") - F.col("now")).alias("gain"))
