"""MLlib estimators for yield regression and crop classification.

Training is distributed MLlib: least squares from an aggregated Gram matrix, the
crop forest from per-level histogram aggregates. Regression trees, boosted or as a
forest, have trainers of their own (:mod:`agrispark.operators.boosting`,
:mod:`agrispark.operators.forest`). The settings below fix what a
single-machine notebook leaves to library defaults (tree count, features per
split, depth, rounds, learning rate, seed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression

from agrispark.operators.boosting import BoostPreset
from agrispark.operators.forest import ForestPreset

SEED = 42
# Depth limit of the forests. Unlimited growth is not practical in a
# level-by-level distributed learner (MLlib caps depth at 30 and every level
# costs a pass over the data); ten levels give up to 1024 leaves per tree.
FOREST_MAX_DEPTH = 10
FOREST_MAX_BINS = 32
# Memory for node statistics per task during tree growth; several tasks hold
# such a buffer at once, so it stays well below an executor's heap share.
TREE_MEMORY_MB = 64
# Training rows per task until all cores have work, and bytes of features per
# task beyond that. Tree passes are CPU-bound per row and tree.
TRAIN_ROWS_PER_TASK = 4_000
TRAIN_BYTES_PER_TASK = 64 << 20

YIELD_FOREST = ForestPreset(100, FOREST_MAX_DEPTH, SEED)
# Boosting presets, in the order they are reported.
BOOST_PRESETS = [BoostPreset(100, 6, 0.3), BoostPreset(100, 5, 0.1), BoostPreset(1000, 6, 0.03)]


def assembler(features: Sequence[str], out_col: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out_col, handleInvalid="error")


def linear_regression(label: str, features_col: str = "features") -> LinearRegression:
    """Ordinary least squares with an intercept (normal equations, no penalty)."""
    return LinearRegression(featuresCol=features_col, labelCol=label, predictionCol="prediction",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
                            standardization=False)


def crop_pipeline(scaling_statement: str, scaled_features: Sequence[str], labels: Sequence[str],
                  label_col: str = "label", trees: int = 100, features_per_split: int = 2,
                  seed: int = SEED) -> Pipeline:
    """Scaling, label codes, forest and code-to-name mapping as one pipeline.

    The scaling statement and the label vocabulary are fitted beforehand on
    all clean samples, so saving the fitted pipeline saves everything needed
    to score new samples. The forest uses Gini impurity, bootstrap samples and
    ``features_per_split`` random features at each split.
    """
    scale = SQLTransformer(statement=scaling_statement)
    index = StringIndexerModel.from_labels(list(labels), inputCol=label_col, outputCol="label_code",
                                           handleInvalid="keep")
    assemble = assembler(scaled_features)
    forest = RandomForestClassifier(featuresCol="features", labelCol="label_code",
                                    predictionCol="prediction_code", probabilityCol="probability",
                                    rawPredictionCol="raw_prediction", numTrees=trees,
                                    featureSubsetStrategy=str(features_per_split), impurity="gini",
                                    bootstrap=True, subsamplingRate=1.0, maxDepth=FOREST_MAX_DEPTH,
                                    maxBins=FOREST_MAX_BINS, minInstancesPerNode=1, seed=seed,
                                    maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True)
    names = IndexToString(inputCol="prediction_code", outputCol="predicted_label", labels=list(labels))
    return Pipeline(stages=[scale, index, assemble, forest, names])


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def training_partitions(n_rows: int, n_features: int, cores: int) -> int:
    """Partitions for a training table: enough for the cores, and more as its bytes grow."""
    busy = min(cores, -(-n_rows // TRAIN_ROWS_PER_TASK))
    return max(1, busy, -(-n_rows * n_features * 8 // TRAIN_BYTES_PER_TASK))
