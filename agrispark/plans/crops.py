"""Crop recommendation: from the raw soil sample sheet to a saved crop classifier.

Steps, each a report of its own:

1. read the sheet (typed integer nutrients, measures as written);
2. clean it: decimal commas to points, unparsable measures to missing, drop
   incomplete rows and exact repeats (keeping the earliest line);
3. remove outliers with seven sequential 1.5 IQR passes (N, P, K,
   temperature, humidity, ph, rainfall), each on the survivors of the last;
4. encode labels (sorted codes) and standardise the seven features with the
   mean and population deviation of all outlier-free rows;
5. split exactly ceil(0.2 m) rows into a seeded test set;
6. fit a 100-tree forest (Gini, bootstrap, two features per split) on the
   training rows; score the test rows; save the whole pipeline and reload it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.functions import decimal_number
from agrispark.operators.cleaning import drop_duplicates_first, drop_missing
from agrispark.operators.distribution import histogram
from agrispark.operators.lines import project_once
from agrispark.operators.features import exact_split, fit_standard_scaler, scaling_sql, standard_scale
from agrispark.operators.metrics import accuracy, classification_report
from agrispark.operators.models import crop_pipeline, load_model, save_model, training_partitions
from agrispark.operators.profile import table_info, value_counts
from agrispark.operators.quantiles import describe, remove_outliers_iqr
from agrispark.operators.ranking import dense_codes
from agrispark.plans.tables import read_table
from agrispark.schemas import SHEET_COLUMNS, SHEET_FEATURES, SHEET_INTEGERS, SHEET_LABEL, SHEET_MEASURES
from agrispark.session import checkpoint_root, materialize, work_dir
from agrispark.sources.sheets import sheet_rows, write_delimited

SEED = 42
TEST_FRACTION = 0.2
SCALED_SUFFIX = "_scaled"


def read_soil_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows with integer N, P, K and the measures as written."""
    return sheet_rows(read_table(spark, data_dir, "soil_csv"), SHEET_COLUMNS, SHEET_INTEGERS)


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Decimal commas to points in every text field; measures to doubles; drop incomplete and repeated rows."""
    fixed = project_once(sheet, [
        F.col("line_id"), *[F.col(c) for c in SHEET_INTEGERS],
        *[decimal_number(F.translate(F.col(c), ",", ".")).alias(c) for c in SHEET_MEASURES],
        F.translate(F.col(SHEET_LABEL), ",", ".").alias(SHEET_LABEL)])
    complete = drop_missing(fixed, SHEET_COLUMNS)
    return drop_duplicates_first(complete, SHEET_COLUMNS, "line_id")


class CropJob:
    """One run of the crop job over a data folder; intermediate tables are
    checkpointed once to the shared checkpoint folder and reused by later steps."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        checkpoint_root(spark)
        self.out_dir = out_dir or work_dir(spark, "crops")

    @cached_property
    def sheet(self) -> DataFrame:
        return read_soil_sheet(self.spark, self.data_dir)

    @cached_property
    def clean(self) -> DataFrame:
        return materialize(clean_sheet(self.sheet), "clean_sheet")

    @cached_property
    def _outliers(self):
        kept, passes = remove_outliers_iqr(self.clean, SHEET_FEATURES, 1.5)
        return materialize(kept, "outlier_free"), passes

    @property
    def kept(self) -> DataFrame:
        return self._outliers[0]

    @property
    def passes(self) -> list[dict]:
        return self._outliers[1]

    @cached_property
    def label_codes(self) -> DataFrame:
        codes, _ = dense_codes(self.kept, SHEET_LABEL, "code")
        return codes

    @cached_property
    def labels(self) -> list[str]:
        """The crop vocabulary, which becomes part of the model."""
        return [r[SHEET_LABEL] for r in self.label_codes.orderBy("code").collect()]

    @cached_property
    def scaling(self) -> dict:
        return fit_standard_scaler(self.kept, SHEET_FEATURES)

    @cached_property
    def split(self) -> DataFrame:
        return materialize(exact_split(self.kept, "line_id", TEST_FRACTION, SEED), "crop_split")

    @cached_property
    def _model(self):
        pipe = crop_pipeline(scaling_sql(self.scaling, SCALED_SUFFIX),
                             [c + SCALED_SUFFIX for c in SHEET_FEATURES], self.labels, SHEET_LABEL)
        train = self.split.where(F.col("split") == "train")
        cores = train.sparkSession.sparkContext.defaultParallelism
        train = train.repartition(training_partitions(train.count(), len(SHEET_FEATURES), cores)).persist()
        model = pipe.fit(train)
        train.unpersist()
        return model

    @property
    def model(self):
        return self._model

    @cached_property
    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test")

    @cached_property
    def predictions(self) -> DataFrame:
        out = self.model.transform(self.test_rows).select("line_id", SHEET_LABEL, "predicted_label")
        return materialize(out, "crop_predictions")

    def write_clean(self) -> str:
        return write_delimited(self.clean.orderBy("line_id").select(*SHEET_COLUMNS),
                               f"{self.out_dir}/clean_sheet")

    def write_kept(self) -> str:
        return write_delimited(self.kept.orderBy("line_id").select(*SHEET_COLUMNS),
                               f"{self.out_dir}/outliers_removed")

    def scaled_features(self) -> DataFrame:
        return standard_scale(self.kept.select("line_id", *SHEET_FEATURES), self.scaling)

    def write_splits(self) -> str:
        """Persist scaled features and label codes, partitioned by split."""
        scaled = standard_scale(self.split.select("line_id", "split", *SHEET_FEATURES, SHEET_LABEL),
                                self.scaling)
        codes = self.spark.createDataFrame(list(enumerate(self.labels)), f"code int, {SHEET_LABEL} string")
        coded = scaled.join(F.broadcast(codes), SHEET_LABEL, "left").drop(SHEET_LABEL)
        path = f"{self.out_dir}/splits"
        coded.write.partitionBy("split").parquet(path)
        return path

    def save_and_reload(self):
        path = save_model(self.model, f"{self.out_dir}/crop_model")
        return load_model(path)


def clean_soil_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sheet rows; also written as ``;`` text with a header."""
    job = CropJob(spark, data_dir)
    job.write_clean()
    return job.clean.select("line_id", *SHEET_COLUMNS)


def remove_soil_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inside all seven sequential IQR fences; also written as ``;`` text."""
    job = CropJob(spark, data_dir)
    job.write_kept()
    return job.kept.select("line_id", *SHEET_COLUMNS)


def soil_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR, fences and row counts of each sequential outlier pass."""
    job = CropJob(spark, data_dir)
    return spark.createDataFrame(
        [(p["pass"], p["column_name"], p["rows_in"], p["q1"], p["q3"], p["iqr"], p["lower"], p["upper"],
          p["rows_out"]) for p in job.passes],
        "pass int, column_name string, rows_in long, q1 double, q3 double, iqr double, lower double, "
        "upper double, rows_out long")


def soil_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles, max of each feature after outlier removal."""
    return describe(CropJob(spark, data_dir).kept, SHEET_FEATURES, name_col="column_name")


def soil_table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each clean column's type and non-null count."""
    return table_info(CropJob(spark, data_dir).clean, SHEET_COLUMNS, with_column_count=False)


def soil_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per feature after outlier removal."""
    return histogram(CropJob(spark, data_dir).kept, SHEET_FEATURES, 30, name_col="column_name")


def crop_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per crop label, most frequent first."""
    counts = value_counts(CropJob(spark, data_dir).kept, [SHEET_LABEL])
    return counts.select(F.col("value").alias(SHEET_LABEL), "count", "rank")


def crop_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code of each crop label in sorted label order."""
    return CropJob(spark, data_dir).label_codes.select(SHEET_LABEL, "code")


def soil_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised features of every outlier-free row, in long form."""
    scaled = CropJob(spark, data_dir).scaled_features()
    items = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in SHEET_FEATURES])
    return scaled.select("line_id", F.inline(items))


def crop_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split of the outlier-free rows; scaled features and codes are written per split."""
    job = CropJob(spark, data_dir)
    job.write_splits()
    return job.split.select("line_id", "split")


def crop_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for the held-out rows: true and predicted crop names."""
    return CropJob(spark, data_dir).predictions


def crop_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out rows whose crop the forest predicts."""
    return accuracy(CropJob(spark, data_dir).predictions, SHEET_LABEL, "predicted_label")


def crop_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-crop precision, recall, F1 and support with accuracy and averages."""
    return classification_report(CropJob(spark, data_dir).predictions, SHEET_LABEL, "predicted_label")


def crop_model_reload_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the saved and reloaded pipeline for the held-out rows."""
    job = CropJob(spark, data_dir)
    reloaded = job.save_and_reload()
    return reloaded.transform(job.test_rows).select("line_id", "predicted_label")


def recommend_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the classification report of the reloaded model.

    Writes the clean sheet, the outlier-free sheet, profile reports, the
    splits and the model under one output folder.
    """
    job = CropJob(spark, data_dir)
    job.write_clean()
    job.write_kept()
    reports = {
        "table_info": table_info(job.clean, SHEET_COLUMNS, with_column_count=False),
        "describe": describe(job.kept, SHEET_FEATURES, name_col="column_name"),
        "histograms": histogram(job.kept, SHEET_FEATURES, 30, name_col="column_name"),
        "label_counts": value_counts(job.kept, [SHEET_LABEL]),
    }
    for name, df in reports.items():
        df.write.parquet(f"{job.out_dir}/reports/{name}")
    job.write_splits()
    reloaded = job.save_and_reload()
    preds = reloaded.transform(job.test_rows).select("line_id", SHEET_LABEL, "predicted_label")
    preds = materialize(preds, "crop_predictions")
    accuracy(preds, SHEET_LABEL, "predicted_label").write.parquet(
        f"{job.out_dir}/reports/accuracy")
    report = classification_report(preds, SHEET_LABEL, "predicted_label")
    report.write.parquet(f"{job.out_dir}/reports/classification_report")
    return spark.read.parquet(f"{job.out_dir}/reports/classification_report")
