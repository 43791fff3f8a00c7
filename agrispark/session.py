"""Session helpers: shared work folders and a session builder for local runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "agrispark", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with the settings these jobs are written for.

    AQE stays on so that shuffle partitions coalesce and skewed joins split at
    run time; ANSI mode stays on (the operators use ``try_*`` casts).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be given (a machine-local folder would not
    survive the loss of an executor). In local mode an unset setting is filled
    with a fresh temporary folder, which is what tests and laptop runs want.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="agrispark-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root}/agrispark/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df, name: str, rows_per_file: int | None = None):
    """Write ``df`` once as Parquet below the shared checkpoint root and read it back.

    Used where one intermediate table feeds several later passes: the lineage
    is cut, the table is computed exactly once, and later readers get column
    pruning and filter pushdown. Executors lost later re-read the files
    instead of recomputing the whole plan.

    Spark reads up to thousands of rows of a file at once. Where single rows
    take megabytes, ``rows_per_file`` bounds the memory of a reading task.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/table"
    writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
    writer.parquet(path)
    return spark.read.parquet(path)
