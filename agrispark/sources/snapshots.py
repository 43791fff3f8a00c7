"""A stored keyed table that takes small updates.

Rows lie in buckets by a hash of their key. An update rewrites only the buckets that
hold its keys, into a new folder, and then publishes a snapshot: one small file that
names the folder of every bucket. Readers take the newest snapshot, so they see the
table before or after an update, never a mixture. An update that breaks off publishes
nothing and can be run again. One writer at a time; older folders stay for their readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.session import materialize

#: Rows of a bucket on the first write, and the least number of buckets, which keeps
#: small updates of a small table small.
BUCKET_ROWS = 1_000_000
LEAST_BUCKETS = 32


SNAPSHOT_SCHEMA = "buckets int, bucket int, folder string, version int"


@dataclass(frozen=True)
class Snapshot:
    """What one version of the table consists of."""
    version: int
    buckets: int
    folders: dict[int, str]


@dataclass(frozen=True)
class SnapshotTable:
    """The table below ``path``, which the first update creates.

    ``schema`` is a DDL string of its columns; ``keys`` are never null.
    """
    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def snapshot(self) -> Snapshot | None:
        """The newest version, or None if no update has ended yet."""
        rows = (self.spark.read.option("recursiveFileLookup", "true").schema(SNAPSHOT_SCHEMA)
                .parquet(f"{self.path}/snapshots"))
        newest = rows.where(F.col("version") == rows.agg(F.max("version")).first()[0]).collect()
        if not newest:
            return None
        return Snapshot(newest[0].version, newest[0].buckets,
                        {r.bucket: r.folder for r in newest if r.bucket is not None})

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        schema = f"{self.schema}, change string"
        if not folders:
            return self.spark.createDataFrame([], f"{schema}, folder string")
        return (self.spark.read.schema(schema).parquet(*(f"{self.path}/rows/{f}/bucket={b}" for b, f in folders.items()))
                .withColumn("folder", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)))

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        newest = self.snapshot()
        return self._rows(newest.folders if newest else {}).drop("change", "folder")

    def read_changes(self) -> DataFrame:
        """All rows, with what the last update did to each.

        ``change`` is 'added', 'changed', 'same' if the update held an equal row, or 'untouched'.
        """
        newest = self.snapshot()
        rows = self._rows(newest.folders if newest else {})
        written = F.col("folder").startswith(f"{newest.version if newest else 0}-")
        return rows.withColumn("change", F.when(written, F.col("change")).otherwise("untouched")).drop("folder")

    def update(self, rows: DataFrame) -> None:
        """Add ``rows``, which have one row per key; each replaces the stored row of its key whole."""
        columns = self._rows({}).drop("change", "folder").columns
        rows = materialize(rows.select(*columns), "snapshot-update")
        self.spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("ignore").parquet(f"{self.path}/snapshots/0")
        last = self.snapshot() or Snapshot(0, max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS)), {})
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(last.buckets)).cast("int")
        touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
        old = self._rows({b: last.folders[b] for b in touched if b in last.folders}).select(
            F.struct(*columns).alias("old"), *self.keys)
        both = rows.select(F.struct(*columns).alias("new"), *self.keys).join(old, list(self.keys), "full")
        equal = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in columns))
        change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "untouched")
                  .when(equal, "same").otherwise("changed"))
        merged = both.select(F.coalesce("new", "old").alias("row"), change.alias("change")).select("row.*", "change")
        version = last.version + 1
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        (merged.withColumn("bucket", bucket).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/rows/{folder}"))
        folders = last.folders | dict.fromkeys(touched, folder)
        listed = [(last.buckets, b, f, version) for b, f in folders.items()] or [(last.buckets, None, None, version)]
        (self.spark.createDataFrame(listed, SNAPSHOT_SCHEMA).coalesce(1)
         .write.parquet(f"{self.path}/snapshots/{folder}"))
