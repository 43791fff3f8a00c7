"""Pairing each row with the text that follows it in descending id order."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cuts_at_or_above(cuts: list[int], key: Column) -> Column:
    """How many of the descending cuts are at or above the key, by binary search."""
    steps = F.array(*(F.lit(1 << k) for k in range(len(cuts).bit_length() - 1, -1, -1)))
    values = F.array(*(F.lit(c) for c in cuts)).cast("array<long>")

    def step(at: Column, width: Column) -> Column:
        return F.when(F.try_element_at(values, at + width) >= key, at + width).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)


def map_with_next(docs: DataFrame, compute: Callable[[str, str], tuple], fields: str,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, *fields) that ``compute(own_text, next_text)`` gives.

    The next text is that of the next lower key; the last row is followed by
    the first. Null texts count as empty. Rows of equal keys follow each other
    by a hash of their text, and null keys come last. Rows are dealt by key
    ranges, and the first row of each range is also sent to the range before
    it, so each text is shuffled once and no task reads more than its range.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    found = docs.select(F.col(key).cast("long").alias("key")).agg(
        F.max("key").alias("top"), F.percentile_approx("key", shares, 20 * ranges).alias("cuts")).first()
    top = found["top"]
    cuts = sorted(set(found["cuts"] or []) - {top}, reverse=True)
    if cuts:
        place = F.when(F.col("key").isNull(), len(cuts)).otherwise(_cuts_at_or_above(cuts, F.col("key")))
    else:
        place = F.lit(0)
    first_of_range = (F.col("key") == F.element_at(
        F.array(*(F.lit(c) for c in [top, *cuts])).cast("array<long>"), F.col("place") + 1))
    before = F.when(F.col("place") == 0, len(cuts)).otherwise(F.col("place") - 1)
    own = F.struct(F.col("place").cast("int").alias("range"), F.lit(False).alias("borrowed"))
    lent = F.struct(before.cast("int").alias("range"), F.lit(True).alias("borrowed"))
    opens = F.coalesce(first_of_range, F.lit(top is None))
    dealt = (rows.withColumn("place", place)
             .select("key", "text", F.inline(F.when(opens, F.array(own, lent)).otherwise(F.array(own))))
             .repartitionById(len(cuts) + 1, F.col("range"))
             .sortWithinPartitions("borrowed", F.desc_nulls_last("key"), F.xxhash64("text"))
             .select("key", "borrowed", "text"))
    schema = T.StructType([T.StructField(key, T.LongType()), *T.StructType.fromDDL(fields).fields])

    def run(batches):
        held = None
        for batch in batches:
            made = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and not held[1]:
                    made.append((held[0], *compute(held[2], row[2])))
                held = row
            if made:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values) for values in zip(*made)], names=schema.names)

    return dealt.mapInArrow(run, schema)
