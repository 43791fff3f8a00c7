"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrispark.session import materialize


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (all, or only lower ones and itself) to the least of them."""
    seen = links.where("a != b")
    if both_ways:
        seen = seen.union(seen.select("b", "a"))
    else:
        seen = seen.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    # Written first, so that Spark can split an id with many links in the join.
    least = materialize(seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")
    moved = seen.join(least, "a").where("b > a" if both_ways else "b != least")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in links (a, b); a component is named by its least id.

    Alternates two steps that pull neighbours toward the least id until the
    links no longer change: all of them then lead straight to that id. Each
    round is written to the shared checkpoint folder. Nothing is collected but
    a count and a checksum.
    """
    links, before = materialize(links.select("a", "b").where("a != b").distinct(), "links"), None
    while True:
        links = materialize(_toward_least(_toward_least(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
