"""Mixing sources to target weights, with DataFrame functions only.

Documents are dealt into blocks of their source. Each source's target, in
words, becomes an exact quota of block draws. A splitting tree deals the quotas
of all sources to the output shards: at each node the left half gets a
multivariate hypergeometric share of the node's draws, as if all of them had
been shuffled. Each shard then takes its own stretch of each source's permuted
blocks, so no draw is used twice, and only the rows of a shard are shuffled
among themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrispark.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the whole mix as a share of all words, and of one source as a share of its own.
MIX_SHARE, MOST_REPEATS = 1.5, 2
#: Documents in a block, about; the tree has 2 ** TREE_DEPTH output shards.
BLOCK_DOCS = 1_000
TREE_DEPTH = 4


def _chance(*parts: Column | int) -> Column:
    """A fixed pseudo-random number from 0 to 1 for the given values."""
    columns = [F.lit(p) if isinstance(p, int) else p for p in parts]
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   mix_share: float = MIX_SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Append ``target`` to rows (source, source_size), one for each source.

    Sources take the weights in order of their names, null last. They share
    ``mix_share`` of all words by weight, but none gets over ``most`` times its
    own; the excess goes to the others by weight. With sources in order of their
    limit per weight, those that reach it come first, which gives the level of
    the others in closed form.
    """
    named = Window.orderBy(F.asc_nulls_last("source"))
    tight = Window.orderBy("limit_per_weight", F.asc_nulls_last("source"))
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(named) - 1, len(weights)) + 1)
    everything = Window.partitionBy()
    levels = (sources.withColumn("weight", weight.cast("double"))
              .withColumn("limit_per_weight", most * F.col("source_size") / F.col("weight"))
              .withColumn("left", mix_share * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.col("weight_left")))
    # The level of the first source that stays below its limit holds for all from there on.
    free = F.min(F.when(F.col("level") < F.col("limit_per_weight"),
                        F.struct("limit_per_weight", "level"))).over(everything)["level"]
    limit = (most * F.col("source_size")).cast("double")
    return levels.select("source", "source_size", F.when(free.isNull(), limit).otherwise(
        F.least(limit, free * F.col("weight"))).alias("target"))


def _hypergeometric(marked: Column, total: Column, drawn: Column, seed: Column) -> Column:
    """How many of ``marked`` among ``total`` items are in a random draw of ``drawn`` items.

    The marked items are decided one after another, each with the chance that
    the items still to be drawn leave it, so the number is exact.
    """
    start = F.struct(F.lit(0).cast("long").alias("taken"), total.alias("left"), drawn.alias("open"))

    def decide(state: Column, item: Column) -> Column:
        took = (_chance(seed, item) * state["left"] < state["open"]).cast("long")
        return F.struct((state["taken"] + took).alias("taken"), (state["left"] - 1).alias("left"),
                        (state["open"] - took).alias("open"))

    items = F.when(marked > 0, F.sequence(F.lit(1).cast("long"), marked)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(items, start, decide)["taken"]


def _split(node: Column) -> Column:
    """The two halves of a node (shard, quotas), whose quotas add up to the node's."""
    total = F.aggregate(node["quotas"], F.lit(0).cast("long"), lambda s, q: s + q)
    start = F.struct(F.array().cast("array<long>").alias("taken"), total.alias("left"),
                     F.floor(total / 2).cast("long").alias("open"))

    def deal(state: Column, quota: Column) -> Column:
        took = _hypergeometric(quota, state["left"], state["open"],
                               F.xxhash64(node["shard"], F.size(state["taken"])))
        return F.struct(F.concat(state["taken"], F.array(took)).alias("taken"),
                        (state["left"] - quota).alias("left"), (state["open"] - took).alias("open"))

    def halves(left: Column) -> Column:
        right = F.zip_with(node["quotas"], left, lambda q, t: q - t)
        return F.array(F.struct((node["shard"] * 2).alias("shard"), left.alias("quotas")),
                       F.struct((node["shard"] * 2 + 1).alias("shard"), right.alias("quotas")))

    # A one-item transform names the dealt quotas, which both halves read.
    return F.transform(F.array(F.aggregate(node["quotas"], start, deal)["taken"]), halves)[0]


def shard_quotas(quotas: DataFrame, depth: int = TREE_DEPTH) -> DataFrame:
    """Deal rows (source, draws) to 2 ** depth shards: (source, shard, first, last).

    Shard s takes the draws numbered from ``first`` to ``last`` of the source.
    """
    ordered = F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("n"), "source", "draws")))
    tree = quotas.agg(ordered.alias("rows")).select(
        F.col("rows.source").alias("sources"),
        F.struct(F.lit(0).cast("long").alias("shard"), F.col("rows.draws").alias("quotas")).alias("node"))
    tree = reduce(lambda nodes, _: nodes.select("sources", F.explode(_split(F.col("node"))).alias("node")),
                  range(depth), tree)
    leaves = tree.select(F.col("node.shard").alias("shard"), F.posexplode(F.arrays_zip(
        F.col("sources").alias("source"), F.col("node.quotas").alias("draws")))).select("shard", "pos", "col.*")
    last = F.sum("draws").over(Window.partitionBy("pos").orderBy("shard"))
    return leaves.select("source", "shard", (last - F.col("draws") + 1).alias("first"), last.alias("last")
                         ).where("draws > 0")


def plan_mix(docs: DataFrame, depth: int = TREE_DEPTH, text: str = "text", source: str = "source",
             doc_id: str = "doc_id") -> DataFrame:
    """For each document: size, source_size, target and ``shards``, the output shard of each copy.

    ``size`` counts words; a null text has none. Whole passes over a source's
    blocks come first. The last pass takes permuted blocks as far as the target
    goes, and of the block at the end only permuted documents, while they fit,
    and the one that fills the gap best. So each source misses its target by less
    than half a document, and no document is taken more than MOST_REPEATS times. Repeated
    rows are documents of their own, null is a source like others, and reruns
    agree. An empty table gives no rows.
    """
    sized = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(doc_id, text).alias("draw_key")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = (
        source_targets(totals).alias("t").join(totals.alias("n"), F.expr("t.source <=> n.source"))
        .select("t.*", F.greatest(F.ceil(F.col("n.docs") / BLOCK_DOCS), F.lit(1)).alias("blocks"))
        .withColumn("passes", F.when(F.col("source_size") > 0,
                                     F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    dealt = (sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source"))
             .select("d.*", "t.source_size", "t.target", "t.passes", "t.rest",
                     F.pmod(F.xxhash64("d.draw_key", F.lit(1)), F.col("t.blocks")).alias("block")))
    permuted = Window.partitionBy("source").orderBy(F.xxhash64("source", "block"), "block")
    blocks = (dealt.groupBy("source", "block", "passes", "rest").agg(F.sum("size").alias("words"))
              .withColumn("place", F.row_number().over(permuted))
              .withColumn("before", F.sum("words").over(permuted) - F.col("words"))
              .withColumn("drawn", F.col("before") < F.col("rest")))
    n_blocks = F.count("*").over(Window.partitionBy("source"))
    # Draw k of a source is its block (k - 1) mod blocks + 1 in permuted order.
    # Blocks are few against the rows, so few files hold them.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16 + 1
    blocks = materialize(blocks.withColumn("n_blocks", n_blocks).coalesce(tasks), "mix-blocks")
    quotas = blocks.groupBy("source").agg(
        F.sum(F.col("passes") + F.col("drawn").cast("long")).cast("long").alias("draws"))
    shards = shard_quotas(quotas, depth)
    draws = blocks.select("source", "block", "before", F.explode(F.expr(
        "filter(sequence(0L, passes), k -> k < passes or drawn)")).alias("pass"),
        F.expr("place").alias("place"), "n_blocks", "passes")
    placed = (draws.withColumn("draw", F.col("pass") * F.col("n_blocks") + F.col("place")).alias("b")
              .join(shards.alias("s"), F.expr("b.source <=> s.source and b.draw between s.first and s.last"))
              .groupBy("b.source", "b.block", "b.before", "b.passes")
              .agg(F.sort_array(F.collect_list(F.struct("b.pass", "s.shard"))).alias("draws")))
    within = Window.partitionBy("source", "block").orderBy("draw_key", "doc_id", "size")
    ordered = dealt.withColumn("inner", F.sum("size").over(within))
    block = Window.partitionBy("d.source", "d.block")
    end = F.col("b.before") + F.col("d.inner")
    fits = end <= F.col("d.rest")
    gap = F.col("d.rest") - F.coalesce(F.max(F.when(fits, end)).over(block), F.col("b.before"))
    miss = F.when(~fits & (F.col("d.size") < 2 * gap), F.abs(F.col("d.size") - gap))
    rows = ordered.alias("d").join(
        placed.alias("b"), F.expr("d.source <=> b.source and d.block = b.block"), "left").select(
        "d.*", "b.draws", fits.alias("fits"), miss.alias("miss"))
    fills = F.col("miss").isNotNull() & (F.row_number().over(Window.partitionBy("source", "block").orderBy(
        F.asc_nulls_last("miss"), "draw_key", "doc_id")) == 1)
    taken = F.filter("draws", lambda d: (d["pass"] < F.col("passes")) | F.col("fits") | F.col("fills"))
    return rows.withColumn("fills", fills).select(
        "doc_id", "draw_key", "source", "size", "source_size", "target",
        F.coalesce(F.transform(taken, lambda d: d["shard"]), F.array().cast("array<long>")).alias("shards"))


def mix_documents(docs: DataFrame, depth: int = TREE_DEPTH) -> DataFrame:
    """The mixed documents: one row, with all columns, for each copy that the mix takes.

    Copies of a shard follow each other in random order, in as many files as
    the shuffle has partitions. Documents without any
    words carry no weight and may be left out.
    """
    plan = plan_mix(docs, depth).select("draw_key", "shards").dropDuplicates(["draw_key"])
    # In one column, the document's own can have any names.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    copies = keyed.join(plan, F.col("key") == F.col("draw_key")).select("row", "key", F.explode("shards").alias("shard"))
    return (copies.repartition("shard", "key").sortWithinPartitions("shard", F.xxhash64("key", "shard"))
            .select("row.*"))
