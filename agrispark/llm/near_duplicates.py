"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A sketch samples the few occurrence-labelled shingles of five words that come
first under a random order, and keeps them in text order. Documents that agree
in a sketch are likely to be alike as sequences, not only as sets. Those that
share one are compared by aligning their words, since one changed word costs five
shingles.

Groups can be large, so no bucket is expanded into pairs. Its members are first
compared with a few hubs: those that share most buckets with others, as an
original does with its copies. Links found join members into components, and
further rounds compare only members that are still apart, with hubs of other
components, until a round links few of its pairs. Members of a bucket that are
apart even then meet by their rarest shingles: texts that have MIN_SIMILARITY of
their shingles in common must share one of those, so none of these pairs is left
out. Pairs with more changes than that are found through their hubs only.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrispark.llm.batches import Texts, map_texts, span_hashes, steps, texts_of, word_hashes, words_of
from agrispark.llm.components import connected_components
from agrispark.session import materialize

SHINGLE_WORDS = 5
#: Aligned words among all of both documents, from which on they are near duplicates.
MIN_SIMILARITY = 0.8
#: Sketches of a document, and the shingles that one keeps. Documents that have a share s
#: of their shingles in common agree in a sketch with a chance of s ** 3. So 24 miss 1 pair
#: in 250 with one changed word in 20 (s = 0.6), and 1 in 7 with one in 10.
SKETCHES, SKETCH_SHINGLES = 24, 3
#: Hubs of a bucket in the first round and in each later one. They only spare the exact
#: last step the pairs within large groups.
FIRST_HUBS, MORE_HUBS = 1, 2
#: Links among the pairs of a round from which on another round is worth its time.
WORTHWHILE_LINKS = 0.1

_ORDERS = np.random.default_rng(5).integers(1, 2**62, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_in(texts: Texts) -> list[np.ndarray]:
    """Hashes of each text's words, in order."""
    words = words_of(texts)
    return np.split(word_hashes(texts, words), words.first[1:-1])


def shingles_of(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, in order; fewer words are one shingle."""
    at = np.arange(max(len(codes) - SHINGLE_WORDS, 0) + 1)
    return span_hashes(codes, at, np.minimum(at + SHINGLE_WORDS, len(codes))) if len(codes) else codes


def _labelled(shingles: np.ndarray) -> np.ndarray:
    """Tell the occurrences of a repeated shingle apart."""
    order = np.argsort(shingles, kind="stable")
    ordered = shingles[order]
    opens = np.ones(len(ordered), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    if opens.all():
        return shingles
    at = np.arange(len(ordered))
    count = np.empty(len(ordered), np.uint64)
    count[order] = at - np.maximum.accumulate(np.where(opens, at, 0))
    return shingles ^ (count * np.uint64(0xD6E8FEB86659FD93))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SKETCHES hashes, each of SKETCH_SHINGLES sampled shingles in text order."""
    labelled = _labelled(shingles)
    ranks = (labelled ^ (labelled >> np.uint64(32)))[None, :] * _ORDERS[:, None]
    size = min(SKETCH_SHINGLES, len(shingles))
    chosen = (np.argpartition(ranks, size - 1, axis=1)[:, :size] if size < len(shingles)
              else np.tile(np.arange(size), (SKETCHES, 1)))
    kept = labelled[np.sort(chosen, axis=1)]
    mixed = np.full(SKETCHES, size, np.uint64)
    for column in kept.T:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def alignment(one: list[int], other: list[int], least: float = MIN_SIMILARITY) -> float:
    """Words aligned in order, as a share of all in both; 0 if that is below ``least``.

    So many words must align that no pair of them can stand further apart
    than the rest of the longer text: only that band is searched, a whole
    column of it at once, as the bits of one number.
    """
    total = len(one) + len(other)
    needed = math.ceil(least * total / (1 + least) - 1e-9)
    if not one or not other or sum((Counter(one) & Counter(other)).values()) < needed:
        return 1.0 if not total else 0.0
    band = max(len(one), len(other)) - needed
    places: dict[int, int] = {}
    for j, code in enumerate(other):
        places[code] = places.get(code, 0) | 1 << j
    full = (1 << len(other)) - 1
    window = (1 << 2 * band + 1) - 1
    state = full
    for i, code in enumerate(one):
        match = places.get(code)
        if match:
            match &= window << i - band if i >= band else window >> band - i
            step = state & match
            state = (state + step | state & ~match) & full
    aligned = len(other) - state.bit_count()
    return aligned / (total - aligned) if aligned >= needed else 0.0


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _sketched(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows (doc, text_key, words, sketches)."""

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        rows = words_in(texts_of(column))
        return {"words": pa.array([len(r) for r in rows], pa.int32()),
                "sketches": pa.array([sketch(shingles_of(r)) if len(r) else [] for r in rows], pa.list_(pa.int64()))}

    keyed = docs.select(docs[doc_id].cast("long").alias("doc"), _text_key(docs[text]).alias("text_key"),
                        F.coalesce(docs[text], F.lit("")).alias("text"))
    return map_texts(keyed, compute,
                     "words int, sketches array<long>", keep=["doc", "text_key"])


def _grouped(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Append each member's group, which is its own id while it has no link."""
    if groups is None:
        return members.withColumn("group", F.col("doc"))
    return members.join(groups, members["doc"] == groups["id"], "left").select(
        members["*"], F.coalesce("component", "doc").alias("group"))


def _hub_pairs(members: DataFrame, groups: DataFrame | None, hubs: int, salt: int) -> DataFrame:
    """Pairs (a, b) of a member and a hub of its bucket that aren't in one group yet.

    Each hub stands for a share of the bucket's groups, so a large group has one at most.
    """
    rows = _grouped(members, groups)
    part = F.pmod(F.xxhash64("group" if groups is not None else "doc", "bucket", F.lit(salt)), F.lit(hubs))
    chosen = rows.groupBy("bucket", part.alias("part")).agg(
        F.max(F.struct("weight", "doc", "words", "group")).alias("hub"))
    hub = chosen.select("bucket", F.col("hub.doc").alias("hub"), F.col("hub.words").alias("hub_words"),
                        F.col("hub.group").alias("hub_group"))
    smaller, larger = F.least("words", "hub_words"), F.greatest("words", "hub_words")
    return (rows.join(hub, "bucket").where((F.col("group") != F.col("hub_group"))
                                           & (smaller >= MIN_SIMILARITY * larger))
            .select(F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct())


def _least_shared(one: Column, other: Column) -> Column:
    """Shingles that texts with so many must share to be near duplicates."""
    return F.ceil(MIN_SIMILARITY * (one + other) / (1 + MIN_SIMILARITY) - 1e-9)


def _pairs_apart(members: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) from different groups, all that share enough of their shingles.

    Only members of buckets with several groups need the search. Each text's
    shingles are put in one order for all texts: first those that only one group
    has, then the others from rare to common. If texts of n and m shingles share k,
    one of these is among the first n - k + 1 of the one and the first m - k + 1 of
    the other. Only those are joined.
    """
    rows = _grouped(members, groups)
    mixed = rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    apart = materialize(rows.join(mixed, "bucket").select("doc", "group").distinct(), "members-apart")

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {"codes": pa.array([_labelled(r).view(np.int64) for r in map(shingles_of, words_in(texts_of(column)))],
                                  pa.list_(pa.int64()))}

    coded = map_texts(texts.join(apart, "doc"), compute, "codes array<long>", keep=["doc", "group"])
    coded = materialize(coded.select("doc", "group", F.size("codes").alias("n"), F.explode("codes").alias("code")),
                        "shingles-apart")
    common = materialize(coded.groupBy("code").agg(
        F.count("*").alias("docs"), F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low != high").select("code", "docs"), "common-shingles")
    own = Window.partitionBy("doc")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("docs", "code"))
    first = materialize(coded.join(common, "code").withColumn("place", place)
                        .where(F.col("place") <= F.col("n") - F.ceil(MIN_SIMILARITY * F.col("n") - 1e-9) + 1)
                        .select("code", "doc", "group", "n", "place"), "first-shingles")
    # A code's largest group is joined with the others only, not with itself.
    largest = first.groupBy("code", "group").agg(F.count("*").alias("size")).groupBy("code").agg(
        F.max(F.struct("size", "group"))["group"].alias("largest"))
    others = materialize(first.join(largest, "code").where("group != largest").drop("largest"), "smaller-groups")
    one, other = others.alias("x"), first.alias("y")
    shared = _least_shared(F.col("x.n"), F.col("y.n"))
    return (one.join(other, (F.col("x.code") == F.col("y.code")) & (F.col("x.group") != F.col("y.group"))
                     & (F.col("x.place") + shared <= F.col("x.n") + 1)
                     & (F.col("y.place") + shared <= F.col("y.n") + 1))
            .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct())


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts align."""

    def run(batches):
        for batch in batches:
            links = []
            for at, end in steps(batch.column(2)):
                part = batch.slice(at, end - at)
                ones, others = (words_in(texts_of(part.column(i))) for i in (2, 3))
                links += [at + i for i, (x, y) in enumerate(zip(ones, others))
                          if alignment(x.tolist(), y.tolist()) > 0]
            yield batch.select([0, 1]).take(pa.array(links, pa.int64()))

    one, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a binary, b binary")


def _grouped_texts(docs: DataFrame, sketched: DataFrame, text: str) -> DataFrame:
    """Rows (text_key, doc, group_id, first_key) for each distinct text.

    ``doc`` is the least id of the text, and ``group_id`` that of its group; null
    if there is none. ``first_key`` names the text of the group that has this id.
    """
    texts = materialize(sketched.groupBy("text_key").agg(
        F.min("doc").alias("doc"), F.first("words").alias("words"),
        F.first("sketches").alias("sketches")), "distinct-texts")
    rows = texts.select(F.col("text_key").alias("doc"), "words", F.posexplode("sketches")).select(
        "doc", "words", F.xxhash64("pos", "col").alias("bucket"))
    # Written first, so that Spark can split a bucket of many rows in the join.
    shared = materialize(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    shared = materialize(rows.join(shared, "bucket"), "shared-buckets")
    weights = shared.groupBy("doc").agg(F.sum("n").alias("weight"))
    members = materialize(shared.join(weights, "doc").select("bucket", "doc", "words", "weight"), "members")
    kept = materialize(docs.select(_text_key(docs[text]).alias("doc"), docs[text].alias("text")).join(
        weights.select("doc"), "doc").dropDuplicates(["doc"]), "candidate-texts")

    links = groups = checked = None
    hubs, salt, searching = FIRST_HUBS, 0, True
    while searching:
        pairs = _hub_pairs(members, groups, hubs, salt)
        if checked is not None:
            pairs = pairs.join(checked, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "candidate-pairs")
        found = materialize(_verified(pairs, kept), "verified-pairs")
        searching = found.count() > WORTHWHILE_LINKS * pairs.count()
        checked = pairs if checked is None else checked.union(pairs)
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        hubs, salt = MORE_HUBS, salt + 1
    pairs = materialize(_pairs_apart(members, groups, kept).join(checked, ["a", "b"], "left_anti"), "pairs-apart")
    found = materialize(_verified(pairs, kept), "verified-apart")
    if not found.isEmpty():
        groups = connected_components(links.union(found))

    named = texts.alias("t").join(groups.alias("g"), F.expr("t.text_key = g.id"), "left").select(
        "t.text_key", "t.doc", F.coalesce("g.component", "t.text_key").alias("group"))
    first = named.groupBy("group").agg(F.min(F.struct(F.col("doc").isNull(), "doc", "text_key")).alias("first"))
    return named.join(first, "group").select(
        "text_key", "doc", F.col("first.doc").alias("group_id"), F.col("first.text_key").alias("first_key"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, group_id): documents linked by near duplicates share the least id among them.

    Equal texts (null counts as empty) always share a group, and stand for one
    text in all comparisons. Rows are compared by their texts, whatever their
    ids; a group without any id has a null one. Every row of ``docs`` gives one row.
    """
    sketched = materialize(_sketched(docs, doc_id, text), "sketches")
    return sketched.join(_grouped_texts(docs, sketched, text), "text_key").select(
        sketched["doc"].alias("doc_id"), "group_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all columns: that of the least id, if any has one."""
    sketched = materialize(_sketched(docs, doc_id, text), "sketches")
    kept = _grouped_texts(docs, sketched, text).where("text_key = first_key").select(
        F.col("text_key").alias("first"), F.col("doc").alias("first_doc"))
    # In one column, the document's own can have any names.
    keyed = docs.select(F.struct("*").alias("row"), _text_key(docs[text]).alias("key"),
                        docs[doc_id].cast("long").alias("doc"))
    return (keyed.join(kept, (F.col("key") == F.col("first")) & F.col("doc").eqNullSafe(F.col("first_doc")))
            .dropDuplicates(["key"]).select("row.*"))
