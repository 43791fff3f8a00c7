"""Removal of passages that repeat anywhere in a corpus, by relative Lempel-Ziv parsing.

Every document is cut into blocks at content-defined anchors: the word sequence
with the least hash in each window. Equal passages have equal anchors, wherever
they stand. All blocks of all documents together are the reference, indexed by
anchor. A document is parsed greedily against it: while its next block occurs
elsewhere too, the factor grows by the whole block. Where a block's anchor is
known but the block as a whole is not, a factor ends inside it, and each window
at that boundary is looked up on its own. Words under a window that occurs
elsewhere are duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrispark.llm.batches import (
    Words, span_hashes, steps, texts_of, unused_name, window_starts, word_hashes, words_of,
)
from agrispark.session import materialize

#: Words in a repeated window, and in an anchor.
WINDOW, ANCHOR = 35, 8


def _anchors(codes: np.ndarray, words: Words, window: int, anchor: int):
    """Starts of all windows, and for each the position and hash of its anchor."""
    starts = window_starts(words, window)
    if not len(starts):
        return starts, starts, np.zeros(0, np.uint64)
    at = np.arange(len(codes) - anchor + 1)
    hashes = span_hashes(codes, at, at + anchor)
    # The leftmost least hash: the position breaks ties between equal hashes.
    least = (hashes >> np.uint64(28) << np.uint64(28)) | at.astype(np.uint64)
    width, span = 1, window - anchor + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    place = np.minimum(least[starts], least[starts + span - width]) & np.uint64(0xFFFFFFF)
    place = place.astype(np.int64)
    return starts, place, hashes[place]


def _signed(codes: np.ndarray) -> pa.Array:
    return pa.array(codes.view(np.int64))


def find_blocks(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """Blocks (anchor, block, key, start, windows) of the rows (key, text).

    A block is the run of windows that share one anchor; ``block`` hashes all
    words under them.
    """

    def run(batches):
        for batch in batches:
            keys = batch.column(0)
            for low, high in steps(batch.column(1)):
                texts = texts_of(batch.column(1).slice(low, high - low))
                words = words_of(texts)
                codes = word_hashes(texts, words)
                starts, place, hashes = _anchors(codes, words, window, anchor)
                opens = np.flatnonzero(np.diff(place, prepend=-1))
                counts = np.diff(np.append(opens, len(place)))
                first = starts[opens]
                blocks = span_hashes(codes, first, first + counts + window - 1)
                text = np.searchsorted(words.first, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [_signed(hashes[opens]), _signed(blocks), keys.take(pa.array(text + low)),
                     pa.array((first - words.first[text]).astype(np.int32)), pa.array(counts.astype(np.int32))],
                    names=["anchor", "block", "key", "start", "windows"])

    return docs.mapInArrow(run, "anchor long, block long, key long, start int, windows int")


def find_windows(rows: DataFrame, window: int) -> DataFrame:
    """Windows (hash, key, start) of the rows (key, text, parts: runs of windows)."""

    def run(batches):
        for batch in batches:
            for low, high in steps(batch.column(1)):
                part = batch.slice(low, high - low)
                texts = texts_of(part.column(1))
                words = words_of(texts)
                codes = word_hashes(texts, words)
                runs = part.column(2).flatten()
                text = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                start = runs.field("start").to_numpy().astype(np.int64)
                count = runs.field("windows").to_numpy().astype(np.int64)
                inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                own = np.repeat(start, count) + inner
                text = np.repeat(text, count)
                at = words.first[text] + own
                yield pa.RecordBatch.from_arrays(
                    [_signed(span_hashes(codes, at, at + window)), part.column(0).take(pa.array(text)),
                     pa.array(own.astype(np.int32))], names=["hash", "key", "start"])

    return rows.mapInArrow(run, "hash long, key long, start int")


def find_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """Runs (key, start, windows) of windows that occur elsewhere too, for rows (key, text)."""
    blocks = find_blocks(docs, window, anchor)
    # Written first, so that Spark can split an anchor of many blocks in the join.
    known = materialize(blocks.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                        "known-anchors")
    shared = materialize(blocks.join(known, "anchor"), "shared-blocks")
    distinct = shared.groupBy("anchor", "block").agg(
        F.count("*").alias("n"), F.first(F.struct("key", "start", "windows")).alias("at"))
    distinct = materialize(distinct, "distinct-blocks")
    whole = shared.join(distinct.where("n > 1").select("anchor", "block"), ["anchor", "block"])
    mixed = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    edges = (distinct.join(mixed, "anchor").groupBy("at.key")
             .agg(F.collect_list(F.struct("at.start", "at.windows")).alias("parts")))
    windows = materialize(find_windows(
        docs.join(edges, "key").select("key", "text", "parts"), window), "boundary-windows")
    again = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return whole.select("key", "start", "windows").union(
        windows.join(again, "hash").select("key", "start", F.lit(1).alias("windows")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, text: str = "text",
                   doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Remove every word under a window of words that also starts anywhere else.

    Appends ``kept_text`` (the other words, joined by one space), ``n_words``
    and ``n_removed``. All places of a repeated window lose it, the first one
    and those in the same document included. Windows are judged on the input.
    Rows that repeat as a whole repeat all their windows. A null or empty text
    keeps nothing, and one shorter than the window keeps all its words. Columns
    named like new ones are replaced.
    """
    names = docs.columns if keep is None else keep
    kept_names = [n for n in names if n not in ("kept_text", "n_words", "n_removed")]
    # In one column, the document's own can have any names.
    keyed = docs.select(F.xxhash64(doc_id, text).alias("key"), F.col(text).cast("string").alias("text"),
                        F.struct(*kept_names).alias("row") if kept_names else F.struct(F.lit(0)).alias("row"))
    repeats = (find_repeats(keyed.select("key", "text"), window, anchor)
               .groupBy(F.col("key").alias("own")).agg(F.collect_set(F.struct("start", "windows")).alias("runs")))
    joined = keyed.join(repeats, F.col("key") == F.col("own"), "left")
    source = joined.select(*(F.col("row")[n].alias(n) for n in kept_names),
                           F.col("text").alias(unused_name("text", kept_names)),
                           F.col("runs").alias(unused_name("runs", [*kept_names, "text"])))
    schema = T.StructType([*docs.select(*kept_names).schema.fields, *T.StructType.fromDDL(
        "kept_text string, n_words long, n_removed long").fields])

    def run(batches):
        for batch in batches:
            for low, high in steps(batch.column(len(kept_names))):
                part = batch.slice(low, high - low)
                made = zip(*_cut(part.column(len(kept_names)), part.column(len(kept_names) + 1), window))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept_names)],
                     *(pa.array(v, t) for v, t in zip(made, (pa.string(), pa.int64(), pa.int64())))],
                    names=schema.names)

    return source.mapInArrow(run, schema)


def _cut(column: pa.Array, runs: pa.Array, window: int):
    """(kept text, words, removed words) of each text."""
    texts = texts_of(column)
    words = words_of(texts)
    for i, raw in enumerate(texts):
        n_words = int(words.first[i + 1] - words.first[i])
        if not runs[i].is_valid:
            yield b" ".join(_split(raw)).decode(), n_words, 0
            continue
        marks = np.zeros(n_words + 1, np.int64)
        start = runs[i].values.field("start").to_numpy()
        np.add.at(marks, start, 1)
        np.add.at(marks, start + runs[i].values.field("windows").to_numpy() + window - 1, -1)
        stays = np.cumsum(marks[:-1]) == 0
        parts = _split(raw)
        yield b" ".join(parts[j] for j in np.flatnonzero(stays)).decode(), n_words, int(n_words - stays.sum())


def _split(raw: bytes) -> list[bytes]:
    return raw.split()  # for bytes, exactly at the six separators
