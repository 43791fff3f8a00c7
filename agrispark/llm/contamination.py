"""Search for benchmark items in training texts, over a positional inverted index.

The index is made of segments. Each is built where its documents are read and
lists, for every term, all places at which it stands, so a term that makes up a
third of a corpus is spread over all segments. The index is written once and
serves any number of benchmarks.

Items are searched for by windows of consecutive words. In every segment each
window starts from the shortest list among its words. That list gives the
places where the window could lie; the lists of the other words, moved by their
distance in the item, then tell which of them stand where they should. All words
in place make an exact match, most of them a near one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrispark.llm.batches import Texts, Words, steps, texts_of, word_hashes, words_of
from agrispark.session import materialize

#: Words in a window, and how many in place make a near match.
WINDOW, NEAR = 10, 8
#: Words of benchmark items that one pass over the index searches for.
BLOCK_WORDS = 1_000_000
#: Possible places of windows that are compared at once.
STEP_PLACES = 250_000
#: Segments in one file of the index; a reading task holds this many at once.
FILE_SEGMENTS = 8
#: No matches: piece, start, end and whether exact.
NOTHING = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))

#: A-Z in lower case; ASCII characters other than letters and digits as spaces.
_FOLD = np.frombuffer(bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower(), np.uint8)

_SEGMENT = ("segment long, terms array<long>, counts array<int>, places array<int>, "
            "first array<int>, n_words array<long>, doc_ids array<{doc_id}>")
_MATCHES = ("segment long, doc int, doc_id {doc_id}, n_words long, "
            "spans array<struct<start: int, end: int>>, items array<string>, near_items array<string>")


def _terms(column: pa.Array) -> tuple[Words, np.ndarray]:
    texts = texts_of(column)
    texts = Texts(_FOLD[texts.data], texts.bounds)
    words = words_of(texts)
    return words, word_hashes(texts, words).view(np.int64)


def _lists(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """One list of all values, or consecutive lists of the given sizes."""
    sizes = np.array([len(values)]) if sizes is None else sizes
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values))


def build_index(docs: DataFrame, window: int = WINDOW, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The positional index of all texts, one row per segment of about 2 MB of text.

    ``places`` holds the places of each of the sorted ``terms``, ``counts`` how
    many each has. Documents lie at least a window apart.
    """

    def run(batches):
        made = 0
        for batch in batches:
            for low, high in steps(batch.column(1)):
                words, codes = _terms(batch.column(1).slice(low, high - low))
                counts = words.counts()
                first = np.cumsum(counts + window) - counts - window
                places = np.arange(len(codes)) + np.repeat(np.arange(high - low) * window, counts)
                order = np.argsort(codes, kind="stable")
                terms, sizes = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([TaskContext.get().partitionId() << 32 | made]), _lists(terms),
                     _lists(sizes.astype(np.int32)), _lists(places[order].astype(np.int32)),
                     _lists(first.astype(np.int32)), _lists(counts),
                     pa.ListArray.from_arrays(pa.array([0, high - low], pa.int32()),
                                              batch.column(0).slice(low, high - low))],
                    names=["segment", "terms", "counts", "places", "first", "n_words", "doc_ids"])
                made += 1

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, _SEGMENT.format(doc_id=rows.schema["doc_id"].dataType.simpleString()))


def split_items(items: DataFrame, window: int = WINDOW, text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Items as pieces (item, terms) of bounded length that overlap, so that each window lies in one."""
    size = BLOCK_WORDS // 16

    def run(batches):
        for batch in batches:
            for low, high in steps(batch.column(1)):
                words, codes = _terms(batch.column(1).slice(low, high - low))
                for i in range(high - low):
                    own = codes[words.first[i]:words.first[i + 1]]
                    for at in range(0, max(len(own) - window, 0) + min(len(own), 1), size):
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).slice(low + i, 1), _lists(own[at:at + size + window - 1])],
                            names=["item", "terms"])

    rows = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "item string, terms array<long>")


class Phrases:
    """The windows of a block of items, ready to be looked up in any segment."""

    def __init__(self, items: list[str | None], terms: list[np.ndarray], window: int, near: int) -> None:
        self.items = np.array(items, dtype=object)
        sizes = np.array([len(t) for t in terms], dtype=np.int64)
        self.codes = np.concatenate(terms)
        self.piece = np.repeat(np.arange(len(terms)), sizes)
        self.opens = np.cumsum(sizes) - sizes
        self.ends = np.cumsum(sizes)
        self.width = np.minimum(sizes, window)
        self.need = -(-self.width * near // window)
        starts = np.arange(len(self.codes))
        self.windows = starts[starts + self.width[self.piece] <= self.ends[self.piece]]
        self.window, self.reach = window, np.arange(1 - window, window)

    def find(self, terms: np.ndarray, counts: np.ndarray, places: np.ndarray):
        """(piece, start, end, exact) of all matches in one segment."""
        at = np.minimum(np.searchsorted(terms, self.codes), len(terms) - 1)
        known = terms[at] == self.codes
        term = np.where(known, at, -1)
        # The shortest list of each window, among those that the segment has.
        far = np.int64(1) << 31
        rarity = np.append(np.where(known, counts[at], far) << 32 | np.arange(len(at)), 0)
        ends = self.windows + self.width[self.piece[self.windows]]
        rarest = np.minimum.reduceat(rarity, np.stack([self.windows, ends], axis=1).ravel())[::2]
        anchors = np.unique(rarest[rarest >> 32 < far] & 0xFFFFFFFF)
        if not len(anchors):
            return NOTHING
        # All lists at once, turned round: which term stands at a place.
        stands = np.full(int(places.max()) + 2 * self.window, -2)
        stands[places + self.window] = np.repeat(np.arange(len(terms)), counts)
        opens, own = np.cumsum(counts) - counts, counts[term[anchors]].astype(np.int64)
        groups = np.cumsum(own) // STEP_PLACES
        found = []
        for part in np.split(np.arange(len(anchors)), np.flatnonzero(np.diff(groups)) + 1):
            sizes = own[part]
            inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            place = places[np.repeat(opens[term[anchors[part]]], sizes) + inner].astype(np.int64)
            found.append(self._compare(np.repeat(anchors[part], sizes), place, stands, term))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _compare(self, word: np.ndarray, place: np.ndarray, stands: np.ndarray, term: np.ndarray):
        """Matches of items whose given words stand at the given places."""
        piece = self.piece[word]
        hits = np.zeros((len(self.reach), len(word)), bool)
        for row, step in enumerate(self.reach):
            other = word + step
            inside = (other >= self.opens[piece]) & (other < self.ends[piece])
            hits[row] = inside & (stands[place + step + self.window] == term[np.where(inside, other, 0)])
        middle = self.window - 1
        before = np.logical_and.accumulate(hits[middle::-1], axis=0).sum(axis=0) - 1
        after = np.logical_and.accumulate(hits[middle:], axis=0).sum(axis=0) - 1
        exact = before + after + 1 >= self.width[piece]
        sums = np.concatenate([np.zeros((1, len(word)), np.int64), np.cumsum(hits, axis=0)])
        most = (sums[self.window:] - sums[:-self.window]).max(axis=0)
        kept = np.flatnonzero(exact | (most >= self.need[piece]))
        return piece[kept], (place - before)[kept], (place + after + 1)[kept], exact[kept]


def _merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray):
    """Spans of each owner, joined where they touch."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    # Owners follow each other, so the furthest end so far never belongs to a later one.
    furthest = np.maximum.accumulate(end)
    new = np.append(True, (start[1:] > furthest[:-1]) | (owner[1:] != owner[:-1]))[:len(start)]
    opens = np.flatnonzero(new)
    return owner[opens], start[opens], np.maximum.reduceat(end, opens) if len(opens) else end


def _names(doc: np.ndarray, items: np.ndarray, n_docs: int) -> pa.Array:
    """The distinct items of each document."""
    held: list[set] = [set() for _ in range(n_docs)]
    for d, item in zip(doc.tolist(), items.tolist()):
        if item is not None:
            held[d].add(item)
    return pa.array([sorted(names) for names in held], pa.list_(pa.string()))


def search_index(index: DataFrame, phrases: Phrases) -> DataFrame:
    """What each document of the index shares with one block of items."""

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                terms, counts, places, first, n_words, doc_ids = (
                    batch.column(k)[row].values for k in range(1, 7))
                first, n_docs = first.to_numpy(), len(first)
                piece, start, end, exact = NOTHING
                if len(terms):
                    piece, start, end, exact = phrases.find(
                        terms.to_numpy(), counts.to_numpy(), places.to_numpy())
                doc = np.searchsorted(first, start, "right") - 1
                owner, opens, closes = _merged(doc[exact], start[exact], end[exact])
                spans = pa.StructArray.from_arrays(
                    [pa.array((opens - first[owner]).astype(np.int32)),
                     pa.array((closes - first[owner]).astype(np.int32))], ["start", "end"])
                bounds = np.searchsorted(owner, np.arange(n_docs + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0)[row].as_py()] * n_docs, pa.int64()),
                     pa.array(np.arange(n_docs, dtype=np.int32)), doc_ids, n_words,
                     pa.ListArray.from_arrays(pa.array(bounds), spans),
                     _names(doc[exact], phrases.items[piece[exact]], n_docs),
                     _names(doc, phrases.items[piece], n_docs)],
                    names=["segment", "doc", "doc_id", "n_words", "spans", "items", "near_items"])

    kind = index.schema["doc_ids"].dataType.elementType.simpleString()
    return index.mapInArrow(run, _MATCHES.format(doc_id=kind))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, near: int = NEAR,
                       text: str = "text", doc_id: str = "doc_id", item_text: str = "text",
                       item_id: str = "item_id") -> DataFrame:
    """Where benchmark items occur in documents, word by word.

    One row per row of ``docs``, repeated ones included: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside some window of an item), ``spans``
    (where these are, as start and end), ``items`` (ids, as strings, of items with such a window)
    and ``near_items`` (ids of items of which at least ``near`` words of a
    window are in their places, the rarest included; exact ones too).

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case for A to Z. An item shorter than a window is a window of its own. Null
    and empty texts have no words and match nothing; nor do items without
    words. An item without an id marks words, but isn't named. Items are
    searched for in blocks of bounded size, each in a pass over the index.
    """
    index = materialize(build_index(docs, window, text, doc_id), "positional-index", FILE_SEGMENTS)
    pieces = materialize(split_items(items, window, item_text, item_id), "benchmark-pieces")
    total = pieces.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = total // BLOCK_WORDS + 1
    number = F.pmod(F.xxhash64("item", "terms"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = pieces.where(number == block).collect()
        if rows or not block:
            terms = [np.array(r.terms, np.int64) for r in rows] or [np.zeros(0, np.int64)]
            found.append(search_index(index, Phrases([r.item for r in rows] or [None], terms, window, near)))
    merged = reduce(DataFrame.unionAll, found).groupBy("segment", "doc").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"))
    return merged.select("doc_id", "n_words", _covered("spans").alias("n_hit"), "spans", "items", "near_items")


def _covered(spans: str) -> Column:
    """How many words the sorted spans cover together."""
    def step(done: Column, span: Column) -> Column:
        new = F.greatest(span.end - F.greatest(span.start, done.end), F.lit(0))
        return F.struct((done.n + new).alias("n"), F.greatest(done.end, span.end).alias("end"))

    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, step, lambda done: done.n)
