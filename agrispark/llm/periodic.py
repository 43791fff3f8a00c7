"""Periodic runs in texts: stretches of words that repeat one phrase over and over.

Any two places of a text can be asked how many words they have in common from
there on. Only suffixes at the places of a difference cover are sorted: for two
places modulo 57 there is a shift below 57 that brings both onto the cover. So
a question compares the few words up to that shift, and the sorted suffixes
answer the rest through a table of range minima.

Runs are found on a harmonic grid: for each period p, places 2p apart (further
for short periods) are compared with the places p later, since a run of three
periods covers such a pair. The words in common after and before the pair give
the run's exact ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agrispark.llm.batches import map_texts, mixed, span_hashes, texts_of, word_hashes, words_of

#: A perfect difference cover: every number modulo 57 is the difference of two of its places.
MODULUS = 57
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
#: The least number of words, and of periods, in a run.
LEAST_WORDS, LEAST_PERIODS = 24, 3

_SLOT = np.full(MODULUS, -1)
_SLOT[COVER] = np.arange(len(COVER))
_ON = (_SLOT >= 0)[(np.arange(MODULUS)[:, None] + np.arange(MODULUS)) % MODULUS]
#: _SHIFT[a, b]: the least shift that brings places a and b (modulo 57) onto the cover.
_SHIFT = (_ON[:, None, :] & _ON[None, :, :]).argmax(axis=2)


def _common(codes: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Words in common from each pair of places on, up to ``most``, one word at a time."""
    found = np.zeros(len(one), np.int64)
    live = np.flatnonzero(most > 0)
    while len(live):
        at = found[live]
        live = live[codes[one[live] + at] == codes[other[live] + at]]
        found[live] += 1
        live = live[found[live] < most[live]]
    return found


class CommonWords:
    """Answers how many codes two places of a sequence have in common from there on.

    The sequence must end with a code that it holds nowhere else.
    """

    def __init__(self, codes: np.ndarray) -> None:
        _, names = np.unique(codes, return_inverse=True)
        n, width = len(codes), int(len(codes)).bit_length()
        packed = 63 // width  # codes that one sort key holds
        self.codes = np.concatenate([names + 1, np.zeros(2 * MODULUS + packed, np.int64)])
        places = (np.arange(0, n, MODULUS)[:, None] + COVER).ravel()
        places = places[:np.searchsorted(places, n)]
        keys = np.zeros(n + 2 * MODULUS, np.int64)
        for k in range(packed):
            keys = keys << width | self.codes[k:k + len(keys)]
        columns = [keys[places + k] for k in range(0, MODULUS, packed)]
        columns[-1] >>= width * (len(columns) * packed - MODULUS)  # codes past the modulus
        order = np.lexsort(columns[::-1])
        new = np.zeros(len(order), bool)
        for column in columns:
            new[1:] |= np.diff(column[order]) != 0
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        # Each level ranks suffixes by twice as many codes as the one before.
        levels, reach = [rank], len(COVER)
        while rank.max() < len(rank) - 1:
            after = np.zeros(len(rank), np.int64)
            after[:-reach] = rank[reach:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)
            levels.append(rank)
            reach *= 2
        order = np.argsort(rank)
        self.rank = rank
        self.minima = self._minima(places, order, levels)

    def _minima(self, places: np.ndarray, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Row k, place i: the least number of common codes among 2**k neighbours from i on."""
        one, other = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(one), np.int64)
        for k in reversed(range(len(levels))):
            same = levels[k][one] == levels[k][other]
            common += same * (MODULUS << k)
            one += same * (len(COVER) << k)
            other += same * (len(COVER) << k)
        common += _common(self.codes, places[one], places[other], np.full(len(one), MODULUS))
        table = np.zeros((max(1, len(common).bit_length()), len(common)), np.int64)
        table[0] = common
        for k in range(1, len(table)):
            half, size = 1 << (k - 1), len(common) - (1 << k) + 1
            table[k, :size] = np.minimum(table[k - 1, :size], table[k - 1, half:half + size])
        return table

    def from_places(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Codes in common from each pair of different places on."""
        shift = _SHIFT[one % MODULUS, other % MODULUS]
        common = _common(self.codes, one, other, shift)
        rest = np.flatnonzero(common == shift)
        ranks = []
        for places in (one, other):
            at = places[rest] + shift[rest]
            ranks.append(self.rank[at // MODULUS * len(COVER) + _SLOT[at % MODULUS]])
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        common[rest] += np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])
        return common


def _pairs(codes: np.ndarray, longest: int, words: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid places, with their period, that have a few words in common with those a period later."""
    few = max(1, (words - words // periods) // 2)
    at = np.arange(max(0, len(codes) - few + 1))
    windows = span_hashes(codes, at, at + few)
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // periods + 1):
        # A run's pairs at this distance, and the least number of them.
        step = max((periods - 1) * period, words - period)
        one, other = windows[:len(windows) - period], windows[period:]
        # Half of them at least lie before or after the grid place.
        after = np.flatnonzero(one[few::step] == other[few::step]) * step + few
        before = np.flatnonzero(one[::step] == other[::step]) * step + few
        both = np.union1d(after, before) if len(after) or len(before) else after
        if len(both):
            places.append(both)
            found.append(np.full(len(both), period))
    return np.concatenate(places), np.concatenate(found)


def runs_of(codes: np.ndarray, first: np.ndarray, words: int = LEAST_WORDS,
            periods: int = LEAST_PERIODS) -> np.ndarray:
    """Runs (text, start, length, period) of texts; text i has codes[first[i]:first[i + 1]].

    Sorted by text, start and period. A run has at least ``words`` words and
    ``periods`` (2 or more) times its period, which is the smallest one.
    """
    counts = np.diff(first)
    enough = np.flatnonzero(counts >= words)
    if not len(enough):
        return np.zeros((0, 4), np.int64)

    def joined(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' codes with a code of its own before, between and after them."""
        size = counts[texts]
        opens = np.cumsum(size + 1) - size
        owner = np.repeat(np.arange(len(texts)), size)
        line = mixed(np.arange(1, size.sum() + len(texts) + 2, dtype=np.uint64))
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        line[opens[owner] + inner] = codes[first[texts][owner] + inner]
        return line, opens, np.repeat(np.arange(len(texts) + 1), np.append(1, size + 1))

    line, _, owner = joined(enough)
    place, period = _pairs(line, int(counts.max()), words, periods)
    inside = place + period < len(line)
    place, period = place[inside], period[inside]
    texts = enough[np.unique(owner[place][owner[place] == owner[place + period]]) - 1]
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    # Only texts in which some pair was found need their suffixes sorted.
    line, opens, owner = joined(texts)
    place, period = _pairs(line, int(counts[texts].max()), words, periods)
    place, period = place[place + period < len(line)], period[place + period < len(line)]
    same = owner[place] == owner[place + period]
    place, period = place[same], period[same]
    after = CommonWords(line).from_places(place, place + period)
    before = CommonWords(line[::-1]).from_places(len(line) - place, len(line) - place - period)
    length = before + after + period
    text = owner[place] - 1
    found = np.stack([text, place - before - opens[text], length, period], axis=1)
    found = found[length >= np.maximum(words, periods * period)]
    found = np.unique(found, axis=0)
    # A run is found at multiples of its period too; the smallest comes first.
    found = found[np.append(True, np.any(np.diff(found[:, :3], axis=0) != 0, axis=1))[:len(found)]]
    found[:, 0] = texts[found[:, 0]]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def collapse_runs(docs: DataFrame, words: int = LEAST_WORDS, periods: int = LEAST_PERIODS,
                  text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find every run in each whole text, and keep only the first period of each.

    Appends ``n_words``, ``runs`` (start, length and period in words, by start,
    then period) and ``collapsed_text``: the words that no run holds after its
    first period, joined by one space. A run is a stretch of at least ``words``
    words and ``periods`` times its smallest period that no neighbouring word
    extends. Null and empty texts have no words and no runs; repeated rows get
    equal results. Columns named like new ones are replaced.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = texts_of(column)
        spans = words_of(texts)
        runs = runs_of(word_hashes(texts, spans), spans.first, words, periods)
        marks = np.zeros(len(spans.starts) + 1, np.int64)
        start = spans.first[runs[:, 0]] + runs[:, 1]
        np.add.at(marks, start + runs[:, 3], 1)
        np.add.at(marks, start + runs[:, 2], -1)
        stays = np.cumsum(marks[:-1]) == 0
        kept = []
        bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
        for i, raw in enumerate(texts):
            parts = raw.split()  # for bytes, exactly at the six separators
            if bounds[i] < bounds[i + 1]:
                parts = [parts[j] for j in np.flatnonzero(stays[spans.first[i]:spans.first[i + 1]])]
            kept.append(b" ".join(parts).decode())
        fields = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], ["start", "length", "period"])
        return {"n_words": pa.array(spans.counts()), "collapsed_text": pa.array(kept, pa.string()),
                "runs": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), fields)}

    return map_texts(docs, compute, "n_words long, runs array<struct<start: long, length: long, period: long>>, "
                                    "collapsed_text string", text=text, keep=keep)
