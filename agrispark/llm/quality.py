"""Quality rules: counts over whole texts, and divergence from language references.

A reference holds, for one language, the shares of character classes and of
common function words (and all others) over all its documents. A text is judged by the
Jensen-Shannon distance (base 2, from 0 to 1) of its own shares to the nearest
reference. Histograms of few characters or words are noise, so each distance
counts only from a minimum length on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrispark.llm.batches import (
    Texts, Words, map_texts, mixed, span_hashes, steps, texts_of, window_starts, word_hashes, words_of,
)

#: Function words whose shares describe a language, in lower case.
COMMON_WORDS = (
    "the of and to in a is that for it was on are as with his they at be this have from or had by "
    "der die und das von zu den mit sich des auf für ist im dem nicht ein eine als auch es an "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur se "
    "el los del las por con para una su al lo como más o pero sus y no"
).split()
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
#: Largest share (in percent) of words that stand in repeated three-word windows.
MAX_REPEATED = 50
#: Characters and words from which on the distances count, and their largest values.
MIN_CHARS, MAX_CHAR_DISTANCE = 200, 0.28
MIN_COMPARED_WORDS, MAX_WORD_DISTANCE = 80, 0.31

_CLASSES = 7  # small letters, capitals, digits, spaces, symbols, other ASCII, beyond ASCII


def _class_table() -> np.ndarray:
    table = np.full(256, 5, dtype=np.int64)
    for code in range(128):
        char = chr(code)
        if char.isalpha():
            table[code] = 0 if char.islower() else 1
        elif char.isdigit():
            table[code] = 2
        elif char.isspace():
            table[code] = 3
        elif char in SYMBOLS:
            table[code] = 4
    table[0x80:0xC0] = _CLASSES  # later bytes of a character: not counted
    table[0xC0:] = 6
    return table


_CLASS = _class_table()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _common_codes() -> np.ndarray:
    texts = texts_of(pa.array(sorted(set(COMMON_WORDS))))
    return np.sort(word_hashes(texts, words_of(texts)))


_COMMON = _common_codes()
_KINDS = len(_COMMON) + 1  # each common word, and any other


def _per_text(texts: Texts, marked: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
    return sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]


def _repeats(group: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code, whether its group has it elsewhere too, and whether it came earlier."""
    order = np.argsort(codes ^ mixed(group.astype(np.uint64) + np.uint64(1)), kind="stable")
    same = (codes[order][1:] == codes[order][:-1]) & (group[order][1:] == group[order][:-1])
    again, earlier = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    earlier[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, earlier


def _line_repeats(texts: Texts, words: Words) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line of it."""
    if not len(words.starts):
        return np.zeros(len(texts), np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.minimum(np.append(starts[1:], len(texts.data)), len(texts.data))
    ends = ends - ((texts.data[ends - 1] == 10) & (ends > starts))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(texts.bounds, starts, "right") - 1
    _, earlier = _repeats(text, span_hashes(texts.data.astype(np.uint64) + np.uint64(1), starts, ends))
    return np.bincount(text[earlier], minlength=len(texts))


def _word_repeats(texts: Texts, words: Words) -> np.ndarray:
    """Words of each text that stand in a three-word window found twice or more in it."""
    at, text = window_starts(words, 3), words.text_of()
    again, _ = _repeats(text[at], span_hashes(word_hashes(texts, words), at, at + 3))
    covered = np.zeros(len(words.starts) + 3, bool)
    for step in range(3):
        covered[at[again] + step] = True
    return np.bincount(text[covered[:len(text)]], minlength=len(texts))


def _histograms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Counts of each text's character classes, and of its common words and all others."""
    text = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    wide = _CLASSES + 1
    classes = np.bincount(text * wide + _CLASS[texts.data], minlength=len(texts) * wide)
    low = Texts(_LOWER[texts.data], texts.bounds)
    words = words_of(low)
    codes = word_hashes(low, words)
    place = np.minimum(np.searchsorted(_COMMON, codes), len(_COMMON) - 1)
    hit = _COMMON[place] == codes
    common = np.bincount(words.text_of() * _KINDS + np.where(hit, place, len(_COMMON)),
                         minlength=len(texts) * _KINDS)
    return classes.reshape(-1, wide)[:, :_CLASSES], common.reshape(-1, _KINDS)


def js_distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of counts to its nearest reference."""
    own = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    best = np.ones(len(counts))
    for reference in references:
        middle = (own + reference) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = (np.where(own > 0, own * np.log2(own / middle), 0)
                     + np.where(reference > 0, reference * np.log2(reference / middle), 0))
        best = np.minimum(best, np.sqrt(np.clip(parts.sum(axis=1) / 2, 0, 1)))
    return best


@dataclass(frozen=True)
class References:
    """Shares of character classes and of common words, one row per language."""

    chars: np.ndarray
    words: np.ndarray


def learn_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> References:
    """Shares over all documents of each language; those without a language don't count.

    Each batch is summed where it is read, so that one row per language and
    batch is shuffled. The result has one row per language. Without any
    language there are no references, and no text is judged by divergence.
    """

    def run(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            sums = np.zeros((len(langs.dictionary), _CLASSES + _KINDS), np.int64)
            code = langs.indices.to_numpy(zero_copy_only=False)
            for at, end in steps(batch.column(1)):
                parts = np.hstack(_histograms(texts_of(batch.column(1).slice(at, end - at))))
                np.add.at(sums, code[at:end].astype(np.int64), parts)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary, pa.array(list(sums), pa.list_(pa.int64()))], ["lang", "counts"])

    known = docs.select(docs[lang].alias("lang"), docs[text].alias("text")).dropna()
    sums = (known.mapInArrow(run, "lang string, counts array<long>")
            .select("lang", F.posexplode("counts")).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "n"))).alias("counts"))
            .orderBy("lang").collect())
    counts = np.array([[c["n"] for c in row["counts"]] for row in sums], float)
    counts = counts.reshape(-1, _CLASSES + _KINDS)
    share = lambda part: part / np.maximum(part.sum(axis=1, keepdims=True), 1)
    return References(share(counts[:, :_CLASSES]), share(counts[:, _CLASSES:]))


def judge_quality(docs: DataFrame, references: References, text: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Append rule counts, both distances and the verdict for each whole text.

    A null or empty text has no words and fails the base rules. A text too
    short for a distance gets null there and isn't judged by it. Rows are
    judged independently; columns named like new ones are replaced.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = texts_of(column)
        words = words_of(texts)
        n_words = words.counts()
        character = (texts.data & 0xC0) != 0x80
        classes, common = _histograms(texts)
        repeated = _word_repeats(texts, words)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * n_words)
        by_chars, by_words = js_distance(classes, references.chars), js_distance(common, references.words)
        no_chars = (classes.sum(axis=1) < MIN_CHARS) | (not len(references.chars))
        no_words = (common.sum(axis=1) < MIN_COMPARED_WORDS) | (not len(references.words))
        far = (~no_chars & (by_chars > MAX_CHAR_DISTANCE)) | (~no_words & (by_words > MAX_WORD_DISTANCE))
        space = (texts.data == 32) | ((texts.data >= 9) & (texts.data <= 13))
        return {
            "n_words": pa.array(n_words),
            "word_chars": pa.array(_per_text(texts, character & ~space)),
            "n_symbols": pa.array(classes[:, 4]),
            "n_dup_lines": pa.array(_line_repeats(texts, words)),
            "n_repeat_words": pa.array(repeated),
            "char_distance": pa.array(by_chars, mask=no_chars),
            "word_distance": pa.array(by_words, mask=no_words),
            "base_failed": pa.array(failed),
            "kept": pa.array(~failed & ~far),
        }

    return map_texts(docs, compute, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                     "n_repeat_words long, char_distance double, word_distance double, "
                     "base_failed boolean, kept boolean", text, keep)
