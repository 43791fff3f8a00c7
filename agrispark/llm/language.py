"""Language identification: labelled spans of whole, possibly mixed texts.

The script of a word narrows the candidate languages. Each candidate scores the
word by the byte triples that it has learned, and a Viterbi pass over the words
of a text finds the best sequence of languages, where each switch costs a
penalty. The language with the most text in its spans is that of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrispark.llm.batches import STEP_BYTES, Texts, letter_texts, map_texts, steps, texts_of, words_of

UNKNOWN = "und"
#: Log-probability that a switch of language must gain.
SWITCH_PENALTY = 12.0
#: A script belongs to a language that writes at least this share of its words in it.
SCRIPT_SHARE = 0.001

_BUCKETS = 1 << 15

#: First lead byte in UTF-8 of each script range; 0 is Latin (and all of ASCII).
SCRIPT_STARTS = {
    0x00: "latin", 0xCD: "greek", 0xD0: "cyrillic", 0xD4: "armenian", 0xD6: "hebrew",
    0xD8: "arabic", 0xDC: "syriac", 0xE0: "indic", 0xE1: "other", 0xE2: "latin",
    0xE3: "kana", 0xE4: "han", 0xEA: "hangul", 0xEE: "latin", 0xF0: "other",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()), key=lambda s: (s != "latin", s))


def _script_table() -> np.ndarray:
    table, script = np.zeros(256, np.int64), 0
    for byte in range(256):
        script = SCRIPTS.index(SCRIPT_STARTS[byte]) if byte in SCRIPT_STARTS else script
        table[byte] = script if byte >= 0xC0 else 0
    return table


_SCRIPT = _script_table()

def _features(texts: Texts):
    """Letter words, the triple bucket at each byte of a word, and each word's script."""
    folded = letter_texts(texts)
    words = words_of(folded)
    data = folded.data.astype(np.uint32)
    inner = folded.bounds[(folded.bounds > 0) & (folded.bounds < len(data))]
    before, after = np.roll(data, 1), np.roll(data, -1)
    before[:1], after[-1:] = 32, 32
    before[inner], after[inner - 1] = 32, 32
    triples = (((before << 16) | (data << 8) | after) * np.uint32(2654435761)) >> np.uint32(17)
    if not len(words.starts):
        return words, triples, np.zeros(0, np.int64)
    return words, triples, np.maximum.reduceat(_SCRIPT[texts.data], words.starts)


@dataclass(frozen=True)
class LanguageModel:
    """Per language: log-probability of each triple bucket, and the scripts it uses."""

    langs: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count triples and scripts over all given documents that have a text and a language.

    Each task adds up its own part, so it sends at most one row per language
    and bucket. The model is bounded by the number of languages.
    """

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(zero_copy_only=False).astype(str), kind="stable")
            batch = batch.take(pa.array(order))
            names = batch.column(0).to_pylist()
            cuts = [i for i in range(len(names)) if not i or names[i] != names[i - 1]] + [len(names)]
            for at, end in zip(cuts, cuts[1:]):
                total = sums.setdefault(names[at], np.zeros(_BUCKETS + len(SCRIPTS), np.int64))
                column = batch.column(1).slice(at, end - at)
                for low, high in steps(column):
                    words, triples, scripts = _features(texts_of(column.slice(low, high - low)))
                    inside = _in_words(words, len(triples))
                    total[:_BUCKETS] += np.bincount(triples[inside], minlength=_BUCKETS)
                    total[_BUCKETS:] += np.bincount(scripts, minlength=len(SCRIPTS))
        for name, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    known = docs.select(docs[lang].alias("lang"), docs[text].alias("text")).dropna()
    rows = (known.mapInArrow(run, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((len(langs), _BUCKETS + len(SCRIPTS)))
    counts[[langs.index(x) for x in rows["lang"]], rows["bucket"].to_numpy(int)] = rows["n"]
    triples = counts[:, :_BUCKETS] + 0.5
    scripts = counts[:, _BUCKETS:]
    return LanguageModel(
        langs, np.log(triples / triples.sum(axis=1, keepdims=True)).T.astype(np.float32),
        scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1))


def _in_words(words, length: int) -> np.ndarray:
    marks = np.zeros(length + 1, np.int8)
    marks[words.starts] += 1
    marks[words.ends] -= 1
    return np.cumsum(marks[:-1]).astype(bool)


def word_scores(model: LanguageModel, texts: Texts):
    """Words, their bytes, and each word's score in each language."""
    words, triples, scripts = _features(texts)
    if not len(words.starts):
        return words, np.zeros((0, len(model.langs)), np.float32)
    per_byte = model.triples[triples]
    per_byte[~_in_words(words, len(triples))] = 0
    scores = np.add.reduceat(per_byte, words.starts, axis=0)
    outside = ~model.scripts.T[scripts]
    return words, np.where(outside & ~outside.all(axis=1, keepdims=True), -1e4, scores)


def best_paths(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of each word; word ``first[i]`` opens text i.

    All texts advance together, one word at a time, the longest ones last.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, active = first[:-1][order], len(lengths) - np.searchsorted(np.sort(lengths), np.arange(
        lengths.max(initial=0)), "right")
    stay = np.ones(scores.shape, bool)
    leader = np.zeros(len(scores), np.int16)
    value = np.zeros((len(lengths), scores.shape[1]))
    final = np.zeros(len(lengths), np.int64)
    for step, n in enumerate(active):
        if n < len(value):
            final[n:len(value)] = value[n:].argmax(axis=1)
            value = value[:n]
        at = starts[:n] + step
        best = value.argmax(axis=1)
        top = value[np.arange(n), best][:, None] - penalty
        stay[at], leader[at] = value >= top, best
        value = np.maximum(value, top) + scores[at]
    final[:len(value)] = value.argmax(axis=1) if scores.shape[1] else 0
    path = np.zeros(len(scores), np.int16)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, state = starts[:n] + step, final[:n]
        path[at] = state
        final[:n] = np.where(stay[at, state], state, leader[at])
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``lang_spans`` for each whole text.

    ``lang_spans`` lists runs of words (of letters, counted from 0) of one
    language: ``lang``, ``start``, ``words``. ``score`` is the share of the
    text's letters in spans of the predicted language; ties go to the language
    first in order. A text that is null, empty or without letters has language
    ``und``, score 0 and no spans; so has every text if the model knows no
    language. Rows are independent; columns named like new ones are replaced.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        n_langs = len(model.langs)
        counts, widths, scores = [], [], []
        for at, end in steps(column):
            words, part = word_scores(model, texts_of(column.slice(at, end - at)))
            counts.append(words.counts())
            widths.append(words.ends - words.starts)
            scores.append(part)
        first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        width, all_scores = np.concatenate(widths), np.concatenate(scores)
        path = best_paths(all_scores, first) if n_langs else np.zeros(len(width), np.int16)
        text_of = np.repeat(np.arange(len(column)), np.diff(first))
        sums = np.bincount(text_of * max(n_langs, 1) + path, width, len(column) * max(n_langs, 1))
        sums = sums.reshape(len(column), -1)
        blank = (sums.sum(axis=1) == 0) | (not n_langs)
        for i in np.flatnonzero(~blank & ~_has_ascii_letter(column)):
            blank[i] = not any(c.isalpha() for c in column[int(i)].as_py())
        langs = np.array([*model.langs, UNKNOWN], object)
        best = np.where(blank, n_langs, sums.argmax(axis=1))
        score = np.where(blank, 0.0, sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1))
        opens = np.ones(len(path), bool)
        opens[1:] = (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])
        opens &= ~blank[text_of]
        runs = np.flatnonzero(opens)
        bounds = np.searchsorted(runs, first)
        length = np.diff(np.append(runs, len(path)))
        length = np.minimum(length, first[text_of[runs] + 1] - runs)
        spans = pa.StructArray.from_arrays(
            [pa.array(langs[path[runs]], pa.string()), pa.array(runs - first[text_of[runs]]),
             pa.array(length)], ["lang", "start", "words"])
        return {"lang_pred": pa.array(langs[best], pa.string()), "score": pa.array(score),
                "lang_spans": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)}

    return map_texts(docs, compute, "lang_pred string, score double, lang_spans "
                     "array<struct<lang: string, start: long, words: long>>", text, keep,
                     step_bytes=4 * STEP_BYTES)


_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])


def _has_ascii_letter(column: pa.Array) -> np.ndarray:
    texts = texts_of(column)
    sums = np.concatenate([[0], np.cumsum(_LETTER[texts.data])])
    return sums[texts.bounds[1:]] > sums[texts.bounds[:-1]]
