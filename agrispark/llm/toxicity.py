"""Toxicity of whole texts, disguised words included.

A noisy channel explains how a word came to be written: letters replaced by
look-alikes, repeated, or set apart. For each disguised word a Viterbi pass over
the lattice of its possible letters finds the reading that a character model of
the corpus likes best. The words of the restored text are then scored, and so are
beginnings that many of its words share: where endings vary, no single word is
frequent enough to be learned, but its stem is.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrispark.llm.batches import (
    Texts, letter_texts, map_texts, once, steps, texts_of, word_hashes, words_of,
)
from agrispark.llm.regression import fit_words
from agrispark.session import materialize

#: Letters that a character can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t",
}
#: Characters that only set letters apart.
SEPARATORS = " .-_*"
#: Labelled documents that the classifier is fitted on at most.
MAX_TRAINING_DOCS = 10_000
#: The classifier chooses among the words and beginnings that this many of them have.
MIN_WORD_DOCS = 5
#: Letters of a word's beginnings, and the least share of a text's words that have one.
BEGINNING_LETTERS, MIN_SHARE = (4, 6), 0.01
#: Penalties that cross-validation chooses from; under a high one only frequent words tell.
PENALTIES, FOLDS = (0.002, 0.0007, 0.0002), 3
#: Letters in a row that are set apart before they count as one word.
MIN_SPACED = 4

_ALPHABET = "\0abcdefghijklmnopqrstuvwxyz"  # a word's edge comes first
_SIZE = len(_ALPHABET) + 1  # and any letter beyond ASCII last
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[128:] = _SIZE - 1
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER = np.array([97 <= c < 123 for c in range(256)])
_IS_LOOKALIKE = np.array([chr(c) in LOOKALIKES for c in range(256)])
_IS_SEPARATOR = np.array([chr(c) in SEPARATORS[1:] for c in range(256)])


def learn_characters(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-probability of each letter after any two others, from all documents.

    Each task adds up its own part; the table's size depends only on the alphabet.
    """

    def run(batches):
        total = np.zeros(_SIZE ** 3, np.int64)
        for batch in batches:
            for at, end in steps(batch.column(0)):
                code = _CODE[letter_texts(texts_of(batch.column(0).slice(at, end - at))).data]
                code = np.concatenate([[0, 0], code, [0, 0]])
                total += np.bincount(code[:-2] * _SIZE ** 2 + code[1:-1] * _SIZE + code[2:],
                                     minlength=_SIZE ** 3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["code", "n"])

    rows = (docs.select(docs[text].cast("string")).mapInArrow(run, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(_SIZE ** 3, 0.1)
    counts[rows["code"].to_numpy(int)] += rows["n"].to_numpy(float)
    counts = counts.reshape(_SIZE, _SIZE, _SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, characters: np.ndarray) -> str:
    """The likeliest reading of a disguised word, in small ASCII letters."""
    runs: list[tuple[str, int]] = []
    for char in word.lower():
        letters = char if "a" <= char <= "z" else LOOKALIKES.get(char)
        if letters and runs and runs[-1][0] == letters:
            runs[-1] = (letters, runs[-1][1] + 1)
        elif letters:
            runs.append((letters, 1))
    paths = {(0, 0): (0.0, "")}  # last two letters: best score and reading
    for letters, times in runs:
        longer: dict[tuple[int, int], tuple[float, str]] = {}
        for (one, two), (score, made) in paths.items():
            for letter in letters:
                code, before, last, value, reading = ord(letter) - 96, one, two, score, made
                for written in range(1, min(times, 2) + 1):
                    value += float(characters[before, last, code])
                    reading += letter
                    before, last = last, code
                    if times == 2 and written == 1:
                        continue  # only longer runs are meant as one letter
                    if value > longer.get((before, last), (-np.inf,))[0]:
                        longer[before, last] = value, reading
        paths = longer
    return max((score + float(characters[one, two, 0]), made) for (one, two), (score, made) in paths.items())[1]


def disguised_words(texts: Texts) -> list[tuple[int, bytes]]:
    """(text, word) of each word that may hide another, set-apart letters as one word."""
    data = _LOWER[texts.data]
    words = words_of(texts)
    if not len(words.starts):
        return []
    size = len(data)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    letter, following = _IS_LETTER[data], _IS_LETTER[padded[1:size + 1]]
    third = padded[2:size + 2]
    signs = (_IS_LOOKALIKE[data] & following
             | letter & (data == padded[1:size + 1]) & (data == third)
             | letter & _IS_SEPARATOR[padded[1:size + 1]] & _IS_LETTER[third]
             & _IS_SEPARATOR[padded[3:size + 3]])
    sums = np.concatenate([[0], np.cumsum(signs)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    text = words.text_of()
    odd = (sums[words.ends] > sums[words.starts]) & (letters[words.ends] > letters[words.starts])
    found = [(int(text[i]), data[words.starts[i]:words.ends[i]].tobytes()) for i in np.flatnonzero(odd)]
    single = (words.ends - words.starts == 1) & (letter | _IS_LOOKALIKE[data])[words.starts]
    opens = single & ~(np.concatenate([[False], single[:-1] & (text[1:] == text[:-1])]))
    at = np.flatnonzero(opens)
    group = np.cumsum(opens) - 1
    lengths = np.bincount(group[single], minlength=len(at)) if len(at) else np.zeros(0, int)
    for start, length in zip(at[lengths >= MIN_SPACED], lengths[lengths >= MIN_SPACED]):
        found.append((int(text[start]), data[words.starts[start:start + length]].tobytes()))
    return found


class Restorer:
    """Restores disguised words, remembering recent ones."""

    def __init__(self, characters: np.ndarray):
        self.word = lru_cache(maxsize=100_000)(
            lambda raw: restore(raw.decode("utf-8", "ignore"), characters))

    def restored(self, texts: Texts) -> tuple[np.ndarray, list[str]]:
        found = disguised_words(texts)
        return np.array([text for text, _ in found], np.int64), [self.word(raw) for _, raw in found]


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, and the words that move a score, with their weights.

    A beginning is written with a star: ``idio*``.
    """

    characters: np.ndarray
    words: dict[str, float]
    intercept: float


def frequent_beginnings(words: list[str]) -> list[str]:
    """The beginnings, each with a star, that at least MIN_SHARE of the words have."""
    counts = Counter(word[:size] for word in words for size in BEGINNING_LETTERS if len(word) >= size)
    return [f"{beginning}*" for beginning, n in counts.items() if n >= MIN_SHARE * len(words)]


def restored_words(docs: DataFrame, characters: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """Append ``words``, the distinct words and frequent beginnings of each restored text."""

    restorer = once(lambda: Restorer(characters))

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = texts_of(column)
        places, readings = restorer().restored(texts)
        rows = [[word.decode("utf-8", "replace") for word in raw.split()] for raw in letter_texts(texts)]
        for place, reading in zip(places, readings):
            rows[place].append(reading)
        return {"words": pa.array([sorted({*row, *frequent_beginnings(row)}) for row in rows],
                                  pa.list_(pa.string()))}

    return map_texts(docs, compute, "words array<string>", text, keep)


def learn_toxicity(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel:
    """Character model of all ``docs``, and a classifier of restored words.

    ``labelled`` has the ids and labels (0 or 1) to learn from. At most
    MAX_TRAINING_DOCS of them are used, chosen by a hash of the id. A penalised
    regression chooses the telling words and weighs them; its penalty is the one
    that predicts left-out rows best. If only one label occurs, or none, no word
    tells.
    """
    characters = learn_characters(docs, text)
    sample = (labelled.select(doc_id, F.col(label).cast("double").alias("label")).dropna()
              .dropDuplicates([doc_id]).orderBy(F.xxhash64(doc_id), doc_id).limit(MAX_TRAINING_DOCS))
    within = Window.partitionBy("label").orderBy(F.xxhash64(doc_id), doc_id)
    sample = sample.withColumn("fold", F.row_number().over(within) % FOLDS)
    rows = docs.select(doc_id, text).join(F.broadcast(sample), doc_id)
    rows = materialize(restored_words(rows, characters, ["label", "fold"], text), "toxicity-training")
    share = rows.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return ToxicityModel(characters, {}, 20.0 * share - 10.0)
    words, intercept = fit_words(rows, PENALTIES, FOLDS, MIN_WORD_DOCS)
    return ToxicityModel(characters, words, intercept)


def _opening(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The four bytes from each start on, as one number."""
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    return padded[starts] | padded[starts + 1] << 8 | padded[starts + 2] << 16 | padded[starts + 3] << 24


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Append ``toxicity`` (0 to 1) and ``toxic_words`` for each whole text.

    ``toxic_words`` are the restored words and beginnings that raise the score, sorted. A null
    or empty text gets the score of a text without any telling word. Rows are
    scored independently; columns named like new ones are replaced.
    """
    names = sorted(model.words)
    listed = texts_of(pa.array(names, pa.string()))
    codes = word_hashes(listed, words_of(listed)) if names else np.zeros(1, np.uint64)
    order = np.argsort(codes)
    weights = np.array([model.words[n] for n in names] or [0.0])
    place_of = {name: i for i, name in enumerate(names)}
    beginnings = [(name[:-1].encode(), i) for name, i in place_of.items() if name.endswith("*")]
    openings = np.array(sorted({_opening(np.frombuffer(raw, np.uint8), np.zeros(1, int))[0] for raw, _ in beginnings}),
                        np.int64)

    def begun(word: bytes) -> list[int]:
        return [i for raw, i in beginnings if word.startswith(raw)]

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        texts = texts_of(column)
        plain = letter_texts(texts)
        words = words_of(plain)
        hashes = word_hashes(plain, words)
        at = np.minimum(np.searchsorted(codes[order], hashes), len(codes) - 1)
        hit = codes[order][at] == hashes
        present = np.zeros((len(texts), len(weights)), bool)
        present[words.text_of()[hit], order[at[hit]]] = True
        places, readings = restorer().restored(texts)
        for place, reading in zip(places, readings):
            if reading in place_of:
                present[place, place_of[reading]] = True
        if beginnings:
            text_of = words.text_of()
            alike = np.flatnonzero((words.ends - words.starts >= min(BEGINNING_LETTERS))
                                   & np.isin(_opening(plain.data, words.starts), openings))
            found = Counter((int(text_of[i]), plain.data[words.starts[i]:words.ends[i]].tobytes()) for i in alike)
            found.update((int(place), reading.encode()) for place, reading in zip(places, readings))
            counts = Counter()
            for (place, word), n in found.items():
                for i in begun(word):
                    counts[place, i] += n
            sizes = words.counts() + np.bincount(places, minlength=len(texts))
            for (place, i), n in counts.items():
                present[place, i] = n >= MIN_SHARE * sizes[place]
        score = 1 / (1 + np.exp(-np.clip(model.intercept + present @ weights, -30, 30)))
        raising = present & (weights > 0)
        return {"toxicity": pa.array(score),
                "toxic_words": pa.array([[names[i] for i in np.flatnonzero(row)] for row in raising],
                                        pa.list_(pa.string()))}

    restorer = once(lambda: Restorer(model.characters))
    return map_texts(docs, compute, "toxicity double, toxic_words array<string>", text, keep)
