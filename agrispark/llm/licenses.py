"""License scan: an Aho-Corasick pass over whole texts, and license expressions.

One automaton holds every notice phrase and the tag that announces a license
identifier. What follows a tag is read as an expression of identifiers joined by
``and``, ``or`` and ``with``, by the shunting-yard method.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agrispark.llm.batches import map_texts, once, texts_of

#: Phrase of consecutive words: the label that it gives.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notice phrases, which add labels but don't count as notices.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
#: Start of an identifier in a tag's expression: its label (the first that fits).
IDENTIFIERS = {
    "agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl", "apache": "apache", "mit": "mit",
    "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd", "cc-by": "cc-by",
    "mpl": "mpl", "epl": "epl", "bsd": "bsd", "isc": "isc", "cc0": "cc0", "unlicense": "unlicense",
}
#: How strongly operators bind.
_BINDS = {"or": 1, "and": 2, "with": 3}

#: A-Z become a-z; every other ASCII character that is no letter or digit separates words.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_TAGGED = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_PARTS = re.compile(r"\(|\)|[a-z0-9.+-]+")


def parse_expression(expression: str) -> tuple[list[str], bool]:
    """Labels of a license expression, and whether it is well formed.

    Labels are those of all licenses named, exceptions after ``with`` excluded.
    A malformed expression keeps the operands read before the fault.
    """
    output: list[list[str]] = []
    waiting: list[str] = []

    def reduce() -> bool:
        operator = waiting.pop()
        if operator == "(" or len(output) < 2:
            return False
        right, left = output.pop(), output.pop()
        output.append(left if operator == "with" else left + right)
        return True

    sound, operand_next = True, True
    for part in _PARTS.findall(expression.lower()):
        if part in _BINDS and not operand_next:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[part]:
                reduce()
            waiting.append(part)
            operand_next = True
        elif part == "(" and operand_next:
            waiting.append(part)
        elif part == ")" and not operand_next and "(" in waiting:
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
        elif part not in _BINDS and part not in "()" and operand_next:
            output.append([next((v for k, v in IDENTIFIERS.items() if part.startswith(k)), part)])
            operand_next = False
        elif not operand_next:
            break  # ordinary text after the expression
        else:
            sound = False
            break
    sound = sound and bool(output) and not operand_next
    while waiting:
        sound = reduce() and sound
    return sorted({label for labels in output for label in labels}), sound


def notice_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **MORE_NOTICES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(raw: bytes, notices: ahocorasick.Automaton) -> tuple[int, list[int], list[str], list[str], float]:
    """Number of words, first words of notices, their labels, all labels, and a score."""
    words = raw.translate(_FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, sound = [], set(), set(), 0.0
    passed, at = 0, 0  # words before position ``at``
    for end, phrase in notices.iter(line):
        if phrase in NOTICES:
            passed, at = passed + line.count(" ", at, end), end
            starts.append(passed - len(phrase.split()))
            base.add(NOTICES[phrase])
        elif phrase != TAG:
            labels.add(MORE_NOTICES[phrase])
        else:
            sound = max(sound, 0.5)
    if sound:
        for tag in _TAGGED.finditer(raw):
            named, whole = parse_expression(tag[1].decode("utf-8", "replace"))
            labels.update(named)
            sound = max(sound, 1.0 if whole else 0.5)
    score = max(sound, 0.9 if base else 0.0, 0.8 if labels else 0.0)
    return len(words), starts, sorted(base), sorted(base | labels), score


def scan_licenses(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append what each whole text says about its license.

    ``n_words``; ``notice_words`` (array: the first word of every notice phrase,
    counted from 0, in order); ``base_labels`` (of those phrases); ``labels``
    (with further phrases and tagged expressions; both sorted and distinct) and
    ``score`` (1: a well-formed tagged expression, 0.9: a notice, 0.8: another
    phrase, 0.5: a tag that can't be read, 0: nothing). A null or empty text has
    no words and no labels; rows are independent of each other.
    """
    notices = once(notice_automaton)

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        rows = [scan_text(raw, notices()) for raw in texts_of(column)]
        words, starts, base, labels, score = zip(*rows)
        return {
            "n_words": pa.array(words, pa.int64()),
            "notice_words": pa.array([sorted(s) for s in starts], pa.list_(pa.int64())),
            "base_labels": pa.array(base, pa.list_(pa.string())),
            "labels": pa.array(labels, pa.list_(pa.string())),
            "score": pa.array(np.array(score), pa.float64()),
        }

    return map_texts(docs, compute, "n_words long, notice_words array<long>, base_labels "
                     "array<string>, labels array<string>, score double", text, keep)
