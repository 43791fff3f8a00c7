"""Periodic runs of words, against brute force on small texts."""

from __future__ import annotations

import random

import numpy as np

from agrispark.llm import periodic


def _expected(words: list, least: int = 24, periods: int = 3) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, periods * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _text(rng: random.Random) -> list[str]:
    """Words of a small or large vocabulary, most of the time with a repeated phrase."""
    pool = [f"w{i}" for i in range(rng.choice([1, 2, 3, 50]))]
    words = rng.choices(pool, k=rng.choice([0, 1, 23, 24, 60, 200]))
    if rng.random() < 0.7:
        phrase = rng.choices(pool, k=rng.randint(1, 40))
        at = rng.randint(0, len(words))
        words[at:at] = (phrase * 9)[:rng.randint(1, 8 * len(phrase))]
    return words


def test_every_number_is_a_difference_of_the_cover():
    pairs = (periodic.COVER[:, None] - periodic.COVER) % periodic.MODULUS
    assert set(pairs.ravel()) == set(range(periodic.MODULUS))


def test_common_words_match_direct_comparison():
    rng = np.random.default_rng(5)
    for kinds in (1, 2, 30):
        codes = np.append(rng.integers(0, kinds, 400), 99)
        one, other = rng.integers(0, 400, (2, 300))
        one, other = one[one != other], other[one != other]
        got = periodic.CommonWords(codes).from_places(one, other)
        for a, b, n in zip(one, other, got):
            longest = len(codes) - max(a, b)
            differs = np.flatnonzero(codes[a:a + longest] != codes[b:b + longest])
            assert n == (differs[0] if len(differs) else longest)


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(150):
        texts = [_text(rng) for _ in range(rng.randint(0, 6))]
        first = np.cumsum([0, *map(len, texts)])
        codes = np.array([int(w[1:]) for words in texts for w in words], dtype=np.uint64)
        least, periods = rng.choice([(24, 3), (6, 2), (3, 3)])
        got = periodic.runs_of(codes, first, least, periods).tolist()
        assert got == [[i, *r] for i, words in enumerate(texts) for r in _expected(words, least, periods)]


def test_documents_keep_the_first_period(spark):
    """Nulls, empty and repeated rows, other white space, and columns with clashing names."""
    rng = random.Random(2)
    texts = [None, "", " \t", "same " * 30, "Ünï\tcode\x0b" * 20, *(" ".join(_text(rng)) for _ in range(30))]
    texts += [texts[4], " ".join(f"u{i}" for i in range(5000)) + " a b c d" * 40]
    table = spark.createDataFrame([(i, t, "mine", i) for i, t in enumerate(texts)],
                                  "doc_id long, text string, runs string, period int")
    rows = periodic.collapse_runs(table).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        words = (text or "").split()
        runs = _expected(words)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic.collapse_runs(table.limit(0)).count() == 0
