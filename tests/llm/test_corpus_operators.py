"""Operators that compare the documents of a corpus, against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from agrispark.llm import components, mixing, near_duplicates, neighbours, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Copies, near copies, a shared passage, repeats within a text, nulls and repeated rows."""
    rng = random.Random(11)
    base, passage = _text(rng, 300), _text(rng, 60)
    near = base.split()
    near[100] = "changed"
    texts = [base, base, " ".join(near), f"{_text(rng, 80)} {passage} {_text(rng, 20)}",
             f"{passage} {_text(rng, 50)}", f"{passage} {_text(rng, 9)} {passage}", "ab " * 90, "", None, "one", "one",
             *(_text(rng, rng.randint(1, 120)) for _ in range(40))]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", i) for i, t in enumerate(texts)] + [(20, texts[20], "s2", 20)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").cache()


def test_repeats_match_brute_force(corpus):
    rows = substrings.remove_repeats(corpus).collect()
    words = [WORD.findall(r.text or "") for r in rows]
    windows = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for row, own in zip(rows, words):
        covered = {j for i in range(len(own) - 34) if windows[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert row.kept_text == " ".join(w for j, w in enumerate(own) if j not in covered)
        assert (row.n_words, row.n_removed) == (len(own), len(covered))
    assert substrings.remove_repeats(corpus.limit(0)).count() == 0


def test_alignment_matches_brute_force():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
            row = new
        return row[-1]

    rng = random.Random(5)
    for _ in range(500):
        one = [rng.randint(0, 30) for _ in range(rng.randint(0, 40))]
        other = [x for x in one if rng.random() > 0.06]
        other.insert(rng.randint(0, len(other)), 99)
        both = longest(one, other)
        share = both / (len(one) + len(other) - both)
        assert near_duplicates.alignment(one, other) == pytest.approx(share if share >= 0.8 else 0)


def test_near_duplicates_share_a_group(corpus):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(corpus).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[9] == groups[10] == 9 and groups[7] == groups[8] == 7
    assert all(groups[i] == i for i in groups if i not in (1, 2, 8, 10))
    kept = near_duplicates.keep_one_of_each(corpus)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == corpus.columns


def test_copies_of_one_original_meet_in_its_group(spark):
    """Copies that differ more from each other than from the original are linked through it."""
    rng = random.Random(8)
    base = _text(rng, 300).split()
    texts = [(0, _text(rng, 300))]
    for i in range(1, 40):
        copy = list(base)
        for at in rng.sample(range(len(copy)), 5):
            copy[at] = f"edit{i}"
        texts.append((i, " ".join(copy)))
    texts.append((99, " ".join(base)))
    rows = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.group_id for r in rows if r.doc_id} == {1}


def test_close_pairs_within_a_template_match_brute_force(spark):
    """Pages of one template are apart, but some have a closer partner among them."""
    rng = random.Random(3)
    base, texts = _text(rng, 300).split(), []

    def edited(words, edits):
        words = list(words)
        for at in rng.sample(range(len(words)), edits):
            words[at] = f"edit{rng.random()}"
        return words

    for i in range(160):
        page = edited(base, 12 if i < 80 else 40)
        texts += [page] if i < 80 else [page, edited(page, 5)]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if group[a] != group[b] and near_duplicates.alignment(texts[a], texts[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(frame).collect()}
    assert found == dict(enumerate(group)) and 80 < len(set(group)) < 200


def test_one_document_stays_of_each_group_whatever_its_id(spark):
    rng = random.Random(4)
    own, first, second, alike = (_text(rng, 200) for _ in range(4))
    rows = [(None, own), (None, own), (5, first), (5, second), (6, alike), (None, f"{alike} more")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(None, own), (5, first), (5, second), (6, alike)])


def test_components(spark):
    chain = [(i, i + 1) for i in range(20, 40)] + [(1, 9), (9, 5), (7, 7)]
    found = components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {(r.id, r.component) for r in found} == {(i, 20) for i in range(20, 41)} | {(1, 1), (9, 1), (5, 1)}


def test_mix_reaches_targets(corpus):
    rows = mixing.plan_mix(corpus.drop("size")).collect()
    assert len(rows) == corpus.count()
    sizes, targets, taken = Counter(), {}, Counter()
    for r in rows:
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
        taken[r.source] += r["size"] * len(r.shards)
        assert len(r.shards) <= 2
    weights = dict(zip(["s0", "s1", "s2", None], (3, 1, 2, 3)))
    expected, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:  # share by weight, fix what is above its limit, and share the rest again
        total = sum(weights[s] for s in free)
        above = {s for s in free if left * weights[s] / total > 2 * sizes[s]}
        if not above:
            expected |= {s: left * weights[s] / total for s in free}
            break
        expected |= {s: 2.0 * sizes[s] for s in above}
        left, free = left - sum(2 * sizes[s] for s in above), free - above
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 150 for s in sizes)
    assert mixing.mix_documents(corpus).columns == corpus.columns
    assert mixing.plan_mix(corpus.limit(0)).count() == 0


def test_quotas_are_dealt_whole(spark):
    quotas = spark.createDataFrame([("a", 100), ("b", 7), (None, 1), ("c", 0)], "source string, draws long")
    rows = mixing.shard_quotas(quotas, depth=3).collect()
    draws = sorted((r.source or "", k) for r in rows for k in range(r.first, r.last + 1))
    assert draws == sorted([("a", k) for k in range(1, 101)] + [("b", k) for k in range(1, 8)] + [("", 1)])
    shards = Counter()
    for r in rows:
        shards[r.shard] += r.last - r.first + 1
    assert max(shards.values()) - min(shards.values()) <= 1


def test_each_text_meets_the_next(spark):
    rows = [(i, f"t{i}") for i in range(0, 300, 3)] + [(None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = neighbours.map_with_next(frame, lambda own, following: (own, following), "own string, following string")
    order = [f"t{i}" for i in range(297, -1, -3)] + [""]
    assert {(r.own, r.following) for r in pairs.collect()} == set(zip(order, order[1:] + order[:1]))
    assert neighbours.map_with_next(frame.limit(0), lambda a, b: (a,), "a string").count() == 0
