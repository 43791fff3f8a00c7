"""Operators that treat each text on its own, against brute force, round trips and known labels."""

from __future__ import annotations

import itertools
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from agrispark.llm import archives, batches, bpe, fingerprint, language, licenses, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b  c\td", "é\x0bü\x1cz", "x" * 5000, "one two " * 3000,
             "same line\nsame line\n\nsame line", "the cat sat the cat sat", "# * $ a|b", "123 45"]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd texts with nulls and repeats, and a column whose name clashes with results."""
    rows = [(i, t, i) for i, t in enumerate(ODD_TEXTS)] + [(0, None, 0), (4, "a", 4), (None, "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score long")


def test_words_match_the_pattern():
    column = pa.array(ODD_TEXTS)
    texts = batches.texts_of(column)
    words = batches.words_of(texts)
    found = [texts.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
    expected = [WORD.findall(t or "") for t in ODD_TEXTS]
    assert words.counts().tolist() == [len(w) for w in expected]
    assert found == [w for ws in expected for w in ws]
    codes = dict(zip(found, batches.word_hashes(texts, words).tolist()))
    assert len(set(codes.values())) == len(codes)


def test_tree_encoding_equals_whole_encoding():
    encoder = bpe.TreeEncoder(bpe.read_ranks(), leaf_chars=3)
    rng = random.Random(3)
    for _ in range(2000):
        text = "".join(rng.choices(" \n\t'sreltvdmé中1!\x1c\x85ñA,", k=rng.randint(0, 60)))
        ids = encoder.encode(text)
        assert ids == encoder._leaf.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_tokens_of_odd_rows_decode_to_their_texts(odd_rows):
    ranks = bpe.read_ranks()
    rows = bpe.decode_tokens(bpe.encode_texts(odd_rows, ranks), ranks).collect()
    assert len(rows) == odd_rows.count()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert bpe.encode_texts(odd_rows.limit(0), ranks).count() == 0


def test_quality_counts_match_brute_force(odd_rows):
    def brute(text):
        words, seen, lines, covered = WORD.findall(text), set(), 0, set()
        triples = Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            if triples[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        for line in text.split("\n"):
            if WORD.search(line):
                lines += line in seen
                seen.add(line)
        return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), lines, len(covered))

    references = quality.learn_references(odd_rows.selectExpr("*", "'en' lang"))
    for r in quality.judge_quality(odd_rows, references).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(r.text or "")
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    nothing = quality.learn_references(odd_rows.selectExpr("*", "cast(null as string) lang"))
    assert quality.judge_quality(odd_rows, nothing).where("word_distance is not null").count() == 0


def test_divergence_rejects_text_unlike_its_language(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choices(["the", "of", "and", "river", "stone", "walks", "to"], k=200)) for _ in range(20)]
    docs = spark.createDataFrame([(t, "en") for t in plain], "text string, lang string")
    odd = " ".join(f"{w}***$$" for w in rng.choices([f"w{i}" for i in range(300)], k=200))
    judged = quality.judge_quality(docs.union(spark.createDataFrame([(odd, "en")], docs.schema)),
                                   quality.learn_references(docs)).collect()
    assert {r.text: r.kept for r in judged}[odd] is False
    assert all(r.kept or r.base_failed for r in judged if r.text != odd)


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(2)
    for _ in range(100):
        first = np.concatenate([[0], np.cumsum(rng.integers(0, 5, 3))])
        scores = rng.normal(0, 3, (first[-1], 3))
        path = language.best_paths(scores, first, 2.0)
        for a, b in zip(first, first[1:]):
            def value(p):
                return sum(scores[a + i, x] for i, x in enumerate(p)) - 2.0 * sum(x != y for x, y in zip(p, p[1:]))
            best = max(map(value, itertools.product(range(3), repeat=b - a)))
            assert value(path[a:b]) == pytest.approx(best)


def test_languages_of_held_out_and_odd_texts(spark, small_dir, odd_rows):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 5 != 0"))
    rows = language.identify_languages(docs.where("doc_id % 5 = 0"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95
    for r in language.identify_languages(odd_rows, model).collect():
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred != "und") == lettered and 0 <= r.score <= 1
    mixed = next(r.text for r in rows if r.lang == "en" and len(r.text) > 500) + " " + next(
        r.text for r in rows if r.lang == "de" and len(r.text) > 500)
    spans = language.identify_languages(spark.createDataFrame([(mixed,)], "text string"), model).first().lang_spans
    assert [s.lang for s in spans][0] == "en" and [s.lang for s in spans][-1] == "de"


def test_license_phrases_and_expressions(odd_rows):
    notices = licenses.notice_automaton()
    text = b"Under the MIT License; CC BY-NC. GNU General Public License\nSPDX-License-Identifier: (Apache-2.0 OR BSD)"
    n_words, starts, base, labels, score = licenses.scan_text(text, notices)
    assert (n_words, starts, base) == (19, [2, 4, 7], ["cc-by", "gpl", "mit"])
    assert labels == ["apache", "bsd", "cc-by", "cc-by-nc", "gpl", "mit"] and score == 1.0
    assert licenses.parse_expression("MIT and (GPL-2.0 with Classpath-exception or") == (["gpl", "mit"], False)
    assert licenses.parse_expression("GPL-2.0 with Classpath-exception-2.0") == (["gpl"], True)
    assert licenses.scan_licenses(odd_rows).where("size(labels) > 0").count() == 0


def test_fingerprints_follow_edits(odd_rows):
    rng = random.Random(4)
    one, other = (" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(400)) for _ in range(2))
    edited = one[:-600] + other[:600]
    code = fingerprint.digest(one.encode())
    assert fingerprint.likeness(code, code) == 1
    assert fingerprint.likeness(code, fingerprint.digest(edited.encode())) > fingerprint.likeness(
        code, fingerprint.digest(other.encode()))
    rows = fingerprint.fingerprint_texts(odd_rows).collect()
    assert len({(r.text or "", r.fingerprint) for r in rows}) == len({r.text or "" for r in rows})


def test_disguised_words_are_restored_and_scored(spark):
    # All texts are made up for this test; the insult stands for any toxic word.
    rng = random.Random(6)
    vocabulary = ["field", "water", "stone", "plain", "river", "cloud", "grain", "idle"]
    plain = [" ".join(rng.choices(vocabulary, k=30)) for _ in range(200)]
    rows = [(i, f"{t} idiot {t}" if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert "idiot" in model.words
    tests = ["an 1d10t here", "an i d i o t here", "an idiooooot", "clear water", "", None]
    scored = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in tests], "text string"), model).collect()
    assert [r.toxicity >= 0.5 for r in scored] == [True, True, True, False, False, False]


def test_stems_with_varying_endings_are_learned(spark):
    # All texts are made up for this test; the invented stem stands for any toxic one.
    rng = random.Random(9)

    def text(toxic):
        words = rng.choices(["field", "water", "stone", "plain", "river", "cloud"], k=60)
        endings = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3)]
        return " ".join([*words, *(f"grömel{e}" if toxic else e for e in endings)])

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(text(i % 2), i % 2) for i in range(20)], "text string, toxic int")
    scored = toxicity.score_toxicity(new, model).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    assert all(("gröm*" in r.toxic_words) == bool(r.toxic) for r in scored)


def test_archives_return_every_page(spark):
    long = "<p>ä" + "x" * 200
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None),
             (6, "u", ""), (0, "u", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in archives.read_packages(archives.write_packages(frame)).collect()}
    assert set(rows) == {p[0] for p in pages}
    for page_id, _, html in pages:
        row = rows[page_id]
        assert row.refers_to == (0 if html == long and page_id else None)
        assert row.payload_bytes == len((html or "").encode())
        assert row.payload is None if row.refers_to == 0 else bytes(row.payload) == (html or "").encode()
    assert archives.read_packages(archives.write_packages(frame.limit(0))).count() == 0


def test_zip64_directory_is_read():
    raw = archives._package([archives.make_record(7, "u", b"hello", "d", None)])
    end = raw.rfind(b"PK\x05\x06")
    count, size, start = struct.unpack_from("<HLL", raw, end + 10)
    wide = struct.pack("<4sQ2H2L4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, count, count, size, start)
    locator = struct.pack("<4sLQL", b"PK\x06\x07", 0, end, 1)
    last = struct.pack("<4s4H2LH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    wide_raw = raw[:end] + wide + locator + last
    reader = archives.PackageReader(len(wide_raw), lambda at, n: wide_raw[at:at + n])
    assert [r["payload"] for r in reader.records()] == [b"hello"]
