"""Every stage of the corpus pipeline on small made-up documents with odd rows and extra columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from agrispark.session import materialize

#: Names that operators use for columns of their own.
CLASHING = ["key", "shards", "draw_key", "score", "kept_text", "group_id", "words", "__text"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    pools = {"en": ["the", "rain", "falls", "on", "green", "hills", "while", "sheep", "graze"],
             "de": ["der", "Regen", "fällt", "auf", "grüne", "Hügel", "während", "Schafe", "grasen"]}

    def text(lang, n):
        return " ".join(f"{w}{rng.choice(['', 's', 'e', 'n'])}" for w in rng.choices(pools[lang], k=n))

    passage = text("en", 60)
    rows = [(i, text(lang, 50), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, rows[0][1], "en", "s1"), (101, f"{rows[2][1]} more", None, "s1"),
             (102, f"{passage} {text('en', 80)}", "en", "s2"), (103, f"{text('en', 90)} {passage}", "en", None),
             (104, None, "en", "s0"), (105, "", None, "s0"), (106, "12 34 -- 56", "en", "s0"), (None, text("de", 40), "de", "s1")]
    rows += [rows[5]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.withColumn("n_chars", F.length("text").cast("long")).withColumns(
        {name: F.lit(name) for name in CLASHING}).cache()


def _stages(spark, docs) -> dict:
    found = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""), name)
        found[name] = docs
    return found


def test_each_stage_does_its_part(spark, docs):
    found = _stages(spark, docs)
    for table in found.values():
        assert table.columns == docs.columns
        assert table.select(*CLASHING).distinct().collect() == [tuple(CLASHING)]
    ids = {name: {r.doc_id for r in table.collect()} for name, table in found.items()}
    every = {r.doc_id for r in docs.collect()}
    assert ids["language"] == every - {104, 105, 106}
    assert ids["near_duplicates"] == ids["language"] - {100, 101}
    assert found["near_duplicates"].count() == len(ids["near_duplicates"])
    words = {r.doc_id: len(r.text.split()) for r in found["repeated_passages"].collect()}
    assert words[102] == 80 and words[103] == 90 and words[1] == 50
    assert ids["source_mix"] <= ids["repeated_passages"]


def test_documents_without_languages_stay(spark, docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, bare, "").count() == docs.count()
    assert _stages(spark, docs.limit(0))["source_mix"].count() == 0
