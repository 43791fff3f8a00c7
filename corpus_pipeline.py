"""The corpus pipeline: from raw documents to tokens, one written stage after another.

Each stage is a function (spark, docs, data folder) -> DataFrame. What it
returns is written as Parquet and read again as the next stage's documents, so a
lost executor costs at most the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.llm import bpe, language, mixing, near_duplicates, substrings
from agrispark.llm.queries import read
from agrispark.session import materialize

#: Least share of a document's letters in its main language.
MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those with no language for half of their text.

    All stay if no document names its language, since none can be learned then.
    """
    model = language.learn_languages(docs)
    if not model.langs:
        return docs
    # Numbered meanwhile, so that no column gives way to a new one of its name.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    found = language.identify_languages(numbered, model, f"c{docs.columns.index('text')}", numbered.columns)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)
    return found.where(known).select(*numbered.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat anywhere; other texts stay as they are, empty ones go."""
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    place = {name: F.col(f"c{i}") for i, name in enumerate(docs.columns)}
    cut = substrings.remove_repeats(numbered, text=f"c{docs.columns.index('text')}",
                                    doc_id=f"c{docs.columns.index('doc_id')}")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(place["text"])
    changed = place | {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.where("n_removed < n_words").select(*(changed[name].alias(name) for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target weight; a document may come twice or not at all."""
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Append each text's tokens, and whether they decode to the same text."""
    ranks = bpe.read_ranks()
    decoded = bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks)
    return decoded.withColumn(
        "round_trip", F.col("decoded") == F.col("text").cast("binary")).drop("decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
