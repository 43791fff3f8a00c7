"""One function per corpus job: (spark, data folder) -> DataFrame.

The folder holds the tables as ``<name>.parquet``. Each function runs one
operator over its whole table and condenses what the operator returns (texts,
token ids, spans, files) to one row per document or page.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.llm import (
    archives, bpe, contamination, fingerprint, language, licenses, mixing, near_duplicates, neighbours, quality,
    substrings, toxicity,
)
from agrispark.session import materialize


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    plan = mixing.plan_mix(read(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.size("shards") * F.col("size")).cast("long").alias("taken"), "shards")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count, and digests of its tokens and of what they decode to."""
    ranks = bpe.read_ranks()
    tokens = bpe.encode_texts(read(spark, data_dir, "documents"), ranks, keep=["doc_id"])
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.decode_tokens(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document; near duplicates and copies share one."""
    return near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels that aren't held out."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of each document and whether it is worth keeping."""
    docs = read(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.learn_references(docs), keep=["doc_id"])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a web archive of all pages holds of each, after writing and reading it."""
    packages = materialize(archives.write_packages(read(spark, data_dir, "pages")), "web-archive",
                           archives.FILE_PACKAGES)
    return archives.read_packages(packages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by a model of the documents that aren't held out."""
    docs = read(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of each document: how many, where, and which licenses they name."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("notice_words").cast("long").alias("n_base"),
        F.array_min("notice_words").alias("first_word"), F.array_max("notice_words").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score")


def _edited_likeness(own: str, following: str) -> tuple:
    """How an edit of a text's last third, and the following text, compare to the text."""
    moved = len(own) // 3
    edited = (own[:len(own) - moved] + following[:moved]).encode()
    code, edited_code = fingerprint.digest(own.encode()), fingerprint.digest(edited)
    return (len(own), hashlib.sha256(edited).hexdigest(), code, edited_code,
            fingerprint.likeness(code, edited_code),
            fingerprint.likeness(code, fingerprint.digest(following.encode())))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document once passages that repeat in the corpus are gone."""
    return substrings.remove_repeats(read(spark, data_dir, "documents"), keep=["doc_id"]).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document before and after an edit, and how alike they are."""
    return neighbours.map_with_next(
        read(spark, data_dir, "documents"), _edited_likeness,
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = contamination.find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
