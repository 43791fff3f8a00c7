"""The search for benchmark items in documents, against brute force on small rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from agrispark.llm import contamination, queries
from agrispark.session import materialize

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text: str | None, items: list[tuple]) -> tuple:
    own, hit, found = _words(text), set(), set()
    for item, item_text in items:
        terms = _words(item_text)
        width = min(10, len(terms))
        windows = {tuple(terms[i:i + width]) for i in range(len(terms) - width + 1)} if terms else set()
        for i in range(len(own)):
            if tuple(own[i:i + width]) in windows:
                hit.update(range(i, i + width))
                found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.fixture(scope="module")
def tables(spark):
    """Documents with whole, partial and changed items, copies, nulls and clashing columns."""
    rng = random.Random(3)

    def text(n: int) -> str:
        return " ".join(rng.choices(["the", "of", "Ärger", "and", "x1", "Blue", "sky", "rain"], k=n))

    items = [(i, text(n)) for i, n in enumerate([40, 25, 10, 12, 9, 3])]
    items += [(6, None), (7, ""), (8, "..."), (8, items[1][1]), (None, text(15))]
    texts = [None, "", "-- !", items[0][1], items[0][1], f"{text(30)}, {items[1][1].upper()}! {text(5)}",
             " ".join(items[0][1].split()[5:14]), f"{items[2][1]}\n{items[3][1]}", items[4][1], text(4000)]
    texts += [text(rng.randint(1, 60)) for _ in range(40)]
    changed = items[0][1].split()[:10]
    changed[4] = "other"
    texts.append(" ".join(changed))
    docs = [(i, t, i, "k") for i, t in enumerate(texts)] + [(3, texts[3], 3, "k"), (None, texts[3], 3, "k")]
    return (docs, items, spark.createDataFrame(docs, "doc_id long, text string, segment long, terms string"),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("block_words", [1_000_000, 48])
def test_matches_equal_brute_force(tables, monkeypatch, block_words):
    """Whether the items are searched for at once or in blocks of a few pieces."""
    monkeypatch.setattr(contamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(contamination, "STEP_PLACES", 100)
    docs, items, docs_table, items_table = tables
    rows = contamination.find_contamination(docs_table, items_table).collect()
    got = sorted((r.doc_id is None, r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows)
    assert got == sorted((d[0] is None, d[0], *_expected(d[1], items)) for d in docs)
    for row in rows:
        covered = {i for s in row.spans for i in range(s.start, s.end)}
        assert len(covered) == row.n_hit and set(row["items"]) <= set(row.near_items)
    changed = [r for r in rows if r.doc_id == 50]
    assert changed[0].near_items.count("0") == 1


def test_empty_tables(tables):
    docs, _, docs_table, items_table = tables
    assert contamination.find_contamination(docs_table.limit(0), items_table).count() == 0
    rows = contamination.find_contamination(docs_table, items_table.limit(0)).collect()
    assert len(rows) == len(docs) and not any(r.n_hit or r["items"] for r in rows)


def test_report_of_stored_tables(spark, tables, tmp_path):
    docs, items, docs_table, items_table = tables
    docs_table.write.parquet(f"{tmp_path}/documents.parquet")
    items_table.write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = queries.contaminated_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id for r in rows if r.contaminated} == {d[0] for d in docs if _expected(d[1], items)[1]}


def test_files_of_the_index_hold_few_segments(tables, monkeypatch):
    """Spark reads a whole file of such wide rows at once, so long files would fill the memory."""
    docs, _, docs_table, items_table = tables
    stored = []

    def store(table, *args):
        stored.append(materialize(table, *args))
        return stored[-1]

    monkeypatch.setattr(contamination, "materialize", store)
    monkeypatch.setattr(contamination, "steps", lambda column: ((i, i + 1) for i in range(len(column))))
    contamination.find_contamination(docs_table.coalesce(1), items_table)
    sizes = [r["count"] for r in stored[0].groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == len(docs) and max(sizes) <= contamination.FILE_SEGMENTS
