"""Byte-level BPE over whole texts, encoded as a tree of joined halves.

A text is halved until the pieces are short, the pieces are encoded, and
neighbours are joined on the way up. At a join only a window around the seam is
encoded again. The window grows on either side until it ends where a space or
line feed follows a visible character. No match of the split pattern reaches
across such a place, so the tokens beyond it cannot depend on what lies on the
other side, and the joined tokens equal those of the undivided text.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from agrispark.llm.batches import map_texts, once

#: How these ranks split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 2_000
FIRST_WINDOW = 32

_STABLE = re.compile(r"(?<=\S)[ \n]")


class TreeEncoder:
    """Encodes and decodes one text at a time by the given token ranks."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._leaf = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self._leaf_chars = max(1, leaf_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf_chars:
            return self._leaf.encode_ordinary(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        """Tokens of left + right, encoding again only what the seam can change."""
        tail, head = left[_last_stable(left):], right[:_first_stable(right)]
        kept = len(left_ids) - len(self._leaf.encode_ordinary(tail))
        skipped = len(self._leaf.encode_ordinary(head))
        return left_ids[:kept] + self._leaf.encode_ordinary(tail + head) + right_ids[skipped:]

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the tokens; halves decode on their own, so they are just concatenated."""
        if len(ids) <= self._leaf_chars:
            return self._leaf.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _last_stable(text: str) -> int:
    """Start of the shortest tail that no earlier text can change (0: the whole text)."""
    width = FIRST_WINDOW
    while True:
        start = max(0, len(text) - width)
        found = [m.start() for m in _STABLE.finditer(text, start)]
        if found or not start:
            return found[-1] if found else 0
        width *= 2


def _first_stable(text: str) -> int:
    """End of the shortest head that no later text can change (the length: the whole text)."""
    width = FIRST_WINDOW
    while True:
        found = _STABLE.search(text, 0, width)
        if found or width >= len(text):
            return found.start() if found else len(text)
        width *= 2


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """Append ``token_ids`` (array<int>), the tokens of each whole text.

    A null text has the tokens of an empty one: none. Rows are independent, so
    repeated rows and repeated ids each get their own tokens; a column already
    named ``token_ids`` is replaced. The rank file (its size is that of the
    vocabulary) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    encoder = once(lambda: TreeEncoder(shared.value))

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        made = [np.array(encoder().encode(t or ""), np.int32) for t in column.to_pylist()]
        bounds = np.cumsum([0, *map(len, made)], dtype=np.int32)
        return {"token_ids": pa.ListArray.from_arrays(bounds, np.concatenate(made))}

    return map_texts(docs, compute, "token_ids array<int>", text, keep)


def decode_tokens(tokens: DataFrame, ranks: bytes, ids: str = "token_ids") -> DataFrame:
    """Append ``decoded`` (binary), the bytes that each row's tokens stand for.

    Null or empty token lists decode to no bytes. All other columns stay; one
    already named ``decoded`` is replaced.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    source = tokens.drop("decoded")
    names = source.columns
    at = names.index(ids)

    def run(batches):
        encoder = TreeEncoder(shared.value)
        for batch in batches:
            column = batch.column(at)
            lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            decoded = [encoder.decode(values[a:b].tolist()) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=[*names, "decoded"])

    return source.mapInArrow(run, T.StructType(
        [*source.schema.fields, T.StructField("decoded", T.BinaryType())]))
