"""Whole texts in Arrow batches: mapping them to new columns, and their words as arrays.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. UTF-8 never uses those bytes inside a character,
so cutting bytes gives the same words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that one step of array work covers; a longer text is a step of its own.
STEP_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII letters in lower case, other ASCII characters as spaces.
_LETTERS = np.frombuffer(
    bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower(), np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Texts:
    """Consecutive texts as one byte array; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def raw(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()

    def __iter__(self) -> Iterator[bytes]:
        return (self.raw(i) for i in range(len(self)))


@dataclass
class Words:
    """The words of consecutive texts: byte spans, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def once(make: Callable) -> Callable:
    """A function that calls ``make`` when first needed, in each task, and keeps the result."""
    held: list = []

    def get():
        if not held:
            held.append(make())
        return held[0]

    return get


def texts_of(column: pa.Array) -> Texts:
    """View an Arrow string column as bytes; a null text counts as empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(flat[bounds[0]:bounds[-1]], bounds - bounds[0])


def steps(column: pa.Array, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a column into row ranges of about ``size`` bytes of text each."""
    bounds, at = texts_of(column).bounds, 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield at, end
        at = end


def words_of(texts: Texts) -> Words:
    """Find every word of every text."""
    solid = ~_SPACE[texts.data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = texts.bounds[(texts.bounds > 0) & (texts.bounds < len(solid))]
    opens[inner] |= solid[inner]
    closes[inner - 1] |= solid[inner - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.bounds))


def _powers(base: np.uint64, length: int) -> np.ndarray:
    out = np.full(length, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (the finaliser of SplitMix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of a code sequence; equal spans get equal hashes anywhere."""
    inverse = _powers(_ODD_INVERSE, len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_ODD, len(codes)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: Texts, words: Words) -> np.ndarray:
    return span_hashes(_BYTE_CODES[texts.data], words.starts, words.ends)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions of the words at which a window of ``size`` words of one text starts."""
    inside = np.maximum(words.counts() - size + 1, 0)
    offset = np.repeat(words.first[:-1] - (np.cumsum(inside) - inside), inside)
    return np.arange(int(inside.sum())) + offset


def letter_texts(texts: Texts) -> Texts:
    """The same texts in lower case (A-Z only), with a space for all ASCII but letters."""
    return Texts(_LETTERS[texts.data], texts.bounds)


def unused_name(name: str, taken: Iterable[str]) -> str:
    """The name, made longer until no other column has it, in any case of letters."""
    held = {other.lower() for other in taken}
    while name.lower() in held:
        name += "_"
    return name


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], dict[str, pa.Array]],
              fields: str, text: str = "text", keep: list[str] | None = None,
              step_bytes: int = STEP_BYTES) -> DataFrame:
    """Append columns that ``compute`` derives from whole texts, batch by batch.

    ``keep`` names the columns to return beside the new ones (all, if not
    given); only these and the text reach Python. Where a kept column has the
    name of a new one, the new one takes its place.
    """
    new = T.StructType.fromDDL(fields)
    names = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    kept = docs.select(*names)
    if text in names and docs.schema[text].dataType == T.StringType():
        source, place = kept, names.index(text)
    else:
        source = docs.select(*names, docs[text].cast("string").alias(unused_name("text", names)))
        place = len(names)
    added = new.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(place)
            for at, end in steps(column, step_bytes):
                made = compute(column.slice(at, end - at))
                part = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(names))), *(made[n] for n in added)],
                    names=[*names, *added])

    return source.mapInArrow(run, T.StructType([*kept.schema.fields, *new.fields]))
