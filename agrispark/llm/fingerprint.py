"""Document fingerprints: a digest of byte-triple counts, cut at their quartiles.

Triples of neighbouring bytes are hashed into buckets and counted. The digest gives
each bucket the quartile that its count falls in (two bits) and adds the length
on a logarithmic scale, so texts that share most of their content have digests
that differ in few places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from agrispark.llm.batches import map_texts, texts_of

BUCKETS = 512
#: Quartiles apart: what a bucket adds to the difference of two digests.
STEP_COSTS = np.array([0, 1, 2, 6])
#: Difference from which on two digests count as unlike.
MAX_DIFFERENCE = 3 * BUCKETS // 2
#: The length code counts factors of this much.
LENGTH_BASE = 1.25


def digest(raw: bytes) -> str:
    """Fingerprint of a text's bytes: two hex digits of length, then 2 bits for each bucket."""
    length = min(255, round(math.log(len(raw) + 1, LENGTH_BASE)))
    data = np.frombuffer(raw, np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    counts = np.bincount((codes ^ codes >> 15) * np.uint32(2246822519) % BUCKETS, minlength=BUCKETS)
    ordered = np.sort(counts)
    cuts = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = np.searchsorted(cuts, counts, "left").astype(np.uint8).reshape(-1, 4)
    return f"{length:02x}" + (quartile @ np.array([64, 16, 4, 1], np.uint8)).astype(np.uint8).tobytes().hex()


def _unpack(code: str) -> tuple[int, np.ndarray]:
    body = np.frombuffer(bytes.fromhex(code[2:]), np.uint8)
    return int(code[:2], 16), (body[:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).ravel().astype(int)


def likeness(one: str, other: str) -> float:
    """From 1 (equal digests) down to 0 (a difference of MAX_DIFFERENCE or more)."""
    (length, body), (other_length, other_body) = _unpack(one), _unpack(other)
    apart = abs(length - other_length)
    difference = STEP_COSTS[np.abs(body - other_body)].sum() + (apart if apart <= 1 else 6 * apart)
    return 1.0 - min(int(difference), MAX_DIFFERENCE) / MAX_DIFFERENCE


def fingerprint_texts(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Append ``fingerprint``, the digest of each whole text.

    Equal texts have equal fingerprints, in any row and run; a null text has
    that of an empty one. A column already named ``fingerprint`` is replaced.
    """

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array([digest(raw) for raw in texts_of(column)], pa.string())}

    return map_texts(docs, compute, "fingerprint string", text, keep)
