"""Column expressions against plain-Python references, including odd inputs."""

from __future__ import annotations

import random
import re
import uuid
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from agrispark.functions import (
    decimal_comma_number,
    decimal_number,
    derived_uuid,
    full_match,
    integer_literal,
    integer_part,
    round_half_even_exact,
    strip_one_trailing_cr,
)

TEXTS = ["12", " 12 ", "12.5", "-3.9", "+4", ".5", "5.", "1e3", "1.5E-2", "1.5d", "NaN", "Infinity",
         "x", "NA", "", "  ", "12,5", "1 2", "-", "?", "n/a", "00012", "-0.5", "99999999999"]


def py_decimal(t):
    if t is None or not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", t):
        return None
    return float(t)


def py_integer_part(t):
    m = t is not None and re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def test_number_parsers_match_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS] + [(None,)], "t string")
    rows = df.select("t", decimal_number("t").alias("d"), integer_part("t").alias("i"),
                     decimal_comma_number("t").alias("c"), integer_literal("t").alias("w")).collect()
    for r in rows:
        assert r["d"] == py_decimal(r["t"]), r
        assert r["i"] == py_integer_part(r["t"]), r
        assert r["c"] == py_decimal(None if r["t"] is None else r["t"].replace(",", ".")), r
        whole = r["t"] is not None and re.fullmatch(r"\s*[+-]?\d+\s*", r["t"])
        assert r["w"] == (py_integer_part(r["t"]) if whole else None), r


def test_exact_rounding_matches_decimal(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 0.375, 1.005, 12.335, 12.345, -2.675, -0.125, 0.0, -0.0, 1e-9, 123456.785,
              37.80427673725352, 150.0, 10.005, 80.015, None]
    values += [round(rng.uniform(10, 150), rng.choice([3, 4, 12])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_half_even_exact("x", 2).alias("r")).collect()
    for row in got:
        if row["x"] is None:
            assert row["r"] is None
            continue
        expected = float(Decimal(row["x"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert row["r"] == expected, (row["x"], row["r"], expected)


def test_derived_uuid_is_stable_unique_and_well_formed(spark):
    df = spark.range(5000).select(F.col("id").alias("msg_id"), (F.col("id") % 7).cast("int").alias("pos"))
    ids = [r[0] for r in df.select(derived_uuid("msg_id", "pos")).collect()]
    again = [r[0] for r in df.repartition(3).orderBy("msg_id").select(derived_uuid("msg_id", "pos")).collect()]
    assert len(set(ids)) == len(ids)
    assert sorted(ids) == sorted(again)
    for u in ids[:50]:
        assert uuid.UUID(u).version == 3


def test_line_helpers(spark):
    df = spark.createDataFrame([("a\r",), ("a\r\r",), ("a",), ("F12",), ("F12\r",), ("f12",), (" F1",)], "s string")
    rows = df.select(strip_one_trailing_cr("s").alias("t"), full_match("s", "F[0-9]+").alias("m")).collect()
    assert [r["t"] for r in rows] == ["a", "a\r", "a", "F12", "F12", "f12", " F1"]
    assert [r["m"] for r in rows] == [False, False, False, True, False, False, False]
