"""The soil sample sheet: a folder of ``;``-separated files with a header line.

The sheet arrives as one row per file line (``line_id``, ``file_name``,
``line_no``, ``line``), so parsing keeps each row's line id.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrispark.functions import integer_literal, strip_one_trailing_cr
from agrispark.operators.lines import project_once


def sheet_rows(lines: DataFrame, columns: Sequence[str], integers: Sequence[str], sep: str = ";") -> DataFrame:
    """Typed sheet rows from raw lines.

    Line 0 of every file (the header) and blank lines are skipped; one
    trailing ``\\r`` is removed; white space right after a separator is
    skipped; missing or empty fields are null and extra fields are ignored.
    ``integers`` become int when they are whole numbers (else null); the other
    fields stay text exactly as written.
    """
    text = strip_one_trailing_cr("line")
    body = lines.where(F.col("line_no") != 0).select("line_id", text.alias("_line")) \
        .where(F.trim(F.col("_line"), F.lit(" \t")) != "")
    # A one-character separator takes Java's non-regex split path.
    parts = F.split(F.col("_line"), re.escape(sep), -1)
    out = []
    for i, c in enumerate(columns):
        raw = F.get(parts, i)
        if i > 0:
            raw = F.ltrim(raw, F.lit(" \t"))
        out.append((integer_literal(raw) if c in integers else F.nullif(raw, F.lit(""))).alias(c))
    return project_once(body, [F.col("line_id"), *out])


def write_delimited(df: DataFrame, path: str, sep: str = ";", order_by: Sequence[str] = ()) -> str:
    """Write rows as ``sep``-separated text files with a header and no index column.

    Values keep their outer spaces. ``path`` must not exist yet; existing data is
    never replaced.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.option("header", True).option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_delimited(spark: SparkSession, path: str, sep: str = ";", schema=None) -> DataFrame:
    """Read delimited files with a header line, skipping spaces after each separator.

    Types are inferred only when no ``schema`` is given (inference reads the
    data an extra time). Decimal-comma columns stay text; convert them with
    :func:`agrispark.functions.decimal_comma_number`.
    """
    reader = (spark.read.option("header", True).option("sep", sep)
              .option("ignoreLeadingWhiteSpace", True))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
