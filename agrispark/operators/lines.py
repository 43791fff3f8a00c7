"""From message payloads to typed records.

A message holds many records separated by ``\\n`` with no quoting. The
operators keep the message id and the line position so that every line has a
stable source position (for arrival order and for derived ids).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrispark.functions import (
    decimal_comma_number,
    decimal_number,
    integer_part,
    strip_one_trailing_cr,
    utf8_text,
)


def project_once(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """``df.select(*cols)``, evaluated exactly once per row.

    Filters on parsed fields would otherwise be pushed below the projection
    with the whole parsing expression copied into every condition, which
    multiplies the work and produces generated methods too large for the JIT.
    Emitting the row through ``inline`` of a one-element array keeps those
    filters above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def decode_payload(df: DataFrame, value_col: str = "value", out_col: str = "text") -> DataFrame:
    """Add the UTF-8 text of a binary payload column."""
    return df.withColumn(out_col, utf8_text(value_col))


def explode_lines(df: DataFrame, text_col: str = "text", keep: Sequence[str] = ("msg_id",),
                  line_col: str = "line", pos_col: str = "line_pos") -> DataFrame:
    """One row per ``\\n``-separated line, blank lines included.

    ``pos_col`` is the 0-based line position in its message; one trailing
    ``\\r`` of each line is removed, so CRLF input parses like LF input.
    """
    exploded = df.select(*keep, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias(pos_col, "_raw"))
    return exploded.select(*keep, F.col(pos_col).cast("int").alias(pos_col),
                           strip_one_trailing_cr("_raw").alias(line_col))


def message_lines(df: DataFrame, keep: Sequence[str] = ("msg_id",), value_col: str = "value") -> DataFrame:
    """Decode binary messages and explode them into lines (``line_pos``, ``line``)."""
    decoded = df.select(*keep, utf8_text(value_col).alias("_text"))
    return explode_lines(decoded, "_text", keep)


_CONVERTERS = {
    "string": lambda c: c,
    "double": decimal_number,
    "decimal_comma": decimal_comma_number,
    "int": integer_part,
}


def field_expressions(fields_col: Column, fields: Sequence[tuple[str, str]]) -> list[Column]:
    """Typed columns for positional fields of a split line.

    Kinds: ``string`` keeps the text, ``double`` needs a decimal number,
    ``decimal_comma`` first turns ``,`` into ``.``, ``int`` takes the integer
    part. Missing positions give null and extra fields are ignored.
    """
    out = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(fields_col, i)
        out.append(_CONVERTERS[kind](raw).alias(name))
    return out


def parse_delimited(df: DataFrame, fields: Sequence[tuple[str, str]], sep: str,
                    line_col: str = "line", keep: Sequence[str] | None = None) -> DataFrame:
    """Split ``line_col`` on ``sep`` (no quoting) and type the fields by position."""
    keep = [c for c in df.columns if c != line_col] if keep is None else list(keep)
    parts = F.split(F.col(line_col), re.escape(sep), -1)
    return project_once(df, [*[F.col(c) for c in keep], *field_expressions(parts, fields)])
