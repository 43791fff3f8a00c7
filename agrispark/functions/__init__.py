"""Column expressions shared by the parsers, cleaners and publishers."""

from agrispark.functions.ids import derived_uuid
from agrispark.functions.numbers import (
    decimal_comma_number,
    decimal_number,
    integer_literal,
    integer_part,
    nan_to_null,
    round_half_even_exact,
)
from agrispark.functions.text import full_match, strip_one_trailing_cr, utf8_text

__all__ = [
    "decimal_comma_number",
    "decimal_number",
    "derived_uuid",
    "full_match",
    "integer_literal",
    "integer_part",
    "nan_to_null",
    "round_half_even_exact",
    "strip_one_trailing_cr",
    "utf8_text",
]
