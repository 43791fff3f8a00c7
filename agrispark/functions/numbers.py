"""Lenient, ANSI-safe number parsing and exact decimal rounding.

Feeds carry hand-typed text: headers in numeric positions, ``x`` or ``NA``
for missing readings, decimal commas, fractional counts. Every parser here
returns null instead of failing, and accepts only plain decimal notation (no
``1.5d`` suffixes, ``NaN`` or ``Infinity`` words that a raw cast would take).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, and white space around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# The integer part of a number written as optional sign, digits, optional fraction.
INTEGER_PART_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"
# A whole number: optional sign and digits only.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number(c) -> Column:
    """Text to double when it is a decimal number, else null.

    Written so that the input expression appears once: the anchored match is
    the whole text or nothing, and the empty string casts to null. Parsers
    stack several such steps, and each repeated reference would double the
    generated code.
    """
    return F.regexp_extract(_col(c), DECIMAL_PATTERN, 0).try_cast("double")


def decimal_comma_number(c) -> Column:
    """Like :func:`decimal_number` after turning every ``,`` into ``.``."""
    return decimal_number(F.translate(_col(c), ",", "."))


def integer_part(c) -> Column:
    """Integer part of ``[sign]digits[.fraction]``, truncated toward zero; else null.

    ``'12.5'`` gives 12 and ``'-3.9'`` gives -3, as a lenient integer cast
    does; values outside the int range give null.
    """
    return F.regexp_extract(_col(c), INTEGER_PART_PATTERN, 1).try_cast("int")


def integer_literal(c) -> Column:
    """Text to int when it is a whole number (no fraction), else null."""
    return F.regexp_extract(_col(c), INTEGER_PATTERN, 0).try_cast("int")


def nan_to_null(c) -> Column:
    """Double column with NaN replaced by null, so aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _split(a: Column):
    # Veltkamp split of a double into two halves of 26 significant bits each.
    t = a * F.lit(134217729.0)
    hi = t - (t - a)
    return hi, a - hi


def round_half_even_exact(c, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals by its exact binary value, ties to even.

    ``bround`` rounds the shortest decimal text of the double, so 2.675 (stored
    as 2.67499999...) would become 2.68 instead of 2.67. The text and the exact
    value can only round differently when the text is itself a tie one digit
    below ``scale``; for those values this expression finds the side of the tie
    ``x`` lies on from an error-free product ``x * 10^(scale+1) = p + err``
    and rounds toward it. Values exactly on a binary tie (such as 0.125) keep
    round-half-even.
    """
    x = _col(c)
    approx = F.bround(x, scale)
    text = x.try_cast("decimal(38,18)")
    shifted = text * F.lit(10 ** (scale + 1))
    is_text_tie = (shifted == F.floor(shifted)) & (F.abs(shifted) % 10 == 5)
    k = shifted.cast("double")
    factor = float(10 ** (scale + 1))
    p = x * F.lit(factor)
    xh, xl = _split(x)
    fh, fl = _split(F.lit(factor))
    err = ((xh * fh - p) + xh * fl + xl * fh) + xl * fl
    side = (p - k) + err
    half_step = F.lit(f"{5 * 10 ** -(scale + 1):.{scale + 1}f}").cast("decimal(38,18)")
    exact = (F.when(side > 0, (text + half_step).cast("double"))
             .when(side < 0, (text - half_step).cast("double"))
             .otherwise(approx))
    return F.when(is_text_tie, exact).otherwise(approx)
