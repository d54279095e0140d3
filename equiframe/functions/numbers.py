"""Parsing of numbers sent as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point, optional exponent, and
# surrounding whitespace. Anything else (blank, codes such as C or B, NaN, n/a, percent signs,
# thousands separators, accounting parentheses) is unreadable.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def parse_decimal(c: Column | str) -> Column:
    """Text to double; unreadable text and nulls give null.

    A plain cast would accept ``NaN``, ``Infinity`` or ``1d``; the pattern check rejects them first, so
    the cast never fails under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    number = F.regexp_extract(c, DECIMAL_PATTERN, 1)
    return F.when(number != "", number.cast("double"))


def is_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number, false otherwise (also for null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_digits(c: Column | str) -> Column:
    """Identifier made of digits (leading zeros allowed) to bigint; anything else, or a larger one, gives null."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, r"^\s*([0-9]+)\s*$", 1)
    return digits.try_cast("bigint")
