"""Column expressions: parsing, calendar keys, ratios and display text."""

from equiframe.functions.calendar import month_key, month_label, month_start, utc_date
from equiframe.functions.numbers import DECIMAL_PATTERN, parse_decimal, parse_digits
from equiframe.functions.ratios import safe_ratio

__all__ = [
    "DECIMAL_PATTERN", "month_key", "month_label", "month_start",
    "parse_decimal", "parse_digits", "safe_ratio", "utc_date",
]
