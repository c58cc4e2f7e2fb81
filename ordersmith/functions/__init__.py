"""Column expressions shared by the operators."""

from ordersmith.functions.parse import (
    MONEY,
    month_of,
    parse_amount,
    parse_count,
    parse_local_time,
    time_offset_minutes,
)
from ordersmith.functions.text import fold_case_accents, is_ten_digits, null_if_token, strip_unicode

__all__ = [
    "MONEY",
    "fold_case_accents",
    "is_ten_digits",
    "month_of",
    "null_if_token",
    "parse_amount",
    "parse_count",
    "parse_local_time",
    "strip_unicode",
    "time_offset_minutes",
]
