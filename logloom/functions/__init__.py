"""Column expressions shared by the jobs."""

from logloom.functions.ip import ip_number, is_dotted_digits, is_strict_ipv4
from logloom.functions.numbers import (
    finite_decimal, finite_float, is_decimal_text, is_integer_text, round_half_away_3,
)
from logloom.functions.text import piece, split_fields

__all__ = [
    "split_fields", "piece", "ip_number", "is_dotted_digits", "is_strict_ipv4",
    "finite_decimal", "finite_float", "is_decimal_text", "is_integer_text",
    "round_half_away_3",
]
