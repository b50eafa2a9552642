"""Scalar column functions: windows, rounding, keys and display strings."""

from .dates import DEFAULT_AS_OF, in_window, parse_as_of, parse_dayfirst, window_start
from .exprs import (
    brand_code,
    doc_key,
    exact_avg,
    exact_sum,
    format_amount,
    format_count,
    format_signed,
    normalize_header,
    round_up,
    zero_if_null,
)

__all__ = [
    "DEFAULT_AS_OF",
    "brand_code",
    "doc_key",
    "exact_avg",
    "exact_sum",
    "format_amount",
    "format_count",
    "format_signed",
    "in_window",
    "normalize_header",
    "parse_as_of",
    "parse_dayfirst",
    "round_up",
    "window_start",
    "zero_if_null",
]
