"""Column-level functions: bins, digits, field parsing, predicates and formatting."""

from sparktally.functions.scalar import (
    bin_index,
    decimal_digit,
    format_fixed6,
    hit,
    is_counted,
    parse_bigint,
    parse_finite_double,
    split_ascii_ws,
    trim_ascii,
)

__all__ = [
    "bin_index",
    "decimal_digit",
    "format_fixed6",
    "hit",
    "is_counted",
    "parse_bigint",
    "parse_finite_double",
    "split_ascii_ws",
    "trim_ascii",
]
