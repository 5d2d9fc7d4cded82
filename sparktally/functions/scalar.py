"""Column expressions shared by the operators. All run inside the JVM (whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a Java regex class: space, tab, LF, CR, FF and VT.
ASCII_WS = "[ \\t\\n\\r\\f\\x0B]"
# An integer: optional sign and ASCII digits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent. Special words such as nan or inf do not match.
DECIMAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_counted(value) -> Column:
    """True when a double is neither NULL nor NaN, the rows statistics count."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def trim_ascii(text) -> Column:
    """Removes leading and trailing ASCII white space (not other Unicode spaces)."""
    return F.regexp_replace(_col(text), f"^{ASCII_WS}+|{ASCII_WS}+$", "")


def split_ascii_ws(text) -> Column:
    """Trims a line and splits it on runs of ASCII white space; a blank line gives ['']."""
    return F.split(trim_ascii(text), f"{ASCII_WS}+")


def parse_bigint(text) -> Column:
    """An integer field as BIGINT; NULL when it is not sign-and-digits or is out of range."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_finite_double(text) -> Column:
    """A decimal field as a finite DOUBLE; NULL for junk, nan, inf and overflow."""
    t = _col(text)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & d.isNotNull() & (F.abs(d) < F.lit(float("inf"))), d)


def bin_index(value, bins: int = 10, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Zero-based equal-width bin of a value on [lo, hi].

    bin = floor((v - lo) / width) in double arithmetic, so 0.3, 0.6 and 0.7 fall in bins 2, 5
    and 6 on [0, 1]; values below lo go to the first bin and values at or above hi to the last.
    NULL and NaN give NULL.
    """
    if bins < 1 or not lo < hi:
        raise ValueError("need bins >= 1 and lo < hi")
    v = _col(value)
    width = (hi - lo) / bins
    raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    return (F.when(~is_counted(v), F.lit(None).cast("int"))
            .when(v < F.lit(lo), F.lit(0))
            .when(v >= F.lit(hi), F.lit(bins - 1))
            .otherwise(F.least(raw, F.lit(bins - 1))))


def decimal_digit(value) -> Column:
    """Second decimal digit: floor((v * 100) mod 10) with a non-negative modulus.

    0.29 gives 8 (0.29 * 100 is 28.999...), -0.123 gives 7. NULL and NaN give NULL.
    """
    v = _col(value)
    return F.when(is_counted(v), F.floor(F.pmod(v * F.lit(100.0), F.lit(10.0))).cast("int"))


def hit(x, y, radius: float = 1.0, inclusive: bool = True) -> Column:
    """True when (x, y) lies inside the circle of the radius (on it too when inclusive)."""
    d2 = _col(x) * _col(x) + _col(y) * _col(y)
    r2 = F.lit(radius * radius)
    return d2 <= r2 if inclusive else d2 < r2


def format_fixed6(value) -> Column:
    """A double in fixed notation with exactly six decimals, no grouping and no exponent."""
    return F.format_string("%.6f", _col(value))
