"""Typed projection and the row filters of the statistics and estimate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.scalar import hit


def project_typed(df: DataFrame, types: dict[str, str], on_error: str = "fail") -> DataFrame:
    """Keeps the columns of ``types`` and casts each to its type.

    ``on_error``: 'fail' raises on a value that does not convert (ANSI cast), 'null' gives
    NULL for it, 'drop' leaves out rows where a non-NULL value does not convert.
    """
    if on_error not in ("fail", "null", "drop"):
        raise ValueError("on_error must be 'fail', 'null' or 'drop'")
    if on_error == "fail":
        return df.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
    out = df.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()],
                    *[F.col(c).isNotNull().alias(f"_given_{i}") for i, c in enumerate(types)])
    if on_error == "drop":
        for i, c in enumerate(types):
            out = out.where(~F.col(f"_given_{i}") | F.col(c).isNotNull())
    return out.select(*types)


def filter_group(df: DataFrame, group_col: str, group=1) -> DataFrame:
    """Rows whose group equals ``group``, compared as integers (pushed into the scan)."""
    return df.where(F.col(group_col).cast("bigint") == F.lit(int(group)))


def filter_within_radius(df: DataFrame, x: str, y: str, radius: float = 1.0, inclusive: bool = True) -> DataFrame:
    """Rows whose point (x, y) lies inside the circle of ``radius`` (on it too when inclusive)."""
    return df.where(hit(x, y, radius, inclusive))
