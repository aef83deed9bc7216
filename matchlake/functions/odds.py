"""Odds arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def overround(home: str | Column, draw: str | Column, away: str | Column) -> Column:
    """``1/home + 1/draw + 1/away`` added in that order in doubles; null if any odd is null or 0."""
    h, d, a = _col(home), _col(draw), _col(away)
    one = F.lit(1.0)
    return F.try_divide(one, h) + F.try_divide(one, d) + F.try_divide(one, a)


def nan_to_null(c: str | Column) -> Column:
    """Provider files write missing odds as NaN; treat them as null (NaN > 0 is true in Spark)."""
    col = _col(c)
    return F.when(F.isnan(col), None).otherwise(col)
