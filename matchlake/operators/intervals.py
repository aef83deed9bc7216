"""Which interval was in force at a point in time, for a whole table of points.

Joining on the key alone would compare every point with every interval of its key. Here time is cut into
stretches of equal length: an interval is listed under each stretch that it touches, a point under
its own, and only rows of the same key and stretch meet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stretch(day: Column, days: int) -> Column:
    return F.floor(F.unix_date(day) / F.lit(days))


def interval_in_force(points: DataFrame, key: str, day: str, intervals: DataFrame, start: str, end: str,
                      prefer: Sequence[Column], value: str, out: str, days: int = 64) -> DataFrame:
    """Add ``out`` to ``points``: ``value`` of the interval of the same ``key`` that covers ``day``.

    Both ends of an interval belong to it. Of several, the last by ``prefer`` counts; without any,
    ``out`` is null. Every point is kept, repeated ones too; one with a null key or day gets null. ``days`` is the
    length of a stretch and should be near the usual length of an interval.
    """
    touched = F.explode(F.sequence(_stretch(F.col(start), days), _stretch(F.col(end), days)))
    listed = intervals.where((F.col(start) <= F.col(end)) & F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(start).alias("__start"), F.col(end).alias("__end"), F.col(value).alias("__value"),
        F.struct(*[p.alias(f"p{i}") for i, p in enumerate(prefer)]).alias("__order"), touched.alias("__stretch"))
    wanted = points.select(F.col(key).alias("__k"), F.col(day).alias("__d")).where("__k is not null and __d is not null").distinct()
    met = wanted.join(listed, (F.col("__k") == F.col("__key")) & (_stretch(F.col("__d"), days) == F.col("__stretch"))
                      & (F.col("__start") <= F.col("__d")) & (F.col("__d") <= F.col("__end")))
    found = met.groupBy("__k", "__d").agg(F.max_by("__value", "__order").alias(out))
    return points.join(found, (points[key] == found["__k"]) & (points[day] == found["__d"]), "left").drop("__k", "__d")
