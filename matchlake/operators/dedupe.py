"""Duplicate removal with an explicit order.

Feeds re-deliver rows: a fixture is scraped before and after kick-off, a quote is re-sent, a
file lands twice. Keeping the first or last row of each key group is ``row_number() = 1`` over
the key. Spark plans that as a ``WindowGroupLimit`` on both sides of the shuffle: each map task
keeps only its best row per key before anything is exchanged, so a key that carries a large
share of the rows is collapsed on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_ROW = "__row"


def remove_duplicates(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    keep: str = "last",
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Keep the first, the last or none of each group of rows equal on ``subset``.

    Nulls in key columns compare equal. ``order_by`` decides first and last; rows tied on it
    should be identical, otherwise any of them may be kept. ``keep="none"`` drops every group
    with more than one row. Without ``subset`` all columns form the key.
    """
    if keep not in ("first", "last", "none"):
        raise ValueError(f"keep must be first, last or none, not {keep!r}")
    cols = df.columns
    keys = list(subset) if subset else list(cols)
    missing = [k for k in keys if k not in cols]
    if missing:
        raise ValueError(f"unknown key columns: {missing}")
    rest = [c for c in cols if c not in keys]
    if not rest:
        if keep == "none":
            return df.groupBy(*keys).count().filter("count = 1").select(*cols)
        return df.dropDuplicates(keys)
    if keep == "none":
        payload = F.struct(*[F.col(c) for c in rest])
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.any_value(payload).alias(_ROW))
        return grouped.filter("__n = 1").select(*keys, f"{_ROW}.*").select(*cols)
    if not order_by:
        raise ValueError("order_by is required to keep the first or last row")
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order = [c.desc_nulls_last() if keep == "last" else c.asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def latest_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One row per key: the last by ``order_by``."""
    return remove_duplicates(df, keys, "last", order_by)


def merge_latest(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key from those with its highest ``order_by``.

    Where several tie, each column takes its greatest value among them; null and NaN count as missing.
    """
    doubles = {f.name for f in df.schema if f.dataType.typeName() in ("double", "float")}
    value = lambda c: F.when(~F.isnan(c), F.col(c)) if c in doubles else F.col(c)
    place = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last()))
    last = df.withColumn("_place", place).where("_place = 1")
    return last.groupBy(*keys).agg(*[F.max(value(c)).alias(c) for c in df.columns if c not in keys])
