"""Ranks inside groups that may be very large.

A window partitioned by a hot key (say, a date on which every club is rated, or one match and
bookmaker with a flood of quotes) sorts that whole group in one task. ``skew_safe_rank`` splits each group into value buckets: bucket sizes are
counted (a small aggregate), a running total over buckets gives each bucket's offset, and the
rank inside a bucket comes from a window partitioned by (group, bucket). The result equals
``rank()`` over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def skew_safe_rank(df: DataFrame, group: Sequence[str], value: str, out: str = "rank",
                   descending: bool = True, bucket_width: float = 10.0) -> DataFrame:
    """Add ``out``: rank of ``value`` within ``group`` (ties share a rank, the next skips); null values rank last."""
    g = list(group)
    v = F.col(value)
    bucket = F.floor(v / F.lit(bucket_width))
    signed = -bucket if descending else bucket
    b = df.withColumn("__bucket", F.coalesce(signed.cast("double"), F.lit(float("inf"))))
    sizes = b.groupBy(*g, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(c).alias(f"__o_{c}") for c in g], F.col("__bucket").alias("__o_bucket"),
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    inner = Window.partitionBy(*g, "__bucket").orderBy(order)
    # Null group values are a group of their own, so the join back is null-safe.
    cond = [b[c].eqNullSafe(offsets[f"__o_{c}"]) for c in g] + [b["__bucket"] == offsets["__o_bucket"]]
    ranked = b.join(offsets, cond).withColumn(out, (F.col("__offset") + F.rank().over(inner)).cast("int"))
    return ranked.drop("__bucket", "__offset", "__o_bucket", *[f"__o_{c}" for c in g])


def skew_safe_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[str | F.Column], bucket: F.Column,
                       carry: Sequence[str], seq: str = "seq") -> DataFrame:
    """Position in each key's order, and neighbouring values, without sorting a whole key in one task.

    ``bucket`` must not decrease along ``order`` within a key (for example the day of the first
    order column; nulls come first). Rows are numbered and compared inside (key, bucket) windows; a small summary
    per (key, bucket) (row count, first and last row) gives each bucket its offset and the
    rows across its edges. Adds ``seq`` (from 1) and, for every column ``c`` in ``carry``:
    ``prev_c`` and ``next_c`` (the previous and next row's value, null at the ends) and
    ``first_c`` (the key's first row). Equal to ``row_number``/``lag``/``lead``/``first`` over
    the key ordered by ``order``.
    """
    g = list(keys)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    b = df.withColumn("__b", bucket)
    inner = Window.partitionBy(*g, "__b").orderBy(*order_cols)
    for c in carry:
        b = b.withColumn(f"__lag_{c}", F.lag(c).over(inner)).withColumn(f"__lead_{c}", F.lead(c).over(inner))
    b = b.withColumn("__rn", F.row_number().over(inner))
    row = F.struct(*[F.col(c).alias(c) for c in carry]) if carry else F.lit(None)
    key = F.struct(*order_cols)
    summary = b.groupBy(*g, "__b").agg(
        F.count(F.lit(1)).alias("__n"), F.max_by(row, key).alias("__last"), F.min_by(row, key).alias("__first"))
    over_buckets = Window.partitionBy(*g).orderBy("__b")
    summary = summary.select(
        *[F.col(c).alias(f"__k_{c}") for c in g], F.col("__b").alias("__kb"), "__n",
        F.coalesce(F.sum("__n").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
        F.lag("__last").over(over_buckets).alias("__prev_last"),
        F.lead("__first").over(over_buckets).alias("__next_first"),
        F.first("__first").over(over_buckets.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("__key_first"),
    )
    cond = [b[c].eqNullSafe(summary[f"__k_{c}"]) for c in g] + [b["__b"].eqNullSafe(summary["__kb"])]
    j = b.join(summary, cond)
    out = j.withColumn(seq, (F.col("__off") + F.col("__rn")).cast("int"))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("__rn") == 1, F.col("__prev_last")[c]).otherwise(F.col(f"__lag_{c}")))
        out = out.withColumn(f"next_{c}", F.when(F.col("__rn") == F.col("__n"), F.col("__next_first")[c]).otherwise(F.col(f"__lead_{c}")))
        out = out.withColumn(f"first_{c}", F.col("__key_first")[c])
    drop = ["__b", "__rn", "__n", "__off", "__prev_last", "__next_first", "__key_first", "__last", "__first", "__kb",
            *[f"__k_{c}" for c in g], *[f"__lag_{c}" for c in carry], *[f"__lead_{c}" for c in carry]]
    return out.drop(*[d for d in drop if d in out.columns])
