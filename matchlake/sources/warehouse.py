"""Warehouse tables as versioned Parquet folders.

Plain Parquet has no UPDATE or MERGE, so a table is a folder of versions::

    <root>/<table>/v000001/part-*.parquet
    <root>/<table>/v000002/...

The current version is the highest one holding a ``_SUCCESS`` marker (written by Spark when a
write commits), so a failed or interrupted rewrite is never read. Inserts append to the current
version; rewrites (updates, deletes, schema changes) write the next version. Older versions stay
in place for readers that already hold them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from matchlake.session import scratch_path


class Warehouse:
    """A folder of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths ----------------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, table: str) -> list[int]:
        path, fs = self._fs(f"{self.root}/{table}")
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                marker, _ = self._fs(f"{self.root}/{table}/{name}/_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[1:]))
        return sorted(found)

    def version_path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v{version:06d}"

    def current_path(self, table: str) -> str | None:
        versions = self._versions(table)
        return self.version_path(table, versions[-1]) if versions else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    # -- reads ----------------------------------------------------------------------------
    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The current version; an empty frame of ``schema`` if the table does not exist yet."""
        path = self.current_path(table)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {table} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self._load(table, path)

    def _load(self, table: str, path: str) -> DataFrame:
        """Rows under ``path`` with the types they were written with, also where no file holds a row."""
        saved = self._get_text(f"{self.root}/{table}/_schemas/{path.rsplit('/', 1)[-1]}")
        reader = self.spark.read
        return (reader.schema(StructType.fromJson(json.loads(saved))) if saved else reader).parquet(path)

    def _save_schema(self, table: str, path: str, schema: StructType) -> None:
        nullable = StructType([StructField(f.name, f.dataType) for f in schema])
        self._put_text(f"{self.root}/{table}/_schemas/{path.rsplit('/', 1)[-1]}", nullable.json())

    def _get_text(self, path: str) -> str:
        """Content of a small file, empty if it is missing."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return ""
        stream = fs.open(p)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _put_text(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        stream = fs.create(p, True)
        stream.write(bytearray(text.encode()))
        stream.close()

    # -- writes ---------------------------------------------------------------------------
    def create(self, table: str, schema: StructType | str) -> None:
        """Create an empty table if it is missing (``CREATE TABLE IF NOT EXISTS``)."""
        if not self.exists(table):
            self.replace(table, self.spark.createDataFrame([], schema))

    def append(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append rows to the current version (creating version 1 if needed)."""
        path = self.current_path(table)
        if path is None:
            path = self.version_path(table, 1)
            self._save_schema(table, path, df.schema)
        _gathered(df, partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the next version; it becomes current once the write has committed.

        ``df`` may read the current version: the new version goes to a different folder.
        """
        versions = self._versions(table)
        path = self.version_path(table, (versions[-1] + 1) if versions else 1)
        self._save_schema(table, path, df.schema)
        _gathered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)

    def insert_new(self, table: str, df: DataFrame, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
        """Append the rows whose key is not stored yet (null keys compare equal); returns those rows.

        Of a partitioned table whose partition columns are keys, only the partitions that ``df`` touches are read.

        The new rows are written to a staging folder first, so the count and the append read the
        same rows even if the input is not deterministic.
        """
        keys = list(keys)
        if self.exists(table):
            stored = self.read(table)
            if partition_by and set(partition_by) <= set(keys):
                stored = touched_partitions(stored, df, list(partition_by))
            stored = stored.select(*keys).distinct()
            cond = [df[k].eqNullSafe(stored[k]) for k in keys]
            new = df.join(stored, cond, "left_anti")
        else:
            new = df
        staging = scratch_path(self.spark, f"staging-{table}")
        new.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        if not self.exists(table) or not staged.isEmpty():
            self.append(table, staged, partition_by)
        return staged


def _gathered(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Rows dealt out by partition, so that a partition is written as few files and not as one by every task."""
    if not parts:
        return df
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *[F.col(c) for c in parts])
    return df.repartition(*parts)  # batches of a stream with state run without adaptive execution, which ignores that hint


def merge_changes(wh: "Warehouse", table: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  partition_by: Sequence[str], replaces: Column | None = None) -> DataFrame:
    """Store the rows of ``df`` that are new or replace a stored one, and return them.

    ``df`` has one row per key (null keys compare equal). A row replaces the stored one with its key
    if it comes after it by ``order_by``; ``replaces`` narrows that by a condition on ``stored``, a
    struct of the stored row's ``order_by`` columns. Column ``change`` of the result says
    ``inserted`` or ``updated``. Only partitions that ``df`` touches are read, and only those with a
    change are rewritten, so a repeated load writes nothing.
    """
    parts = list(partition_by)
    known = wh.exists(table)
    if known:
        finish_merge(wh, table, parts)
        held = touched_partitions(wh.read(table), df, parts).select(
            *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.struct(*order_by).alias("stored"))
        same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
        later = F.struct(*order_by) > F.col("stored")
        change = F.when(F.col("stored").isNull(), "inserted").when(
            later if replaces is None else later & replaces, "updated")
        changes = df.join(held, same, "left").withColumn("change", change).where("change is not null").select(*df.columns, "change")
    else:
        changes = df.withColumn("change", F.lit("inserted"))
    staging = scratch_path(wh.spark, f"changes-{table}")
    changes.write.parquet(staging)
    staged = wh.spark.read.schema(changes.schema).parquet(staging)
    if not known or not staged.isEmpty():
        merge_partitions(wh, table, staged.drop("change"), keys, order_by, parts)
    return staged


def touched_partitions(stored: DataFrame, df: DataFrame, parts: list[str]) -> DataFrame:
    """Stored rows of the partitions that ``df`` has rows for.

    An equality join prunes the scan to those partitions; those of null values are matched apart.
    """
    touched = df.select(*parts).distinct()
    some_null = F.greatest(*[F.col(c).isNull() for c in parts], F.lit(False))
    null_parts = touched.where(some_null)
    null_rows = stored.where(some_null)
    null_rows = null_rows.join(null_parts, [null_rows[c].eqNullSafe(null_parts[c]) for c in parts], "left_semi")
    return stored.join(touched, parts, "left_semi").select(*stored.columns).unionByName(null_rows)


def finish_merge(wh: "Warehouse", table: str, parts: list[str]) -> None:
    """Complete a merge that stopped while its staged rows were replacing the stored ones."""
    pending = f"{wh.root}/{table}/_pending"
    if unfinished := wh._get_text(pending):
        _overwrite_partitions(wh, wh.current_path(table), unfinished, parts)
        wh._put_text(pending, "")


def merge_partitions(wh: "Warehouse", table: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     partition_by: Sequence[str], combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Merge ``df`` into a partitioned table, rewriting only the partitions ``df`` touches.

    ``combine`` makes one row per key of stored and new rows together, in place of the last by ``order_by``.

    Stored rows of the touched partitions (a semi join on the partition columns, which prunes
    the scan to those partitions) are merged with ``df`` (per key the row last by ``order_by``
    wins) into ``staging``; the staged rows then replace those partitions in place with a
    dynamic partition overwrite. Other partitions are not read or written. Keys must not span
    partitions. Replaying the same input rewrites the same partitions with the same rows. The
    overwrite removes old files before it moves new ones in, so the table names its staged copy
    until the overwrite has ended; a merge that finds one named finishes it first.
    Unlike ``Warehouse.replace``, the rewrite is in place: a reader that listed the touched
    partitions before the merge must list them again.
    """
    from matchlake.operators.dedupe import latest_rows

    parts = list(partition_by)
    combine = combine or (lambda rows: latest_rows(rows, list(keys), list(order_by)))
    if not wh.exists(table):
        wh.replace(table, combine(df), parts)
        return
    path = wh.current_path(table)
    pending = f"{wh.root}/{table}/_pending"
    finish_merge(wh, table, parts)
    before = touched_partitions(wh.read(table), df, parts).select(*df.columns)
    staging = scratch_path(wh.spark, f"staging-{table}")
    combine(before.unionByName(df)).write.parquet(staging)
    wh._put_text(pending, staging)
    _overwrite_partitions(wh, path, staging, parts)
    wh._put_text(pending, "")
    folder, fs = wh._fs(staging)
    fs.delete(folder, True)


def _overwrite_partitions(wh: "Warehouse", path: str, staging: str, parts: list[str]) -> None:
    staged = wh.spark.read.parquet(staging)
    (_gathered(staged.select(*[c for c in staged.columns if c not in parts], *parts), parts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def audit_row(spark: SparkSession, run_id: str, source: str | Column, counts: DataFrame) -> DataFrame:
    """Audit rows from a frame of per-(league, season) counts.

    ``counts`` has league, season, rows_processed, rows_inserted, rows_updated, rows_failed and
    an optional error_message. The status is failed if there is a message or every row failed,
    partial if some rows failed, else success.
    """
    cols = counts.columns
    broken = F.col("error_message").isNotNull() if "error_message" in cols else F.lit(False)
    status = (F.when(broken | ((F.col("rows_failed") > 0) & (F.col("rows_failed") >= F.col("rows_processed"))), "failed")
              .when(F.col("rows_failed") > 0, "partial").otherwise("success"))
    return counts.select(
        F.lit(run_id).alias("run_id"), F.lit(source).alias("source"), "league", "season",
        F.current_timestamp().alias("started_at"), F.current_timestamp().alias("ended_at"),
        status.alias("status"),
        F.col("rows_processed").cast("int").alias("rows_processed"),
        F.col("rows_inserted").cast("int").alias("rows_inserted"),
        F.col("rows_updated").cast("int").alias("rows_updated"),
        F.col("rows_failed").cast("int").alias("rows_failed"),
        (F.col("error_message") if "error_message" in cols else F.lit(None).cast("string")).alias("error_message"),
    )


AUDIT_TABLE = "ingestion_logs"
