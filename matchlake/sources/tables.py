"""Reading the landed tables of a folder: one Parquet dataset per table name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``; selecting columns here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df
