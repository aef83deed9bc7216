"""Table maintenance on stored tables: appends with defaults, schema changes with defaults,
and replacing a table with a corrected copy."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchlake.sources.warehouse import Warehouse


def append_rows(wh: Warehouse, table: str, rows: Sequence[Mapping], defaults: Mapping | None = None,
                now: dt.datetime | None = None, stamp_col: str = "inserted_at") -> DataFrame:
    """Append rows given only some columns: missing columns take ``defaults`` (else null) and
    ``stamp_col`` takes ``now``. Existing files are not rewritten. Returns the table afterwards."""
    spark = wh.spark
    schema = wh.read(table).schema
    now = now or dt.datetime.now(dt.timezone.utc)
    defaults = dict(defaults or {})
    full = []
    for r in rows:
        row = {f.name: r.get(f.name, defaults.get(f.name)) for f in schema.fields}
        row[stamp_col] = now
        full.append(row)
    new = spark.createDataFrame([tuple(row[f.name] for f in schema.fields) for row in full], schema)
    wh.append(table, new)
    return wh.read(table)


def add_columns_with_default(spark: SparkSession, table: str, specs: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """``ALTER TABLE ... ADD COLUMNS`` on a catalog table; each spec is (name, type, default SQL or None).

    Stored rows read the default, and later inserts that omit the column get it.
    """
    cols = ", ".join(f"{n} {t}" + (f" DEFAULT {d}" if d is not None else "") for n, t, d in specs)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return spark.table(table)


def replace_with(wh: Warehouse, table: str, transform) -> DataFrame:
    """Replace a stored table with ``transform(current)`` as a new version; returns the new table."""
    wh.replace(table, transform(wh.read(table)))
    return wh.read(table)
