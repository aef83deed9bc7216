"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from matchlake.session import build_session

    session = build_session("local[4]", app_name="matchlake-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def normalize(rows, columns):
    """Rows as sorted tuples with floats rounded, for multiset comparison."""
    def cell(v):
        if v is None:
            return None
        if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
            return tuple(cell(x) for x in v)
        if type(v).__name__ in ("Timestamp", "NaTType"):
            if str(v) == "NaT":
                return None
            v = v.to_pydatetime()
        if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            v = dt.datetime(v.year, v.month, v.day)
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if hasattr(v, "item") and not isinstance(v, (int, float, str)):
            v = v.item()
        if isinstance(v, float):
            # Sums can differ in the last bits with the order of addition: compare 10 significant digits.
            return None if math.isnan(v) else float(f"{v:.10g}")
        return v
    out = [tuple(cell(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duckdb_rows(root: str, tables: list[str], sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    df = con.execute(sql).fetchdf()
    return df.to_dict("records"), list(df.columns)


def assert_same_rows(spark_df, root: str, tables: list[str], sql: str):
    expected, cols = duckdb_rows(root, tables, sql)
    got = [r.asDict() for r in spark_df.select(*cols).collect()]
    assert normalize(got, cols) == normalize(expected, cols)
