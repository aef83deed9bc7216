"""The load audit log: run summaries, latest status per source and recent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators.dedupe import latest_rows


def ingestion_run_summary(logs: DataFrame) -> DataFrame:
    """Runs and processed and inserted totals per (source, league, season), per source, and overall.

    One aggregation with grouping sets; ``grouping_id`` tells the levels apart, so a null league
    or season in the data stays a group of its own.
    """
    g = logs.groupingSets(
        [["source", "league", "season"], ["source"], []], "source", "league", "season"
    ).agg(
        F.grouping_id().alias("__gid"),
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("rows_processed"), F.lit(0)).cast("bigint").alias("rows_processed"),
        F.coalesce(F.sum("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
    )
    level = F.when(F.col("__gid") == 0, "detail").when(F.col("__gid") == 3, "source").otherwise("total")
    return g.select(level.alias("level"), "source", "league", "season", "runs", "rows_processed", "rows_inserted")


def source_status(logs: DataFrame) -> DataFrame:
    """The latest load of each source (latest start, then larger log id) with its status lower-cased."""
    s = latest_rows(logs.select("source", "log_id", "run_id", "league", "started_at", "ended_at", "status"),
                    ["source"], ["started_at", "log_id"])
    return s.withColumn("status", F.lower("status"))


def recent_ingestions(logs: DataFrame, source: str | None = None, status: str | None = None, limit: int = 50) -> DataFrame:
    """Newest audit rows first, optionally filtered; at most ``limit`` (capped at 200)."""
    limit = max(0, min(int(limit), 200))
    r = logs
    if source is not None:
        r = r.where(F.col("source") == source)
    if status is not None:
        r = r.where(F.lower("status") == status.lower())
    order = [F.desc("started_at"), F.desc("log_id")]
    top = r.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "log_id", "run_id", "source", "league", "started_at", "status", "error_message",
    )


# Reference SQL (DuckDB) for ingestion_run_summary over the view ingestion_runs.
INGESTION_RUN_SUMMARY_SQL = """
SELECT CASE grouping(source, league, season) WHEN 0 THEN 'detail' WHEN 3 THEN 'source' ELSE 'total' END AS level,
       source, league, season, count(*)::BIGINT AS runs,
       coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
       coalesce(sum(rows_inserted), 0)::BIGINT AS rows_inserted
FROM ingestion_runs
GROUP BY GROUPING SETS ((source, league, season), (source), ())
"""

# Reference SQL (DuckDB) for source_status over the view ingestion_runs.
SOURCE_STATUS_SQL = """
SELECT source, log_id, run_id, league, started_at, ended_at, lower(status) AS status
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY started_at DESC, log_id DESC) AS rn FROM ingestion_runs)
WHERE rn = 1
"""
