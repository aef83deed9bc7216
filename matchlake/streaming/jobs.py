"""Streaming versions of the loads and live reports.

Every job reads a landing folder as a file stream, keeps its progress (and state) in a
checkpoint folder, and writes through an idempotent sink: ``foreachBatch`` upserts into
versioned warehouse tables, or the exactly-once file sink. A stopped job restarted on the same
checkpoint resumes without losing or repeating rows. ``availableNow`` processes what has landed
and stops, which suits scheduled runs; drop it for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from matchlake.functions.dates import utc_date, utc_month
from matchlake.operators.dedupe import latest_rows, remove_duplicates
from matchlake.operators.matches import MATCH_KEY, classify_feed_rows
from matchlake.plans.match_table import RESULT_COLUMNS, log_counts, result_matches, store_matches
from matchlake.session import scratch_path
from matchlake.sources.tables import read_table
from matchlake.sources.warehouse import Warehouse, merge_partitions

MATCH_OUT = ["league_key", "season", "match_date", "home_club_id", "away_club_id", "home_score", "away_score", "status"]


def landed_stream(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``<root>/<table>.parquet``: one file, or a folder in which files land."""
    reader = spark.readStream.schema(read_table(spark, root, table).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a single file only by a pattern; this one matches the table's own name alone.
    return reader.parquet(f"{root}/{table}.parque[t]")


def run_to_end(query) -> None:
    """Wait for a stream to end and raise what ended it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest(spark: SparkSession, root: str, warehouse: str | None = None, checkpoint: str | None = None,
                  reference_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Load newly landed results files into warehouse matches, one micro-batch at a time.

    A batch takes all files that have landed, or ``files_per_batch`` of them; each batch reads the club directory anew.

    Each batch is classified like a batch load (bad date, unknown league, blank or unresolved
    club go to quarantine) and merged into the match table: per match the row landed last wins,
    whichever batch it came in. Replaying a batch yields the same table. One audit row per batch.
    ``reference_root`` holds the league registry and club directory (default: ``root``).
    """
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    ref = reference_root or root
    registry = read_table(spark, ref, "league_registry")
    clubs = read_table(spark, ref, "club_directory")

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = classify_feed_rows(batch, registry, clubs, RESULT_COLUMNS).persist()
        rejected = rows.where(F.col("reject_reason").isNotNull()).select(
            "source_file", "landed_at", "div", "date_text", "home_team", "away_team", "reject_reason")
        wh.insert_new("quarantine_match_feed", rejected, rejected.columns)
        accepted = result_matches(rows.where(F.col("reject_reason").isNull()))
        changes = store_matches(wh, latest_rows(accepted, MATCH_KEY, ["updated_at", "origin"]))
        log_counts(wh, "history-stream", rows, changes, [])
        rows.unpersist()

    q = (landed_stream(spark, root, "match_feed", files_per_batch).writeStream
         .foreachBatch(merge)
         .option("checkpointLocation", checkpoint or scratch_path(spark, "ckpt-ingest"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return wh.read("fact_match").select(*MATCH_OUT)


EVENT_OUT = ["game_id", "event_id", "team", "player_id", "event_type", "outcome", "period", "minute", "second",
             "event_ts", "received_at"]


def stream_match_events(spark: SparkSession, root: str, delay: str = "7 days", output: str | None = None,
                        checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The live event feed with redelivered events removed.

    Per micro-batch the earliest received copy of each (game_id, event_id) is kept, unless it lies behind
    the watermark (latest event time seen minus ``delay``) or an earlier batch has brought the event.
    Emitted events are partitioned by the day they happened, and only the days that the watermark has not
    passed are looked up, so no state is kept but those and the latest event time. A batch that is repeated
    after a failure writes the same partitions again. Returns all emitted rows.
    """
    delay_us = _interval_ms(spark, delay) * 1000
    out = (output or scratch_path(spark, "events-deduped")).rstrip("/")
    schema = read_table(spark, root, "match_events").select(*EVENT_OUT).schema
    emitted_schema = StructType([*schema, StructField("event_day", DateType()), StructField("batch", LongType())])
    latest_schema = "event_us long"

    def emitted() -> DataFrame:
        return spark.read.schema(emitted_schema).option("basePath", f"{out}/events").parquet(f"{out}/events")

    def dedupe(batch: DataFrame, batch_id: int) -> None:
        first = remove_duplicates(batch.select(*EVENT_OUT), ["game_id", "event_id"], "first", ["received_at", "event_ts"])
        latest_us = None
        if batch_id > 0:
            latest_us = spark.read.schema(latest_schema).parquet(f"{out}/latest/{(batch_id - 1) % 2}").agg(F.max("event_us")).first()[0]
        if latest_us is not None:
            mark = F.timestamp_micros(F.lit(latest_us - delay_us))
            recent = emitted().where((F.col("event_day") >= utc_date(mark)) & (F.col("batch") < batch_id))
            first = first.where(F.coalesce(F.col("event_ts") >= mark, F.lit(True))).join(
                recent.select("game_id", "event_id"), ["game_id", "event_id"], "left_anti")
        (first.withColumn("event_day", utc_date("event_ts")).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day", "batch").parquet(f"{out}/events"))
        # Two folders take turns, so a repeated batch still finds what the one before it left.
        seen = batch.agg(F.greatest(F.max(F.unix_micros("event_ts")), F.lit(latest_us).cast("long")).alias("event_us"))
        seen.write.mode("overwrite").parquet(f"{out}/latest/{batch_id % 2}")

    q = (landed_stream(spark, root, "match_events", files_per_batch).writeStream.foreachBatch(dedupe)
         .option("checkpointLocation", checkpoint or scratch_path(spark, "ckpt-events"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return emitted().select(*EVENT_OUT)


def _interval_ms(spark: SparkSession, delay: str) -> int:
    return int(spark.sql(f"SELECT CAST(unix_micros(TIMESTAMP'1970-01-01 00:00:00 UTC' + INTERVAL {delay}) / 1000 AS BIGINT)").first()[0])


ODDS_KEY = ["div", "kickoff", "home_team", "away_team", "bookmaker", "market", "line"]
ODDS_OUT = [*ODDS_KEY, "quote_id", "home_odd", "draw_odd", "away_odd", "over_odd", "under_odd", "quoted_at"]


def stream_odds_quotes(spark: SparkSession, root: str, warehouse: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep the latest quote per (match, bookmaker, market, line) as an upserted table.

    Redelivered quotes count once; a late quote replaces the stored one only if it is newer by
    quoted_at (ties to the larger quote_id), so batches can arrive in any order. The table is
    partitioned by the month of kick-off, and a batch rewrites only the months it touches.
    """
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch.select(*ODDS_OUT).dropDuplicates(["quote_id"]), ODDS_KEY, ["quoted_at", "quote_id"])
        latest = latest.withColumn("kickoff_month", utc_month("kickoff"))
        merge_partitions(wh, "latest_quotes", latest, ODDS_KEY, ["quoted_at", "quote_id"], ["kickoff_month"])

    q = (landed_stream(spark, root, "odds_quotes").writeStream.foreachBatch(merge)
         .option("checkpointLocation", checkpoint or scratch_path(spark, "ckpt-odds"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    return wh.read("latest_quotes").select(*ODDS_OUT)


ALERT_KEY = ["game_id", "team", "window_start"]


def live_score_alerts(spark: SparkSession, root: str, delay: str = "7 days", warehouse: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Goals per match and team in 15-minute event-time windows (tumbling, aligned to the hour).

    Copies of a goal count once (the window keeps the set of goal event ids). Windows are
    updated as goals arrive, so alerts fire without waiting; a window's state is dropped once
    the watermark (latest event time minus ``delay``) passes its end. Updated windows are
    upserted into a table, which after the last batch holds every window's final count.
    """
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    goals = landed_stream(spark, root, "match_events").where(F.col("event_type") == "goal").select(
        "game_id", "team", "event_id", "event_ts")
    windows = goals.withWatermark("event_ts", delay).groupBy(
        "game_id", "team", F.window("event_ts", "15 minutes")).agg(F.collect_set("event_id").alias("__ids"))
    shaped = windows.select(
        "game_id", "team", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        F.size("__ids").cast("bigint").alias("goals"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("__batch", F.lit(batch_id)).withColumn("window_month", utc_month("window_start"))
        merge_partitions(wh, "score_alerts", rows, ALERT_KEY, ["__batch", "goals"], ["window_month"])

    q = (shaped.writeStream.outputMode("update").foreachBatch(merge)
         .option("checkpointLocation", checkpoint or scratch_path(spark, "ckpt-alerts"))
         .trigger(availableNow=True).start())
    run_to_end(q)
    if not wh.exists("score_alerts"):
        return spark.createDataFrame([], "game_id string, team string, window_start timestamp, window_end timestamp, goals bigint")
    return wh.read("score_alerts").select("game_id", "team", "window_start", "window_end", "goals")
