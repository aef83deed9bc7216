"""Stored tables keep few files, however many tasks, days and batches write them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchlake.sources.warehouse import AUDIT_TABLE, Warehouse
from matchlake.streaming import jobs
from matchlake.streaming.scoreboard import live_scoreboard


def _files(folder) -> int:
    return len(list(folder.rglob("part-*.parquet")))


def test_each_partition_is_written_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = spark.range(0, 400, 1, 8).withColumn("league", F.col("id") % 5)
    wh.append("results", rows, ["league"])
    assert wh.read("results").count() == 400
    assert _files(tmp_path / "results") == 5


def test_latest_quotes_of_a_month_share_a_file(spark, tmp_path):
    # Made-up quotes of 20 days and three divisions.
    quotes = spark.range(1, 61).select(
        F.concat(F.lit("D"), F.col("id") % 3).alias("div"), F.expr("timestamp'2023-08-01 15:00:00' + make_dt_interval(int(id % 20))").alias("kickoff"),
        F.lit("Reds").alias("home_team"), F.lit("Blues").alias("away_team"), F.lit("PS").alias("bookmaker"), F.lit("1X2").alias("market"),
        F.lit(None).cast("double").alias("line"), F.col("id").alias("quote_id"),
        *[F.lit(2.0).alias(f"{c}_odd") for c in ("home", "draw", "away", "over", "under")], F.lit(dt.datetime(2023, 8, 1)).alias("quoted_at"))
    quotes.write.parquet(str(tmp_path / "in" / "odds_quotes.parquet"))
    assert jobs.stream_odds_quotes(spark, str(tmp_path / "in"), str(tmp_path / "wh")).count() == 60
    assert _files(tmp_path / "wh" / "latest_quotes") == 1


def test_scores_and_alerts_of_a_month_share_a_file(spark, tmp_path):
    # Made-up goals of 20 games on 20 days.
    when = F.expr("timestamp'2023-08-01 15:00:00' + make_dt_interval(int(id))")
    game = F.concat(F.lit("g"), "id").alias("game_id")
    root = tmp_path / "in"
    spark.range(20).select(game, F.col("id").alias("event_id"), F.lit("Reds").alias("team"), F.lit("goal").alias("event_type"),
                           when.alias("event_ts"), when.alias("received_at")).write.parquet(str(root / "match_events.parquet"))
    spark.range(20).select(game, F.lit("livescore").alias("provider"), F.lit("Reds").alias("home"), F.lit("Blues").alias("away"),
                           F.date_format(when, "yyyy-MM-dd").alias("date"), when.alias("scraped_at")).write.parquet(str(root / "fixture_feed.parquet"))
    scores = live_scoreboard(spark, str(root), str(tmp_path / "wh")).collect()
    assert len(scores) == 20 and {(r.home_goals, r.away_goals) for r in scores} == {(1, 0)}
    alerts = jobs.live_score_alerts(spark, str(root), warehouse=str(tmp_path / "wh")).collect()
    assert len(alerts) == 20 and {r.goals for r in alerts} == {1}
    assert [_files(tmp_path / "wh" / t) for t in ("live_events", "live_scores", "score_alerts")] == [1, 1, 1]


def test_landed_files_are_loaded_together(spark, sf0001, tmp_path):
    root = tmp_path / "in"
    for table in ("league_registry", "club_directory"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(str(root / f"{table}.parquet"))
    spark.read.parquet(f"{sf0001}/match_feed.parquet").repartition(3).write.parquet(str(root / "match_feed.parquet"))
    jobs.stream_ingest(spark, str(root), str(tmp_path / "wh"))
    assert Warehouse(spark, str(tmp_path / "wh")).read(AUDIT_TABLE).count() == 1
