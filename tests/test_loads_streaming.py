"""Loads are replayable, and streams equal batch loads after a stop and restart."""

import os
import shutil

from pyspark.sql import functions as F

from matchlake.plans import loads
from matchlake.sources.feeds import read_match_history
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_match_history_load_is_idempotent(spark, sf01, tmp_path):
    wh = str(tmp_path / "wh")
    first = _rows(loads.load_match_history(spark, sf01, wh))
    second = _rows(loads.load_match_history(spark, sf01, wh))
    assert first == second and len(first) > 0
    odds = spark.read.parquet(str(tmp_path / "wh" / "fact_odds" / "v000001"))
    assert odds.groupBy("league_key", "match_date", "home_club_id", "away_club_id", "bookmaker", "is_closing").count().where("count > 1").count() == 0
    audit = spark.read.parquet(str(tmp_path / "wh" / "ingestion_logs" / "v000001"))
    assert audit.where(F.col("source") == "history").agg(F.sum("rows_inserted")).first()[0] == len(first)


def test_rating_load_keeps_one_row_per_club_date(spark, sf01, tmp_path):
    out = loads.load_ratings(spark, sf01, str(tmp_path / "wh"))
    assert out.count() == out.select("club_id", "date").distinct().count()
    assert out.where(F.col("valid_from") > F.col("valid_to")).count() == 0


def test_few_rows_are_loaded_by_few_tasks(spark, tmp_path):
    tables = {
        "club_directory": "SELECT 1L AS club_id, 'Alder' AS name, 'Alder' AS short_name, array('Alder FC') AS alternative_names, "
                          "'Land' AS country, 1900 AS founded, 'Park' AS venue, map('elo', 'Alder') AS source_ids",
        "league_registry": "SELECT 'L-1' AS league_key, 'League' AS name, 'Land' AS country, 'LND' AS country_code, 1 AS level, "
                           "8 AS season_start, 5 AS season_end, map('elo', 'LND_1') AS provider_ids, true AS is_active",
        "rating_intervals": "SELECT 1 AS Rank, 'Alder' AS Club, 'LND' AS Country, 1 AS Level, 1500D + id AS Elo, "
                            "date_add(DATE'2020-01-01', int(id)) AS `From`, date_add(DATE'2020-01-01', int(id)) AS `To` FROM range(300)",
    }
    for name, query in tables.items():
        spark.sql(query).write.parquet(str(tmp_path / f"{name}.parquet"))
    partitions, context = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    context.setJobGroup("few-rows", "few rows")
    try:
        assert loads.load_ratings(spark, str(tmp_path), str(tmp_path / "wh")).count() == 300
        tracker = context.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("few-rows") for s in tracker.getJobInfo(job).stageIds]
        assert max(s.numTasks for s in stages if s and s.numCompletedTasks) < 60
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        context.setLocalProperty("spark.jobGroup.id", None)


def test_events_raise_policy_writes_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    bad = spark.read.parquet(f"{root}/match_events.parquet").where(F.col("qualifiers").isNotNull() & F.try_parse_json("qualifiers").isNull()).count()
    wh = str(tmp_path / "wh")
    if bad:
        try:
            loads.load_match_events(spark, root, wh, on_error="raise")
            raise AssertionError("expected a failure on malformed records")
        except ValueError:
            pass
        assert not os.path.exists(os.path.join(wh, "fact_events"))
    ok = loads.load_match_events(spark, root, wh, on_error="skip")
    assert ok.where(F.col("qualifiers").isNull()).count() == 0


def _land(src_root, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        shutil.copy(os.path.join(src_root, f"{n}.parquet"), os.path.join(dst, f"{n}.parquet"))


def test_stream_ingest_restart_equals_batch(spark, sf01, tmp_path):
    """Land the feed in two files across two runs of the stream on one checkpoint."""
    feed = spark.read.parquet(f"{sf01}/match_feed.parquet")
    landing = str(tmp_path / "landing")
    _land(sf01, landing, ["league_registry", "club_directory"])
    os.makedirs(os.path.join(landing, "match_feed.parquet"))
    early = feed.where(F.col("landed_at") < "2024-01-01")
    late = feed.where(F.col("landed_at") >= "2024-01-01")
    early.coalesce(1).write.parquet(str(tmp_path / "early"))
    late.coalesce(1).write.parquet(str(tmp_path / "late"))
    part = [f for f in os.listdir(tmp_path / "early") if f.endswith(".parquet")][0]
    shutil.copy(tmp_path / "early" / part, os.path.join(landing, "match_feed.parquet", "0001.parquet"))
    wh, ckpt = str(tmp_path / "wh"), str(tmp_path / "ckpt")
    jobs.stream_ingest(spark, landing, wh, ckpt)
    part = [f for f in os.listdir(tmp_path / "late") if f.endswith(".parquet")][0]
    shutil.copy(tmp_path / "late" / part, os.path.join(landing, "match_feed.parquet", "0002.parquet"))
    streamed = _rows(jobs.stream_ingest(spark, landing, wh, ckpt))
    again = _rows(jobs.stream_ingest(spark, landing, wh, ckpt))
    batch = _rows(loads.load_match_history(spark, sf01, str(tmp_path / "batch")).drop("halftime_home_score", "halftime_away_score"))
    assert streamed == batch == again


def test_stream_events_keep_earliest_copy(spark, sf0001, tmp_path):
    out = jobs.stream_match_events(spark, sf0001, output=str(tmp_path / "out"), checkpoint=str(tmp_path / "ckpt"))
    ev = spark.read.parquet(f"{sf0001}/match_events.parquet")
    earliest = ev.groupBy("game_id", "event_id").agg(F.min("received_at").alias("received_at"))
    assert out.count() == earliest.count()
    assert out.join(earliest, ["game_id", "event_id", "received_at"], "left_anti").count() == 0


def test_export_round_trips_odd_text(spark, tmp_path):
    import datetime as dt

    rows = [(1, ' Club, "A" ', "É", 1, 1.5, dt.date(2023, 1, 1), dt.date(2023, 1, 2)),
            (None, "", None, None, None, None, None),
            (2, "x\ny", "Z", 2, 2.0, dt.date(2023, 2, 1), dt.date(2023, 2, 2)),
            (2, "x\ny", "Z", 2, 2.0, dt.date(2023, 2, 1), dt.date(2023, 2, 2))]
    df = spark.createDataFrame(rows, "Rank int, Club string, Country string, Level int, Elo double, From date, To date")
    root = str(tmp_path / "tables")
    df.write.parquet(f"{root}/rating_intervals.parquet")
    for fmt in ("csv", "json", "parquet"):
        back = loads.export_warehouse(spark, root, "rating_intervals", fmt, str(tmp_path / f"out-{fmt}"))
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_stream_odds_equals_batch_latest(spark, sf0001, tmp_path):
    from matchlake.operators.dedupe import latest_rows

    got = jobs.stream_odds_quotes(spark, sf0001, str(tmp_path / "wh"), str(tmp_path / "ckpt"))
    again = jobs.stream_odds_quotes(spark, sf0001, str(tmp_path / "wh"), str(tmp_path / "ckpt"))
    q = spark.read.parquet(f"{sf0001}/odds_quotes.parquet").dropDuplicates(["quote_id"])
    want = latest_rows(q.select(*jobs.ODDS_OUT), jobs.ODDS_KEY, ["quoted_at", "quote_id"])
    assert _rows(got) == _rows(want.select(*got.columns)) == _rows(again)


def test_score_alerts_count_distinct_goals(spark, sf0001, tmp_path):
    got = jobs.live_score_alerts(spark, sf0001, warehouse=str(tmp_path / "wh"), checkpoint=str(tmp_path / "ckpt"))
    ev = spark.read.parquet(f"{sf0001}/match_events.parquet").where(F.col("event_type") == "goal")
    w = F.window("event_ts", "15 minutes")
    want = ev.groupBy("game_id", "team", w).agg(F.count_distinct("event_id").alias("goals")).select(
        "game_id", "team", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "goals")
    assert _rows(got) == _rows(want)


def test_schedule_update_flag(spark, sf01, tmp_path):
    """First land only pre-match scrapes, then everything: only update=True fills the results."""
    early_root, full_root = str(tmp_path / "early"), sf01
    fixtures = spark.read.parquet(f"{sf01}/fixture_feed.parquet")
    fixtures.where(F.col("home_score").isNull()).write.parquet(f"{early_root}/fixture_feed.parquet")
    _land(sf01, early_root, ["league_registry", "club_directory"])
    for update, wh in ((False, str(tmp_path / "wh_insert")), (True, str(tmp_path / "wh_update"))):
        first = loads.load_schedules(spark, early_root, wh, update=update).collect()
        assert not [r for r in first if r.status == "completed"]
        stored_before = {(r.league_key, r.season, r.match_date, r.home_club_id, r.away_club_id) for r in first}
        after = loads.load_schedules(spark, full_root, wh, update=update)
        completed = after.where(F.col("status") == "completed").count()
        if update:
            assert completed > 0
        else:
            changed = after.where(F.col("status") == "completed").select(
                "league_key", "season", "match_date", "home_club_id", "away_club_id").collect()
            assert not ({tuple(r) for r in changed} & stored_before)
        assert after.count() == after.select("league_key", "match_date", "home_club_id", "away_club_id").distinct().count()


def test_results_files_become_matches_stats_and_odds(spark, tmp_path):
    # Made-up leagues, clubs and results files; the headers differ in case, order and bookmakers.
    root = str(tmp_path / "tables")
    spark.createDataFrame([("ENG-1", "One", "England", "ENG", 1, {"history": "E0"}, 8, 5, True)], (
        "league_key string, name string, country string, country_code string, level int, provider_ids map<string,string>, "
        "season_start int, season_end int, is_active boolean")).write.parquet(f"{root}/league_registry.parquet")
    spark.createDataFrame([(i, n, n, [n], "England", 1900, "Ground", {"history": n}) for i, n in enumerate(["Alpha", "Beta"], 1)], (
        "club_id long, name string, short_name string, alternative_names array<string>, country string, founded int, venue string, "
        "source_ids map<string,string>")).write.parquet(f"{root}/club_directory.parquet")
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text("Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,HS,B365H,B365D,B365A\nE0,01/08/2023,Alpha,Beta,2,1,9,2.0,3.4,3.8\n,,,,,,,,,\n")
    b.write_text("DIV,DATE,AWAYTEAM,HOMETEAM,FTHG,FTAG,WHCH,WHCD,WHCA\nE0,02/02/24,Alpha,Beta,0,x,2.1,3.3,3.5\nE9,02/02/24,Alpha,Beta,0,0,,,\n")
    wh = str(tmp_path / "wh")
    for _ in range(2):
        got = loads.load_match_history(spark, root, wh, files=[str(a), str(b)])
    assert sorted((r.season, r.home_club_id, r.home_score, r.away_score) for r in got.collect()) == [("2023-2024", 1, 2, 1), ("2023-2024", 2, 0, None)]
    stored = Warehouse(spark, wh)
    assert sorted((r.bookmaker, r.is_closing, r.home_odd) for r in stored.read("fact_odds").collect()) == [("B365", False, 2.0), ("WH", True, 2.1)]
    assert stored.read("fact_team_match_stats").where("shots = 9").count() == 1
    audit = stored.read("ingestion_logs")
    assert sorted((r.league or "", r.status, r.rows_inserted) for r in audit.collect()) == [
        ("", "failed", 0), ("", "failed", 0), ("ENG-1", "success", 0), ("ENG-1", "success", 2)]
    season = read_match_history(spark, [str(a), str(b)], season="2022-2023", season_months=(9, 8))
    assert [r.date for r in season.collect()] == ["01/08/2023"]


def test_both_feeds_share_one_match_table(spark, sf01, tmp_path):
    """Results replace fixtures and are kept; a rerun changes nothing."""
    wh = str(tmp_path / "wh")
    fixtures = loads.load_schedules(spark, sf01, wh).count()
    loads.load_match_history(spark, sf01, wh)
    table = Warehouse(spark, wh)
    before = _rows(table.read("fact_match"))
    alone = loads.load_match_history(spark, sf01, str(tmp_path / "alone"))
    assert table.read("fact_match").where("from_results").count() == alone.count()
    assert len(before) == table.read("fact_match").select("league_key", "match_date", "home_club_id", "away_club_id").distinct().count() >= fixtures
    loads.load_schedules(spark, sf01, wh)
    assert _rows(table.read("fact_match")) == before
    audit = table.read("ingestion_logs").where("source != 'history'").groupBy("run_id").agg(F.sum("rows_inserted").alias("n"))
    assert sorted(r.n for r in audit.collect()) == [0, fixtures]
