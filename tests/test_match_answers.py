"""New answers on match data against expected rows. All names, scores and odds are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchlake.operators import expectancy, people, prices
from matchlake.operators.intervals import interval_in_force
from matchlake.plans import match_sources
from matchlake.sources.warehouse import Warehouse
from matchlake.streaming.jobs import stream_match_events
from matchlake.streaming.scoreboard import live_scoreboard

T = dt.datetime(2024, 1, 1, 12)
hours = lambda n: T + dt.timedelta(hours=n)
day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)


def tuples(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_interval_in_force(spark):
    intervals = spark.createDataFrame([
        ("a", day(0), day(300), 1.0), ("a", day(10), day(20), 2.0),  # one inside the other
        ("a", day(400), day(390), 9.0), ("b", day(5), day(5), 3.0), (None, day(0), day(9), 4.0)], "k string, s date, e date, v double")
    asked = [("a", day(9)), ("a", day(10)), ("a", day(20)), ("a", day(21)), ("a", day(300)), ("a", day(301)), ("a", day(395)),
             ("b", day(5)), ("b", day(6)), (None, day(1)), ("a", None), ("b", day(5))]
    points = spark.createDataFrame(asked, "k string, d date")
    got = interval_in_force(points, "k", "d", intervals, "s", "e", [F.col("s")], "v", "found").collect()
    want = [1.0, 2.0, 2.0, 1.0, 1.0, None, None, 3.0, None, None, None, 3.0]
    assert sorted(map(str, map(tuple, got))) == sorted(str((k, d, v)) for (k, d), v in zip(asked, want))


PLAYER = "provider string, player_id string, player string, born int, extracted_at timestamp"


def test_link_players(spark):
    rows = [("a", "1", "José  Pérez", 1990, T), ("b", "7", "josé pérez", 1990, T), ("c", "9", "JOSÉ PÉREZ", None, T),  # no birth year
            ("a", "2", "Sam Twin", 1995, T), ("a", "3", "Sam Twin", 1995, T), ("b", "8", "Sam Twin", 1995, T),  # two at one provider
            ("a", "4", "Old Name", 1980, T), ("a", "4", "New Name", None, hours(1)), ("b", "5", "New Name", 1980, T),
            ("a", "6", "!!", 1970, T), ("b", "6", "??", 1970, T)]  # nothing left to compare
    linked = people.link_players(spark.createDataFrame(rows + rows[:2], PLAYER))
    assert tuples(linked, "provider", "player_id", "person_id", "providers") == {
        ("a", "1", "a:1", 2), ("b", "7", "a:1", 2), ("c", "9", "c:9", 1), ("a", "2", "a:2", 1), ("a", "3", "a:3", 1), ("b", "8", "b:8", 1),
        ("a", "4", "a:4", 2), ("b", "5", "a:4", 2), ("a", "6", "a:6", 1), ("b", "6", "b:6", 1)}
    persons = {r.person_id: r.source_ids for r in people.person_table(linked).collect()}
    assert len(persons) == 8 and persons["a:4"] == {"a": "4", "b": "5"}


def test_player_metric_columns(spark):
    rows = [("statsbook", "L", "S", "1", "standard", {"xg": 1.0, "xag": 2.0}, T), ("statsbook", "L", "S", "1", "standard", {"xg": None}, hours(1)),
            ("statsbook", "L", "S", "2", "shooting", {"sot": 3.0, "SOT": 9.0}, T), ("statsbook", "L", "S", "2", "shooting", {"sot": 4.0}, T),
            ("statsbook", "L", "S", "3", "misc", None, T), ("other", "L", "S", "4", "standard", {"xg": 5.0}, T)]
    stats = spark.createDataFrame(rows, "provider string, league_id string, season string, player_id string, stat_type string, "
                                        "metrics map<string,double>, extracted_at timestamp")
    got = people.player_metric_columns(stats, [("standard", "xg"), ("standard", "xag"), ("shooting", "sot")])
    assert tuples(got, "player_id", "standard_xg", "standard_xag", "shooting_sot") == {
        ("1", None, None, None), ("2", None, None, 4.0), ("3", None, None, None)}


CLUBS = "club_id long, name string, alternative_names array<string>, source_ids map<string,string>"


@pytest.fixture(scope="module")
def clubs(spark):
    return spark.createDataFrame([(1, "Red", None, None), (2, "Blue", ["The Blues"], None), (3, "Twin", None, None), (4, "twin", None, None)], CLUBS)


def test_match_odds(spark, clubs):
    nan = float("nan")
    quote = lambda i, book, at, h, d, a, home="Red", market="1X2": (i, "E", hours(10), home, "the  blues", book, market, hours(at), h, d, a)
    rows = [quote(1, "A", 1, 2.0, 3.0, 4.0), quote(2, "A", 5, 2.5, 3.0, 1.0), quote(3, "A", 5, 2.4, 3.0, nan), quote(4, "A", 11, 9.0, 9.0, 9.0),
            quote(5, "B", 10, 2.4, 2.9, 0.5), quote(6, "C", 2, None, 1.0, None), quote(7, "D", 2, 99.0, 99.0, 99.0, home="Twin"),
            quote(8, "E", 2, 99.0, 99.0, 99.0, market="AH")]
    quotes = spark.createDataFrame(rows + rows[:3], "quote_id long, div string, kickoff timestamp, home_team string, away_team string, "
                                   "bookmaker string, market string, quoted_at timestamp, home_odd double, draw_odd double, away_odd double")
    want = {("A", 2.4, True, True, False), ("B", 2.4, True, False, False), ("C", None, False, False, False)}
    columns = ("bookmaker", "home_odd", "best_home", "best_draw", "best_away")
    assert tuples(prices.match_odds(quotes, clubs), *columns) == want
    assert tuples(prices.match_odds(quotes, clubs, ("E", hours(10), 1, 2)), *columns) == want
    assert prices.match_odds(quotes, clubs, ("E", hours(10), 2, 1)).count() == 0


def test_odds_calibration(spark, data_dir):
    row = lambda home, at, result, h, d, a: ("E", "01/01/2024", home, "Blue", at, result, h, d, a)
    rows = [row("Red", T, "A", 9.0, 9.0, 9.0), row("Red ", hours(1), "H", 2.0, 4.0, 4.0), row("Red", hours(1), "H", None, 4.0, 4.0),
            row("Gold", T, "D", 1.01, 60.0, 900.0), row("  ", T, "H", 2.0, 4.0, 4.0), row("Grey", T, "H", 1.1, 1.1, 1.1), row("Pink", T, None, 2.0, 4.0, 4.0)]
    feed = spark.createDataFrame(rows, "div string, date_text string, home_team string, away_team string, landed_at timestamp, ft_result string, "
                                       "odds_ps_home double, odds_ps_draw double, odds_ps_away double")
    assert tuples(prices.odds_calibration(feed), "bookmaker", "band", "outcomes", "happened") == {
        ("PS", 5, 1, 1), ("PS", 2, 2, 0), ("PS", 9, 1, 0), ("PS", 0, 2, 1)}
    real = prices.odds_calibration(spark.read.parquet(os.path.join(data_dir, "sf0.01", "match_feed.parquet")))
    sums = real.groupBy("bookmaker").agg(F.sum("outcomes").alias("n"), F.sum("happened").alias("h")).collect()
    assert sums and all(r.n == 3 * r.h for r in sums)


def test_goal_expectancy_laws(spark):
    scores = [("a", "b", 2, 1), ("b", "a", 0, 0), ("a", "c", 5, 0), ("c", "a", 0, 3), ("b", "c", 1, 0), ("c", "b", 0, 2), ("B ", "A", 1, 1)]
    rows = [(str(i), "statsbook", "L", "S", h, a, hs, as_, T) for i, (h, a, hs, as_) in enumerate(scores)]
    rows += [("0", "statsbook", "L", "S", "a", "b", 0, 0, hours(-1)), ("9", "statsbook", "L", "S", "a", "b", None, None, T),
             ("8", "statsbook", "L", "2", "a", "b", 0, 0, T)]  # a season without goals
    fixtures = spark.createDataFrame(rows, "game_id string, provider string, league_id string, season string, home string, away string, "
                                           "home_score int, away_score int, scraped_at timestamp")
    matches = expectancy.played_matches(fixtures)
    got = matches.select("game_id", "home", "away").join(expectancy.expected_goals(matches, expectancy.club_strengths(matches)), "game_id").collect()
    assert len(got) == 8
    season = [r for r in got if r.season == "S"]
    near = lambda a, b: abs(a - b) < 0.01
    for club in "abc":
        home, away = [r for r in season if r.home == club], [r for r in season if r.away == club]
        assert near(sum(r.expected_home_goals for r in home) + sum(r.expected_away_goals for r in away),
                    sum(r.home_goals for r in home) + sum(r.away_goals for r in away))
        assert near(sum(r.expected_away_goals for r in home) + sum(r.expected_home_goals for r in away),
                    sum(r.away_goals for r in home) + sum(r.home_goals for r in away))
    assert near(sum(r.expected_home_goals for r in season), sum(r.home_goals for r in season))


@pytest.fixture
def feeds(spark, clubs, tmp_path):
    """Two results and two fixtures: one match in both feeds with different scores, one bad row each."""
    root = str(tmp_path / "feeds")
    clubs.write.parquet(f"{root}/club_directory.parquet")
    spark.createDataFrame([("E1", {"history": "E", "statsbook": "Eng"}, 8, 5, "EN", 1)],
                          "league_key string, provider_ids map<string,string>, season_start int, season_end int, country_code string, level int"
                          ).write.parquet(f"{root}/league_registry.parquet")
    results = [("E", "01/02/2024", "Red", "Blue", 1, 0, "f1", T), ("E", "01/02/24", "Red", "Blue", 2, 0, "f2", hours(1)),
               ("E", "31/02/2024", "Red", "Blue", 1, 0, "f1", T)]
    spark.createDataFrame(results, "div string, date_text string, home_team string, away_team string, ft_home_goals int, ft_away_goals int, "
                                   "source_file string, landed_at timestamp").write.parquet(f"{root}/match_feed.parquet")
    fixtures = [("statsbook", "1", "Eng", "2023-2024", "2024-02-01", "RED", "Blue", 1, 0, hours(5)),
                ("statsbook", "2", "Eng", "2023-2024", "2024-03-01", "Blue", "Red", None, None, T),
                ("statsbook", "3", "Eng", "2023-2024", "2024-03-01", "Twin", "Red", 1, 1, T)]
    spark.createDataFrame(fixtures, "provider string, game_id string, league_id string, season string, date string, home string, away string, "
                                    "home_score int, away_score int, scraped_at timestamp").write.parquet(f"{root}/fixture_feed.parquet")
    return root


MERGED = {(dt.date(2024, 2, 1), 2, 0, "completed", True, True, True), (dt.date(2024, 3, 1), None, None, "scheduled", False, True, False)}
COLUMNS = ("match_date", "home_score", "away_score", "status", "in_results", "in_fixtures", "score_conflict")


@pytest.mark.parametrize("sources", [("history", "fixtures"), ("fixtures", "history", "fixtures", "history")])
def test_merged_match_sources(spark, feeds, tmp_path, sources):
    warehouse = str(tmp_path / "wh")
    assert tuples(match_sources.merge_match_sources(spark, feeds, warehouse, sources), *COLUMNS) == MERGED
    wh = Warehouse(spark, warehouse)
    assert wh.read("match_sources").count() == 2 and wh.read("ingestion_logs").count() == len(sources)
    assert sorted(r.reject_reason for r in wh.read("quarantine_match_sources").collect()) == ["date_invalid", "team_unresolved"]


def test_league_files(spark, feeds, tmp_path):
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "wh")
    place = "league=E1/season=2023-2024"
    spark.read.parquet(f"{feeds}/match_feed.parquet").write.parquet(f"{landing}/source=history/{place}")
    spark.read.parquet(f"{feeds}/fixture_feed.parquet").drop("season").coalesce(1).write.parquet(f"{landing}/source=fixtures/{place}")
    os.makedirs(f"{landing}/source=fixtures/league=E1/season=2022-2023")
    with open(f"{landing}/source=fixtures/league=E1/season=2022-2023/part.parquet", "w") as broken:
        broken.write("deliberately damaged for this test")
    for _ in range(2):
        done = match_sources.ingest_league_files(spark, landing, feeds, warehouse, ["fixtures"]).collect()
        assert {(r.source, r.season, r.failed, r.rows_processed, r.error_message is None) for r in done} == {
            ("fixtures", "2022-2023", True, 0, False), ("fixtures", "2023-2024", False, 3, True)}
    match_sources.ingest_league_files(spark, landing, feeds, warehouse, ["history"], [("E1", "2023-2024")])
    assert tuples(match_sources.match_table(Warehouse(spark, warehouse)), *COLUMNS) == MERGED
    log = Warehouse(spark, warehouse).read("ingestion_logs").where("source = 'fixtures'")
    assert tuples(log, "season", "status") == {("2022-2023", "failed"), ("2023-2024", "success")}


EVENT = ("game_id string, event_id long, team string, player_id long, event_type string, outcome string, period int, minute int, second int, "
         "event_ts timestamp, received_at timestamp")
event = lambda i, team, kind, at, received, game="g1": (game, i, team, 1, kind, None, 1, 1, 1, hours(at), hours(received))


def land(spark, root, rows):
    spark.createDataFrame(rows, EVENT).coalesce(1).write.mode("append").parquet(f"{root}/match_events.parquet")


def test_live_scoreboard(spark, tmp_path):
    copies = [event(1, "Red", "goal", 1, 1), event(2, "Blue", "goal", 2, 2), event(1, "Red", "offside", 1, 9), event(3, "Red", "pass", 3, 3),
              event(4, " red ", "goal", 4, 4), event(5, "Gold", "goal", 5, 5), event(6, "Red", "goal", 1, 1, "g2"), event(7, "X", "pass", 1, 1, "g3")]
    for number, order in enumerate((copies, copies[::-1])):
        root, warehouse, checkpoint = (str(tmp_path / f"{name}{number}") for name in ("feed", "wh", "ckpt"))
        spark.createDataFrame([("g1", "livescore", "Red", "Blue", "2024-01-01", T), ("g2", "livescore", "Blue", "Red", "2024-01-02", T),
                               ("g3", "statsbook", "X", "Y", "2024-01-02", T)],
                              "game_id string, provider string, home string, away string, date string, scraped_at timestamp"
                              ).write.parquet(f"{root}/fixture_feed.parquet")
        for lo in range(0, len(order), 3):  # the job stops after each part and starts again
            land(spark, root, order[lo:lo + 3])
            got = live_scoreboard(spark, root, warehouse, checkpoint)
        assert tuples(got, "game_id", "home_goals", "away_goals", "last_event_ts") == {("g1", 1, 1, hours(5)), ("g2", 0, 1, hours(1))}


def test_event_stream_looks_up_recent_days_only(spark, tmp_path):
    root, output, checkpoint = (str(tmp_path / name) for name in ("feed", "out", "ckpt"))
    parts = [[event(1, "Red", "goal", 0, 2), event(1, "Red", "goal", 0, 1), event(2, "Red", "pass", 1, 1)],
             [event(1, "Red", "card", 0, 30), event(3, "Red", "pass", 24 * 9, 24 * 9)],
             [event(4, "Red", "pass", 1, 24 * 10), event(3, "Red", "card", 24 * 9, 24 * 11)]]  # 4 is behind the watermark by now
    for rows in parts:
        land(spark, root, rows)
        got = stream_match_events(spark, root, output=output, checkpoint=checkpoint)
    assert tuples(got, "event_id", "event_type", "received_at") == {(1, "goal", hours(1)), (2, "pass", hours(1)), (3, "pass", hours(24 * 9))}
    assert sorted(n for n in os.listdir(f"{output}/latest") if not n.startswith(".")) == ["0", "1"]
