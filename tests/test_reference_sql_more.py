"""More queries compared with their reference SQL, on sf0.01 and on the odd-rows copy."""

import pytest

from matchlake.operators import reference_sql as sql
from matchlake.plans import odds as odds_jobs
from matchlake.plans import reports
from tests.conftest import assert_same_rows

FEED = ["match_feed", "league_registry", "club_directory"]
CASES = [
    (reports.recent_team_form_job, FEED, sql.RECENT_TEAM_FORM_SQL),
    (reports.prematch_ratings_job, FEED + ["rating_intervals"], sql.PREMATCH_RATINGS_SQL),
    (odds_jobs.extract_odds_job, ["match_feed"], sql.EXTRACT_ODDS_SQL),
    (reports.team_match_stats_job, ["match_feed"], sql.TEAM_MATCH_STATS_SQL),
    (reports.list_matches_job, ["fixture_feed"], sql.LIST_MATCHES_SQL),
    (reports.paginate_matches_job, ["fixture_feed"], sql.PAGINATE_MATCHES_SQL),
    (reports.normalize_club_names_job, ["match_feed", "fixture_feed", "odds_quotes"], sql.NORMALIZE_CLUB_NAMES_SQL),
    (reports.resolve_club_names_job, ["match_feed", "fixture_feed", "odds_quotes", "rating_intervals", "club_directory"],
     sql.RESOLVE_CLUB_NAMES_SQL),
    (reports.rating_snapshots_job, ["rating_intervals"], sql.RATING_SNAPSHOTS_SQL),
    (reports.list_leagues_job, ["league_registry"], sql.LIST_LEAGUES_SQL),
    (reports.provider_league_ids_job, ["league_registry"], sql.PROVIDER_LEAGUE_IDS_SQL),
    (reports.player_career_totals_job, ["player_match_rows", "fixture_feed"], sql.PLAYER_CAREER_TOTALS_SQL),
    (reports.player_comparison_job, ["player_match_rows", "fixture_feed"], sql.PLAYER_COMPARISON_SQL),
    (reports.search_players_job, ["player_season_stats"], sql.SEARCH_PLAYERS_SQL),
    (reports.query_player_ratings_job, ["player_season_stats"], sql.QUERY_PLAYER_RATINGS_SQL),
    (reports.normalize_dates_job, ["fixture_feed"], sql.NORMALIZE_DATES_SQL),
    (reports.dedupe_feed_rows_job, ["fixture_feed"], sql.DEDUPE_FEED_ROWS_SQL),
    (reports.check_rows_job, ["match_feed"], sql.CHECK_ROWS_SQL),
    (reports.player_appearances_job, ["player_match_rows", "fixture_feed"], sql.PLAYER_APPEARANCES_SQL),
    (reports.home_advantage_job, FEED, sql.HOME_ADVANTAGE_SQL),
    (reports.head_to_head_job, FEED, sql.HEAD_TO_HEAD_SQL),
    (reports.form_table_job, FEED, sql.FORM_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,tables,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, data_dir, folder, job, tables, query):
    root = f"{data_dir}/{folder}"
    assert_same_rows(job(spark, root), root, tables, query)


LOADS = [
    ("load_match_history", FEED, sql.LOAD_MATCH_HISTORY_SQL),
    ("load_schedules", ["fixture_feed", "league_registry", "club_directory"], sql.LOAD_SCHEDULES_SQL),
    ("load_ratings", ["rating_intervals", "league_registry", "club_directory"], sql.LOAD_RATINGS_SQL),
    ("load_season_stats", ["team_season_stats", "league_registry"], sql.LOAD_SEASON_STATS_SQL),
    ("load_lineups", ["player_match_rows"], sql.LOAD_LINEUPS_SQL),
    ("load_shots", ["shot_feed"], sql.LOAD_SHOTS_SQL),
    ("load_odds_quotes", ["odds_quotes", "league_registry", "club_directory"], sql.LOAD_ODDS_QUOTES_SQL),
    ("load_match_events", ["match_events"], sql.LOAD_MATCH_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,tables,query", LOADS, ids=[c[0] for c in LOADS])
def test_loads_against_reference_sql(spark, data_dir, tmp_path, folder, name, tables, query):
    from matchlake.plans import loads

    root = f"{data_dir}/{folder}"
    assert_same_rows(getattr(loads, name)(spark, root, str(tmp_path / "wh")), root, tables, query)


def test_stream_ingest_against_reference_sql(spark, data_dir, tmp_path):
    from matchlake.streaming import jobs

    root = f"{data_dir}/odd"
    got = jobs.stream_ingest(spark, root, str(tmp_path / "wh"), str(tmp_path / "ckpt"))
    assert_same_rows(got, root, FEED, sql.STREAM_INGEST_SQL)
