"""Queries compared with their reference SQL run by DuckDB over the same tables."""

from matchlake.operators import audit, odds, quality, ratings
from matchlake.plans import odds as odds_jobs
from matchlake.plans import reports
from tests.conftest import assert_same_rows


def test_bookmaker_margins(spark, sf01):
    assert_same_rows(odds_jobs.bookmaker_margins_job(spark, sf01), sf01, ["match_feed", "league_registry"], odds.BOOKMAKER_MARGINS_SQL)


def test_bookmaker_margins_odd_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    assert_same_rows(odds_jobs.bookmaker_margins_job(spark, root), root, ["match_feed", "league_registry"], odds.BOOKMAKER_MARGINS_SQL)


def test_ingestion_run_summary(spark, sf01):
    assert_same_rows(reports.ingestion_run_summary_job(spark, sf01), sf01, ["ingestion_runs"], audit.INGESTION_RUN_SUMMARY_SQL)


def test_source_status(spark, sf01):
    assert_same_rows(reports.source_status_job(spark, sf01), sf01, ["ingestion_runs"], audit.SOURCE_STATUS_SQL)


def test_distinct_rating_leagues(spark, sf01):
    assert_same_rows(reports.distinct_rating_leagues_job(spark, sf01), sf01, ["rating_intervals"], ratings.DISTINCT_RATING_LEAGUES_SQL)


def test_ratings_as_of(spark, sf01):
    assert_same_rows(reports.ratings_as_of_job(spark, sf01), sf01, ["rating_intervals"], ratings.RATINGS_AS_OF_SQL)


def test_check_unique(spark, sf01):
    assert_same_rows(reports.check_unique_job(spark, sf01), sf01, ["odds_quotes"], quality.CHECK_UNIQUE_QUOTES_SQL)


def test_league_table(spark, sf01):
    from matchlake.operators import matches
    assert_same_rows(reports.league_table_job(spark, sf01), sf01, ["match_feed", "league_registry", "club_directory"], matches.LEAGUE_TABLE_SQL)


def test_league_table_odd_rows(spark, data_dir):
    from matchlake.operators import matches
    root = f"{data_dir}/odd"
    assert_same_rows(reports.league_table_job(spark, root), root, ["match_feed", "league_registry", "club_directory"], matches.LEAGUE_TABLE_SQL)


def test_odds_history(spark, sf01):
    assert_same_rows(odds_jobs.odds_history_job(spark, sf01), sf01, ["odds_quotes"], odds.ODDS_HISTORY_SQL)


def test_rating_changes(spark, sf01):
    assert_same_rows(reports.rating_changes_job(spark, sf01), sf01, ["rating_intervals"], ratings.RATING_CHANGES_SQL)


def test_list_ratings(spark, sf01):
    assert_same_rows(reports.list_ratings_job(spark, sf01), sf01, ["rating_intervals"], ratings.LIST_RATINGS_SQL)


def test_read_standings(spark, sf01):
    from matchlake.operators import stats
    assert_same_rows(reports.read_standings_job(spark, sf01), sf01, ["team_season_stats"], stats.READ_STANDINGS_SQL)


def test_player_season_totals(spark, sf01):
    from matchlake.operators import players
    assert_same_rows(reports.player_season_totals_job(spark, sf01), sf01, ["player_match_rows", "fixture_feed"],
                     players.PLAYER_SEASON_TOTALS_SQL)


def test_league_seasons(spark, sf01):
    from matchlake.operators import fixtures
    assert_same_rows(reports.league_seasons_job(spark, sf01), sf01, ["fixture_feed", "league_registry"], fixtures.LEAGUE_SEASONS_SQL)


def test_season_bounds(spark, data_dir):
    from matchlake.operators import fixtures
    root = f"{data_dir}/sf0.1"
    assert_same_rows(reports.season_bounds_job(spark, root), root, ["fixture_feed", "league_registry"], fixtures.SEASON_BOUNDS_SQL)
