"""Read-only football reports over a folder of landed tables.

Each job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet`` per feed, plus
keyword parameters; defaults give a representative case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators import audit, clubs, events, fixtures, matches, people, players, quality, ratings, stats
from matchlake.operators.dedupe import remove_duplicates
from matchlake.session import cut_lineage
from matchlake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ----------------------------------------------------------------------------- leagues and clubs

def provider_league_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return clubs.provider_league_ids(_t(spark, root, "league_registry"))


def list_leagues_job(spark: SparkSession, root: str, country: str | None = None, active_only: bool = True) -> DataFrame:
    return clubs.list_leagues(_t(spark, root, "league_registry"), country, active_only)


def search_clubs_job(spark: SparkSession, root: str, country: str | None = None, search: str | None = "ar") -> DataFrame:
    return clubs.search_clubs(_t(spark, root, "club_directory"), country, search)


def lookup_clubs_by_id_job(spark: SparkSession, root: str, ids=None) -> DataFrame:
    """Clubs by id; by default every third id in ascending order plus 0 and -1 (which need not exist)."""
    directory = _t(spark, root, "club_directory")
    if ids is None:
        ranked = directory.select("club_id", F.row_number().over(Window.orderBy("club_id")).alias("__n"))
        every_third = ranked.where((F.col("__n") - 1) % 3 == 0).select("club_id")
        ids = every_third.unionByName(spark.createDataFrame([(0,), (-1,)], "club_id bigint"))
    found = clubs.lookup_by_id(directory, "club_id", ids)
    return found.select("club_id", "name", "short_name", "country", "founded", "venue")


def _club_feeds(spark: SparkSession, root: str, with_ratings: bool):
    frames = [
        (_t(spark, root, "match_feed"), ["home_team", "away_team"]),
        (_t(spark, root, "fixture_feed"), ["home", "away"]),
        (_t(spark, root, "odds_quotes"), ["home_team", "away_team"]),
    ]
    if with_ratings:
        frames.append((_t(spark, root, "rating_intervals"), ["Club"]))
    return frames


def normalize_club_names_job(spark: SparkSession, root: str) -> DataFrame:
    return clubs.normalize_club_names(_club_feeds(spark, root, False))


def resolve_club_names_job(spark: SparkSession, root: str) -> DataFrame:
    return clubs.resolve_club_names(_club_feeds(spark, root, True), _t(spark, root, "club_directory"))


# ----------------------------------------------------------------------------- results feed

def _matches(spark: SparkSession, root: str) -> DataFrame:
    return matches.feed_matches(_t(spark, root, "match_feed"), _t(spark, root, "league_registry"), _t(spark, root, "club_directory"))


def league_table_job(spark: SparkSession, root: str) -> DataFrame:
    return matches.league_table(_matches(spark, root))


def recent_team_form_job(spark: SparkSession, root: str) -> DataFrame:
    return matches.recent_team_form(_matches(spark, root))


def team_match_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return matches.team_match_stats(_t(spark, root, "match_feed"))


def prematch_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return ratings.prematch_ratings(_matches(spark, root), _t(spark, root, "rating_intervals"), _t(spark, root, "club_directory"))


def check_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rows(_t(spark, root, "match_feed"))


# ----------------------------------------------------------------------------- fixtures

def _statsbook(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.latest_fixtures(_t(spark, root, "fixture_feed"), "statsbook", "yyyy-MM-dd")


def list_matches_job(spark: SparkSession, root: str, league: str | None = None, season: str | None = "2023-2024",
                     team: str | None = None, date_from=None, date_to=None, status: str | None = "completed") -> DataFrame:
    return fixtures.list_matches(_statsbook(spark, root), league, season, team, date_from, date_to, status)


def paginate_matches_job(spark: SparkSession, root: str, page: int = 2, page_size: int = 10) -> DataFrame:
    return fixtures.paginate_matches(_statsbook(spark, root), page, page_size)


def team_matches_job(spark: SparkSession, root: str, team: str | None = None, page: int = 1, page_size: int = 20) -> DataFrame:
    """A club's matches; by default the alphabetically first home spelling of the statsbook fixtures."""
    feed = _t(spark, root, "fixture_feed")
    if team is None:
        team = feed.where(F.col("provider") == "statsbook").select(F.min("home")).scalar()
    return fixtures.team_matches(_statsbook(spark, root), team, page, page_size)


def league_seasons_job(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.league_seasons(_t(spark, root, "fixture_feed"), _t(spark, root, "league_registry"))


def season_bounds_job(spark: SparkSession, root: str) -> DataFrame:
    return fixtures.season_bounds(_t(spark, root, "fixture_feed"), _t(spark, root, "league_registry"))


def normalize_dates_job(spark: SparkSession, root: str, column: str = "date",
                        formats: tuple[str, ...] = ("yyyy-MM-dd", "dd.MM.yyyy")) -> DataFrame:
    return fixtures.normalize_dates(_t(spark, root, "fixture_feed"), column, list(formats))


def dedupe_feed_rows_job(spark: SparkSession, root: str, subset=("provider", "game_id"), keep: str = "last",
                         order_by=("scraped_at",)) -> DataFrame:
    out = remove_duplicates(_t(spark, root, "fixture_feed"), list(subset) if subset else None, keep, list(order_by))
    return out.select("provider", "game_id", "scraped_at", "home", "away", "home_score", "away_score")


def match_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    return events.match_bundle(_t(spark, root, "fixture_feed"), _t(spark, root, "player_match_rows"), _t(spark, root, "shot_feed"))


# ----------------------------------------------------------------------------- ratings

def ratings_as_of_job(spark: SparkSession, root: str, as_of: str = "2023-11-15") -> DataFrame:
    return ratings.ratings_as_of(_t(spark, root, "rating_intervals"), as_of)


def rating_snapshots_job(spark: SparkSession, root: str, start: str = "2023-01-01", end: str = "2024-03-31",
                         step_days: int = 30) -> DataFrame:
    return ratings.rating_snapshots(_t(spark, root, "rating_intervals"), start, end, step_days)


def rating_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rating_changes(_t(spark, root, "rating_intervals"))


def distinct_rating_leagues_job(spark: SparkSession, root: str) -> DataFrame:
    return ratings.distinct_rating_leagues(_t(spark, root, "rating_intervals"))


def league_ratings_job(spark: SparkSession, root: str, league: str | None = None, start=None, end=None) -> DataFrame:
    """Current ratings in a league's country; by default the first league by key."""
    registry = _t(spark, root, "league_registry")
    if league is None:
        league = registry.select(F.min("league_key")).first()[0]
    return ratings.league_ratings(_t(spark, root, "rating_intervals"), registry, league, start, end)


def list_ratings_job(spark: SparkSession, root: str, club: str | None = None, date_from=None, date_to=None,
                     limit: int = 100) -> DataFrame:
    return ratings.list_ratings(_t(spark, root, "rating_intervals"), club, date_from, date_to, limit)


# ----------------------------------------------------------------------------- season statistics

def read_standings_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.read_standings(_t(spark, root, "team_season_stats"))


def combine_stat_types_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.combine_stat_types(_t(spark, root, "team_season_stats"))


def expand_stat_bags_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.expand_stat_bags(_t(spark, root, "player_season_stats"))


def query_season_stats_job(spark: SparkSession, root: str, level: str = "player", season: str | None = "2023-2024",
                           stat_type: str | None = "standard", id: str | None = None) -> DataFrame:
    return stats.query_season_stats(_t(spark, root, "team_season_stats"), _t(spark, root, "player_season_stats"),
                                    level, season, stat_type, id)


def season_bundle_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.season_bundle(_t(spark, root, "team_season_stats"), _t(spark, root, "player_season_stats"))


def query_player_ratings_job(spark: SparkSession, root: str, season: str | None = None, search: str | None = "el") -> DataFrame:
    return stats.query_player_ratings(_t(spark, root, "player_season_stats"), season, search)


def search_players_job(spark: SparkSession, root: str, nationality: str | None = None, position: str | None = "mf",
                       search: str | None = "an") -> DataFrame:
    return stats.search_players(_t(spark, root, "player_season_stats"), nationality, position, search)


# ----------------------------------------------------------------------------- players, events, shots

def player_season_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return players.player_season_totals(_t(spark, root, "player_match_rows"), _t(spark, root, "fixture_feed"))


def player_career_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return players.player_career_totals(_t(spark, root, "player_match_rows"), _t(spark, root, "fixture_feed"))


def player_comparison_job(spark: SparkSession, root: str) -> DataFrame:
    return players.player_comparison(_t(spark, root, "player_match_rows"), _t(spark, root, "fixture_feed"))


def player_appearances_job(spark: SparkSession, root: str, team: str | None = None, player_id: int | None = None) -> DataFrame:
    """A team's appearances; by default the alphabetically first team."""
    rows = _t(spark, root, "player_match_rows")
    if team is None and player_id is None:
        team = rows.select(F.min("team")).first()[0]
    return players.player_appearances(rows, _t(spark, root, "fixture_feed"), team, player_id)


def match_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return events.match_summary(_t(spark, root, "match_events"))


def match_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return events.match_timeline(_t(spark, root, "match_events"))


def team_xg_job(spark: SparkSession, root: str) -> DataFrame:
    return events.team_xg(_t(spark, root, "shot_feed"))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Event games with no livescore fixture."""
    parent = _t(spark, root, "fixture_feed").where(F.col("provider") == "livescore")
    return quality.check_foreign_keys(_t(spark, root, "match_events"), ["game_id"], parent, ["game_id"])


def check_unique_job(spark: SparkSession, root: str, table: str = "odds_quotes", keys=("quote_id",)) -> DataFrame:
    return quality.check_unique(_t(spark, root, table), list(keys))


# ----------------------------------------------------------------------------- audit log

def ingestion_run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.ingestion_run_summary(_t(spark, root, "ingestion_runs"))


def source_status_job(spark: SparkSession, root: str) -> DataFrame:
    return audit.source_status(_t(spark, root, "ingestion_runs"))


def recent_ingestions_job(spark: SparkSession, root: str, source: str | None = None, status: str | None = "failed",
                          limit: int = 50) -> DataFrame:
    return audit.recent_ingestions(_t(spark, root, "ingestion_runs"), source, status, limit)


def match_outcome_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcome probabilities for the latest quarter of matches, from a model fitted on the rest."""
    from matchlake.operators.model import match_outcome_model

    feed, registry, directory = _t(spark, root, "match_feed"), _t(spark, root, "league_registry"), _t(spark, root, "club_directory")
    m = matches.accepted_matches(feed, registry, directory).transform(cut_lineage)
    keys = ["league_key", "match_date", "home_club_id", "away_club_id"]
    pre = ratings.prematch_ratings(m, _t(spark, root, "rating_intervals"), directory)
    scored = m.withColumnRenamed("ft_home_goals", "home_score").withColumnRenamed("ft_away_goals", "away_score")
    pre = pre.join(matches.prematch_form(scored), keys, "left")
    return match_outcome_model(m, pre)


def team_season_xg_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected goals per team and season, the season rollup of per-match team xG."""
    return events.team_season_xg(_t(spark, root, "shot_feed"), players.game_seasons(_t(spark, root, "fixture_feed")))


def home_advantage_job(spark: SparkSession, root: str) -> DataFrame:
    """Home, draw and away result rates and goals per match by league and season."""
    return matches.home_advantage(_matches(spark, root))


def head_to_head_job(spark: SparkSession, root: str) -> DataFrame:
    """Record of every pair of clubs that met in the results feed."""
    return matches.head_to_head(_matches(spark, root))


def form_table_job(spark: SparkSession, root: str, last: int = 5) -> DataFrame:
    """League table over each club's last five matches of each league season."""
    return matches.form_table(_matches(spark, root), last)


def player_metric_columns_job(spark: SparkSession, root: str, metrics=people.KEY_METRICS) -> DataFrame:
    """Chosen metrics of any statistics family as columns, one row per player and season."""
    return people.player_metric_columns(_t(spark, root, "player_season_stats"), metrics)
