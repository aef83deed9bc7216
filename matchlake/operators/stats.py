"""Team and player season statistics: published standings, stat families and metric bags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions.text import club_key
from matchlake.operators.dedupe import latest_rows

TEAM_STAT_FAMILIES = (
    "standard", "keeper", "keeper_adv", "shooting", "passing", "passing_types", "gca", "defense",
    "possession", "playing_time", "misc", "scores_fixtures",
)
PLAYER_STAT_FAMILIES = (
    "standard", "keeper", "shooting", "passing", "passing_types", "gca", "defense", "possession",
    "playing_time", "misc", "summary", "ratings",
)


def with_team_key(df: DataFrame, column: str = "team") -> DataFrame:
    return df.withColumn("team_key", club_key(column))


def matches_played() -> F.Column:
    """Matches played: ``games``, or ``mp`` when games is missing."""
    return F.coalesce(F.col("games"), F.col("mp")).cast("int")


def read_standings(team_stats: DataFrame) -> DataFrame:
    """The provider's published league table from its standard team statistics.

    Position ranks points, goal difference, goals for (descending, missing figures last) within
    each provider, league and season; full ties share a place.
    """
    s = with_team_key(team_stats.where(F.col("stat_type") == "standard"))
    s = latest_rows(s, ["provider", "league_id", "season", "team_key"], ["extracted_at"])
    w = Window.partitionBy("provider", "league_id", "season").orderBy(
        F.col("pts").desc_nulls_last(), F.col("gd").desc_nulls_last(), F.col("gf").desc_nulls_last()
    )
    return s.select(
        "provider", "league_id", "season", "team_key", matches_played().alias("matches_played"),
        "wins", "draws", "losses", "gf", "ga", "pts", F.rank().over(w).cast("int").alias("position"),
    )


def combine_stat_types(team_stats: DataFrame, provider: str = "statsbook") -> DataFrame:
    """One wide row per team season: every family's metrics in one map, keys prefixed by family."""
    s = with_team_key(team_stats.where(F.col("provider") == provider))
    s = latest_rows(s.select("league_id", "season", "team_key", "stat_type", "games", "mp", "metrics", "extracted_at"),
                    ["league_id", "season", "team_key", "stat_type"], ["extracted_at"])
    prefixed = F.transform(
        F.coalesce(F.map_entries("metrics"), F.array().cast("array<struct<key:string,value:double>>")),
        lambda e: F.struct(F.concat(F.col("stat_type"), F.lit("_"), e["key"]).alias("key"), e["value"].alias("value")),
    )
    g = s.groupBy("league_id", "season", "team_key").agg(
        F.count(F.lit(1)).cast("int").alias("families"),
        F.max(F.when(F.col("stat_type") == "standard", matches_played())).alias("matches_played"),
        F.flatten(F.collect_list(prefixed)).alias("__entries"),
    )
    return g.select(
        "league_id", "season", "team_key", "families", "matches_played",
        F.map_from_entries("__entries").alias("metrics"),
    )


def expand_stat_bags(player_stats: DataFrame) -> DataFrame:
    """One row per metric of every player season row (rows with a null or empty bag give none)."""
    return player_stats.select(
        "provider", "player_id", "season", "stat_type", "extracted_at",
        F.explode("metrics").alias("metric", "value"),
    )


def season_stats(team_stats: DataFrame, league_ids: DataFrame) -> DataFrame:
    """Warehouse team season stats: league resolved through the provider's league id, one row per
    (provider, league_key, season, team_key, stat_type) from the latest extraction, renamed columns.

    ``league_ids`` has provider, league_id and league_key. Rows without a league are dropped here;
    the load quarantines them.
    """
    s = with_team_key(team_stats).join(league_ids, ["provider", "league_id"])
    s = latest_rows(s, ["provider", "league_key", "season", "team_key", "stat_type"], ["extracted_at"])
    return s.select(
        "provider", "league_key", "season", "team_key", "stat_type", matches_played().alias("matches_played"),
        "wins", "draws", "losses", F.col("gf").alias("goals_for"), F.col("ga").alias("goals_against"),
        F.col("gd").alias("goal_difference"), F.col("pts").alias("points"), F.col("metrics").alias("stats"),
        "extracted_at",
    )


def player_season_stats_latest(player_stats: DataFrame) -> DataFrame:
    """Player season stats, one row per (provider, player_id, season, stat_type), latest extraction."""
    return latest_rows(player_stats, ["provider", "player_id", "season", "stat_type"], ["extracted_at"])


def query_season_stats(team_stats: DataFrame, player_stats: DataFrame, level: str, season: str | None = None,
                       stat_type: str | None = None, id: str | None = None) -> DataFrame:
    """Team or player season statistics filtered by season, stat family and id."""
    if level == "player":
        df = player_stats
        if id is not None:
            df = df.where(F.col("player_id") == id)
    elif level == "team":
        df = team_stats.withColumn("player_id", F.lit(None).cast("string")).withColumn("player", F.lit(None).cast("string")).withColumn(
            "goals", F.lit(None).cast("int")
        )
        if id is not None:
            df = df.where(F.col("team") == id)
    else:
        raise ValueError("level must be team or player")
    if season is not None:
        df = df.where(F.col("season") == season)
    if stat_type is not None:
        df = df.where(F.col("stat_type") == stat_type)
    cols = ["provider", "league_id", "season", "team", "player_id", "player", "stat_type", "games", "mp", "goals", "metrics", "extracted_at"]
    df = df.select(*cols)
    keys = ["provider", "player_id", "season", "stat_type"] if level == "player" else ["provider", "league_id", "season", "team", "stat_type"]
    df = latest_rows(df, keys, ["extracted_at"])
    return df.select(
        "provider", "league_id", "season", "team", "player_id", "player", "stat_type",
        matches_played().alias("matches_played"), "goals", "metrics",
    )


def season_bundle(team_stats: DataFrame, player_stats: DataFrame, provider: str = "statsbook") -> DataFrame:
    """One row per team season with its standard figures and its players' standard figures as an array."""
    t = with_team_key(team_stats.where((F.col("provider") == provider) & (F.col("stat_type") == "standard")))
    t = latest_rows(t.select("league_id", "season", "team_key", "games", "mp", "pts", "gf", "ga", "extracted_at"),
                    ["league_id", "season", "team_key"], ["extracted_at"])
    p = with_team_key(player_stats.where((F.col("provider") == provider) & (F.col("stat_type") == "standard")))
    p = latest_rows(p.select("league_id", "season", "team_key", "player_id", "player", "minutes", "goals", "assists", "extracted_at"),
                    ["league_id", "season", "team_key", "player_id"], ["extracted_at"])
    players = p.groupBy("league_id", "season", "team_key").agg(
        F.sort_array(F.collect_list(F.struct("player_id", "player", "minutes", "goals", "assists"))).alias("players")
    )
    empty = F.array().cast("array<struct<player_id:string,player:string,minutes:int,goals:int,assists:int>>")
    return t.join(players, ["league_id", "season", "team_key"], "left").select(
        "league_id", "season", "team_key", matches_played().alias("matches_played"),
        F.col("pts").alias("points"), F.col("gf").alias("goals_for"), F.col("ga").alias("goals_against"),
        F.coalesce("players", empty).alias("players"),
    )


def query_player_ratings(player_stats: DataFrame, season: str | None = None, search: str | None = None) -> DataFrame:
    """Overall and potential rating per player and season from the ratings provider."""
    r = player_stats.where((F.col("provider") == "ratingsdb") & (F.col("stat_type") == "ratings"))
    if season is not None:
        r = r.where(F.col("season") == season)
    if search is not None:
        r = r.where(F.lower("player").contains(search.lower()))
    r = latest_rows(r.select("player_id", "season", "player", "team", "metrics", "positions", "extracted_at"),
                    ["player_id", "season"], ["extracted_at"])
    return r.select(
        "player_id", "season", "player", "team",
        F.col("metrics")["overall"].alias("overall"),
        F.col("metrics")["potential"].alias("potential"), "positions",
    )


def search_players(player_stats: DataFrame, nationality: str | None = None, position: str | None = None,
                   search: str | None = None, limit: int = 100) -> DataFrame:
    """Players (provider, player_id) described by their latest row, filtered by case-insensitive
    substrings; the first ``limit`` by name."""
    p = player_stats.select("provider", "player_id", "player", "nationality", "position", "season", "extracted_at")
    p = latest_rows(p, ["provider", "player_id"], ["extracted_at", "season"])
    for col, text in (("nationality", nationality), ("position", position), ("player", search)):
        if text is not None:
            p = p.where(F.lower(col).contains(text.lower()))
    order = [F.lower("player"), F.col("provider"), F.col("player_id")]
    top = p.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "provider", "player_id", "player", "nationality", "position",
    )


# Reference SQL (DuckDB) for read_standings over the view team_season_stats.
READ_STANDINGS_SQL = r"""
WITH s AS (
  SELECT *, trim(regexp_replace(regexp_replace(lower(team), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g')) AS team_key
  FROM team_season_stats WHERE stat_type = 'standard'
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provider, league_id, season, team_key ORDER BY extracted_at DESC) AS rn FROM s)
  WHERE rn = 1
)
SELECT provider, league_id, season, team_key, coalesce(games, mp) AS matches_played, wins, draws, losses, gf, ga, pts,
       rank() OVER (PARTITION BY provider, league_id, season ORDER BY pts DESC NULLS LAST, gd DESC NULLS LAST, gf DESC NULLS LAST)::INT AS position
FROM one
"""
