"""Player match rows (lineups and statistics): totals, careers, comparisons and appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators.dedupe import latest_rows


def latest_player_rows(rows: DataFrame) -> DataFrame:
    """One row per (game_id, player_id): the latest extraction."""
    return latest_rows(rows, ["game_id", "player_id"], ["extracted_at"])


def game_seasons(fixtures: DataFrame, provider: str = "livescore") -> DataFrame:
    """The season of each game of a provider's fixtures (game_id, season)."""
    return fixtures.where(F.col("provider") == provider).groupBy("game_id").agg(F.max("season").alias("season"))


def game_dates(fixtures: DataFrame, provider: str = "livescore", date_format: str = "dd.MM.yyyy") -> DataFrame:
    """The date of each game from its latest fixture row (game_id, match_date)."""
    f = latest_rows(fixtures.where(F.col("provider") == provider).select("game_id", "date", "scraped_at"), ["game_id"], ["scraped_at"])
    return f.select("game_id", F.try_to_date("date", date_format).alias("match_date"))


def _with_season(rows: DataFrame, fixtures: DataFrame) -> DataFrame:
    return latest_player_rows(rows).join(game_seasons(fixtures), "game_id")


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count_if(F.col("minutes") > 0).alias("appearances"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("bigint").alias("assists"),
    )


def player_season_totals(rows: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Appearances, minutes, goals and assists per player, team and season."""
    r = _with_season(rows.select("game_id", "player_id", "team", "minutes", "goals", "assists", "extracted_at"), fixtures)
    return _totals(r, ["player_id", "team", "season"])


def per90(goals: str, minutes: str) -> F.Column:
    return F.when(F.col(minutes) > 0, F.col(goals) * 90.0 / F.col(minutes))


def player_career_totals(rows: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Per-season rows and one career row (season null) per player, with goals per 90 minutes.

    One aggregation with grouping sets: (player, season) and (player).
    """
    r = _with_season(rows.select("game_id", "player_id", "minutes", "goals", "assists", "extracted_at"), fixtures)
    g = r.groupingSets([["player_id", "season"], ["player_id"]], "player_id", "season").agg(
        F.count_if(F.col("minutes") > 0).alias("appearances"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.coalesce(F.sum("assists"), F.lit(0)).cast("bigint").alias("assists"),
    )
    return g.withColumn("goals_per90", per90("goals", "minutes"))


def player_comparison(rows: DataFrame, fixtures: DataFrame, min_minutes: int = 900) -> DataFrame:
    """Percentile rank of goals per 90 among players of the same position and season."""
    r = _with_season(rows.select("game_id", "player_id", "position", "minutes", "goals", "extracted_at"), fixtures)
    totals = r.groupBy("season", "player_id").agg(
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("minutes"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
    )
    pos_counts = r.where(F.col("position").isNotNull()).groupBy("season", "player_id", "position").agg(F.count(F.lit(1)).alias("n"))
    main_pos = pos_counts.groupBy("season", "player_id").agg(
        F.min_by("position", F.struct(-F.col("n"), F.col("position"))).alias("position")
    )
    t = totals.where(F.col("minutes") >= min_minutes).join(main_pos, ["season", "player_id"], "left").withColumn(
        "goals_per90", per90("goals", "minutes")
    )
    w = Window.partitionBy("season", "position").orderBy("goals_per90")
    return t.select("season", "player_id", "position", "minutes", "goals_per90", F.percent_rank().over(w).alias("pct_rank"))


def player_appearances(rows: DataFrame, fixtures: DataFrame, team: str | None = None, player_id: int | None = None) -> DataFrame:
    """A team's players across its matches, or one player's matches, with date, status and minutes."""
    r = latest_player_rows(rows.select("game_id", "player_id", "team", "player", "status", "minutes", "extracted_at"))
    r = r.where(F.col("status").isin("starter", "substitute"))
    if team is not None:
        r = r.where(F.col("team") == team)
    if player_id is not None:
        r = r.where(F.col("player_id") == player_id)
    return r.join(game_dates(fixtures), "game_id", "left").select(
        "game_id", "match_date", "team", "player_id", "player", "status", "minutes"
    )


def lineups(rows: DataFrame) -> DataFrame:
    """Warehouse lineup rows: one per (game_id, player_id), with the expected return parsed as a date."""
    r = latest_player_rows(rows)
    return r.select(
        "game_id", "player_id", "team", "is_home", "status", "position", "shirt", "minutes", "goals", "assists",
        "shots", "rating", "missing_reason",
        F.try_to_date("expected_return", "yyyy-MM-dd").alias("expected_return_date"),
    )


# Reference SQL (DuckDB) for player_season_totals over views player_match_rows and fixture_feed.
PLAYER_SEASON_TOTALS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id, player_id ORDER BY extracted_at DESC) AS rn FROM player_match_rows)
  WHERE rn = 1
), g AS (SELECT game_id, max(season) AS season FROM fixture_feed WHERE provider = 'livescore' GROUP BY game_id)
SELECT player_id, team, season, count(*) FILTER (WHERE minutes > 0)::BIGINT AS appearances,
       coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(assists), 0)::BIGINT AS assists
FROM r JOIN g USING (game_id) GROUP BY player_id, team, season
"""
