"""Matches of the results feed resolved to leagues and clubs, and what is computed from them:
league tables, team match statistics and recent form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions.dates import feed_date, season_from_date
from matchlake.operators.clubs import club_key_index, resolve_column
from matchlake.operators.dedupe import latest_rows
from matchlake.operators.odds import latest_feed_matches

MATCH_KEY = ["league_key", "match_date", "home_club_id", "away_club_id"]

# Reasons a results-feed row is not loaded, in the order they are tested.
REJECT_DATE = "date_invalid"
REJECT_LEAGUE = "league_unknown"
REJECT_BLANK = "team_blank"
REJECT_UNRESOLVED = "team_unresolved"


def history_leagues(registry: DataFrame) -> DataFrame:
    """League attributes keyed by the results feed's division code (``div``)."""
    return registry.select(
        F.col("provider_ids")["history"].alias("div"),
        "league_key", "season_start", "season_end", "country_code",
    ).where(F.col("div").isNotNull())


def classify_feed_rows(feed: DataFrame, registry: DataFrame, clubs: DataFrame,
                       columns: Sequence[str] | None = None) -> DataFrame:
    """Every results-feed row with league_key, season, match_date, club ids and ``reject_reason``.

    ``reject_reason`` is null for rows that can be loaded. Other columns are those named in
    ``columns`` (all when None).
    """
    base = ["div", "date_text", "home_team", "away_team", "landed_at", "source_file"]
    if columns is not None:
        feed = feed.select(*base, *[c for c in columns if c not in base])
    leagues = history_leagues(registry)
    index = club_key_index(clubs)
    df = feed.withColumn("match_date", feed_date("date_text")).join(leagues, "div", "left")
    df = resolve_column(df, "home_team", index, "home_club_id")
    df = resolve_column(df, "away_team", index, "away_club_id")
    blank = (F.coalesce(F.trim("home_team"), F.lit("")) == "") | (F.coalesce(F.trim("away_team"), F.lit("")) == "")
    reason = (
        F.when(F.col("match_date").isNull(), F.lit(REJECT_DATE))
        .when(F.col("league_key").isNull(), F.lit(REJECT_LEAGUE))
        .when(blank, F.lit(REJECT_BLANK))
        .when(F.col("home_club_id").isNull() | F.col("away_club_id").isNull(), F.lit(REJECT_UNRESOLVED))
    )
    return (
        df.withColumn("reject_reason", reason)
        .withColumn("season", season_from_date("match_date", "season_start", "season_end"))
        .drop("home_club_id_status", "away_club_id_status")
    )


def accepted_matches(feed: DataFrame, registry: DataFrame, clubs: DataFrame,
                     columns: Sequence[str] = ("ft_home_goals", "ft_away_goals", "ht_home_goals", "ht_away_goals", "ft_result")) -> DataFrame:
    """One row per (league_key, match_date, home_club_id, away_club_id): the latest landed accepted row."""
    rows = classify_feed_rows(feed, registry, clubs, columns).where(F.col("reject_reason").isNull())
    keep = [*MATCH_KEY, "season", "div", "country_code", "landed_at", "source_file", *columns]
    return latest_rows(rows.select(*keep), MATCH_KEY, ["landed_at", "source_file"])


def feed_matches(feed: DataFrame, registry: DataFrame, clubs: DataFrame) -> DataFrame:
    """Warehouse match rows from the results feed (all completed)."""
    m = accepted_matches(feed, registry, clubs)
    return m.select(
        "league_key", "season", "match_date", "home_club_id", "away_club_id",
        F.col("ft_home_goals").alias("home_score"), F.col("ft_away_goals").alias("away_score"),
        F.col("ht_home_goals").alias("halftime_home_score"), F.col("ht_away_goals").alias("halftime_away_score"),
        F.lit("completed").alias("status"),
    )


def club_sides(matches: DataFrame) -> DataFrame:
    """Each match as two rows, one per club: club_id, opponent_id, is_home, goals_for, goals_against."""
    home = F.struct(
        F.col("home_club_id").alias("club_id"), F.col("away_club_id").alias("opponent_id"), F.lit(True).alias("is_home"),
        F.col("home_score").alias("goals_for"), F.col("away_score").alias("goals_against"),
    )
    away = F.struct(
        F.col("away_club_id").alias("club_id"), F.col("home_club_id").alias("opponent_id"), F.lit(False).alias("is_home"),
        F.col("away_score").alias("goals_for"), F.col("home_score").alias("goals_against"),
    )
    return matches.select("league_key", "season", "match_date", F.inline(F.array(home, away)))


def _points(gf, ga):
    return F.when(gf > ga, 3).when(gf == ga, 1).when(gf < ga, 0)


def league_table(matches: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals, points (3/1/0) and position per league, season and club.

    ``matches`` holds completed matches (league_key, season, home/away club ids and scores).
    Position ranks points, goal difference, goals for, all descending; full ties share a place.
    """
    sides = club_sides(matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()))
    t = sides.groupBy("league_key", "season", "club_id").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.count_if(F.col("goals_for") > F.col("goals_against")).cast("int").alias("won"),
        F.count_if(F.col("goals_for") == F.col("goals_against")).cast("int").alias("drawn"),
        F.count_if(F.col("goals_for") < F.col("goals_against")).cast("int").alias("lost"),
        F.sum("goals_for").cast("int").alias("goals_for"),
        F.sum("goals_against").cast("int").alias("goals_against"),
    )
    t = t.withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int")).withColumn(
        "points", (F.col("won") * 3 + F.col("drawn")).cast("int")
    )
    w = Window.partitionBy("league_key", "season").orderBy(
        F.desc("points"), F.desc("goal_difference"), F.desc("goals_for")
    )
    return t.withColumn("position", F.rank().over(w).cast("int"))


def recent_team_form(matches: DataFrame, window: int = 5) -> DataFrame:
    """Points and goals of each club over its previous ``window`` matches of the same league season."""
    sides = club_sides(matches).withColumn("points", _points(F.col("goals_for"), F.col("goals_against")))
    w = Window.partitionBy("league_key", "season", "club_id").orderBy("match_date").rowsBetween(-window, -1)
    return sides.select(
        "league_key", "season", "club_id", "match_date",
        F.count(F.lit(1)).over(w).cast("int").alias("form_matches"),
        F.coalesce(F.sum("points").over(w), F.lit(0)).cast("int").alias("form_points"),
        F.coalesce(F.sum("goals_for").over(w), F.lit(0)).cast("int").alias("form_goals_for"),
        F.coalesce(F.sum("goals_against").over(w), F.lit(0)).cast("int").alias("form_goals_against"),
    )


def prematch_form(matches: DataFrame, window: int = 5) -> DataFrame:
    """Points per match of the home and of the away club over their previous ``window`` matches of
    the same league season, known before kick-off (null before a club's first match)."""
    form = recent_team_form(matches, window).select(
        "league_key", "match_date", "club_id",
        F.when(F.col("form_matches") > 0, F.col("form_points") / F.col("form_matches")).alias("ppm"))
    home = form.select("league_key", "match_date", F.col("club_id").alias("home_club_id"), F.col("ppm").alias("home_form_ppm"))
    away = form.select("league_key", "match_date", F.col("club_id").alias("away_club_id"), F.col("ppm").alias("away_form_ppm"))
    keys = ["league_key", "match_date", "home_club_id", "away_club_id"]
    return matches.select(*keys).join(home, ["league_key", "match_date", "home_club_id"], "left").join(
        away, ["league_key", "match_date", "away_club_id"], "left").select(*keys, "home_form_ppm", "away_form_ppm")


def team_match_stats(feed: DataFrame) -> DataFrame:
    """Each match of the results feed split into a home row and an away row of team statistics."""
    stats = ["shots", "shots_on_target", "fouls", "corners", "yellows", "reds"]
    cols = ["ft_home_goals", "ft_away_goals", *[f"{side}_{s}" for side in ("home", "away") for s in stats]]
    m = latest_feed_matches(feed, cols)

    def side(is_home: bool):
        me, other = ("home", "away") if is_home else ("away", "home")
        return F.struct(
            F.lit(is_home).alias("is_home"),
            F.col(f"{me}_team").alias("team"),
            F.col(f"ft_{me}_goals").alias("goals_for"),
            F.col(f"ft_{other}_goals").alias("goals_against"),
            F.col(f"{me}_shots").alias("shots"),
            F.col(f"{me}_shots_on_target").alias("shots_on_target"),
            F.col(f"{me}_fouls").alias("fouls"),
            F.col(f"{me}_corners").alias("corners"),
            F.col(f"{me}_yellows").alias("yellow_cards"),
            F.col(f"{me}_reds").alias("red_cards"),
        )

    return m.select(
        "div", feed_date("date_text").alias("match_date"), "home_team", "away_team",
        F.inline(F.array(side(True), side(False))),
    )


def form_table(matches: DataFrame, last: int = 5) -> DataFrame:
    """League table over each club's latest ``last`` matches of each league season.

    The latest matches come from ``row_number() <= last`` per club and season, which Spark
    limits on the map side before the shuffle. Position ranks points, goal difference and
    goals for, all descending; full ties share a place.
    """
    sides = club_sides(matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()))
    w = Window.partitionBy("league_key", "season", "club_id").orderBy(F.desc("match_date"))
    recent = sides.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= last)
    t = recent.groupBy("league_key", "season", "club_id").agg(
        F.count(F.lit(1)).cast("int").alias("played"),
        F.sum(_points(F.col("goals_for"), F.col("goals_against"))).cast("int").alias("points"),
        F.sum("goals_for").cast("int").alias("goals_for"),
        F.sum("goals_against").cast("int").alias("goals_against"),
    ).withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int"))
    rank = Window.partitionBy("league_key", "season").orderBy(F.desc("points"), F.desc("goal_difference"), F.desc("goals_for"))
    return t.withColumn("position", F.rank().over(rank).cast("int"))


def home_advantage(matches: DataFrame) -> DataFrame:
    """Per league and season: matches, home/draw/away result rates and goals per match by side."""
    m = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    n = F.count(F.lit(1))
    return m.groupBy("league_key", "season").agg(
        n.alias("matches"),
        (F.count_if(F.col("home_score") > F.col("away_score")) / n).alias("home_win_rate"),
        (F.count_if(F.col("home_score") == F.col("away_score")) / n).alias("draw_rate"),
        (F.count_if(F.col("home_score") < F.col("away_score")) / n).alias("away_win_rate"),
        F.avg("home_score").alias("home_goals_per_match"),
        F.avg("away_score").alias("away_goals_per_match"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of clubs that met: one row per pair (club_a < club_b), with matches,
    each side's wins, draws and goals, over all leagues and seasons. Only pairs that played each
    other appear, so the output grows with the matches, not with the square of the clubs."""
    m = matches.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    a_home = F.col("home_club_id") < F.col("away_club_id")
    a_goals = F.when(a_home, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(a_home, F.col("away_score")).otherwise(F.col("home_score"))
    p = m.select(
        F.least("home_club_id", "away_club_id").alias("club_a"), F.greatest("home_club_id", "away_club_id").alias("club_b"),
        a_goals.alias("ga"), b_goals.alias("gb"))
    return p.groupBy("club_a", "club_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") > F.col("gb")).alias("wins_a"),
        F.count_if(F.col("ga") == F.col("gb")).alias("draws"),
        F.count_if(F.col("ga") < F.col("gb")).alias("wins_b"),
        F.sum("ga").cast("bigint").alias("goals_a"),
        F.sum("gb").cast("bigint").alias("goals_b"),
    )


# Reference SQL (DuckDB) for league_table over views match_feed, league_registry and club_directory.
LEAGUE_TABLE_SQL = r"""
WITH spellings AS (
  SELECT club_id, unnest(list_concat([name], coalesce(alternative_names, []), coalesce(map_values(source_ids), []))) AS s
  FROM club_directory
), keys AS (
  SELECT DISTINCT club_id, trim(regexp_replace(regexp_replace(lower(s), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g')) AS k
  FROM spellings
), idx AS (
  SELECT k, min(club_id) AS club_id FROM keys WHERE k IS NOT NULL AND k <> '' GROUP BY k HAVING count(*) = 1
), f AS (
  SELECT r.league_key, r.season_start, r.season_end,
         coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y'))::DATE AS d,
         h.club_id AS home, a.club_id AS away, ft_home_goals AS hg, ft_away_goals AS ag, landed_at, source_file
  FROM match_feed m
  JOIN league_registry r ON r.provider_ids['history'] = m.div
  JOIN idx h ON h.k = trim(regexp_replace(regexp_replace(lower(m.home_team), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'))
  JOIN idx a ON a.k = trim(regexp_replace(regexp_replace(lower(m.away_team), '[^\p{L}\p{N}_\s-]', '', 'g'), '\s+', ' ', 'g'))
), one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key, d, home, away ORDER BY landed_at DESC, source_file DESC) AS rn
                 FROM f WHERE d IS NOT NULL) WHERE rn = 1
), sides AS (
  SELECT league_key, CASE WHEN season_start > season_end THEN
           CASE WHEN month(d) >= season_start THEN year(d)::VARCHAR || '-' || (year(d) + 1)::VARCHAR
                ELSE (year(d) - 1)::VARCHAR || '-' || year(d)::VARCHAR END
         ELSE year(d)::VARCHAR END AS season, club_id, gf, ga
  FROM one, (VALUES (1), (2)) AS side(n),
       LATERAL (SELECT CASE WHEN n = 1 THEN home ELSE away END AS club_id,
                       CASE WHEN n = 1 THEN hg ELSE ag END AS gf, CASE WHEN n = 1 THEN ag ELSE hg END AS ga)
), t AS (
  SELECT league_key, season, club_id, count(*)::INT AS played, count(*) FILTER (WHERE gf > ga)::INT AS won,
         count(*) FILTER (WHERE gf = ga)::INT AS drawn, count(*) FILTER (WHERE gf < ga)::INT AS lost,
         sum(gf)::INT AS goals_for, sum(ga)::INT AS goals_against
  FROM sides GROUP BY ALL
)
SELECT *, (goals_for - goals_against)::INT AS goal_difference, (3 * won + drawn)::INT AS points,
       rank() OVER (PARTITION BY league_key, season ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC)::INT AS position
FROM t
"""
