"""Provider fixtures: browsing, paging, league seasons and season bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions.dates import parse_date_formats, season_end_date, season_start_date
from matchlake.functions.text import club_key
from matchlake.operators.clubs import league_ids_for
from matchlake.operators.dedupe import latest_rows

MAX_PAGE_SIZE = 100


def latest_fixtures(fixtures: DataFrame, provider: str, date_format: str) -> DataFrame:
    """One row per game_id of a provider, from the latest scrape, with ``match_date`` and ``status``."""
    f = fixtures.where(F.col("provider") == provider)
    one = latest_rows(f, ["game_id"], ["scraped_at"])
    return one.withColumn("match_date", F.try_to_date("date", date_format)).withColumn(
        "status", F.when(F.col("home_score").isNotNull(), F.lit("completed")).otherwise(F.lit("scheduled"))
    )


def list_matches(matches: DataFrame, league: str | None = None, season: str | None = None, team: str | None = None,
                 date_from=None, date_to=None, status: str | None = None) -> DataFrame:
    """Matches passing every given filter (AND). ``team`` matches home or away by club key;
    dates are whole inclusive days. Only an absent filter is skipped, so 0 or "" still filter."""
    m = matches
    if league is not None:
        m = m.where(F.col("league_id") == league)
    if season is not None:
        m = m.where(F.col("season") == season)
    if team is not None:
        k = club_key(F.lit(team))
        m = m.where((club_key("home") == k) | (club_key("away") == k))
    if date_from is not None:
        m = m.where(F.col("match_date") >= F.lit(str(date_from)).cast("date"))
    if date_to is not None:
        m = m.where(F.col("match_date") <= F.lit(str(date_to)).cast("date"))
    if status is not None:
        m = m.where(F.col("status") == status)
    return m.select("game_id", "league_id", "season", "match_date", "home", "away", "home_score", "away_score", "status")


def paginate(df: DataFrame, order_by: list, page: int = 1, page_size: int = 20, pos_in_page: bool = False) -> DataFrame:
    """One 1-based page of ``df`` in a fixed order, with ``pos``, ``total``, ``pages`` and ``page``.

    ``pos`` is the place in the whole order, or within the page with ``pos_in_page``.

    The page is a top-k with an offset (``TakeOrderedAndProject``); the total is a scalar
    subquery, so nothing is collected to the driver.
    """
    if page < 1:
        raise ValueError("page starts at 1")
    page_size = max(1, min(int(page_size), MAX_PAGE_SIZE))
    offset = (page - 1) * page_size
    total = df.select(F.count(F.lit(1))).scalar()
    rows = df.orderBy(*order_by).offset(offset).limit(page_size)
    w = Window.orderBy(*order_by)
    return rows.select(
        "*",
        (F.row_number().over(w) + F.lit(0 if pos_in_page else offset)).cast("int").alias("pos"),
        total.alias("total"),
        F.ceil(total / F.lit(page_size)).cast("int").alias("pages"),
        F.lit(page).cast("int").alias("page"),
    )


def paginate_matches(matches: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """A page of matches ordered by date (missing dates last), then game_id."""
    p = paginate(matches, [F.col("match_date").asc_nulls_last(), F.col("game_id").asc()], page, page_size)
    return p.select("pos", "game_id", "match_date", "home", "away", "total", "pages", "page")


def team_matches(matches: DataFrame, team, page: int = 1, page_size: int = 20) -> DataFrame:
    """A club's home and away matches, newest first, one page at a time.

    ``team`` is a spelling, or a Column such as a scalar subquery.
    """
    k = club_key(team if isinstance(team, F.Column) else F.lit(team))
    m = matches.where((club_key("home") == k) | (club_key("away") == k)).withColumn("is_home", club_key("home") == k)
    p = paginate(m, [F.col("match_date").desc_nulls_last(), F.col("game_id").asc()], page, page_size, pos_in_page=True)
    return p.select("pos", "game_id", "match_date", "home", "away", "home_score", "away_score", "is_home")


def fixtures_with_league(fixtures: DataFrame, registry: DataFrame) -> DataFrame:
    """Fixtures whose league_id is their provider's id for a registered league, with that league_key."""
    ids = (league_ids_for(registry).select(
        "league_key", "provider", F.col("provider_league_id").alias("league_id"), "season_start", "season_end"
    ))
    return fixtures.join(ids, ["provider", "league_id"])


def league_seasons(fixtures: DataFrame, registry: DataFrame) -> DataFrame:
    """Seasons of each league, newest first, with the number of distinct fixtures in each."""
    f = fixtures_with_league(fixtures.select("provider", "league_id", "season", "game_id"), registry)
    s = f.groupBy("league_key", "season").agg(F.count_distinct("provider", "game_id").alias("fixtures"))
    w = Window.partitionBy("league_key").orderBy(F.desc("season"))
    return s.withColumn("season_rank", F.row_number().over(w).cast("int"))


def season_bounds(fixtures: DataFrame, registry: DataFrame) -> DataFrame:
    """Start and end dates of every league season from its label and the league's months.

    A label ``Y-Z`` starts on the first day of the start month of Y and ends on the last day of
    the end month of Z; a label ``Y`` ends in Y when the end month is not before the start
    month, else in Y+1. Only each league's season with the latest start is current.
    """
    s = fixtures_with_league(fixtures.select("provider", "league_id", "season"), registry).select(
        "league_key", "season", "season_start", "season_end"
    ).distinct()
    b = s.select(
        "league_key", "season",
        season_start_date("season", "season_start").alias("start_date"),
        season_end_date("season", "season_start", "season_end").alias("end_date"),
    )
    latest = Window.partitionBy("league_key")
    return b.withColumn(
        "is_current", F.coalesce(F.col("start_date") == F.max("start_date").over(latest), F.lit(False))
    )


def normalize_dates(df: DataFrame, column: str, formats: list[str]) -> DataFrame:
    """Each distinct raw value of ``column`` with the date of the first format that parses it."""
    return df.select(F.col(column).alias("raw")).distinct().select("raw", parse_date_formats("raw", formats).alias("parsed"))


# Reference SQL (DuckDB) for league_seasons over views fixture_feed and league_registry.
LEAGUE_SEASONS_SQL = """
WITH ids AS (SELECT league_key, unnest(map_keys(provider_ids)) AS provider, unnest(map_values(provider_ids)) AS pid FROM league_registry),
f AS (SELECT ids.league_key, season, count(DISTINCT (f.provider, game_id))::BIGINT AS fixtures
      FROM fixture_feed f JOIN ids ON ids.provider = f.provider AND ids.pid = f.league_id GROUP BY ALL)
SELECT league_key, season, fixtures, row_number() OVER (PARTITION BY league_key ORDER BY season DESC)::INT AS season_rank FROM f
"""

# Reference SQL (DuckDB) for season_bounds over views fixture_feed and league_registry.
SEASON_BOUNDS_SQL = """
WITH ids AS (SELECT league_key, season_start, season_end, unnest(map_keys(provider_ids)) AS provider,
                    unnest(map_values(provider_ids)) AS pid FROM league_registry),
s AS (SELECT DISTINCT ids.league_key, f.season, season_start, season_end,
             regexp_extract(f.season, '^(\\d{4})(?:-(\\d{4}))?$', 1) AS y, regexp_extract(f.season, '^(\\d{4})(?:-(\\d{4}))?$', 2) AS z
      FROM fixture_feed f JOIN ids ON ids.provider = f.provider AND ids.pid = f.league_id),
b AS (SELECT league_key, season,
             CASE WHEN y <> '' THEN make_date(y::INT, season_start, 1) END AS start_date,
             CASE WHEN y <> '' THEN last_day(make_date(CASE WHEN z <> '' THEN z::INT WHEN season_end >= season_start THEN y::INT
                                                       ELSE y::INT + 1 END, season_end, 1)) END AS end_date
      FROM s)
SELECT *, coalesce(start_date = max(start_date) OVER (PARTITION BY league_key), false) AS is_current FROM b
"""
