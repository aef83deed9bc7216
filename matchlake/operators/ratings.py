"""Club rating intervals: a rating (Elo) valid from ``From`` to ``To``, both days inclusive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators.clubs import club_key_index, resolve_column
from matchlake.operators.dedupe import latest_rows
from matchlake.operators.intervals import interval_in_force
from matchlake.operators.ranking import skew_safe_rank

RATING_COLUMNS = ["Rank", "Club", "Country", "Level", "Elo", "From", "To"]


def _date(d) -> F.Column:
    if isinstance(d, (dt.date, str)):
        return F.lit(str(d)).cast("date")
    return d


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a rating and a well-ordered interval, exact repeats removed."""
    return ratings.where(F.col("Elo").isNotNull() & (F.col("From") <= F.col("To"))).dropDuplicates()


def _latest_interval(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the preferred interval (latest From, higher Elo, better Rank)."""
    return latest_rows(df, keys, ["From", "Elo", -F.col("Rank")])


def ratings_as_of(ratings: DataFrame, as_of) -> DataFrame:
    """The rating in force for every club on ``as_of``; a club in a gap has no row."""
    d = _date(as_of)
    live = clean_ratings(ratings).where((F.col("From") <= d) & (d <= F.col("To")))
    r = _latest_interval(live, ["Club"])
    return r.select(
        F.col("Club").alias("club"), F.col("Country").alias("country"), F.col("Level").alias("level"),
        F.col("Elo").alias("elo"), F.col("Rank").alias("rank"),
        F.col("From").alias("valid_from"), F.col("To").alias("valid_to"),
    )


def rating_snapshots(ratings: DataFrame, start, end, step_days: int = 30) -> DataFrame:
    """Ratings sampled on the grid start, start + step, ... up to end, tagged with snapshot_date.

    Each interval generates only the grid points it covers (a range join done as an explode of
    a bounded sequence), so no grid-by-interval product is ever formed.
    """
    s, e = _date(start), _date(end)
    r = clean_ratings(ratings)
    lo = F.greatest(F.col("From"), s)
    hi = F.least(F.col("To"), e)
    first = F.ceil(F.datediff(lo, s) / F.lit(step_days)).cast("int")
    last = F.floor(F.datediff(hi, s) / F.lit(step_days)).cast("int")
    grid = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    points = r.where(lo <= hi).withColumn("__k", F.explode(grid))
    points = points.withColumn("snapshot_date", F.date_add(s, F.col("__k") * step_days))
    one = _latest_interval(points.drop("__k"), ["snapshot_date", "Club"])
    return one.select(
        "snapshot_date", F.col("Club").alias("club"), F.col("Country").alias("country"),
        F.col("Level").alias("level"), F.col("Elo").alias("elo"),
        F.col("From").alias("valid_from"), F.col("To").alias("valid_to"),
    )


def rating_changes(ratings: DataFrame) -> DataFrame:
    """Each club's rating by date (the interval end), its change since the previous one, and its
    rank among all clubs rated on that date."""
    r = _latest_interval(clean_ratings(ratings).withColumn("date", F.col("To")), ["Club", "date"])
    w = Window.partitionBy("Club").orderBy("date")
    r = r.select(
        F.col("Club").alias("club"), "date", F.col("Elo").alias("elo"),
        (F.col("Elo") - F.lag("Elo").over(w)).alias("change"),
    )
    ranked = skew_safe_rank(r, ["date"], "elo", "date_rank", descending=True)
    return ranked.select("club", "date", "elo", "change", "date_rank")


def distinct_rating_leagues(ratings: DataFrame) -> DataFrame:
    """Country-level leagues present in the feed: league_code ``<Country>_<Level>`` and a label."""
    d = ratings.select("Country", "Level").distinct()
    return d.select(
        F.concat_ws("_", "Country", F.col("Level").cast("string")).alias("league_code"),
        F.concat(F.col("Country"), F.lit(" Level "), F.col("Level").cast("string")).alias("label"),
    )


def league_ratings(ratings: DataFrame, registry: DataFrame, league: str | None, start=None, end=None) -> DataFrame:
    """Current ratings (interval covering the feed's latest date) of clubs in the league's country.

    An unknown league keeps every country. ``start``/``end`` bound the interval end.
    """
    latest = ratings.select(F.max("To")).scalar()
    cur = ratings.where((F.col("From") <= latest) & (latest <= F.col("To"))).dropDuplicates()
    if league is not None:
        code = registry.where(F.col("league_key") == league).select(F.max("country_code")).scalar()
        cur = cur.where(F.coalesce(F.col("Country") == code, code.isNull()))
    if start is not None:
        cur = cur.where(F.col("To") >= _date(start))
    if end is not None:
        cur = cur.where(F.col("To") <= _date(end))
    return cur.select(*RATING_COLUMNS)


def list_ratings(ratings: DataFrame, club: str | None = None, date_from=None, date_to=None, limit: int = 100) -> DataFrame:
    """Newest ratings first, highest first within a date; at most ``limit`` rows (capped at 1000)."""
    limit = max(0, min(int(limit), 1000))
    r = ratings.where(F.col("Elo").isNotNull() & (F.col("From") <= F.col("To")))
    if club is not None:
        r = r.where(F.col("Club") == club)
    if date_from is not None:
        r = r.where(F.col("To") >= _date(date_from))
    if date_to is not None:
        r = r.where(F.col("To") <= _date(date_to))
    top = r.dropDuplicates().orderBy(F.desc("To"), F.desc("Elo"), F.asc("Club")).limit(limit)
    w = Window.orderBy(F.desc("To"), F.desc("Elo"), F.asc("Club"))
    return top.select(
        F.row_number().over(w).cast("int").alias("pos"), F.col("Club").alias("club"), F.col("To").alias("date"),
        F.col("Elo").alias("elo"), F.col("Rank").alias("rank"),
    )


def resolved_ratings(ratings: DataFrame, clubs: DataFrame) -> DataFrame:
    """Clean rating intervals with the directory club of each Club spelling (unresolved dropped)."""
    r = resolve_column(clean_ratings(ratings), "Club", club_key_index(clubs), "club_id")
    return r.where(F.col("club_id").isNotNull()).drop("club_id_status")


def ratings_at(points: DataFrame, ratings: DataFrame, club: str, day: str, out: str) -> DataFrame:
    """Add ``out``: the Elo in force for the club ``club`` on ``day``, null if there is none.

    ``ratings`` comes from ``resolved_ratings``. Of several intervals the latest to begin counts, then the
    higher Elo, then the better rank.
    """
    return interval_in_force(points, club, day, ratings.select(F.col("club_id").alias(club), "From", "To", "Elo", "Rank"), "From", "To",
                             [F.col("From"), F.col("Elo"), -F.col("Rank")], "Elo", out)


def prematch_ratings(matches: DataFrame, ratings: DataFrame, clubs: DataFrame) -> DataFrame:
    """Home and away Elo in force the day before each match, so no rating from the match day on is used."""
    keys = ["league_key", "match_date", "home_club_id", "away_club_id"]
    r = resolved_ratings(ratings, clubs)
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"{side}_club_id").alias("club")) for side in ("home", "away")])
    points = matches.select(*keys, F.date_sub("match_date", 1).alias("day_before"), F.inline(sides))
    rated = ratings_at(points, r, "club", "day_before", "elo")
    return rated.groupBy(*keys).agg(*[F.max(F.when(F.col("side") == side, F.col("elo"))).alias(f"{side}_elo") for side in ("home", "away")])


# Reference SQL (DuckDB) for distinct_rating_leagues over the view rating_intervals.
DISTINCT_RATING_LEAGUES_SQL = """
SELECT DISTINCT "Country" || '_' || "Level"::VARCHAR AS league_code, "Country" || ' Level ' || "Level"::VARCHAR AS label
FROM rating_intervals
"""

# Reference SQL (DuckDB) for ratings_as_of on 2023-11-15 over the view rating_intervals.
RATINGS_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT * FROM rating_intervals WHERE "Elo" IS NOT NULL AND "From" <= "To"
           AND "From" <= DATE '2023-11-15' AND DATE '2023-11-15' <= "To")
SELECT "Club" AS club, "Country" AS country, "Level" AS level, "Elo" AS elo, "Rank" AS rank,
       "From" AS valid_from, "To" AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY "Club" ORDER BY "From" DESC, "Elo" DESC, "Rank" ASC NULLS LAST) AS rn FROM r) WHERE rn = 1
"""

# Reference SQL (DuckDB) for rating_changes over the view rating_intervals.
RATING_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM rating_intervals WHERE "Elo" IS NOT NULL AND "From" <= "To"),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "Club", "To" ORDER BY "From" DESC, "Elo" DESC, "Rank" ASC NULLS LAST) AS rn FROM r) WHERE rn = 1)
SELECT "Club" AS club, "To" AS date, "Elo" AS elo, "Elo" - lag("Elo") OVER (PARTITION BY "Club" ORDER BY "To") AS change,
       rank() OVER (PARTITION BY "To" ORDER BY "Elo" DESC)::INT AS date_rank
FROM one
"""

# Reference SQL (DuckDB) for list_ratings without filters, limit 100.
LIST_RATINGS_SQL = """
SELECT row_number() OVER (ORDER BY "To" DESC, "Elo" DESC, "Club")::INT AS pos, "Club" AS club, "To" AS date, "Elo" AS elo, "Rank" AS rank
FROM (SELECT DISTINCT * FROM rating_intervals WHERE "Elo" IS NOT NULL AND "From" <= "To")
ORDER BY "To" DESC, "Elo" DESC, "Club" LIMIT 100
"""
