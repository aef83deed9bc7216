"""Comparing bookmakers: the best last price of each match, and how well prices foretold results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.odds import overround
from matchlake.operators.clubs import club_key_index, resolve_column
from matchlake.operators.dedupe import latest_rows
from matchlake.operators.odds import BOOKMAKERS, VALID_HI, VALID_LO, quotes_array

MATCH = ["div", "kickoff", "home_club_id", "away_club_id"]


def club_quotes(quotes: DataFrame, clubs: DataFrame) -> DataFrame:
    """1X2 quotes of matches whose clubs are both known, with the clubs' ids."""
    index = club_key_index(clubs)
    q = quotes.where(F.col("market") == "1X2").select(
        "quote_id", "div", "kickoff", "home_team", "away_team", "bookmaker", "quoted_at", "home_odd", "draw_odd", "away_odd")
    q = resolve_column(resolve_column(q, "home_team", index, "home_club_id"), "away_team", index, "away_club_id")
    return q.where(F.col("home_club_id").isNotNull() & F.col("away_club_id").isNotNull()).select(
        *MATCH, "bookmaker", "quote_id", "quoted_at", "home_odd", "draw_odd", "away_odd")


def _price(odd: str) -> Column:
    """The odd if it can compete: a number above 1."""
    return F.when(~F.isnan(odd) & (F.col(odd) > 1), F.col(odd))


def match_odds(quotes: DataFrame, clubs: DataFrame, match: Sequence | None = None) -> DataFrame:
    """Each bookmaker's last quote up to kick-off per match, with the best price of each outcome marked.

    ``match`` names one match by league code, kick-off and both club ids; None takes all. Bookmakers
    that share the best price are all marked. Odds that are missing or not above 1 are never best.
    """
    q = club_quotes(quotes.where(F.col("quoted_at") <= F.col("kickoff")), clubs)
    if match is not None:
        for column, value in zip(MATCH, match):
            q = q.where(F.col(column) == F.lit(value))
    last = latest_rows(q, [*MATCH, "bookmaker"], ["quoted_at", "quote_id"])
    rivals = Window.partitionBy(*MATCH)  # one row per bookmaker by now
    best = lambda odd: F.coalesce(_price(odd) == F.max(_price(odd)).over(rivals), F.lit(False))
    return last.select(
        *MATCH, "bookmaker", "quoted_at", "home_odd", "draw_odd", "away_odd",
        *[best(f"{side}_odd").alias(f"best_{side}") for side in ("home", "draw", "away")])


def feed_matches_with_odds(feed: DataFrame) -> DataFrame:
    """The latest landed row of each match of the results feed: its result and opening odds.

    A match is known by league code, date and both team names as written. Rows that landed together are
    merged: each odd is their greatest, the result their first alphabetically.
    """
    team = lambda c: F.trim(c).alias(c)
    odds = [c for c in feed.columns if c.lower().startswith("odds_")]
    number = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    rows = feed.select("div", "date_text", team("home_team"), team("away_team"), "landed_at", "ft_result", *[number(c) for c in odds])
    keys = ["div", "date_text", "home_team", "away_team"]
    newest = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("landed_at"))
    rows = rows.where("home_team <> '' and away_team <> ''").withColumn("__age", F.rank().over(newest)).where("__age = 1")
    return rows.groupBy(*keys).agg(F.min("ft_result").alias("ft_result"), *[F.max(c).alias(c) for c in odds])


def odds_calibration(feed: DataFrame, bands: int = 10) -> DataFrame:
    """How often outcomes happened, by the probability that each bookmaker's opening odds gave them.

    A quote's three inverse odds are scaled to add up to one. ``bands`` cuts the probabilities into bands
    of equal width. Quotes with a missing odd or a margin that is out of range do not count.
    """
    m = feed_matches_with_odds(feed).where(F.col("ft_result").isin("H", "D", "A"))
    q = m.select("ft_result", F.inline(quotes_array(m, BOOKMAKERS, closing={})))
    total = overround("home_odd", "draw_odd", "away_odd")
    valid = (F.col("home_odd") > 0) & (F.col("draw_odd") > 0) & (F.col("away_odd") > 0)
    q = q.where(valid).withColumn("total", total).where(F.col("total").between(VALID_LO, VALID_HI))
    outcome = lambda name, odd: F.struct(
        (F.col("ft_result") == name).alias("came"), (F.lit(1.0) / F.col(odd) / F.col("total")).alias("probability"))
    outcomes = q.select("bookmaker", F.inline(F.array(outcome("H", "home_odd"), outcome("D", "draw_odd"), outcome("A", "away_odd"))))
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return outcomes.groupBy("bookmaker", band.alias("band")).agg(
        F.count(F.lit(1)).alias("outcomes"), F.count_if("came").alias("happened"), F.avg("probability").alias("mean_probability"))
