"""Odds jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import odds as ops
from matchlake.operators import prices
from matchlake.sources.tables import read_table

QUOTE_COLUMNS = (
    "quote_id", "div", "kickoff", "home_team", "away_team", "bookmaker", "market", "line",
    "home_odd", "draw_odd", "away_odd", "over_odd", "under_odd", "is_closing", "quoted_at", "received_at",
)


def extract_odds_job(spark: SparkSession, root: str) -> DataFrame:
    """Long-form quotes, with validity and margin, from the wide results feed."""
    return ops.extract_odds(read_table(spark, root, "match_feed"))


def bookmaker_margins_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid quote count and mean margin per league code, season and bookmaker."""
    return ops.bookmaker_margins(read_table(spark, root, "match_feed"), read_table(spark, root, "league_registry"))


def margin_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate margin percentiles per bookmaker over the whole quote feed."""
    return ops.margin_percentiles(read_table(spark, root, "odds_quotes"))


def odds_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Per match and bookmaker: quotes in order with opening, closing and movement."""
    return ops.odds_history(read_table(spark, root, "odds_quotes"))


def query_odds_job(spark: SparkSession, root: str, bookmaker: str | None = "ps", div: str | None = None,
                   date_from: str | None = "2023-09-01") -> DataFrame:
    """Quotes of one bookmaker from a date on (by default PS from 2023-09-01)."""
    return ops.query_odds(read_table(spark, root, "odds_quotes"), bookmaker, div, date_from)


def closing_line_value_job(spark: SparkSession, root: str) -> DataFrame:
    """Per bookmaker, the drift from opening to closing home odds across the quote feed."""
    return ops.closing_line_value(read_table(spark, root, "odds_quotes"))


def match_odds_job(spark: SparkSession, root: str, match=None) -> DataFrame:
    """Last odds before kick-off per bookmaker, best prices marked; of one match or of all."""
    return prices.match_odds(read_table(spark, root, "odds_quotes"), read_table(spark, root, "club_directory"), match)


def odds_calibration_job(spark: SparkSession, root: str) -> DataFrame:
    """How often outcomes happened against the probability that each bookmaker gave them."""
    return prices.odds_calibration(read_table(spark, root, "match_feed"))
