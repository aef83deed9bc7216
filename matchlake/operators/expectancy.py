"""Attack and defence strength of clubs, and the goals that each match should have had.

Goals are taken as independent Poisson counts: the home side scores ``attack(home) x defence(away) x
advantage`` on average, the away side ``attack(away) x defence(home)``. At the likeliest strengths every
club's expected goals, for and against, add up to its actual ones, so fitting means scaling the
strengths until these sums agree. League seasons share no strengths and are fitted side by side; of a
season only the goal sums of each pair of clubs are needed, however many rows its matches had.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.dedupe import latest_rows

SEASON = ["league_id", "season"]


def played_matches(fixtures: DataFrame, provider: str = "statsbook") -> DataFrame:
    """A provider's matches with their latest score, clubs by cleaned name (null and negative scores left out)."""
    club = lambda c: F.trim(F.regexp_replace(F.lower(c), r"\s+", " ")).alias(c)
    scored = fixtures.where((F.col("provider") == provider) & (F.col("home_score") >= 0) & (F.col("away_score") >= 0))
    one = latest_rows(scored.select("game_id", *SEASON, "home", "away", "home_score", "away_score", "scraped_at"),
                      ["game_id"], ["scraped_at", "home_score", "away_score"])
    return one.select("game_id", *SEASON, club("home"), club("away"), F.col("home_score").alias("home_goals"),
                      F.col("away_score").alias("away_goals"))


def fit_strengths(pairs: pd.DataFrame, tolerance: float = 0.005) -> pd.DataFrame:
    """Strengths of one league season's clubs from its goal sums per pair of clubs.

    ``pairs`` has home, away, matches, home_goals and away_goals. Scales attack, defence and home
    advantage in turn until no club's expected goals, for or against, and no season total differ from
    the actual ones by more than ``tolerance``.
    """
    clubs, place = np.unique(np.concatenate([pairs["home"], pairs["away"]]).astype(str), return_inverse=True)
    home, away = np.split(place, 2)
    n, scored_home, scored_away = (pairs[c].to_numpy(float) for c in ("matches", "home_goals", "away_goals"))
    size = len(clubs)
    total = lambda at_home, at_away: np.bincount(home, at_home, size) + np.bincount(away, at_away, size)
    goals_for, goals_against = total(scored_home, scored_away), total(scored_away, scored_home)
    attack, defence, advantage = np.ones(size), np.ones(size), 1.0
    scale = lambda actual, expected: np.divide(actual, expected, out=np.zeros_like(actual), where=expected > 0)
    while True:
        by_home, by_away = n * attack[home] * defence[away] * advantage, n * attack[away] * defence[home]
        off = max(np.abs(total(by_home, by_away) - goals_for).max(), np.abs(total(by_away, by_home) - goals_against).max(),
                  abs(by_home.sum() - scored_home.sum()))
        if off <= tolerance:
            return pd.DataFrame({"club": clubs, "attack": attack, "defence": defence, "advantage": advantage})
        attack = attack * scale(goals_for, total(by_home, by_away))
        by_home, by_away = n * attack[home] * defence[away] * advantage, n * attack[away] * defence[home]
        defence = defence * scale(goals_against, total(by_away, by_home))
        expected = (n * attack[home] * defence[away]).sum()
        advantage = scored_home.sum() / expected if expected > 0 else 0.0


def club_strengths(matches: DataFrame) -> DataFrame:
    """Attack, defence and home advantage per league, season and club (see ``fit_strengths``)."""
    pairs = matches.groupBy(*SEASON, "home", "away").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("home_goals").alias("home_goals"), F.sum("away_goals").alias("away_goals"))

    def fit(season: pd.DataFrame) -> pd.DataFrame:
        strengths = fit_strengths(season)
        return strengths.assign(league_id=season["league_id"].iloc[0], season=season["season"].iloc[0])

    return pairs.groupBy(*SEASON).applyInPandas(
        fit, "league_id string, season string, club string, attack double, defence double, advantage double")


def expected_goals(matches: DataFrame, strengths: DataFrame) -> DataFrame:
    """Each match with the goals that its clubs' strengths lead to expect."""
    side = lambda name: strengths.select(*SEASON, F.col("club").alias(name), F.struct("attack", "defence", "advantage").alias(f"{name}_side"))
    both = matches.join(side("home"), [*SEASON, "home"]).join(side("away"), [*SEASON, "away"])
    return both.select(
        "game_id", *SEASON, "home_goals", "away_goals",
        (F.col("home_side.attack") * F.col("away_side.defence") * F.col("home_side.advantage")).alias("expected_home_goals"),
        (F.col("away_side.attack") * F.col("home_side.defence")).alias("expected_away_goals"))
