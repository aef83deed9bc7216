"""Jobs that derive a table of people or of club strengths, store it and answer from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake.operators import expectancy, people
from matchlake.plans.loads import open_warehouse
from matchlake.session import cut_lineage
from matchlake.sources.tables import read_table


def link_players(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Recognise the same person at several providers and write ``dim_player``, one row per person.

    Returns one row per provider's player with its person.
    """
    wh = open_warehouse(spark, warehouse)
    linked = cut_lineage(people.link_players(read_table(spark, root, "player_season_stats")))
    wh.replace("dim_player", people.person_table(linked))
    return linked.select("provider", "player_id", "person_id", "providers")


def goal_expectancy_model(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fit attack and defence of every club per league season and write them to ``club_strengths``.

    Returns each match with its expected goals.
    """
    wh = open_warehouse(spark, warehouse)
    matches = cut_lineage(expectancy.played_matches(read_table(spark, root, "fixture_feed")))
    wh.replace("club_strengths", expectancy.club_strengths(matches))
    return expectancy.expected_goals(matches, wh.read("club_strengths"))
