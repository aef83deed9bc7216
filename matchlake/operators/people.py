"""Players across providers: who is the same person, and chosen season figures side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.text import club_key


def link_players(player_stats: DataFrame) -> DataFrame:
    """Every provider's player with the person it belongs to (provider, player_id, person_id, providers, name, born).

    Players of different providers are one person if their cleaned names and years of birth are equal
    and no provider has two such players; a doubtful match is left open, since it would mix two
    careers. Name and year come from the player's latest row, the year from the latest that has one.
    A player without a year of birth or a usable name is a person of its own.
    """
    players = player_stats.groupBy("provider", "player_id").agg(
        F.max_by("player", F.struct("extracted_at", "player")).alias("name"),
        F.max_by("born", F.when(F.col("born").isNotNull(), F.struct("extracted_at", "born"))).alias("born"),
    ).withColumn("name_key", club_key("name"))
    own = F.concat_ws(":", "provider", "player_id")
    comparable = (F.coalesce("name_key", F.lit("")) != "") & F.col("born").isNotNull()
    alone = players.where(~comparable).select("*", own.alias("person_id"), F.lit(1).alias("providers"))
    known = players.where(comparable)
    groups = known.groupBy("name_key", "born").agg(
        F.count(F.lit(1)).alias("members"), F.size(F.collect_set("provider")).alias("sources"),
        F.min(F.struct("provider", "player_id")).alias("first"))
    one_person = F.col("members") == F.col("sources")
    linked = known.join(groups, ["name_key", "born"]).select(
        *players.columns,
        F.when(one_person, F.concat_ws(":", "first.provider", "first.player_id")).otherwise(own).alias("person_id"),
        F.when(one_person, F.col("sources")).otherwise(1).alias("providers"))
    return linked.unionByName(alone).drop("name_key")


def person_table(linked: DataFrame) -> DataFrame:
    """One row per person: name and year of birth of its first provider, and its id at each provider."""
    members = F.struct("provider", "player_id")
    return linked.groupBy("person_id").agg(
        F.min_by("name", members).alias("name"), F.min_by("born", members).alias("born"),
        F.map_from_entries(F.sort_array(F.collect_set(members))).alias("source_ids"))


#: Expected goals and assists, shots on target, pass completion and tackles.
KEY_METRICS = (("standard", "xg"), ("standard", "xag"), ("shooting", "sot"), ("passing", "cmp_pct"), ("defense", "tkl"))


def player_metric_columns(player_stats: DataFrame, metrics: Sequence[tuple[str, str]] = KEY_METRICS,
                          provider: str = "statsbook") -> DataFrame:
    """Chosen metrics as columns named ``<family>_<metric>``, one row per league, season and player.

    ``metrics`` holds pairs of statistics family and metric. A family's latest row counts, even where
    it lacks the metric; of rows extracted together the greatest value counts. Players without any
    of the metrics keep their row. All columns come from one aggregation.
    """
    def latest(family: str, metric: str):
        value = F.struct("extracted_at", F.try_element_at("metrics", F.lit(metric)).alias("value"))
        return F.max(F.when(F.col("stat_type") == family, value))["value"].alias(f"{family}_{metric}")

    return player_stats.where(F.col("provider") == provider).groupBy("league_id", "season", "player_id").agg(
        *[latest(family, metric) for family, metric in metrics])
