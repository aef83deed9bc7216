"""The current score of every match, kept from the live event stream.

Events are sent again and corrected: a goal can be added, moved to the other club or struck off long
after it was first reported, and copies arrive in any order. So the job keeps the counting copy of
every event and works out the scores of the matches that a batch touches from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import fixture_date
from matchlake.operators.dedupe import latest_rows
from matchlake.session import scratch_path
from matchlake.sources.tables import read_table
from matchlake.sources.warehouse import Warehouse, merge_partitions, touched_partitions
from matchlake.streaming.jobs import landed_stream, run_to_end

EVENTS, SCORES = "live_events", "live_scores"
SCORE_OUT = "game_id string, home_goals int, away_goals int, last_event_ts timestamp"


def live_games(fixtures: DataFrame, provider: str = "livescore") -> DataFrame:
    """Each game's home and away club from its latest fixture, and the month it was first planned for.

    That month never changes, so it can place the game's rows in a partition; a postponed game keeps it.
    """
    name = lambda c: F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
    return fixtures.where(F.col("provider") == provider).groupBy("game_id").agg(
        F.max_by(name("home"), F.struct("scraped_at", "home", "away")).alias("home"),
        F.max_by(name("away"), F.struct("scraped_at", "home", "away")).alias("away"),
        F.trunc(fixture_date(F.min_by("date", F.struct("scraped_at", "date"))), "month").alias("planned"))


def scores(events: DataFrame, games: DataFrame) -> DataFrame:
    """Goals of both clubs per game, and the time of its latest event, from one row per event.

    Goals of any other team count for neither club.
    """
    team = F.trim(F.regexp_replace(F.lower("team"), r"\s+", " "))
    goal = lambda club: F.count_if((F.col("event_type") == "goal") & (team == F.col(club))).cast("int")
    return events.join(games.drop("planned"), "game_id").groupBy("game_id", "planned").agg(
        goal("home").alias("home_goals"), goal("away").alias("away_goals"), F.max("event_ts").alias("last_event_ts"))


def live_scoreboard(spark: SparkSession, root: str, warehouse: str | None = None, checkpoint: str | None = None,
                    reference_root: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Follow the event stream and keep the score of every game that has an event and a fixture.

    Of an event's copies the one received last counts, whichever batch brings it. Both tables are
    partitioned by the games' planned month, and a batch rewrites only the months it touches. A batch that is
    repeated after a stop leaves them as they are. ``reference_root`` holds the fixtures (default: ``root``).
    """
    wh = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    games = live_games(read_table(spark, reference_root or root, "fixture_feed"))

    def follow(batch: DataFrame, batch_id: int) -> None:
        order = ["received_at", "event_ts", "event_type", "team"]
        copies = latest_rows(batch.select("game_id", "event_id", *order), ["game_id", "event_id"], order)
        copies = copies.join(games.select("game_id", "planned"), "game_id").persist()
        merge_partitions(wh, EVENTS, copies, ["game_id", "event_id"], order, ["planned"])
        touched = copies.select("planned", "game_id").distinct()
        held = touched_partitions(wh.read(EVENTS), touched, ["planned"]).join(touched.select("game_id"), "game_id", "left_semi")
        now = scores(held, games)
        merge_partitions(wh, SCORES, now.withColumn("updated_at", F.current_timestamp()), ["game_id"], ["updated_at"], ["planned"])
        copies.unpersist()

    run_to_end(landed_stream(spark, root, "match_events", files_per_batch).writeStream.foreachBatch(follow)
               .option("checkpointLocation", checkpoint or scratch_path(spark, "ckpt-scores"))
               .trigger(availableNow=True).start())
    return wh.read(SCORES, f"{SCORE_OUT}, planned date").select("game_id", "home_goals", "away_goals", "last_event_ts")
