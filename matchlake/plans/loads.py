"""Warehouse loads: landed feeds into dimension and fact tables, insert-only or upserted,
with quarantine tables for rejected rows and an audit row per load unit.

Every load is replayable: inserts skip keys already stored and upserts keep the latest row
per key, so running a load twice leaves the warehouse as one run does.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import fixture_date, season_end_date, season_start_date, utc_date
from matchlake.operators import events as ev
from matchlake.operators import players as pl
from matchlake.operators import stats as st
from matchlake.operators.clubs import club_key_index, league_ids_for, resolve_column
from matchlake.operators.dedupe import latest_rows, merge_latest
from matchlake.operators.matches import MATCH_KEY, classify_feed_rows
from matchlake.operators.odds import closing_prefixes, quotes_array, with_validity
from matchlake.plans.match_table import fixture_matches, log_counts, result_matches, store_matches
from matchlake.session import scratch_path, staged
from matchlake.sources.feeds import read_match_history, results_feed
from matchlake.sources.tables import read_table
from matchlake.sources.warehouse import AUDIT_TABLE, Warehouse, audit_row, merge_changes

log = logging.getLogger(__name__)

MATCH_COLUMNS = ["league_key", "season", "match_date", "home_club_id", "away_club_id", "home_score", "away_score",
                 "halftime_home_score", "halftime_away_score", "status"]


def open_warehouse(spark: SparkSession, warehouse: str | None) -> Warehouse:
    """The warehouse at ``warehouse``, or a fresh one under the session's checkpoint folder."""
    return Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))


def _run_id() -> str:
    return uuid.uuid4().hex


def append_audit(wh: Warehouse, source: str | F.Column, counts: DataFrame) -> None:
    """Log a load: one audit row per row of ``counts`` (see ``audit_row``)."""
    wh.append(AUDIT_TABLE, audit_row(wh.spark, _run_id(), source, counts))


def quarantine(wh: Warehouse, table: str, rejected: DataFrame, keys: Sequence[str]) -> None:
    """Store rejected rows with their reason; a replay adds no copies."""
    wh.insert_new(table, rejected.withColumn("quarantined_at", F.current_timestamp()), keys)


def of_leagues(rows: DataFrame, registry: DataFrame, leagues: Sequence[str] | None) -> DataFrame:
    """Landed rows of the leagues with these keys, by division code or provider's league id; all if None."""
    if leagues is None:
        return rows
    chosen = registry.where(F.col("league_key").isin(list(leagues)))
    if "div" in rows.columns:
        return rows.join(chosen.select(F.col("provider_ids")["history"].alias("div")), "div", "left_semi")
    ids = league_ids_for(chosen).select("provider", F.col("provider_league_id").alias("league_id"))
    return rows.join(ids, ["provider", "league_id"], "left_semi")


def _accepted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reject_reason", F.lit(None).cast("string"))


def _inserted(rows: DataFrame) -> DataFrame:
    return rows.withColumn("change", F.lit("inserted"))


def _in_buckets(rows: DataFrame, key: str, buckets: int = 32) -> DataFrame:
    """Add the partition column of tables without a natural one, so that a small load rewrites little."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))


# ----------------------------------------------------------------------------- dimensions

def upsert_leagues(wh: Warehouse, registry: DataFrame) -> None:
    """dim_league by league_key: stored attributes stay, provider ids are merged (new wins)."""
    incoming = registry.select(
        "league_key", "name", "country", "country_code", "level", F.col("provider_ids").alias("source_ids"),
        F.col("season_start").alias("season_start_month"), F.col("season_end").alias("season_end_month"), "is_active",
    )
    _merge_dimension(wh, "dim_league", incoming, "league_key")


def upsert_teams(wh: Warehouse, clubs: DataFrame, club_ids: DataFrame) -> None:
    """dim_team for the clubs a load touched (``club_ids`` has club_id), ids merged as for leagues."""
    incoming = clubs.join(club_ids.distinct(), "club_id", "left_semi").select(
        "club_id", "name", "short_name", "alternative_names", "country", "founded", "venue", "source_ids"
    )
    _merge_dimension(wh, "dim_team", incoming, "club_id")


def _merge_dimension(wh: Warehouse, table: str, incoming: DataFrame, key: str) -> None:
    if not wh.exists(table):
        wh.replace(table, incoming)
        return
    stored = wh.read(table)
    attrs = [c for c in incoming.columns if c not in (key, "source_ids")]
    joined = stored.alias("o").join(incoming.alias("n"), key, "full_outer")
    merged = joined.select(
        key,
        *[F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in attrs],
        F.map_zip_with(
            F.coalesce(F.col("o.source_ids"), F.create_map().cast("map<string,string>")),
            F.coalesce(F.col("n.source_ids"), F.create_map().cast("map<string,string>")),
            lambda k, o, n: F.coalesce(n, o),
        ).alias("source_ids"),
    )
    wh.replace(table, merged.select(*incoming.columns))


def upsert_seasons(wh: Warehouse, seasons: DataFrame, registry: DataFrame) -> None:
    """dim_season by (league_key, season) with bounds from the league's months; only each league's
    latest season is current."""
    months = registry.select("league_key", "season_start", "season_end")
    s = seasons.select("league_key", "season").distinct().join(months, "league_key", "left").select(
        "league_key", "season",
        season_start_date("season", "season_start").alias("start_date"),
        season_end_date("season", "season_start", "season_end").alias("end_date"),
    )
    stored = wh.read("dim_season", "league_key string, season string, start_date date, end_date date, is_current boolean")
    union = stored.select("league_key", "season", "start_date", "end_date").unionByName(s).dropDuplicates(["league_key", "season"])
    latest = union.groupBy("league_key").agg(F.max("start_date").alias("__latest"))
    out = union.join(latest, "league_key").withColumn(
        "is_current", F.coalesce(F.col("start_date") == F.col("__latest"), F.lit(False))
    ).drop("__latest")
    wh.replace("dim_season", out)


# ----------------------------------------------------------------------------- results feed

def load_match_history(spark: SparkSession, root: str, warehouse: str | None = None,
                       files: Sequence[str] | None = None, leagues: Sequence[str] | None = None) -> DataFrame:
    """Load the wide results-and-odds feed: matches, team match stats and odds, insert-only.

    A result replaces the fixture stored for its match. With ``files`` the providers' own results
    files are loaded instead of the landed feed; ``leagues`` narrows either to some league keys.

    Rejected rows (bad date, unknown league, blank or unresolved club) go to quarantine with
    the reason. One audit row per league and season counts processed, inserted and failed rows.
    Returns the stored match table.
    """
    wh = open_warehouse(spark, warehouse)
    registry = read_table(spark, root, "league_registry")
    clubs = read_table(spark, root, "club_directory")
    feed = results_feed(read_match_history(spark, files)) if files else read_table(spark, root, "match_feed")
    feed = of_leagues(feed, registry, leagues)

    rows = staged(classify_feed_rows(feed, registry, clubs), "history-rows")
    accepted = latest_rows(rows.where(F.col("reject_reason").isNull()).drop("reject_reason"), MATCH_KEY, ["landed_at", "source_file"])
    log_counts(wh, "history", rows, _store_results(wh, rows, accepted, registry, clubs), ["league_key", "season"])
    return wh.read("fact_match").select(*MATCH_COLUMNS)


def load_results_files(spark: SparkSession, files: Sequence[str], reference: str, warehouse: str | None = None,
                       season: str | None = None) -> DataFrame:
    """Load providers' own results files, whose headers differ in names, case and order.

    Of rows for one match those landed last count, merged column by column. ``reference`` is the folder of the
    league registry and the club directory; ``season`` keeps the matches dated within it. Rejected rows
    are quarantined with the reason, and each file gets an audit row. Returns the stored odds.
    """
    wh = open_warehouse(spark, warehouse)
    registry, clubs = read_table(spark, reference, "league_registry"), read_table(spark, reference, "club_directory")
    rows = classify_feed_rows(results_feed(read_match_history(spark, files)), registry, clubs)
    rows = staged(rows if season is None else rows.where(F.col("season") == season), "history-rows")
    accepted = merge_latest(rows.where(F.col("reject_reason").isNull()).drop("reject_reason"), MATCH_KEY, "landed_at")
    changes = _store_results(wh, rows, accepted, registry, clubs)
    log_counts(wh, F.concat(F.lit("history "), "source_file"), rows, changes.withColumn("source_file", F.col("origin")), ["source_file"])
    return wh.read("fact_odds").select(*MATCH_KEY, "bookmaker", "is_closing", "home_odd", "draw_odd", "away_odd")


def _store_results(wh: Warehouse, rows: DataFrame, accepted: DataFrame, registry: DataFrame, clubs: DataFrame) -> DataFrame:
    """Store accepted results, one row per match, with team stats and odds, and set rejected ``rows`` aside.

    Returns the changed match rows.
    """
    rejected = rows.where(F.col("reject_reason").isNotNull()).select(
        "source_file", "landed_at", "div", "date_text", "home_team", "away_team", "reject_reason"
    )
    quarantine(wh, "quarantine_match_feed", rejected, rejected.columns)
    accepted = staged(accepted, "history-accepted")
    upsert_leagues(wh, registry)
    upsert_seasons(wh, accepted, registry)
    upsert_teams(wh, clubs, accepted.select(F.explode(F.array("home_club_id", "away_club_id")).alias("club_id")))

    changes = store_matches(wh, result_matches(accepted), ~F.col("stored.from_results"))

    def side(me: str, other: str, is_home: bool):
        return F.struct(
            F.col(f"{me}_club_id").alias("team_id"), F.lit(is_home).alias("is_home"),
            F.col(f"{me}_shots").alias("shots"), F.col(f"{me}_shots_on_target").alias("shots_on_target"),
            F.col(f"{me}_corners").alias("corners"), F.col(f"{me}_fouls").alias("fouls"),
            F.col(f"{me}_yellows").alias("yellow_cards"), F.col(f"{me}_reds").alias("red_cards"),
        )

    team_stats = accepted.select(*MATCH_KEY, F.inline(F.array(side("home", "away", True), side("away", "home", False))))
    wh.insert_new("fact_team_match_stats", team_stats, [*MATCH_KEY, "is_home"], ["league_key"])

    odds = with_validity(accepted.select(*MATCH_KEY, F.inline(quotes_array(accepted, closing=closing_prefixes(accepted.columns)))).where(F.col("home_odd").isNotNull()))
    wh.insert_new("fact_odds", odds.withColumn("bet_type", F.lit("1X2")), [*MATCH_KEY, "bookmaker", "is_closing"], ["league_key"])
    return changes


# ----------------------------------------------------------------------------- fixtures

def load_schedules(spark: SparkSession, root: str, warehouse: str | None = None, update: bool = True,
                   leagues: Sequence[str] | None = None) -> DataFrame:
    """Load provider fixtures into the match table, one row per (league, date, home, away).

    Both providers describe the same matches; the latest accepted scrape wins. With
    ``update=False`` only unseen matches are inserted and stored ones never change; with
    ``update=True`` a later fixture replaces a stored one, so results are filled in. Rows from the
    results feed stay as they are.
    """
    wh = open_warehouse(spark, warehouse)
    fixtures = read_table(spark, root, "fixture_feed")
    registry = read_table(spark, root, "league_registry")
    clubs = read_table(spark, root, "club_directory")
    fixtures = of_leagues(fixtures, registry, leagues)
    ids = (league_ids_for(registry).select(
        "provider", F.col("provider_league_id").alias("league_id"), "league_key"))
    index = club_key_index(clubs)
    f = fixtures.withColumn("match_date", fixture_date("date")).join(ids, ["provider", "league_id"], "left")
    f = resolve_column(f, "home", index, "home_club_id")
    f = resolve_column(f, "away", index, "away_club_id")
    reason = (
        F.when(F.col("match_date").isNull(), "date_invalid")
        .when(F.col("league_key").isNull(), "league_unknown")
        .when(F.col("home_club_id").isNull() | F.col("away_club_id").isNull(), "team_unresolved")
    )
    f = staged(f.withColumn("reject_reason", reason), "fixtures-rows")
    rejected = f.where(F.col("reject_reason").isNotNull()).select(
        "provider", "game_id", "league_id", "season", "date", "home", "away", "scraped_at", "reject_reason")
    quarantine(wh, "quarantine_fixtures", rejected, rejected.columns)
    latest = staged(latest_rows(fixture_matches(f.where(F.col("reject_reason").isNull())), MATCH_KEY, ["updated_at", "origin"]),
                    "fixtures-accepted")
    upsert_leagues(wh, registry)
    upsert_seasons(wh, latest, registry)
    upsert_teams(wh, clubs, latest.select(F.explode(F.array("home_club_id", "away_club_id")).alias("club_id")))
    changes = store_matches(wh, latest, None if update else F.lit(False))
    log_counts(wh, F.col("origin"), f.withColumn("origin", F.col("provider")), changes, ["origin", "league_key", "season"])
    return wh.read("fact_match").select(*MATCH_KEY[:1], "season", *MATCH_KEY[1:], "home_score", "away_score", "status")


# ----------------------------------------------------------------------------- ratings

def load_ratings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load rating intervals into the rating history by (club_id, date = interval end), insert-only."""
    wh = open_warehouse(spark, warehouse)
    ratings = read_table(spark, root, "rating_intervals")
    registry = read_table(spark, root, "league_registry")
    clubs = read_table(spark, root, "club_directory")
    r = resolve_column(ratings.dropDuplicates(), "Club", club_key_index(clubs), "club_id")
    reason = (
        F.when(F.col("Elo").isNull(), "elo_missing")
        .when(F.col("From") > F.col("To"), "interval_reversed")
        .when(F.col("club_id").isNull(), "club_unresolved")
    )
    r = staged(r.withColumn("reject_reason", reason).drop("club_id_status"), "ratings-rows")
    quarantine(wh, "quarantine_ratings", r.where(F.col("reject_reason").isNotNull()).drop("club_id"),
                [*["Rank", "Club", "Country", "Level", "Elo", "From", "To"], "reject_reason"])
    leagues = (registry.select(
        F.col("country_code").alias("Country"), F.col("level").alias("Level"), "league_key"))
    ok = r.where(F.col("reject_reason").isNull()).withColumn("date", F.col("To"))
    one = latest_rows(ok.select("club_id", "date", "From", "To", "Elo", "Rank", "Country", "Level"),
                      ["club_id", "date"], ["From", "Elo", -F.col("Rank")])
    history = one.join(leagues, ["Country", "Level"], "left").select(
        "club_id", "date", F.col("From").alias("valid_from"), F.col("To").alias("valid_to"),
        F.col("Elo").alias("elo_rating"), F.col("Rank").alias("rank"), "league_key",
    )
    upsert_leagues(wh, registry)
    upsert_teams(wh, clubs, ok.select("club_id"))
    inserted = wh.insert_new("fact_elo_history", history, ["club_id", "date"])
    counts = r.groupBy(F.lit(None).cast("string").alias("league"), F.lit(None).cast("string").alias("season")).agg(
        F.count(F.lit(1)).alias("rows_processed"), F.count_if(F.col("reject_reason").isNotNull()).alias("rows_failed"),
    ).select("league", "season", "rows_processed", inserted.select(F.count(F.lit(1))).scalar().alias("rows_inserted"),
             F.lit(0).alias("rows_updated"), "rows_failed")
    append_audit(wh, "elo", counts)
    return wh.read("fact_elo_history").select("club_id", "date", "valid_from", "valid_to", "elo_rating", "rank", "league_key")


# ----------------------------------------------------------------------------- season statistics

def load_season_stats(spark: SparkSession, root: str, warehouse: str | None = None,
                      stat_types: Sequence[str] | None = None, leagues: Sequence[str] | None = None) -> DataFrame:
    """Load team and player season statistics of the requested families (all by default)."""
    wh = open_warehouse(spark, warehouse)
    team = read_table(spark, root, "team_season_stats")
    player = read_table(spark, root, "player_season_stats")
    registry = read_table(spark, root, "league_registry")
    team, player = of_leagues(team, registry, leagues), of_leagues(player, registry, leagues)
    if stat_types is not None:
        families = set(st.TEAM_STAT_FAMILIES) | set(st.PLAYER_STAT_FAMILIES)
        if unknown := sorted(set(stat_types) - families):
            log.warning("skipping unknown stat families: %s", ", ".join(unknown))
        if left_out := sorted(families - set(stat_types)):
            log.warning("skipping stat families that were not requested: %s", ", ".join(left_out))
        team = team.where(F.col("stat_type").isin(list(stat_types)))
        player = player.where(F.col("stat_type").isin(list(stat_types)))
    ids = (league_ids_for(registry).select(
        "provider", F.col("provider_league_id").alias("league_id"), "league_key"))
    for name, df in (("team", team), ("player", player)):
        orphan = df.join(ids, ["provider", "league_id"], "left_anti").select(
            "provider", "league_id", "season", "team", "stat_type", "extracted_at").withColumn("reject_reason", F.lit("league_unknown"))
        quarantine(wh, f"quarantine_{name}_season_stats", orphan, orphan.columns)
    changes = merge_changes(wh, "fact_team_season_stats", st.season_stats(team, ids),
                            ["provider", "league_key", "season", "team_key", "stat_type"], ["extracted_at"], ["provider", "season"])
    known = lambda df: df.join(ids, ["provider", "league_id"], "left").withColumn(
        "reject_reason", F.when(F.col("league_key").isNull(), "league_unknown"))
    log_counts(wh, "team-season-stats", known(team), changes, ["league_key", "season"])
    p = latest_rows(player.join(ids, ["provider", "league_id"]), ["provider", "player_id", "season", "stat_type"], ["extracted_at"])
    changes = merge_changes(wh, "fact_player_season_stats", p.withColumn("stats", F.col("metrics")).drop("metrics"),
                            ["provider", "player_id", "season", "stat_type"], ["extracted_at"], ["provider", "season"])
    log_counts(wh, "player-season-stats", known(player), changes, ["league_key", "season"])
    return wh.read("fact_team_season_stats").drop("extracted_at")


# ----------------------------------------------------------------------------- lineups, events, shots

def load_lineups(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Player match rows into player match stats (starters and substitutes) and missing players."""
    wh = open_warehouse(spark, warehouse)
    rows = staged(pl.lineups(read_table(spark, root, "player_match_rows")), "lineups-rows")
    keys = ["game_id", "player_id"]
    played = wh.insert_new("fact_player_match_stats", rows.where(F.col("status") != "missing"), keys)
    absent = wh.insert_new("fact_missing_players", rows.where(F.col("status") == "missing").select(
        "game_id", "player_id", "team", "missing_reason", "expected_return_date"), keys)
    log_counts(wh, "lineups", _accepted(rows), _inserted(played.select(*keys).unionByName(absent.select(*keys))), [])
    stored = wh.read("fact_player_match_stats").unionByName(
        rows.where(F.col("status") == "missing").join(wh.read("fact_missing_players").select(*keys), keys, "left_semi"))
    return stored


def load_match_events(spark: SparkSession, root: str, warehouse: str | None = None, on_error: str = "warn") -> DataFrame:
    """Load the event feed, one row per (game_id, event_id) from the latest received copy.

    A record whose qualifiers are not valid JSON is malformed: ``warn`` loads it with null
    qualifiers and quarantines it, ``skip`` only quarantines it, ``raise`` fails before writing.
    """
    if on_error not in ("raise", "skip", "warn"):
        raise ValueError("on_error must be raise, skip or warn")
    wh = open_warehouse(spark, warehouse)
    e = ev.latest_events(read_table(spark, root, "match_events"))
    bad = F.col("qualifiers").isNotNull() & F.try_parse_json("qualifiers").isNull()
    e = staged(e.withColumn("__bad", bad), "events-rows")
    malformed = e.where("__bad")
    if on_error == "raise":
        n = malformed.count()
        if n:
            raise ValueError(f"{n} malformed event records (qualifiers are not valid JSON)")
    q = malformed.select("game_id", "event_id", "qualifiers", "received_at").withColumn("reject_reason", F.lit("qualifiers_invalid_json"))
    quarantine(wh, "quarantine_match_events", q, ["game_id", "event_id", "received_at", "reject_reason"])
    kept = e if on_error == "warn" else e.where(~F.col("__bad"))
    out = kept.withColumn("qualifiers", F.when(F.col("__bad"), None).otherwise(F.col("qualifiers"))).select(
        "game_id", "event_id", "team", "player_id", "related_player_id", "period", "minute", "extra_minute", "second",
        "event_type", "outcome", "x", "y", "qualifiers", "event_ts", "received_at",
    )
    changes = merge_changes(wh, "fact_events", _in_buckets(out, "game_id"), ["game_id", "event_id"], ["received_at"], ["bucket"])
    log_counts(wh, "events", e.withColumn("reject_reason", F.when(F.col("__bad"), "qualifiers_invalid_json")), changes, [])
    return wh.read("fact_events").drop("received_at", "bucket")


def load_shots(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the shot feed, one row per shot from its latest extraction."""
    wh = open_warehouse(spark, warehouse)
    shots = read_table(spark, root, "shot_feed")
    latest = staged(ev.shots_table(shots), "shots-rows")
    changes = merge_changes(wh, "fact_shots", _in_buckets(latest, "shot_id"), ["shot_id"], ["extracted_at"], ["bucket"])
    log_counts(wh, "shots", _accepted(latest), changes, [])
    return wh.read("fact_shots").drop("extracted_at", "bucket")


# ----------------------------------------------------------------------------- odds quotes

def load_odds_quotes(spark: SparkSession, root: str, warehouse: str | None = None,
                     leagues: Sequence[str] | None = None) -> DataFrame:
    """Load timestamped quotes, each linked to its match by league, UTC date and both clubs.

    Quotes with no league or an unresolved club are quarantined.
    """
    wh = open_warehouse(spark, warehouse)
    registry = read_table(spark, root, "league_registry")
    quotes = of_leagues(read_table(spark, root, "odds_quotes"), registry, leagues).dropDuplicates(["quote_id"])
    clubs = read_table(spark, root, "club_directory")
    leagues = (registry.select(F.col("provider_ids")["history"].alias("div"), "league_key")
                                .where(F.col("div").isNotNull()))
    index = club_key_index(clubs)
    q = quotes.join(leagues, "div", "left").withColumn("match_date", utc_date("kickoff"))
    q = resolve_column(q, "home_team", index, "home_club_id")
    q = resolve_column(q, "away_team", index, "away_club_id")
    reason = F.when(F.col("league_key").isNull(), "league_unknown").when(
        F.col("home_club_id").isNull() | F.col("away_club_id").isNull(), "team_unresolved")
    q = staged(q.withColumn("reject_reason", reason), "quotes-rows")
    rejected = q.where(F.col("reject_reason").isNotNull()).select(
        "quote_id", "div", "kickoff", "home_team", "away_team", "bookmaker", "reject_reason")
    quarantine(wh, "quarantine_odds_quotes", rejected, ["quote_id"])
    linked = q.where(F.col("reject_reason").isNull()).select(
        "quote_id", "league_key", "match_date", "home_club_id", "away_club_id", "bookmaker", "market", "line",
        "home_odd", "draw_odd", "away_odd", "over_odd", "under_odd", "is_closing", "quoted_at",
    )
    stored = wh.insert_new("fact_odds_quotes", linked, ["quote_id"], ["league_key"])
    log_counts(wh, "odds-quotes", q, _inserted(stored), ["league_key"])
    return wh.read("fact_odds_quotes").select(*linked.columns)


# ----------------------------------------------------------------------------- everything

LOADS = {"history": load_match_history, "fixtures": load_schedules, "elo": load_ratings, "season-stats": load_season_stats,
         "lineups": load_lineups, "events": load_match_events, "shots": load_shots, "odds-quotes": load_odds_quotes}
#: Loads whose rows name a league.
BY_LEAGUE = {"history", "fixtures", "season-stats", "odds-quotes"}


def run_full_ingestion(spark: SparkSession, root: str, warehouse: str | None = None,
                       sources: Sequence[str] | None = None, leagues: Sequence[str] | None = None) -> DataFrame:
    """Run every load into one warehouse and return the row count of each stored table.

    ``sources`` names the loads to run (keys of ``LOADS``), ``leagues`` the league keys to take from
    those whose rows name a league. A load that fails leaves an audit row with its message; the
    others still run, and the failure is raised at the end. A rerun adds nothing.
    """
    wh = open_warehouse(spark, warehouse)
    chosen = list(LOADS) if sources is None else list(sources)
    if unknown := set(chosen) - set(LOADS):
        raise ValueError(f"unknown sources: {sorted(unknown)}")
    failures = []
    for source in chosen:
        try:
            LOADS[source](spark, root, wh.root, **({"leagues": leagues} if source in BY_LEAGUE else {}))
        except Exception as error:
            log.exception("load %s failed", source)
            failures.append(error)
            message = spark.createDataFrame([(None, None, 0, 0, 0, 0, str(error))], (
                "league string, season string, rows_processed int, rows_inserted int, rows_updated int, rows_failed int, "
                "error_message string"))
            append_audit(wh, source, message)
    if failures:
        raise failures[0]
    tables = ["dim_league", "dim_season", "dim_team", "fact_match", "fact_team_match_stats", "fact_odds",
              "fact_elo_history", "fact_team_season_stats", "fact_player_season_stats",
              "fact_player_match_stats", "fact_missing_players", "fact_events", "fact_shots", "fact_odds_quotes"]
    parts = [wh.read(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in tables if wh.exists(t)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cascade_delete(spark: SparkSession, root: str, league_key: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Delete a league and what hangs off it: its results and quotes (by division code), its fixtures
    and season statistics (by the provider's league id), then the league row.

    The landed tables are first staged into the warehouse; each affected table is then rewritten
    without the deleted rows, children before the league. Returns rows before and deleted per table.
    """
    wh = open_warehouse(spark, warehouse)
    names = ["match_feed", "odds_quotes", "fixture_feed", "team_season_stats", "league_registry"]
    for n in names:
        if not wh.exists(n):
            wh.replace(n, read_table(spark, root, n))
    registry = wh.read("league_registry")
    if league_key is None:
        league_key = registry.select(F.min("league_key")).first()[0]
    league = registry.where(F.col("league_key") == league_key)
    ids = league_ids_for(league).select("provider", F.col("provider_league_id").alias("league_id"))
    history = league.select(F.col("provider_ids")["history"].alias("div")).where(F.col("div").isNotNull())
    doomed = {
        "match_feed": lambda df: df.join(history, "div", "left_semi"),
        "odds_quotes": lambda df: df.join(history, "div", "left_semi"),
        "fixture_feed": lambda df: df.join(ids, ["provider", "league_id"], "left_semi"),
        "team_season_stats": lambda df: df.join(ids, ["provider", "league_id"], "left_semi"),
        "league_registry": lambda df: df.where(F.col("league_key") == league_key),
    }
    keep = {
        "match_feed": lambda df: df.join(history, "div", "left_anti"),
        "odds_quotes": lambda df: df.join(history, "div", "left_anti"),
        "fixture_feed": lambda df: df.join(ids, ["provider", "league_id"], "left_anti"),
        "team_season_stats": lambda df: df.join(ids, ["provider", "league_id"], "left_anti"),
        "league_registry": lambda df: df.where(~F.col("league_key").eqNullSafe(F.lit(league_key))),
    }
    history = history.persist()
    ids = ids.persist()
    counts = []
    for n in names:
        current = wh.read(n)
        before = current.count()
        deleted = doomed[n](current).count()
        wh.replace(n, keep[n](current))
        counts.append((n, before, deleted))
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_deleted bigint")


# ----------------------------------------------------------------------------- export and transfer

def export_warehouse(spark: SparkSession, root: str, table: str = "rating_intervals", fmt: str = "csv",
                     folder: str | None = None) -> DataFrame:
    """Export a table as CSV with a header, JSON lines or Parquet under ``folder`` (replacing an
    earlier export), and return the export read back with the table's own schema."""
    df = read_table(spark, root, table)
    folder = folder or scratch_path(spark, f"export-{table}")
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        # \N marks nulls, so empty text and null stay apart; spaces inside values are kept.
        csv = {"header": True, "dateFormat": "yyyy-MM-dd", "escape": '"', "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        writer.options(**csv).csv(folder)
        return spark.read.schema(df.schema).options(**csv).option("multiLine", True).csv(folder)
    if fmt == "json":
        writer.option("dateFormat", "yyyy-MM-dd").json(folder)
        return spark.read.schema(df.schema).option("dateFormat", "yyyy-MM-dd").json(folder)
    if fmt == "parquet":
        writer.parquet(folder)
        return spark.read.parquet(folder)
    raise ValueError("fmt must be csv, json or parquet")


def jdbc_transfer(spark: SparkSession, root: str, url: str | None = None, table: str = "league_registry",
                  partition_column: str = "level", num_partitions: int = 4) -> DataFrame:
    """Write a table to a relational database over JDBC and read it back in parallel partitions.

    Map columns have no SQL type, so they travel as JSON text and are parsed on the way back.
    Without ``url`` an embedded, in-memory Derby database private to this process is used.
    """
    df = read_table(spark, root, table)
    maps = [f.name for f in df.schema.fields if f.dataType.typeName() == "map"]
    flat = df.select(*[F.to_json(c).alias(c) if c in maps else F.col(c) for c in df.columns])
    url = url or f"jdbc:derby:memory:matchlake_{uuid.uuid4().hex[:8]};create=true"
    name = f"ML_{table.upper()}"
    flat.write.mode("overwrite").jdbc(url, name, properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if "derby" in url else {})
    bounds = df.agg(F.min(partition_column), F.max(partition_column)).first()
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if "derby" in url else {}
    back = spark.read.jdbc(url, name, column=partition_column, lowerBound=int(bounds[0] or 0),
                           upperBound=int(bounds[1] or 0) + 1, numPartitions=num_partitions, properties=props)
    back = back.toDF(*df.columns)
    return back.select(*[F.from_json(c, df.schema[c].dataType).alias(c) if c in maps else F.col(c).cast(df.schema[c].dataType) for c in df.columns])
