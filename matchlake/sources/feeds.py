"""Readers for landed provider files.

Providers land files under ``<landing>/<provider>/<dataset>/league=<id>/season=<label>/``.
Results files are CSV whose header drifts between seasons (bookmakers come and go, columns are
renamed); other datasets are JSON lines or Parquet. Each reader returns a DataFrame with one
fixed schema, so the loads downstream never see the drift.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchlake.functions.dates import feed_date, season_from_date
from matchlake.operators.odds import BOOKMAKERS
from matchlake.operators.stats import PLAYER_STAT_FAMILIES, TEAM_STAT_FAMILIES

log = logging.getLogger(__name__)

# Headers of the providers' results files, lower-cased, and the results feed's columns for them.
RESULT_TEXTS = {"div": "div", "season": "season_label", "date": "date_text", "time": "kickoff_time", "hometeam": "home_team",
                "awayteam": "away_team", "ftr": "ft_result", "htr": "ht_result", "referee": "referee"}
RESULT_NUMBERS = {
    "fthg": "ft_home_goals", "ftag": "ft_away_goals", "hthg": "ht_home_goals", "htag": "ht_away_goals",
    "hs": "home_shots", "as": "away_shots", "hst": "home_shots_on_target", "ast": "away_shots_on_target",
    "hf": "home_fouls", "af": "away_fouls", "hc": "home_corners", "ac": "away_corners",
    "hy": "home_yellows", "ay": "away_yellows", "hr": "home_reds", "ar": "away_reds", "attendance": "attendance",
}


def _headers(spark: SparkSession, files: Sequence[str]) -> dict[str, list[str]]:
    """Column names of each file, from its first line that is not blank (one small Spark job over all files).

    That line is the earliest of the split that starts at offset 0: rows of one split sit
    in one partition in file order, so ``monotonically_increasing_id`` orders them.
    """
    lines = spark.read.text(list(files)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("pos"))
    firsts = lines.where((F.col("start") == 0) & (F.trim("value") != "")).groupBy("file").agg(F.min_by("value", "pos").alias("header"))
    return {row["file"]: _names(next(csv.reader([row["header"]]))) for row in firsts.collect()}


def _names(header: list[str]) -> list[str]:
    """Lower-cased headers; one without text or found twice is told apart by its place."""
    names = [h.strip().lower() for h in header]
    return [f"_c{i}" if not n else f"{n}{i}" if names.count(n) > 1 else n for i, n in enumerate(names)]


def read_match_history(spark: SparkSession, files: Sequence[str], league: str | None = None,
                       season: str | None = None, season_months: tuple[int, int] = (7, 6)) -> DataFrame:
    """Results-and-odds CSV files with drifting headers, as one frame.

    ``source_file`` and ``landed_at`` tell where and when a row landed. ``season`` keeps rows with
    that label (``2023-2024``, or ``2023`` for a calendar year); where a file has no Season column,
    the match date decides, with ``season_months`` as first and last month of a split season.

    Cells are read by position in one scan of all files and then named after the header of their own
    file, so the work does not depend on how many different headers there are; a column missing from a
    file is null there. Header names are lower-cased. Only the header lines are brought to the driver, one per file.
    """
    headers = _headers(spark, files)
    if not headers:
        raise FileNotFoundError("no results files given")
    names = list(dict.fromkeys(n for header in headers.values() for n in header))
    order = {n: i for i, n in enumerate(names)}

    def places(header: list[str]) -> list[int | None]:
        found: list[int | None] = [None] * len(names)
        for place, name in enumerate(header):
            found[order[name]] = place
        return found

    known = spark.createDataFrame([(file, places(header)) for file, header in headers.items()], "source_file string, _places array<int>")
    width = max(map(len, headers.values()))
    schema = StructType([StructField(f"_{i}", StringType()) for i in range(width)])
    cells = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(list(files)).select(
        F.array(*schema.names).alias("_cells"), F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"))
    out = cells.join(F.broadcast(known), "source_file").select(
        *[F.get("_cells", F.get("_places", F.lit(i))).alias(n) for i, n in enumerate(names)], "source_file", "landed_at")
    if league is not None and "div" in out.columns:
        out = out.where(F.col("div") == league)
    if season is not None:
        first, last = season_months if "-" in season else (1, 12)
        label = season_from_date(feed_date("date"), F.lit(first), F.lit(last))
        if "season" in out.columns:
            label = F.coalesce("season", label)
        out = out.where(label == season)
    return out


def results_feed(results: DataFrame) -> DataFrame:
    """Rows of ``read_match_history`` under the results feed's column names and types.

    Odds of every known bookmaker are taken over, ``<prefix>CH/CD/CA`` as its closing odds. Missing
    columns and unreadable numbers become null; lines without any match data are left out. A
    ``LandedAt`` column tells when a row landed; without one the file's own time does.
    """
    have = set(results.columns)

    def column(header: str, name: str, kind: str) -> Column:
        value = F.col(header) if header in have else F.lit(None).cast("string")
        return (value if kind == "string" else value.try_cast("double").try_cast(kind)).alias(name)

    prefixes = [p for b in BOOKMAKERS for p in (b.lower(), f"{b.lower()}c") if f"{p}h" in have]
    odds = [column(f"{p}{side[0]}", f"odds_{p}_{side}", "double") for p in prefixes for side in ("home", "draw", "away")]
    landed = F.coalesce(F.col("landedat").try_cast("timestamp"), "landed_at") if "landedat" in have else F.col("landed_at")
    rows = results.select(
        *[column(h, n, "string") for h, n in RESULT_TEXTS.items()], *[column(h, n, "int") for h, n in RESULT_NUMBERS.items()],
        *odds, "source_file", landed.alias("landed_at"))
    return rows.where(F.coalesce("div", "date_text", "home_team", "away_team").isNotNull())


def read_with_error_policy(spark: SparkSession, path: str, schema: StructType, fmt: str = "json",
                           on_error: str = "warn", quarantine: str | None = None) -> DataFrame:
    """Read records under a schema with an error policy for malformed ones.

    ``raise`` fails on the first malformed record; ``skip`` drops them; ``warn`` (the default)
    keeps the good records and, when ``quarantine`` is given, writes the raw malformed records
    there with a reason. Malformed records are found by Spark's parser, per record.
    """
    if on_error not in ("raise", "skip", "warn"):
        raise ValueError("on_error must be raise, skip or warn")
    reader = spark.read.schema(schema)
    if on_error == "raise":
        return reader.option("mode", "FAILFAST").format(fmt).load(path)
    if on_error == "skip" and quarantine is None:
        return reader.option("mode", "DROPMALFORMED").format(fmt).load(path)
    corrupt = "_corrupt_record"
    wide = StructType(schema.fields + [StructField(corrupt, StringType())])
    raw = spark.read.schema(wide).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt).format(fmt).load(path)
    raw = raw.persist()
    bad = raw.where(F.col(corrupt).isNotNull())
    if quarantine is not None:
        bad.select(F.col(corrupt).alias("record"), F.lit("malformed").alias("reason"),
                   F.current_timestamp().alias("quarantined_at")).write.mode("append").parquet(quarantine)
    if on_error == "warn" and not bad.isEmpty():
        log.warning("malformed records in %s were set aside", path)
    return raw.where(F.col(corrupt).isNull()).drop(corrupt)


def _dataset(spark: SparkSession, landing: str, provider: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    """A landed dataset; ``league=`` and ``season=`` folders become columns and prune the scan."""
    return spark.read.format(fmt).option("basePath", f"{landing}/{provider}/{dataset}").load(f"{landing}/{provider}/{dataset}")


def read_schedule(spark: SparkSession, landing: str, provider: str, league: str | None = None,
                  season: str | None = None) -> DataFrame:
    """A provider's fixtures for a league and season (partition-pruned)."""
    return _filter(_dataset(spark, landing, provider, "schedule"), league, season)


def read_team_stats(spark: SparkSession, landing: str, provider: str, league: str | None = None, season: str | None = None,
                    stat_types: Sequence[str] = ("standard",), team_id: str | None = None) -> DataFrame:
    """Team season stats of the requested families; unknown families are skipped with a warning."""
    return _stats(spark, landing, provider, "team_stats", TEAM_STAT_FAMILIES, league, season, stat_types, "team", team_id)


def read_player_stats(spark: SparkSession, landing: str, provider: str, league: str | None = None, season: str | None = None,
                      stat_types: Sequence[str] = ("standard",), player_id: str | None = None) -> DataFrame:
    """Player season stats of the requested families; unknown families are skipped with a warning."""
    return _stats(spark, landing, provider, "player_stats", PLAYER_STAT_FAMILIES, league, season, stat_types, "player_id", player_id)


def _stats(spark, landing, provider, dataset, families, league, season, stat_types, id_col, id_value):
    known = [s for s in stat_types if s in families]
    unknown = [s for s in stat_types if s not in families]
    if unknown:
        log.warning("skipping unknown stat families: %s", ", ".join(unknown))
    df = _filter(_dataset(spark, landing, provider, dataset), league, season).where(F.col("stat_type").isin(known))
    if id_value is not None:
        df = df.where(F.col(id_col) == id_value)
    return df


def read_rating_history(spark: SparkSession, landing: str, team: str | None = None) -> DataFrame:
    """Club rating intervals (Rank, Club, Country, Level, Elo, From, To), optionally of one club."""
    df = _dataset(spark, landing, "elo", "ratings")
    return df.where(F.col("Club") == team) if team is not None else df


def _by_matches(df: DataFrame, match_ids: DataFrame | Sequence[str] | None) -> DataFrame:
    if match_ids is None:
        return df
    if isinstance(match_ids, DataFrame):
        return df.join(match_ids.select(F.col(match_ids.columns[0]).alias("game_id")), "game_id", "left_semi")
    return df.where(F.col("game_id").isin(list(match_ids)))


def read_events(spark: SparkSession, landing: str, provider: str, match_ids=None) -> DataFrame:
    """Match events of many matches; ``match_ids`` is a list or a one-column frame (a semi join)."""
    return _by_matches(_dataset(spark, landing, provider, "events"), match_ids)


def read_lineups(spark: SparkSession, landing: str, provider: str, match_ids=None) -> DataFrame:
    return _by_matches(_dataset(spark, landing, provider, "lineups"), match_ids)


def read_shots(spark: SparkSession, landing: str, provider: str, match_ids=None) -> DataFrame:
    return _by_matches(_dataset(spark, landing, provider, "shots"), match_ids)


def read_match_summary(spark: SparkSession, landing: str, provider: str, match_ids=None) -> DataFrame:
    return _by_matches(_dataset(spark, landing, provider, "match_summary"), match_ids)


def read_standings(spark: SparkSession, landing: str, provider: str, league: str | None = None, season: str | None = None) -> DataFrame:
    return _filter(_dataset(spark, landing, provider, "standings"), league, season)


def read_missing_players(spark: SparkSession, landing: str, provider: str, league: str | None = None,
                         season: str | None = None) -> DataFrame:
    """Injured and suspended players with ``expected_return`` parsed as a date (null when it is free text)."""
    df = _filter(_dataset(spark, landing, provider, "missing_players"), league, season)
    return df.withColumn("expected_return_date", F.try_to_date("expected_return", "yyyy-MM-dd"))


def _filter(df: DataFrame, league: str | None, season: str | None) -> DataFrame:
    if league is not None:
        df = df.where(F.col("league") == league)
    if season is not None:
        df = df.where(F.col("season") == season)
    return df
