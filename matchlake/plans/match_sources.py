"""One match table from results files and provider fixtures, showing where the two disagree.

Each source keeps its own score of a match in columns of its own, so neither overwrites the other: rows of
the same match are merged by taking each source's latest score. That gives the same table
whichever feed is loaded first, in however many parts, and loading a part again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from matchlake.functions.dates import fixture_date
from matchlake.operators.clubs import club_key_index, league_ids_for, resolve_column
from matchlake.operators.matches import MATCH_KEY, classify_feed_rows
from matchlake.plans.loads import append_audit, open_warehouse, quarantine
from matchlake.sources.tables import read_table
from matchlake.sources.warehouse import Warehouse, merge_partitions

TABLE = "match_sources"
SCORE = "struct<seen_at:timestamp,home:int,away:int>"
RESULTS, FIXTURES = "history", "fixtures"


def _score(seen_at: str, home: str, away: str) -> Column:
    score = F.struct(F.col(seen_at).alias("seen_at"), F.col(home).alias("home"), F.col(away).alias("away"))
    return F.when(F.col(home).isNotNull() & F.col(away).isNotNull(), score).cast(SCORE)


def results_rows(feed: DataFrame, registry: DataFrame, clubs: DataFrame) -> DataFrame:
    """Rows of the results feed with match key, ``reject_reason`` and their score under ``result``."""
    rows = classify_feed_rows(feed, registry, clubs, ["ft_home_goals", "ft_away_goals"])
    return rows.select(*MATCH_KEY, "season", "reject_reason", _score("landed_at", "ft_home_goals", "ft_away_goals").alias("result"),
                       F.lit(None).cast(SCORE).alias("fixture"), F.lit(True).alias("in_results"), F.lit(False).alias("in_fixtures"),
                       F.to_json(F.struct("div", "date_text", "home_team", "away_team", "landed_at")).alias("record"))


def fixture_rows(fixtures: DataFrame, registry: DataFrame, clubs: DataFrame) -> DataFrame:
    """Rows of the fixture feed with match key, ``reject_reason`` and their score under ``fixture``."""
    ids = league_ids_for(registry).select("provider", F.col("provider_league_id").alias("league_id"), "league_key")
    index = club_key_index(clubs)
    f = fixtures.withColumn("match_date", fixture_date("date")).join(ids, ["provider", "league_id"], "left")
    f = resolve_column(resolve_column(f, "home", index, "home_club_id"), "away", index, "away_club_id")
    reason = (F.when(F.col("match_date").isNull(), "date_invalid").when(F.col("league_key").isNull(), "league_unknown")
              .when(F.col("home_club_id").isNull() | F.col("away_club_id").isNull(), "team_unresolved"))
    return f.select(*MATCH_KEY, "season", reason.alias("reject_reason"), F.lit(None).cast(SCORE).alias("result"),
                    _score("scraped_at", "home_score", "away_score").alias("fixture"), F.lit(False).alias("in_results"),
                    F.lit(True).alias("in_fixtures"),
                    F.to_json(F.struct("provider", "game_id", "league_id", "date", "home", "away", "scraped_at")).alias("record"))


def merged(rows: DataFrame) -> DataFrame:
    """One row per match: each source's latest score, the higher one of those seen together."""
    return rows.groupBy(*MATCH_KEY, "match_year").agg(*[F.max(c).alias(c) for c in ("result", "fixture", "in_results", "in_fixtures")])


def store(wh: Warehouse, rows: DataFrame) -> None:
    """Merge the accepted of ``rows`` into the match table and set the others aside with their reason."""
    rejected = rows.where("reject_reason is not null")
    quarantine(wh, "quarantine_match_sources", rejected.select("record", "reject_reason").distinct(), ["record", "reject_reason"])
    new = merged(rows.where("reject_reason is null").withColumn("match_year", F.year("match_date")))
    merge_partitions(wh, TABLE, new, MATCH_KEY, [], ["league_key", "match_year"], combine=merged)


def counts(rows: DataFrame, *by: str) -> DataFrame:
    """Processed and rejected rows per group of ``by``, as the audit log takes them."""
    name = lambda c: (F.col(c) if c in by else F.lit(None).cast("string")).alias(c)
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("rows_processed"), F.count("reject_reason").alias("rows_failed")).select(
        *[c for c in by if c not in ("league", "season")], name("league"), name("season"), "rows_processed",
        (F.col("rows_processed") - F.col("rows_failed")).alias("rows_inserted"), F.lit(0).alias("rows_updated"), "rows_failed")


def match_table(wh: Warehouse) -> DataFrame:
    """The stored matches: the results score, else the fixture's, and whether the two differ."""
    score = lambda side: F.coalesce(F.col("result")[side], F.col("fixture")[side]).alias(f"{side}_score")
    played = F.col("result").isNotNull() | F.col("fixture").isNotNull()
    differ = (F.col("result.home") != F.col("fixture.home")) | (F.col("result.away") != F.col("fixture.away"))
    return wh.read(TABLE).select(
        *MATCH_KEY, score("home"), score("away"), F.when(played, "completed").otherwise("scheduled").alias("status"),
        "in_results", "in_fixtures", F.coalesce(differ, F.lit(False)).alias("score_conflict"))


def merge_match_sources(spark: SparkSession, root: str, warehouse: str | None = None,
                        sources: Sequence[str] = (RESULTS, FIXTURES)) -> DataFrame:
    """Load the results feed, the fixture feed or both, in the given order, and return the match table."""
    wh = open_warehouse(spark, warehouse)
    registry, clubs = read_table(spark, root, "league_registry"), read_table(spark, root, "club_directory")
    readers = {RESULTS: lambda: results_rows(read_table(spark, root, "match_feed"), registry, clubs),
               FIXTURES: lambda: fixture_rows(read_table(spark, root, "fixture_feed"), registry, clubs)}
    for source in sources:
        rows = readers[source]().persist()
        store(wh, rows)
        append_audit(wh, source, counts(rows))
        rows.unpersist()
    return match_table(wh)


# ----------------------------------------------------------------------------- landed files

def _unreadable(spark: SparkSession, path: str) -> str | None:
    """Why a file cannot be read, or None if it can."""
    try:
        spark.read.parquet(path).isEmpty()
    except Exception as error:  # whatever the reader makes of a damaged file
        return str(error).strip()[:2000] or type(error).__name__
    return None


def ingest_league_files(spark: SparkSession, landing: str, reference_root: str, warehouse: str | None = None,
                        sources: Sequence[str] | None = None, league_seasons: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Load landed files of chosen sources and league seasons; one that cannot be read stops no other.

    Files lie under ``<landing>/source=<history or fixtures>/league=<key>/season=<label>/`` as Parquet; only
    the chosen folders are read. All readable files of a source are loaded together. Each file gets an audit
    row, a failed one with its message, and its league season's stored matches stay as they are.
    Returns one row per file: source, league_key, season, failed, rows_processed and error_message.
    """
    wh = open_warehouse(spark, warehouse)
    registry, clubs = read_table(spark, reference_root, "league_registry"), read_table(spark, reference_root, "club_directory")

    def chosen(df: DataFrame) -> DataFrame:
        if sources is not None:
            df = df.where(F.col("source").isin(list(sources)))
        if league_seasons is not None:
            wanted = [(F.col("league") == league) & (F.col("season") == season) for league, season in league_seasons]
            df = df.where(F.array_contains(F.array(F.lit(False), *wanted), True))
        return df

    listing = (spark.read.format("binaryFile").option("basePath", landing)
               .schema("path string, modificationTime timestamp, length long, content binary, source string, league string, season string"))
    files = chosen(listing.load(landing)).select("source", "league", "season", "path").persist()
    read = []
    for source, rows_of in ((RESULTS, results_rows), (FIXTURES, fixture_rows)):
        if files.where(F.col("source") == source).isEmpty():
            continue
        try:
            landed = spark.read.option("ignoreCorruptFiles", True).option("mergeSchema", True).parquet(f"{landing}/source={source}")
        except AnalysisException:  # no file of this source can be read
            continue
        places = [StructField(c, StringType()) for c in ("source", "league", "season")]
        fields = [f for f in landed.schema if f.name not in ("source", "league", "season")]
        feed = chosen(spark.read.schema(StructType(fields + places)).option("ignoreCorruptFiles", True).option("basePath", landing)
                      .parquet(f"{landing}/source={source}"))
        rows = rows_of(feed, registry, clubs).persist()
        store(wh, rows)
        read.append(feed.groupBy("source", "league", "season").agg(F.count(F.lit(1)).alias("n")))
        rows.unpersist()
    seen = spark.createDataFrame([], "source string, league string, season string, n long")
    for part in read:
        seen = seen.unionByName(part)
    outcome = files.join(seen, ["source", "league", "season"], "left").persist()
    # Few files bring no row: only those are opened again, to learn why.
    silent = outcome.where("n is null").select("path").collect()
    reasons = spark.createDataFrame([(r.path, _unreadable(spark, r.path)) for r in silent], "path string, error_message string")
    log = outcome.join(reasons, "path", "left").select(
        "source", F.col("league").alias("league_key"), "season", F.col("error_message").isNotNull().alias("failed"),
        F.when(F.col("error_message").isNull(), F.coalesce("n", F.lit(0))).otherwise(0).alias("rows_processed"), "error_message")
    zero = F.lit(0)
    append_audit(wh, F.col("source"), log.select(
        "source", F.col("league_key").alias("league"), "season", "rows_processed", zero.alias("rows_inserted"),
        zero.alias("rows_updated"), zero.alias("rows_failed"), "error_message"))
    return log
