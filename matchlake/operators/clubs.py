"""League crosswalk and club directory: listing, searching and resolving provider spellings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.functions.text import club_key, normalize_name

# ---------------------------------------------------------------------------------------------
# League crosswalk


def provider_league_ids(registry: DataFrame) -> DataFrame:
    """One row per league and provider with a non-null provider id (league_key, provider, provider_league_id)."""
    return (
        registry.select("league_key", F.explode("provider_ids").alias("provider", "provider_league_id"))
        .where(F.col("provider_league_id").isNotNull())
    )


def league_ids_for(registry: DataFrame, provider: str | None = None) -> DataFrame:
    """League attributes with each provider's id; one provider if given.

    Columns: league_key, provider, provider_league_id, country_code, level, season_start, season_end.
    """
    ids = registry.select(
        "league_key", "country_code", "level", "season_start", "season_end",
        F.explode("provider_ids").alias("provider", "provider_league_id"),
    ).where(F.col("provider_league_id").isNotNull())
    if provider is not None:
        ids = ids.where(F.col("provider") == provider)
    return ids


def list_leagues(registry: DataFrame, country: str | None = None, active_only: bool = True) -> DataFrame:
    """Leagues whose country contains ``country`` (any case) or whose code equals it upper-cased.

    ``active_only`` keeps active leagues; an unknown activity counts as active. Sorted by name, then
    league_key, with ``pos`` the 1-based place.
    """
    df = registry
    if country is not None:
        df = df.where(F.col("country").ilike(f"%{_escape_like(country)}%") | (F.col("country_code") == country.upper()))
    if active_only:
        df = df.where(F.coalesce(F.col("is_active"), F.lit(True)))
    w = Window.orderBy("name", "league_key")
    return df.select(
        F.row_number().over(w).alias("pos"), "league_key", "name", "country", "country_code", "level", "is_active"
    )


def _escape_like(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


# ---------------------------------------------------------------------------------------------
# Club directory


def search_clubs(clubs: DataFrame, country: str | None = None, search: str | None = None) -> DataFrame:
    """Clubs whose country and name contain the given texts, ignoring case (accents are kept distinct)."""
    df = clubs
    if country is not None:
        df = df.where(F.col("country").ilike(f"%{_escape_like(country)}%"))
    if search is not None:
        df = df.where(F.col("name").ilike(f"%{_escape_like(search)}%"))
    w = Window.orderBy("name", "club_id")
    return df.select(F.row_number().over(w).alias("pos"), "club_id", "name", "country")


def lookup_by_id(table: DataFrame, key: str, ids: Iterable | DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``ids``; unknown ids give no row, repeated ids one row.

    ``ids`` is a list (pushed to the scan as an IN filter) or a one-column DataFrame (a semi join).
    """
    if isinstance(ids, DataFrame):
        probe = ids.select(F.col(ids.columns[0]).alias(key))
        return table.join(probe, key, "left_semi")
    wanted = sorted({i for i in ids if i is not None})
    return table.where(F.col(key).isin(wanted))


def club_key_index(clubs: DataFrame) -> DataFrame:
    """Every matching key of every club: (key, club_id, clubs), clubs counting the clubs sharing the key.

    A club's keys come from its name, each alternative name and each provider spelling. A key
    held by more than one club is ambiguous.
    """
    spellings = F.flatten(F.array(
        F.array(F.col("name")),
        F.coalesce(F.col("alternative_names"), F.array().cast("array<string>")),
        F.coalesce(F.map_values("source_ids"), F.array().cast("array<string>")),
    ))
    keys = (
        clubs.select("club_id", F.explode(spellings).alias("spelling"))
        .select("club_id", club_key("spelling").alias("key"))
        .where(F.col("key").isNotNull() & (F.col("key") != ""))
        .distinct()
    )
    return keys.groupBy("key").agg(F.count(F.lit(1)).alias("clubs"), F.min("club_id").alias("club_id"))


def resolve_column(df: DataFrame, spelling: str | Column, index: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the club id of the spelling when exactly one club has its key, else null.

    Adds ``{out}_status`` too: resolved, unknown or ambiguous. ``index`` is joined as it is
    (under an alias), so resolving several columns against one index frame reuses one
    broadcast of it.
    """
    spelling_col = F.col(spelling) if isinstance(spelling, str) else spelling
    probe, name = f"__{out}_probe", f"__idx_{out}"
    i = index.alias(name)
    joined = df.withColumn(probe, club_key(spelling_col)).join(i, F.col(probe) == F.col(f"{name}.key"), "left")
    clubs = F.col(f"{name}.clubs")
    return joined.select(
        *[df[c] for c in df.columns],
        F.when(clubs == 1, F.col(f"{name}.club_id")).alias(out),
        F.when(clubs == 1, F.lit("resolved")).when(clubs > 1, F.lit("ambiguous")).otherwise(F.lit("unknown")).alias(f"{out}_status"),
    )


def raw_spellings(frames: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Distinct non-null values of the named columns of several feeds, as ``raw``."""
    parts = [
        df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("raw")).where(F.col("raw").isNotNull()).distinct()
        for df, cols in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def normalize_club_names(frames: Sequence[tuple[DataFrame, Sequence[str]]], aliases: dict[str, str] | None = None) -> DataFrame:
    """Every raw spelling of the feeds with its cleaned comparison form (raw, normalized)."""
    return raw_spellings(frames).select("raw", normalize_name("raw", aliases).alias("normalized"))


def resolve_club_names(frames: Sequence[tuple[DataFrame, Sequence[str]]], clubs: DataFrame) -> DataFrame:
    """Every raw spelling mapped to one directory club, or flagged unknown or ambiguous (raw, club_id, status)."""
    resolved = resolve_column(raw_spellings(frames), "raw", club_key_index(clubs), "club_id")
    return resolved.select("raw", "club_id", F.col("club_id_status").alias("status"))
