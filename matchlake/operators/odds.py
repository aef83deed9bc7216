"""Bookmaker odds: unpivoting the wide results feed, validity, margins and quote histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import feed_date, season_from_date, utc_date, utc_midnight
from matchlake.functions.odds import overround
from matchlake.operators.dedupe import latest_rows
from matchlake.operators.ranking import skew_safe_sequence

# Opening-odds bookmakers of the results feed, as the feed's header prefixes.
BOOKMAKERS = ("B365", "PS", "WH", "IW", "VC", "GB", "BS", "SB", "SY", "SS", "MR", "10", "12", "18", "1X")
# Closing-odds header prefixes and the bookmaker each belongs to.
CLOSING_PREFIXES = {"PSC": "PS", "B365C": "B365"}

# A quote is valid when its overround lies in this range (inclusive).
VALID_LO, VALID_HI = 1.0, 1.2


def _odd_sql(columns: dict[str, str], prefix: str, side: str) -> str:
    """SQL for the odd column ``odds_<prefix>_<side>`` matched in any case, NaN read as null;
    a null literal if the file lacks the column."""
    col = columns.get(f"odds_{prefix}_{side}".lower())
    if col is None:
        return "CAST(NULL AS DOUBLE)"
    return f"CAST(CASE WHEN isnan(`{col}`) THEN NULL ELSE `{col}` END AS DOUBLE)"


def closing_prefixes(columns: Sequence[str]) -> dict[str, str]:
    """Closing-odds prefixes (``<prefix>C``) among the feed's columns, and the bookmaker of each."""
    have = {c.lower() for c in columns}
    return {f"{b}C": b for b in BOOKMAKERS if f"odds_{b}c_home".lower() in have}


def quotes_array(df: DataFrame, bookmakers: Sequence[str] = BOOKMAKERS, closing: dict[str, str] | None = None):
    """An array of (bookmaker, is_closing, home_odd, draw_odd, away_odd) structs, one per bookmaker column group.

    Header names are matched in any case; a bookmaker whose columns are absent gives null odds.
    The array is written as one SQL expression, which keeps building it cheap for wide feeds.
    """
    closing = CLOSING_PREFIXES if closing is None else closing
    groups = [(b, b, False) for b in bookmakers] + [(p, b, True) for p, b in closing.items()]
    columns = {c.lower(): c for c in df.columns}
    structs = [
        "named_struct('bookmaker', '{b}', 'is_closing', {c}, 'home_odd', {h}, 'draw_odd', {d}, 'away_odd', {a})".format(
            b=book, c="true" if is_closing else "false",
            h=_odd_sql(columns, prefix.lower(), "home"), d=_odd_sql(columns, prefix.lower(), "draw"),
            a=_odd_sql(columns, prefix.lower(), "away"))
        for prefix, book, is_closing in groups
    ]
    return F.expr("array(" + ", ".join(structs) + ")")


def with_validity(quotes: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI) -> DataFrame:
    """Add ``is_valid`` (all odds > 0 and overround in [lo, hi]) and ``margin`` (overround - 1 when valid)."""
    s = overround("home_odd", "draw_odd", "away_odd")
    positive = (F.col("home_odd") > 0) & (F.col("draw_odd") > 0) & (F.col("away_odd") > 0)
    valid = F.coalesce(positive & s.between(lo, hi), F.lit(False))
    return quotes.withColumn("is_valid", valid).withColumn("margin", F.when(valid, s - 1.0))


def validate_odds(quotes: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI) -> DataFrame:
    """Keep only valid quotes."""
    return with_validity(quotes, lo, hi).where("is_valid")


def latest_feed_matches(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The results feed with one row per (div, date_text, trimmed home, trimmed away), the latest landed.

    Rows with a blank team are skipped; team names are trimmed. ``columns`` narrows the payload
    before the shuffle so the scan reads only what the caller needs.
    """
    keys = ["div", "date_text", "home_team", "away_team", "landed_at", "source_file"]
    if columns is not None:
        feed = feed.select(*keys, *[c for c in columns if c not in keys])
    df = (
        feed.withColumn("home_team", F.trim("home_team"))
        .withColumn("away_team", F.trim("away_team"))
        .where((F.col("home_team") != "") & (F.col("away_team") != ""))
    )
    return latest_rows(df, ["div", "date_text", "home_team", "away_team"], ["landed_at", "source_file"])


def extract_odds(feed: DataFrame, bookmakers: Sequence[str] = BOOKMAKERS, closing: dict[str, str] | None = None) -> DataFrame:
    """One quote per match and bookmaker column group of the wide feed, with validity and margin.

    A quote is emitted only when its home odd is present; NaN counts as missing.
    """
    odds_cols = [c for c in feed.columns if c.lower().startswith("odds_")]
    matches = latest_feed_matches(feed, odds_cols)
    quotes = matches.select(
        "div", feed_date("date_text").alias("match_date"), "home_team", "away_team",
        F.inline(quotes_array(matches, bookmakers, closing)),
    ).where(F.col("home_odd").isNotNull())
    return with_validity(quotes)


def bookmaker_margins(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Valid opening quotes and their mean margin per (div, season, bookmaker).

    The season comes from the match date and the league's configured months.
    """
    quotes = extract_odds(feed).where(~F.col("is_closing") & F.col("is_valid"))
    leagues = registry.select(
        F.col("provider_ids")["history"].alias("div"), "season_start", "season_end"
    ).where(F.col("div").isNotNull())
    with_season = quotes.join(leagues, "div", "left").withColumn(
        "season", season_from_date("match_date", "season_start", "season_end")
    )
    return with_season.groupBy("div", "season", "bookmaker").agg(
        F.count(F.lit(1)).alias("quotes"), F.avg("margin").alias("mean_margin")
    )


# ---------------------------------------------------------------------------------------------
# Timestamped quote feed


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row per quote_id; redeliveries are exact copies."""
    return quotes.dropDuplicates(["quote_id"])


def margin_percentiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the 1X2 margin per bookmaker.

    ``percentile_approx`` keeps a bounded sketch per bookmaker and merges sketches across
    partitions, so a bookmaker with a large share of the quotes costs no more memory than
    a small one. Relative rank error is at most 1/accuracy.
    """
    q = distinct_quotes(
        quotes.where((F.col("market") == "1X2") & (F.col("home_odd") > 0) & (F.col("draw_odd") > 0) & (F.col("away_odd") > 0))
        .select("quote_id", "bookmaker", "home_odd", "draw_odd", "away_odd")
    ).withColumn("margin", overround("home_odd", "draw_odd", "away_odd") - 1.0)
    pct = F.percentile_approx("margin", [0.5, 0.9, 0.99], accuracy)
    return q.groupBy("bookmaker").agg(F.count(F.lit(1)).alias("quotes"), pct.alias("p")).select(
        "bookmaker", "quotes", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def odds_history(quotes: DataFrame) -> DataFrame:
    """1X2 quotes in time order per (div, kickoff, home_team, away_team, bookmaker) series.

    seq numbers the series from 1 by quoted_at then quote_id; opening_home_odd is the first
    quote's home odd; closing_home_odd the home odd of the last quote at or before kick-off;
    home_change the movement since the previous quote. Positions are computed per quote day
    (``skew_safe_sequence``), so a series with a flood of quotes is not sorted in one task; the
    closing odd is an aggregate per series, combined on the map side.
    """
    series = ["div", "kickoff", "home_team", "away_team", "bookmaker"]
    q = distinct_quotes(quotes.where(F.col("market") == "1X2")).select(
        "quote_id", *series, "quoted_at", "home_odd"
    )
    seq = skew_safe_sequence(q, series, ["quoted_at", "quote_id"], utc_date("quoted_at"), ["home_odd"])
    before_kickoff = F.when(F.col("quoted_at") <= F.col("kickoff"), F.struct("quoted_at", "quote_id"))
    closing = q.groupBy(*series).agg(F.max_by("home_odd", before_kickoff).alias("closing_home_odd"))
    same = [seq[c].eqNullSafe(closing[c]) for c in series]
    return seq.join(closing, same).drop(*[closing[c] for c in series]).select(
        "quote_id", *series, "seq", "quoted_at", "home_odd",
        F.col("first_home_odd").alias("opening_home_odd"), "closing_home_odd",
        (F.col("home_odd") - F.col("prev_home_odd")).alias("home_change"),
    )


def query_odds(quotes: DataFrame, bookmaker: str | None = None, div: str | None = None, date_from=None) -> DataFrame:
    """Quotes filtered by optional bookmaker (any case), league code and earliest kickoff day (UTC)."""
    q = quotes
    if bookmaker is not None:
        q = q.where(F.lower("bookmaker") == bookmaker.lower())
    if div is not None:
        q = q.where(F.col("div") == div)
    if date_from is not None:
        q = q.where(F.col("kickoff") >= utc_midnight(date_from))
    return distinct_quotes(q).select(
        "quote_id", "div", "kickoff", "home_team", "away_team", "bookmaker", "market", "line",
        "home_odd", "draw_odd", "away_odd", "over_odd", "under_odd", "quoted_at",
    )


# Reference SQL (DuckDB) for bookmaker_margins over views match_feed and league_registry.
BOOKMAKER_MARGINS_SQL = """
WITH m AS (
  SELECT *, row_number() OVER (PARTITION BY div, date_text, trim(home_team), trim(away_team)
                               ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM match_feed
  WHERE trim(coalesce(home_team, '')) <> '' AND trim(coalesce(away_team, '')) <> ''
), latest AS (SELECT * FROM m WHERE rn = 1),
q AS (
  SELECT div, coalesce(try_strptime(date_text, '%d/%m/%Y'), try_strptime(date_text, '%d/%m/%y'))::DATE AS d,
         b.bookmaker,
         CASE WHEN isnan(b.h) THEN NULL ELSE b.h END AS h,
         CASE WHEN isnan(b.dr) THEN NULL ELSE b.dr END AS dr,
         CASE WHEN isnan(b.a) THEN NULL ELSE b.a END AS a
  FROM latest, (VALUES
    ('B365', odds_b365_home, odds_b365_draw, odds_b365_away), ('PS', odds_ps_home, odds_ps_draw, odds_ps_away),
    ('WH', odds_wh_home, odds_wh_draw, odds_wh_away), ('IW', odds_iw_home, odds_iw_draw, odds_iw_away),
    ('VC', odds_vc_home, odds_vc_draw, odds_vc_away), ('GB', odds_gb_home, odds_gb_draw, odds_gb_away),
    ('BS', odds_bs_home, odds_bs_draw, odds_bs_away), ('SB', odds_sb_home, odds_sb_draw, odds_sb_away),
    ('SY', odds_sy_home, odds_sy_draw, odds_sy_away), ('SS', odds_ss_home, odds_ss_draw, odds_ss_away),
    ('MR', odds_mr_home, odds_mr_draw, odds_mr_away), ('10', odds_10_home, odds_10_draw, odds_10_away),
    ('12', odds_12_home, odds_12_draw, odds_12_away), ('18', odds_18_home, odds_18_draw, odds_18_away),
    ('1X', odds_1x_home, odds_1x_draw, odds_1x_away)) AS b(bookmaker, h, dr, a)
), v AS (
  SELECT q.*, 1.0 / h + 1.0 / dr + 1.0 / a AS s FROM q
  WHERE h IS NOT NULL AND h > 0 AND dr > 0 AND a > 0
), r AS (SELECT provider_ids['history'] AS hid, season_start, season_end FROM league_registry)
SELECT v.div,
       CASE WHEN r.season_start > r.season_end THEN
              CASE WHEN month(d) >= r.season_start THEN year(d)::VARCHAR || '-' || (year(d) + 1)::VARCHAR
                   ELSE (year(d) - 1)::VARCHAR || '-' || year(d)::VARCHAR END
            ELSE year(d)::VARCHAR END AS season,
       bookmaker, count(*)::BIGINT AS quotes, avg(s - 1) AS mean_margin
FROM v LEFT JOIN r ON v.div = r.hid
WHERE s BETWEEN 1.0 AND 1.2
GROUP BY ALL
"""


# Reference SQL (DuckDB) for odds_history over the view odds_quotes.
ODDS_HISTORY_SQL = """
WITH q AS (SELECT DISTINCT ON (quote_id) * FROM odds_quotes WHERE market = '1X2'),
s AS (
  SELECT quote_id, div, kickoff, home_team, away_team, bookmaker,
         row_number() OVER w AS seq, quoted_at, home_odd,
         first_value(home_odd) OVER w AS opening_home_odd,
         home_odd - lag(home_odd) OVER w AS home_change
  FROM q WINDOW w AS (PARTITION BY div, kickoff, home_team, away_team, bookmaker ORDER BY quoted_at, quote_id)
), c AS (
  SELECT div, kickoff, home_team, away_team, bookmaker, arg_max(home_odd, (quoted_at, quote_id)) AS closing_home_odd
  FROM q WHERE quoted_at <= kickoff GROUP BY ALL
)
SELECT s.quote_id, s.div, s.kickoff, s.home_team, s.away_team, s.bookmaker, s.seq::INT AS seq, s.quoted_at, s.home_odd,
       s.opening_home_odd, c.closing_home_odd, s.home_change
FROM s LEFT JOIN c USING (div, kickoff, home_team, away_team, bookmaker)
"""


def closing_line_value(quotes: DataFrame) -> DataFrame:
    """How far each bookmaker's opening home odds sit from its closing home odds.

    Per 1X2 series (match and bookmaker) with both an opening and a closing home odd, the drift
    is ``opening / closing - 1`` (positive when the home side shortened before kick-off). One
    row per bookmaker: series counted, mean drift, and the share of series that shortened.
    """
    h = odds_history(quotes).where(F.col("seq") == 1)
    h = h.where(F.col("opening_home_odd").isNotNull() & (F.col("closing_home_odd") > 0))
    drift = F.col("opening_home_odd") / F.col("closing_home_odd") - 1.0
    return h.groupBy("bookmaker").agg(
        F.count(F.lit(1)).alias("series"),
        F.avg(drift).alias("mean_home_drift"),
        F.avg((F.col("closing_home_odd") < F.col("opening_home_odd")).cast("double")).alias("share_shortened"),
    )
