"""Constraint checks that return violations instead of failing on the first bad row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.functions.dates import feed_date


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values carried by more than one row, with ``row_count``.

    Under UNIQUE semantics a row with a null in any key column never clashes.
    """
    keys = list(keys)
    return df.where(_all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def _all_not_null(cols: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_foreign_keys(child: DataFrame, child_cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str]) -> DataFrame:
    """Distinct non-null child key values with no parent row, with ``rows`` counting child rows."""
    child_cols, parent_cols = list(child_cols), list(parent_cols)
    parents = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    orphans = child.where(_all_not_null(child_cols)).join(parents, child_cols, "left_anti")
    return orphans.groupBy(*child_cols).agg(F.count(F.lit(1)).alias("rows"))


# Required columns of the results feed.
FEED_REQUIRED = ("div", "date_text", "home_team", "away_team", "ft_home_goals", "ft_away_goals")


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise naming every required column the frame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def feed_rule_failures(df: DataFrame) -> F.Column:
    """Names of the rules a results-feed row fails, in rule order (empty when it passes).

    A rule whose inputs are null passes, except the blank-team rules.
    """
    blank = lambda c: F.coalesce(~F.col(c).rlike(r"(?U)\S"), F.lit(True))
    hg, ag, res = F.col("ft_home_goals"), F.col("ft_away_goals"), F.col("ft_result")
    expected = F.when(hg > ag, "H").when(hg == ag, "D").when(hg < ag, "A")
    rules = [
        ("home_team_blank", blank("home_team")),
        ("away_team_blank", blank("away_team")),
        ("date_invalid", F.col("date_text").isNotNull() & feed_date("date_text").isNull()),
        ("result_domain", res.isNotNull() & ~res.isin("H", "D", "A")),
        ("goals_negative", (hg < 0) | (ag < 0)),
        ("result_mismatch", res != expected),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))


def check_rows(feed: DataFrame, required: Sequence[str] = FEED_REQUIRED) -> DataFrame:
    """Every results-feed row failing at least one rule, with ``failed_rules``; raises on missing columns."""
    require_columns(feed, required)
    flagged = feed.select(
        "source_file", "landed_at", "div", "date_text", "home_team", "away_team", feed_rule_failures(feed).alias("failed_rules")
    )
    return flagged.where(F.size("failed_rules") > 0)


# Reference SQL (DuckDB) for check_unique on odds_quotes(quote_id).
CHECK_UNIQUE_QUOTES_SQL = """
SELECT quote_id, count(*)::BIGINT AS row_count FROM odds_quotes WHERE quote_id IS NOT NULL
GROUP BY quote_id HAVING count(*) > 1
"""
