"""Column expressions shared by operators; all run inside the JVM (no Python UDFs)."""

from matchlake.functions.dates import (
    feed_date,
    fixture_date,
    parse_date_formats,
    season_from_date,
    utc_date,
)
from matchlake.functions.odds import overround
from matchlake.functions.text import CLUB_ALIASES, club_key, normalize_name

__all__ = [
    "CLUB_ALIASES",
    "club_key",
    "feed_date",
    "fixture_date",
    "normalize_name",
    "overround",
    "parse_date_formats",
    "season_from_date",
    "utc_date",
]
