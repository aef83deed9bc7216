"""Date parsing and season derivation.

All parsing uses ``try_to_date`` so bad text becomes null instead of failing the job under
ANSI mode, and impossible dates such as 31/02 are rejected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the results feed (four- or two-digit years; two digits mean 20yy).
FEED_DATE_FORMATS = ("dd/MM/yyyy", "dd/MM/yy")
# Formats of the two fixture providers.
FIXTURE_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_formats(c: str | Column, formats: Sequence[str]) -> Column:
    """Date of the first format that reads the whole value as a real date, else null."""
    col = _col(c)
    return F.coalesce(*[F.try_to_date(col, fmt) for fmt in formats])


def feed_date(c: str | Column = "date_text") -> Column:
    """Results-feed date: dd/MM/yyyy or dd/MM/yy with yy read as 20yy."""
    return parse_date_formats(c, FEED_DATE_FORMATS)


def fixture_date(c: str | Column = "date") -> Column:
    """Fixture date: yyyy-MM-dd or dd.MM.yyyy."""
    return parse_date_formats(c, FIXTURE_DATE_FORMATS)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of an instant's calendar month in UTC."""
    return F.trunc(utc_date(ts), "month")


def season_from_date(date: str | Column, season_start: str | Column, season_end: str | Column) -> Column:
    """Season label of a match date given the league's first and last months.

    A league whose season crosses the new year (start month after end month) labels seasons
    ``Y-(Y+1)``: dates from the start month on belong to ``Y-(Y+1)``, earlier ones to
    ``(Y-1)-Y``. A calendar-year league labels its season with the year.
    """
    d, s, e = _col(date), _col(season_start), _col(season_end)
    y = F.year(d)
    first = F.when(F.month(d) >= s, y).otherwise(y - 1)
    split = F.concat_ws("-", first.cast("string"), (first + 1).cast("string"))
    return F.when(d.isNull(), None).when(s > e, split).otherwise(y.cast("string"))


def utc_midnight(day: str | dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``; comparing a column with it can be pushed to the scan."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    micros = int(start.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


_LABEL = r"^(\d{4})(?:-(\d{4}))?$"


def season_start_date(label: str | Column, start_month: str | Column) -> Column:
    """First day of the start month in the label's first year; null for an unparsable label."""
    y = F.regexp_extract(_col(label), _LABEL, 1)
    return F.when(y != "", F.make_date(y.cast("int"), _col(start_month), F.lit(1)))


def season_end_date(label: str | Column, start_month: str | Column, end_month: str | Column) -> Column:
    """Last day of the end month: in Z for a label Y-Z; for a label Y in Y when the end month is not
    before the start month, else in Y+1. Null for an unparsable label."""
    y = F.regexp_extract(_col(label), _LABEL, 1)
    z = F.regexp_extract(_col(label), _LABEL, 2)
    s, e = _col(start_month), _col(end_month)
    end_year = F.when(z != "", z.cast("int")).otherwise(F.when(e >= s, y.cast("int")).otherwise(y.cast("int") + 1))
    return F.when(y != "", F.last_day(F.make_date(end_year, e, F.lit(1))))
