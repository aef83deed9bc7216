"""Column expressions on small hand-built rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from matchlake.functions.dates import feed_date, fixture_date, season_end_date, season_from_date, season_start_date
from matchlake.functions.odds import overround
from matchlake.functions.text import club_key, normalize_name


def test_normalize_name_aliases_and_cleaning(spark):
    names = ["Manchester United", "Man Utd", "Tottenham Hotspur", "Liverpool FC", "  Spurs  ",
             "Atlético Madrid", "Nott'm Forest", "Brighton & Hove", "1. FC Köln", "Arsenal *", "", None]
    df = spark.createDataFrame([(n,) for n in names], "team string")
    got = [r[0] for r in df.select(normalize_name("team")).collect()]
    assert got == ["man utd", "man utd", "tottenham", "liverpool", "tottenham", "atlético madrid", "nottm forest",
                   "brighton hove", "1 fc köln", "arsenal ", "", None]


def test_club_key_folds_case_space_and_punctuation(spark):
    df = spark.createDataFrame([("  St. Linarar   FC ",), ("ST. LINARAR FC",), ("Holménor\tRov",)], "s string")
    got = [r[0] for r in df.select(club_key("s")).collect()]
    assert got == ["st linarar fc", "st linarar fc", "holménor rov"]


def test_feed_and_fixture_dates(spark):
    df = spark.createDataFrame([("21/10/2023",), ("21/10/23",), ("31/02/2023",), ("TBD",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(feed_date("t")).collect()] == [
        dt.date(2023, 10, 21), dt.date(2023, 10, 21), None, None, None, None]
    fx = spark.createDataFrame([("2023-08-12",), ("12.08.2023",), ("2023-02-31",), ("TBD",)], "t string")
    assert [r[0] for r in fx.select(fixture_date("t")).collect()] == [dt.date(2023, 8, 12), dt.date(2023, 8, 12), None, None]


def test_season_labels_and_bounds(spark):
    df = spark.createDataFrame([
        (dt.date(2023, 8, 1), 8, 5), (dt.date(2024, 3, 1), 8, 5), (dt.date(2023, 7, 31), 8, 5), (dt.date(2023, 6, 1), 3, 11),
    ], "d date, s int, e int")
    assert [r[0] for r in df.select(season_from_date("d", "s", "e")).collect()] == ["2023-2024", "2023-2024", "2022-2023", "2023"]
    labels = spark.createDataFrame([("2023-2024", 8, 5), ("2023", 3, 11), ("2023", 8, 5), ("bad", 8, 5)], "l string, s int, e int")
    got = labels.select(season_start_date("l", "s"), season_end_date("l", "s", "e")).collect()
    assert [tuple(r) for r in got] == [
        (dt.date(2023, 8, 1), dt.date(2024, 5, 31)), (dt.date(2023, 3, 1), dt.date(2023, 11, 30)),
        (dt.date(2023, 8, 1), dt.date(2024, 5, 31)), (None, None)]


def test_overround_in_doubles_matches_python(spark):
    cases = [(2.0, 3.4, 3.8), (3.0, 3.0, 3.0), (2.5, 2.5, 2.5), (2.0, 3.0, 6.0), (0.0, 3.0, 3.0), (None, 3.0, 3.0)]
    df = spark.createDataFrame(cases, "h double, d double, a double")
    got = [r[0] for r in df.select(overround("h", "d", "a")).collect()]
    for (h, d, a), s in zip(cases, got):
        if h is None or h == 0:
            assert s is None
        else:
            assert s == 1.0 / h + 1.0 / d + 1.0 / a
    valid = [s is not None and 1.0 <= s <= 1.2 for s in got]
    assert valid == [True, True, False, False, False, False]


def test_overround_never_raises_under_ansi(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0)], "h double, d double, a double")
    assert df.select(overround("h", "d", "a").isNull()).first()[0]
    assert df.select(F.lit(1)).count() == 1
