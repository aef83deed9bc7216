"""Ratings and results: brute-force checks and laws."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators import matches, ratings
from matchlake.operators.ranking import skew_safe_rank
from matchlake.plans import reports
from matchlake.sources.tables import read_table


def _interval_rows(spark):
    # Made-up rating intervals: bounds, a gap, a repeat, a reversed interval and a null rating.
    rows = [
        (1, "A", "X", 1, 1500.0, dt.date(2023, 1, 1), dt.date(2023, 1, 10)),
        (1, "A", "X", 1, 1500.0, dt.date(2023, 1, 1), dt.date(2023, 1, 10)),
        (1, "A", "X", 1, 1510.0, dt.date(2023, 1, 20), dt.date(2023, 2, 5)),
        (2, "B", "X", 1, 1490.0, dt.date(2023, 1, 1), dt.date(2023, 3, 1)),
        (3, "C", "X", 2, None, dt.date(2023, 1, 1), dt.date(2023, 3, 1)),
        (4, "D", "X", 2, 1400.0, dt.date(2023, 2, 1), dt.date(2023, 1, 1)),
    ]
    return spark.createDataFrame(rows, "Rank int, Club string, Country string, Level int, Elo double, From date, To date")


def test_as_of_bounds_and_gaps(spark):
    r = _interval_rows(spark)
    on_start = {x.club: x.elo for x in ratings.ratings_as_of(r, "2023-01-01").collect()}
    on_end = {x.club: x.elo for x in ratings.ratings_as_of(r, "2023-01-10").collect()}
    in_gap = {x.club: x.elo for x in ratings.ratings_as_of(r, "2023-01-15").collect()}
    assert on_start == {"A": 1500.0, "B": 1490.0}
    assert on_end == {"A": 1500.0, "B": 1490.0}
    assert in_gap == {"B": 1490.0}


def test_snapshots_on_grid(spark):
    r = _interval_rows(spark)
    got = sorted((x.snapshot_date, x.club) for x in ratings.rating_snapshots(r, "2023-01-01", "2023-02-01", 10).collect())
    grid = [dt.date(2023, 1, 1), dt.date(2023, 1, 11), dt.date(2023, 1, 21), dt.date(2023, 1, 31)]
    expected = sorted([(d, "B") for d in grid] + [(dt.date(2023, 1, 1), "A"), (dt.date(2023, 1, 21), "A"), (dt.date(2023, 1, 31), "A")])
    assert got == expected


def test_skew_safe_rank_equals_rank(spark, sf01):
    r = read_table(spark, sf01, "rating_intervals").select(F.col("To").alias("d"), F.col("Elo").alias("v"))
    plain = r.withColumn("expected", F.rank().over(Window.partitionBy("d").orderBy(F.col("v").desc_nulls_last())))
    got = skew_safe_rank(plain, ["d"], "v", "rank", descending=True, bucket_width=7.0)
    assert got.where(~F.col("rank").eqNullSafe(F.col("expected"))).count() == 0
    assert got.count() == r.count()


def test_league_table_goals_balance(spark, sf01):
    t = reports.league_table_job(spark, sf01)
    sums = t.groupBy("league_key", "season").agg(F.sum("goals_for").alias("f"), F.sum("goals_against").alias("a"),
                                                 F.sum("played").alias("p"))
    assert sums.where("f != a").count() == 0
    m = reports._matches(spark, sf01)
    assert sums.agg(F.sum("p")).first()[0] == 2 * m.count()


def test_prematch_never_uses_match_day(spark):
    clubs = spark.createDataFrame([(1, "A", None, [], "X", None, None, {})],
                                  "club_id bigint, name string, short_name string, alternative_names array<string>, country string, "
                                  "founded int, venue string, source_ids map<string,string>")
    r = spark.createDataFrame([(1, "A", "X", 1, 1500.0, dt.date(2023, 1, 1), dt.date(2023, 1, 9)),
                               (1, "A", "X", 1, 1600.0, dt.date(2023, 1, 10), dt.date(2023, 1, 20))],
                              "Rank int, Club string, Country string, Level int, Elo double, From date, To date")
    m = spark.createDataFrame([("L", dt.date(2023, 1, 10), 1, 1)], "league_key string, match_date date, home_club_id bigint, away_club_id bigint")
    row = ratings.prematch_ratings(m, r, clubs).first()
    assert row.home_elo == 1500.0 and row.away_elo == 1500.0
