"""Rows with nulls in keys, order columns and rules keep their place in the results."""

from __future__ import annotations

import datetime as dt

from matchlake.operators import odds, quality, ratings, relational


def at(hour: int) -> dt.datetime:
    return dt.datetime(2023, 5, 1, hour)


def test_odds_history_keeps_quotes_without_times(spark):
    quotes = spark.createDataFrame(
        [(1, "E0", at(12), "A", "B", "PS", "1X2", at(10), 2.0), (2, "E0", at(12), "A", "B", "PS", "1X2", None, 2.5),
         (3, "E0", None, "A", "B", "PS", "1X2", at(9), 3.0)],
        "quote_id long, div string, kickoff timestamp, home_team string, away_team string, bookmaker string, market string, "
        "quoted_at timestamp, home_odd double").selectExpr("*", "quoted_at AS received_at")
    got = {r.quote_id: r.seq for r in odds.odds_history(quotes).collect()}
    assert got == {2: 1, 1: 2, 3: 1}


def test_lines_without_product_take_no_place(spark):
    lines = spark.createDataFrame([(None, 1, 99), (1, 1, 5), (2, 2, 4), (3, 1, 3), (4, 1, 1)], "product_id int, supplier_id int, quantity int")
    products = spark.createDataFrame([(i, f"p{i}") for i in range(1, 5)], "product_id int, product_name string")
    suppliers = spark.createDataFrame([(1, "s1"), (2, "s2")], "supplier_id int, supplier_name string")
    got = sorted((r.product_rank, r.product_id) for r in relational.suppliers_of_top_products(lines, products, suppliers).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


def test_league_ratings_leave_out_clubs_without_country(spark):
    r = spark.createDataFrame(
        [(1, "A", "ENG", 1, 1800.0, dt.date(2023, 1, 1), dt.date(2023, 1, 9)), (2, "B", None, 1, 1700.0, dt.date(2023, 1, 1), dt.date(2023, 1, 9))],
        "Rank int, Club string, Country string, Level int, Elo double, From date, To date")
    registry = spark.createDataFrame([("ENG-1", "ENG")], "league_key string, country_code string")
    clubs = lambda league: sorted(x.Club for x in ratings.league_ratings(r, registry, league).collect())
    assert clubs("ENG-1") == ["A"]
    assert clubs("unknown") == ["A", "B"]


def test_white_space_team_is_blank(spark):
    row = spark.createDataFrame(
        [("\t", "\u00a0", "01/05/2023", 1, 0, "H")],
        "home_team string, away_team string, date_text string, ft_home_goals int, ft_away_goals int, ft_result string")
    assert row.select(quality.feed_rule_failures(row)).first()[0] == ["home_team_blank", "away_team_blank"]
