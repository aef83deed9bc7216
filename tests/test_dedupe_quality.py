"""Duplicate removal and constraint checks on small hand-built rows."""

import pytest

from matchlake.operators.dedupe import remove_duplicates
from matchlake.operators.quality import check_foreign_keys, check_rows, check_unique


def test_keep_last_first_none(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 1), (2, "c", 2), (3, "d", 1), (None, "x", 1), (None, "y", 2)],
                               "id bigint, value string, seq int")
    last = sorted((r.id is None, r.id, r.value) for r in remove_duplicates(df, ["id"], "last", ["seq"]).collect())
    assert [(i, v) for _, i, v in last] == [(1, "a"), (2, "c"), (3, "d"), (None, "y")]
    first = {r.id: r.value for r in remove_duplicates(df, ["id"], "first", ["seq"]).collect()}
    assert first[2] == "b" and first[None] == "x"
    none = sorted(r.id for r in remove_duplicates(df, ["id"], "none").collect())
    assert none == [3]


def test_check_unique_ignores_null_keys(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (2, None), (2, None), (3, 5)], "a int, b int")
    got = sorted(tuple(r) for r in check_unique(df, ["a", "b"]).collect())
    assert got == [(1, 1, 2)]


def test_check_foreign_keys(spark):
    child = spark.createDataFrame([("g1",), ("g2",), ("g2",), (None,)], "game_id string")
    parent = spark.createDataFrame([("g1",)], "game_id string")
    assert [tuple(r) for r in check_foreign_keys(child, ["game_id"], parent, ["game_id"]).collect()] == [("g2", 2)]


def test_check_rows_flags_and_raises(spark):
    # Made-up feed rows for the test, with deliberately broken values.
    rows = [("f", None, "E0", "31/02/2023", " ", "B", 1, 0, "A"), ("f", None, "E0", "01/02/2023", "A", "B", 2, 2, "D"),
            ("f", None, "E0", "01/02/23", "A", "B", -1, 0, "X")]
    df = spark.createDataFrame(rows, "source_file string, landed_at timestamp, div string, date_text string, home_team string, "
                                     "away_team string, ft_home_goals int, ft_away_goals int, ft_result string")
    got = [r.failed_rules for r in check_rows(df).orderBy("date_text").collect()]
    assert got == [["result_domain", "goals_negative", "result_mismatch"], ["home_team_blank", "date_invalid", "result_mismatch"]]
    with pytest.raises(ValueError, match="ft_home_goals"):
        check_rows(df.drop("ft_home_goals"))
