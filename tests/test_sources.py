"""Readers of landed files: drifting CSV headers and per-record error policies."""

import logging

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from matchlake.sources.feeds import read_match_history, read_with_error_policy


def test_drifting_headers_are_united_by_name(spark, tmp_path):
    # Two made-up results files whose headers differ in order and bookmakers.
    a = tmp_path / "a.csv"
    a.write_text("Div,Date,HomeTeam,AwayTeam,B365H,B365D,B365A\nE0,01/08/2023,Alpha,Beta,2.0,3.4,3.8\n")
    b = tmp_path / "b.csv"
    b.write_text("Div,Date,AwayTeam,HomeTeam,PSH,PSD,PSA\nE0,02/08/2023,Delta,Gamma,2.1,3.3,3.5\n")
    df = read_match_history(spark, [str(a), str(b)])
    rows = {r.date: r for r in df.collect()}
    assert rows["01/08/2023"].hometeam == "Alpha" and rows["01/08/2023"].psh is None
    assert rows["02/08/2023"].hometeam == "Gamma" and rows["02/08/2023"].b365h is None


def test_error_policies(spark, tmp_path, caplog):
    path = tmp_path / "events.json"
    # Made-up records for the test; the second line is deliberately corrupted.
    path.write_text('{"id": 1, "name": "a"}\n{"id": 2, "name": \n{"id": 3, "name": "c"}\n')
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType())])
    quarantine = str(tmp_path / "quarantine")
    with caplog.at_level(logging.WARNING):
        kept = read_with_error_policy(spark, str(path), schema, "json", "warn", quarantine)
        assert sorted(r.id for r in kept.collect()) == [1, 3]
    assert spark.read.parquet(quarantine).count() == 1
    skipped = read_with_error_policy(spark, str(path), schema, "json", "skip")
    assert sorted(r.id for r in skipped.collect()) == [1, 3]
    with pytest.raises(Exception):
        read_with_error_policy(spark, str(path), schema, "json", "raise").collect()


def test_one_scan_for_all_headers(spark, tmp_path):
    # Made-up results files, each with a header of its own; one repeats a header and has a blank first line and a short row.
    for i in range(6):
        (tmp_path / f"{i}.csv").write_text(f"Div,Odd{i},Date\nE{i},{i}.5,0{i + 1}/08/2023\n")
    (tmp_path / "odd.csv").write_text('\nDATE,X,x,"Home, team"\n09/08/2023,1,2,"A, B"\n10/08/2023\n')
    df = read_match_history(spark, [str(tmp_path)])
    assert df._jdf.queryExecution().optimizedPlan().toString().count("csv") == 1
    rows = {r.date: r.asDict() for r in df.collect()}
    assert len(rows) == 8
    assert [(rows[f"0{i + 1}/08/2023"]["div"], rows[f"0{i + 1}/08/2023"][f"odd{i}"]) for i in range(6)] == [(f"E{i}", f"{i}.5") for i in range(6)]
    assert rows["01/08/2023"]["odd1"] is None
    assert [rows["09/08/2023"][c] for c in ("x1", "x2", "home, team")] == ["1", "2", "A, B"]
    assert rows["10/08/2023"]["x1"] is None
