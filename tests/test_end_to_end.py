"""Whole-warehouse jobs: JDBC round trip, cascade delete and a replayed full ingestion."""

from pyspark.sql import functions as F

from matchlake.plans import loads
from matchlake.sources.tables import read_table
from matchlake.sources.warehouse import Warehouse


def test_jdbc_round_trip_keeps_rows_and_maps(spark, sf01):
    back = loads.jdbc_transfer(spark, sf01)
    table = read_table(spark, sf01, "league_registry")
    assert back.schema == table.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


def test_cascade_delete_touches_one_league(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.1"
    wh_path = str(tmp_path / "wh")
    counts = {r.table_name: (r.rows_before, r.rows_deleted) for r in loads.cascade_delete(spark, root, None, wh_path).collect()}
    registry = read_table(spark, root, "league_registry")
    first = registry.orderBy("league_key").first()
    history = first.provider_ids["history"]
    feed = read_table(spark, root, "match_feed")
    assert counts["match_feed"] == (feed.count(), feed.where(F.col("div") == history).count())
    wh = Warehouse(spark, wh_path)
    left = wh.read("match_feed")
    assert left.where(F.col("div") == history).count() == 0
    assert left.count() == feed.where(F.col("div") != history).count()
    assert wh.read("league_registry").where(F.col("league_key") == first.league_key).count() == 0
    assert counts["league_registry"] == (registry.count(), 1)


def test_full_ingestion_rerun_adds_nothing(spark, sf0001, tmp_path):
    wh = str(tmp_path / "wh")
    first = {r.table_name: r.rows for r in loads.run_full_ingestion(spark, sf0001, wh).collect()}
    second = {r.table_name: r.rows for r in loads.run_full_ingestion(spark, sf0001, wh).collect()}
    assert first == second
    assert first["fact_match"] > 0 and first["fact_odds"] > 0 and first["fact_events"] > 0
