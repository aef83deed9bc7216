"""Table maintenance on stored tables, with small made-up rows."""

import datetime as dt
import os

from matchlake.operators import maintenance as mt
from matchlake.operators import relational as rel
from matchlake.sources.warehouse import Warehouse, merge_partitions


def test_added_column_default_reaches_old_rows_and_later_inserts(spark, tmp_path):
    location = str(tmp_path / "products")
    spark.createDataFrame([(1, "aspirin"), (2, None)], "id bigint, name string").write.parquet(location)
    spark.sql(f"CREATE TABLE products_defaults USING parquet LOCATION '{location}'")
    out = mt.add_columns_with_default(spark, "products_defaults", [("image", "STRING", "'medoc.jpg'"), ("category", "STRING", None)])
    assert sorted((r.id, r.image, r.category) for r in out.collect()) == [(1, "medoc.jpg", None), (2, "medoc.jpg", None)]
    spark.sql("INSERT INTO products_defaults (id, name) VALUES (3, 'balm')")
    assert spark.table("products_defaults").where("id = 3").first().image == "medoc.jpg"


def test_append_keeps_existing_files(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    users = spark.createDataFrame([(1, "Ann", None)], "c_custkey bigint, c_name string, inserted_at timestamp")
    wh.replace("users", users)
    folder = wh.current_path("users").removeprefix("file:")
    before = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")}
    now = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    out = mt.append_rows(wh, "users", [{"c_custkey": -1, "c_name": "New user one"}], {}, now)
    after = {f: os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder) if f.endswith(".parquet")}
    assert all(after.get(f) == t for f, t in before.items())
    rows = sorted((r.c_custkey, r.c_name, r.inserted_at is not None) for r in out.collect())
    assert rows == [(-1, "New user one", True), (1, "Ann", False)]


def test_corrections_replace_the_table_as_a_new_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    # Made-up people for the test; two rows share a name in different case.
    people = spark.createDataFrame([(1, "Customer#3", 5.0, "X"), (2, "customer#3", 6.0, "Y"), (3, "Other", 7.0, "Z")],
                                   "c_custkey bigint, c_name string, c_acctbal double, c_mktsegment string")
    wh.replace("users", people)
    first = wh.current_path("users")
    patch = spark.createDataFrame([("CUSTOMER#3", 0.0, "AUTOMOBILE")], "c_name string, c_acctbal double, c_mktsegment string")
    out = mt.replace_with(wh, "users", lambda cur: rel.apply_corrections(cur, patch, "c_name"))
    assert wh.current_path("users") != first
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "Customer#3", 0.0, "AUTOMOBILE"), (2, "customer#3", 0.0, "AUTOMOBILE"), (3, "Other", 7.0, "Z")]


def test_merge_partitions_leaves_untouched_partitions_alone(spark, tmp_path):

    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = "league string, k int, v int, t int"
    first = spark.createDataFrame([("A", 1, 10, 1), ("A", 2, 20, 1), ("B", 1, 30, 1)], schema)
    merge_partitions(wh, "facts", first, ["league", "k"], ["t"], ["league"])
    folder = wh.current_path("facts").removeprefix("file:")

    def stamps(league):
        d = os.path.join(folder, f"league={league}")
        return {f: os.path.getmtime(os.path.join(d, f)) for f in os.listdir(d) if f.endswith(".parquet")}

    b_before = stamps("B")
    update = spark.createDataFrame([("A", 2, 21, 2), ("A", 3, 30, 2), ("A", 1, 9, 0)], schema)
    merge_partitions(wh, "facts", update, ["league", "k"], ["t"], ["league"])
    assert stamps("B") == b_before
    got = sorted((r.league, r.k, r.v) for r in spark.read.parquet(wh.current_path("facts")).collect())
    assert got == [("A", 1, 10), ("A", 2, 21), ("A", 3, 30), ("B", 1, 30)]


def test_merge_keeps_rows_of_null_partitions(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    schema = "league string, k int, v int, t int"
    merge_partitions(wh, "facts", spark.createDataFrame([(None, 1, 10, 1), (None, 2, 20, 1)], schema), ["league", "k"], ["t"], ["league"])
    merge_partitions(wh, "facts", spark.createDataFrame([(None, 2, 21, 2)], schema), ["league", "k"], ["t"], ["league"])
    assert sorted((r.k, r.v) for r in wh.read("facts").collect()) == [(1, 10), (2, 21)]


def test_empty_first_merge_and_text_seasons(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    schema = "season string, k int, t int"
    merge_partitions(wh, "facts", spark.createDataFrame([], schema), ["season", "k"], ["t"], ["season"])
    assert wh.read("facts").count() == 0
    merge_partitions(wh, "facts", spark.createDataFrame([("2023", 1, 1)], schema), ["season", "k"], ["t"], ["season"])
    assert [(r.season, r.k) for r in wh.read("facts").collect()] == [("2023", 1)]


def test_interrupted_merge_is_finished_first(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = "league string, k int, t int"
    merge_partitions(wh, "facts", spark.createDataFrame([("A", 1, 1), ("B", 1, 1)], schema), ["league", "k"], ["t"], ["league"])
    # As if a merge had staged A and stopped after the old files of A were gone.
    staged = str(tmp_path / "staged")
    spark.createDataFrame([("A", 1, 1), ("A", 2, 2)], schema).write.parquet(staged)
    folder = os.path.join(wh.current_path("facts").removeprefix("file:"), "league=A")
    for name in os.listdir(folder):
        os.remove(os.path.join(folder, name))
    wh._put_text(f"{wh.root}/facts/_pending", staged)
    merge_partitions(wh, "facts", spark.createDataFrame([("A", 3, 3)], schema), ["league", "k"], ["t"], ["league"])
    assert sorted((r.league, r.k) for r in wh.read("facts").collect()) == [("A", 1), ("A", 2), ("A", 3), ("B", 1)]
