"""Pairs of authors and publishers in one city."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlake.operators.relational import _city_pairs, same_city, same_city_union

AUTHORS, PUBLISHERS = "au_id long, city int", "pub_id long, city int"


def test_pairs_of_one_city_are_shared_by_tasks(spark):
    authors = spark.range(400).select(F.col("id").alias("au_id"), F.lit(1).alias("city"))
    publishers = spark.range(50).select(F.col("id").alias("pub_id"), F.lit(1).alias("city"))
    pairs = _city_pairs(authors, publishers, pairs_per_task=1000)
    assert pairs.distinct().count() == pairs.count() == 20_000
    largest = pairs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 5000


def test_repeated_and_missing_values(spark):
    a = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (None, None), (3, None)], AUTHORS)
    p = spark.createDataFrame([(7, 1), (8, 3), (None, None)], PUBLISHERS)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(same_city(a, p, "inner")) == [(1, 7, 1), (1, 7, 1)]
    left = [(1, 7, 1), (1, 7, 1), (2, None, 2), (3, None, None), (None, None, None)]
    right = [(1, 7, 1), (1, 7, 1), (None, 8, 3), (None, None, None)]
    assert rows(same_city(a, p, "left")) == sorted(left, key=str)
    assert rows(same_city(a, p, "right")) == sorted(right, key=str)
    assert rows(same_city_union(a, p)) == sorted(set(left + right), key=str)
