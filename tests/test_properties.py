"""Properties on generated rows with nulls and repeated keys."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchlake.operators.dedupe import remove_duplicates
from matchlake.operators.ranking import skew_safe_rank

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=0, max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_keep_last_is_the_maximum_per_key(spark, data):
    # Order values are made unique per row so "last" is well defined.
    data = [(k, i, v) for i, (k, _, v) in enumerate(data)]
    df = spark.createDataFrame(data, "k int, o int, v int").repartition(3)
    got = sorted((r.k is None, r.k, r.o) for r in remove_duplicates(df, ["k"], "last", ["o"]).collect())
    best = {}
    for k, o, _ in data:
        best[k] = max(best.get(k, -1), o)
    assert got == sorted((k is None, k, o) for k, o in best.items())


@SETTINGS
@given(rows, st.sampled_from([1.0, 7.0, 25.0]))
def test_skew_safe_rank_equals_rank(spark, data, width):
    df = spark.createDataFrame(data, "g int, x int, v int").withColumn("v", F.col("v").cast("double")).repartition(4)
    expected = df.withColumn("want", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    got = skew_safe_rank(expected, ["g"], "v", "rank", True, width)
    assert got.count() == len(data)
    assert got.where(~F.col("rank").eqNullSafe(F.col("want"))).count() == 0


@SETTINGS
@given(rows)
def test_results_ignore_partitioning(spark, data):
    df = spark.createDataFrame(data, "k int, o int, v int")
    a = sorted(map(tuple, remove_duplicates(df.repartition(5), ["k", "o"], "none").collect()), key=str)
    b = sorted(map(tuple, remove_duplicates(df.coalesce(1), ["k", "o"], "none").collect()), key=str)
    assert a == b


seq_rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9))),
                    min_size=0, max_size=40)


@SETTINGS
@given(seq_rows, st.sampled_from([1, 4, 100]))
def test_skew_safe_sequence_equals_windows(spark, data, width):
    from matchlake.operators.ranking import skew_safe_sequence

    data = [(k, t, i, v) for i, (k, t, v) in enumerate(data)]
    df = spark.createDataFrame(data, "k int, t int, i int, v int").repartition(3)
    w = Window.partitionBy("k").orderBy("t", "i")
    want = df.select("i", F.row_number().over(w).alias("s"), F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
                     F.first("v").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("f"))
    got = skew_safe_sequence(df, ["k"], ["t", "i"], F.floor(F.col("t") / width), ["v"]).select(
        "i", F.col("seq").alias("s"), F.col("prev_v").alias("p"), F.col("next_v").alias("n"), F.col("first_v").alias("f"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
