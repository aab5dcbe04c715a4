import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import relational as R
from farebox.operators import reshape as S
from farebox.operators.ordered import with_neighbour
from tests.conftest import canon


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    # Made-up rows with ties, NULLs and one hot key holding most rows.
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b", None]), rnd.randint(0, 5), rnd.choice([None, 1, 2]), rnd.random())
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, d int, v double")
    got = R.latest_per_key(df, ["k"], [F.col("t"), F.col("d")], ["t", "d", "v"]).collect()

    def rank(r):
        return (r[1], r[2] is not None, r[2] if r[2] is not None else 0, r[3])
    want = {}
    for r in rows:
        if r[0] not in want or rank(r) > rank(want[r[0]]):
            want[r[0]] = r
    assert canon([tuple(r) for r in got]) == canon([(k, *v[1:]) for k, v in want.items()])


def test_deduplicate_keeps_winner_with_nulls(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 1, "x"), (2, 5, "y")], "user_id int, version int, note string")
    out = R.deduplicate(df, ["user_id"], [F.col("version").desc()])
    assert canon(out.collect()) == canon([(1, 2, None), (2, 5, "y")])


def test_rank_by_value_equals_window_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["A", "B"]), rnd.choice([10.0, 20.5, 33.0, 40.0, None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").withColumn("id", F.monotonically_increasing_id())
    got = R.rank_by_value(df, ["g"], "v", "r").select("id", "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy("v"))).select("id", "r")
    assert canon(got.collect()) == canon(want.collect())


def test_with_sequence_numbers_rows_once(spark):
    df = spark.range(0, 1000, 1, 7)
    seq = [r.seq for r in R.with_sequence(df).collect()]
    assert sorted(seq) == list(range(1, 1001))


def test_scalar_lookup_null_on_miss_error_on_many(spark):
    fact = spark.createDataFrame([(1,), (2,), (9,)], "k bigint")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    out = R.scalar_lookup(fact, dim, "k", "id", "name", "name")
    assert canon(out.collect()) == canon([(1, "a"), (2, "b"), (9, None)])
    dup = spark.createDataFrame([(1, "a"), (1, "z")], "id bigint, name string")
    with pytest.raises(Exception):
        R.scalar_lookup(fact, dup, "k", "id", "name", "name").collect()
    # A repeated key that no fact row uses does not fail.
    unused = spark.createDataFrame([(5, "a"), (5, "z"), (1, "x")], "id bigint, name string")
    assert len(R.scalar_lookup(fact, unused, "k", "id", "name", "name").collect()) == 3


def test_lookup_join_broadcasts_small_dimension(spark, scratch):
    fact = spark.range(100).withColumnRenamed("id", "k")
    spark.createDataFrame([(1, "a")], "k bigint, v string").write.parquet(f"{scratch}/dim")
    dim = spark.read.parquet(f"{scratch}/dim")
    plan = R.lookup_join(fact, dim, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert not R.fits_broadcast(dim, max_bytes=1)
    assert not R.fits_broadcast(fact, max_rows=10)


def test_column_values_most_frequent_first_with_null(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,), (None,)], "p bigint")
    out = R.column_values(df, "p").orderBy("rank").collect()
    assert [(r.rank, r.p, r.n) for r in out] == [(1, None, 3), (2, 1, 2), (3, 2, 1)]


def test_pivot_absent_value_is_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    out = S.pivot(df, ["size"], "color", ["red", "blue"])
    assert canon(out.collect()) == canon([("S", 2, 1), ("M", 1, 0)])
    named = S.pivot(df, ["size"], "color", ["blue's"], quote_identifiers=False)
    assert named.columns == ["size", "blues"]


def test_unpivot_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([(1, "n", None, 2.5)], "id int, name string, a double, b double")
    out = S.unpivot(df, exclude=["id"], remove=["name"])
    assert out.columns == ["id", "field_name", "value"]
    assert canon(out.collect()) == canon([(1, "a", None), (1, "b", "2.5")])


def test_date_spine_excludes_end(spark):
    out = S.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(out) == 9 and out[0][0] == dt.date(2018, 1, 1) and out[-1][0] == dt.date(2018, 1, 9)
    assert S.date_spine(spark, "month", dt.date(2024, 1, 1), dt.date(2025, 1, 1)).count() == 12
    with pytest.raises(ValueError):
        S.date_spine(spark, "day", dt.date(2018, 1, 2), dt.date(2018, 1, 1))


def test_generate_series(spark):
    assert [r[0] for r in S.generate_series(spark, 3).collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        S.generate_series(spark, 0)


def test_union_relations_first_type_wins_and_tags_source(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2.5, "blue", 7)], "id double, favorite_color string, favorite_number int")
    out = S.union_relations([("a", a), ("b", b)])
    assert out.columns == ["_source_relation", "id", "name", "favorite_color", "favorite_number"]
    assert dict(out.dtypes)["id"] == "int"
    assert canon(out.collect()) == canon([("a", 1, "x", None, None), ("b", 2, None, "blue", 7)])
    with pytest.raises(ValueError):
        S.union_relations([("a", a)], include=["id"], exclude=["name"])


def test_except_distinct_treats_nulls_equal(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    b = spark.createDataFrame([(1, None)], "a int, b string")
    assert canon(S.except_distinct(a, b).collect()) == [(2, "x")]


def test_union_by_pattern_matches_without_case(spark, scratch):
    db = "farebox_pattern_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{scratch}'")
    for name, cols in (("Events_2024_01", "user_id int, event string"), ("events_2024_02", "user_id int"),
                       ("other_2024_01", "user_id int")):
        spark.createDataFrame([], cols).write.mode("overwrite").option("path", f"{scratch}/{name}") \
            .saveAsTable(f"{db}.{name}")
    names = S.relations_by_pattern(spark, db, "EVENTS_2024_%")
    assert [n.lower() for n in names] == ["events_2024_01", "events_2024_02"]
    out = S.union_by_pattern(spark, db, "events%", exclude="%_02")
    assert out.columns == ["_source_relation", "user_id", "event"]
    with pytest.raises(ValueError):
        S.union_by_pattern(spark, db, "nothing%")


def test_star_and_fill(spark):
    df = spark.createDataFrame([(1, None, "x")], "ID int, amount double, name string")
    out = df.select(*R.star(df, exclude=["id"], prefix="p_"))
    assert out.columns == ["p_amount", "p_name"]
    assert R.fill_missing(df).first().amount == 0.0


def test_rank_within_has_gaps(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 5)], "g string, v int")
    out = R.rank_within(df, ["g"], [F.col("v")]).collect()
    assert sorted((r.g, r.v, r.rank) for r in out) == [("a", 1, 1), ("a", 1, 1), ("a", 2, 3), ("b", 5, 1)]


def test_partition_average_on_every_row(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 60.0), ("b", 40.0)], "g string, v double")
    out = R.partition_average(df, ["g"], "v", "m").collect()
    assert sorted((r.g, r.v, r.m) for r in out) == [("a", 10.0, 35.0), ("a", 60.0, 35.0), ("b", 40.0, 40.0)]


def test_previous_in_order_equals_global_lag(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None] + list(range(50))),) for _ in range(2000)]
    df = spark.createDataFrame(rows, "v int")
    got = canon([(r.v, r.previous) for r in with_neighbour(df, "v", "previous", ["v"]).collect() if r.v is not None])
    vals = sorted((r[0] for r in rows), key=lambda v: (v is not None, v if v is not None else 0))
    want = canon([(v, vals[i - 1] if i else None) for i, v in enumerate(vals) if v is not None])
    assert got == want


def test_pivot_comparisons_and_distinct(spark):
    df = spark.createDataFrame([("S", 1), ("S", 3), ("S", 3), ("M", 5)], "size string, n int")
    out = S.pivot(df, ["size"], "n", [3], cmp=">=", names=["ge3"])
    assert canon(out.collect()) == canon([("S", 2), ("M", 1)])
    dist = S.pivot(df, ["size"], "n", [3, 5], agg="count", names=["c3", "c5"], distinct=True)
    # Distinct cell values: each group holds the values 1 (match) and/or 0 (no match).
    assert canon(dist.collect()) == canon([("S", 2, 1), ("M", 1, 1)])
    with pytest.raises(ValueError):
        S.pivot(df, ["size"], "n", [3], cmp="~")


def test_column_values_default_on_empty(spark):
    empty = spark.createDataFrame([], "p bigint")
    out = R.column_values(empty, "p", default=[7, 8]).orderBy("rank").collect()
    assert [(r.p, r.rank) for r in out] == [(7, 1), (8, 2)]
