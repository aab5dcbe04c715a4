import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators import quality as Q
from tests.conftest import canon


@pytest.fixture
def trips(spark):
    # Made-up rows: a NULL fare, a negative fare, a repeated key and an empty text.
    return spark.createDataFrame(
        [(1, "f1", 10.0, "B1", "2024-01-01 10:00:00"), (1, "f1", 10.0, "B1", "2024-01-01 10:00:00"),
         (2, "f1", -3.0, " ", "2024-01-02 10:00:00"), (3, "f2", None, None, "2024-02-01 10:00:00"),
         (4, "f2", 150.0, "", "2024-02-03 10:00:00")],
        "id int, file string, fare double, base string, ts string",
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_not_null_and_unique(trips):
    assert Q.check_not_null(trips, "fare").count() == 1
    assert canon(Q.check_unique(trips, "id").collect()) == [(1, 2)]
    assert Q.check_unique(trips.dropDuplicates(), "id").count() == 0


def test_accepted_and_not_accepted_values(trips):
    assert canon(Q.check_accepted_values(trips, "id", [1, 2]).collect()) == [(3, 1), (4, 1)]
    assert Q.check_accepted_values(trips, "id", [1, 2, 3, 4]).count() == 0
    assert canon(Q.check_not_accepted_values(trips, "id", [1, 9]).collect()) == [(1,)]


def test_sign_range_and_expression(trips):
    assert Q.check_sign(trips, "fare", strict=False).count() == 1
    assert Q.check_accepted_range(trips, "fare", 0, 100).count() == 2
    assert Q.check_accepted_range(trips, "fare", 0, 150, inclusive=False).count() == 2
    assert Q.check_expression(trips, "> 0", "fare").count() == 1
    assert Q.check_expression(trips, F.col("fare") < 1000).count() == 0


def test_scalar(spark, trips):
    value = trips.agg(F.count_if(F.col("fare") < 0).alias("v"))
    assert canon(Q.check_scalar(value, 0).collect()) == [(1, 0)]
    assert Q.check_scalar(value, 1).count() == 0
    null_value = spark.createDataFrame([(None,)], "v bigint")
    assert Q.check_scalar(null_value, 0).count() == 1
    assert Q.check_scalar(null_value.limit(0), 0).count() == 1


def test_at_least_one_and_not_constant(spark, trips):
    assert Q.check_at_least_one(trips, "fare", ["file"]).count() == 0
    assert canon(Q.check_at_least_one(trips.where("file = 'f2' AND fare IS NULL"), "fare", ["file"]).collect()) == [("f2", 1)]
    assert Q.check_at_least_one(trips.limit(0), "fare").count() == 1
    const = Q.check_not_constant(trips.where("id = 1"), "id", ["file"])
    assert canon(const.collect()) == [("f1", 1)]
    all_null = spark.createDataFrame([("g", None)], "g string, v int")
    assert Q.check_not_constant(all_null, "v", ["g"]).count() == 0


def test_empty_string_and_null_share(trips):
    assert Q.check_not_empty_string(trips, "base").count() == 2
    assert Q.check_not_empty_string(trips, "base", trim_whitespace=False).count() == 1
    shares = canon(Q.check_not_null_proportion(trips, "fare", 0.9, 1.0, ["file"]).collect())
    assert shares == [("f2", 0.5)]


def test_rowcount_checks_miss_one_sided_groups_unless_strict(spark):
    a = spark.createDataFrame([("x",), ("x",), ("y",)], "g string")
    b = spark.createDataFrame([("x",), ("z",)], "g string")
    assert canon(Q.check_equal_rowcount(a, b, ["g"]).collect()) == [("x", 2, 1, 1)]
    strict = canon(Q.check_equal_rowcount(a, b, ["g"], strict=True).collect())
    assert strict == [("x", 2, 1, 1), ("y", 1, 0, 1), ("z", 0, 1, 1)]
    assert canon(Q.check_fewer_rows_than(a, b, ["g"]).collect()) == [("x", 2, 1, 1)]
    tie = spark.createDataFrame([("x",)], "g string")
    assert canon(Q.check_fewer_rows_than(tie, tie, ["g"]).collect()) == [("x", 1, 1, 1)]
    assert Q.check_equal_rowcount(a, a).count() == 0
    assert canon(Q.check_equal_rowcount(a, b).collect()) == [(3, 2, 1)]


def test_cardinality_and_equality(spark):
    df = spark.createDataFrame([("B1", "B1"), ("B1", "B2"), (None, None)], "a string, b string")
    assert canon(Q.check_cardinality_equality(df, "a", df, "b").collect()) == [
        ("a", "B1", 2), ("b", "B1", 1), ("b", "B2", 1)]
    x = spark.createDataFrame([(1, 1.004), (1, 1.004), (2, None)], "id int, v double")
    y = spark.createDataFrame([(1, 1.0), (2, None)], "id int, v double")
    assert Q.check_equality(x, y, precision=2).count() == 0
    assert canon(Q.check_equality(x, y).collect()) == [("a_minus_b", 1, 1.004), ("b_minus_a", 1, 1.0)]
    with pytest.raises(ValueError):
        Q.check_equality(x, y, ["id"], ["v"])


def test_exclusive_ranges(spark):
    df = spark.createDataFrame([("s", 1, 3), ("s", 3, 5), ("s", 4, 6), ("s", 7, 7), ("t", 2, 1), ("t", None, 9)],
                               "k string, lo int, hi int")
    bad = canon(Q.check_exclusive_ranges(df, "lo", "hi", ["k"]).collect())
    assert bad == [("s", 3, 5), ("s", 7, 7), ("t", 2, 1), ("t", None, 9)]
    ok = canon(Q.check_exclusive_ranges(df.where("k = 's'"), "lo", "hi", ["k"], zero_length_range_allowed=True).collect())
    assert ok == [("s", 3, 5)]
    gaps = canon(Q.check_exclusive_ranges(df.where("k = 's' AND lo < 4"), "lo", "hi", ["k"], gaps="required").collect())
    assert gaps == [("s", 1, 3)]


def test_recency_relationships_sequential_and_combination(spark, trips):
    rec = Q.check_recency(trips, "ts", ntz("2024-03-01 00:00:00"), "day", 30, ["file"])
    assert canon(rec.collect())[0][0] == "f1" and rec.count() == 1
    parents = spark.createDataFrame([(1,), (2,)], "id int")
    orphans = Q.check_relationships(trips, "id", parents, "id", from_condition=F.col("id") < 4)
    assert canon(orphans.collect()) == [(3,)]
    months = spark.createDataFrame([("2024-01-01",), ("2024-02-01",), ("2024-04-01",), ("2024-04-01",)], "m string") \
        .select(F.col("m").cast("date").alias("m"))
    seq = Q.check_sequential_values(months, "m", 1, "month").collect()
    assert [(r.m.isoformat(), r.previous.isoformat()) for r in seq] == [("2024-04-01", "2024-02-01"),
                                                                         ("2024-04-01", "2024-04-01")]
    combo = Q.check_unique_combination(trips, ["id", "file"])
    assert canon(combo.collect()) == [(1, "f1", 2)]


def test_report_statuses(spark):
    counts = spark.createDataFrame([(0, 3, 2)], "a bigint, b bigint, c bigint")
    out = canon(Q.check_report(counts, {"c"}).collect())
    assert out == [("a", 0, "pass"), ("b", 3, "warn"), ("c", 2, "error")]


def test_row_failures_one_pass_and_thresholds(spark, trips):
    counts = Q.row_failures(trips, {"fare_negative": F.col("fare") < 0, "fare_missing": F.col("fare").isNull(),
                                    "big_fare_f2": F.col("fare") > 100},
                            where={"big_fare_f2": F.col("file") == "f2"})
    assert tuple(counts.first()) == (1, 1, 1)
    report = canon(Q.check_report(counts, thresholds={"fare_missing": (5, 10), "big_fare_f2": (0, 0)}).collect())
    assert report == [("big_fare_f2", 1, "error"), ("fare_missing", 1, "pass"), ("fare_negative", 1, "warn")]


def test_at_least_one_ungrouped(spark, trips):
    assert Q.check_at_least_one(trips, "fare").count() == 0
    only_nulls = trips.where("fare IS NULL")
    assert [tuple(r) for r in Q.check_at_least_one(only_nulls, "fare").collect()] == [(1,)]
