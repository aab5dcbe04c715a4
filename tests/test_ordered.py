"""Calculations over ranges equal the window functions, on random rows with ties and NULLs."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import ordered, quality
from tests.conftest import canon


@pytest.fixture(scope="module")
def rows(spark):
    """One group holds most rows, and one value most rows of that group."""
    draw = random.Random(9)
    data = [(i, draw.choice(["hot"] * 8 + ["cold", None]), draw.choice([5] * 10 + [None, *range(20)]), draw.randint(-5, 9))
            for i in range(600)]
    return spark.createDataFrame(data, "id int, g string, v int, n int").repartition(5).cache()


@pytest.mark.parametrize("how", ["sum", "max", "min"])
@pytest.mark.parametrize("include_row", [True, False])
def test_running_values_match_a_window(rows, how, include_row):
    window = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0 if include_row else -1)
    expected = rows.withColumn("run", ordered.RUNNING[how]("n").over(window))
    got = ordered.with_running(rows, "n", "run", ["id"], ["g"], how, include_row)
    assert got.columns == expected.columns and canon(got.collect()) == canon(expected.collect())


@pytest.mark.parametrize("following", [True, False])
def test_neighbours_match_a_window(rows, following):
    order = Window.partitionBy("g").orderBy("v", "id")
    expected = rows.withColumn("next_to", (F.lead if following else F.lag)("n").over(order))
    got = ordered.with_neighbour(rows, "n", "next_to", ["v", "id"], ["g"], following)
    assert canon(got.collect()) == canon(expected.collect())


def test_ranks_match_a_window(rows):
    expected = rows.withColumn("rank", F.rank().over(Window.partitionBy("g").orderBy("v")))
    got = ordered.rank_in_order(rows, "v", partition_by=["g"])
    assert canon(got.collect()) == canon(expected.collect())


def test_a_common_value_is_spread_over_ranges(rows):
    ranged = ordered.in_ranges(rows.where("g = 'hot' and v = 5"), ["g"], ["v"])
    most = ranged.groupBy("_range").count().agg(F.max("count")).first()[0]
    assert most < rows.where("g = 'hot' and v = 5").count() / 2


def test_previous_value_of_a_whole_table(rows):
    expected = rows.withColumn("previous", F.lag("v").over(Window.orderBy("v")))
    got = ordered.with_neighbour(rows, "v", "previous", ["v"])
    assert canon(got.select("v", "previous").collect()) == canon(expected.select("v", "previous").collect())


@pytest.mark.parametrize("gaps", ["allowed", "not_allowed", "required"])
def test_exclusive_ranges_of_busy_keys(spark, gaps):
    """The check by ranges reports the rows that the check by window reports."""
    draw = random.Random(4)
    data = []
    for key in ["busy"] * 30 + ["quiet", None]:
        low = draw.randint(0, 100)
        data += [(key, low + 3 * i if draw.random() > 0.05 else None, low + 3 * i + draw.choice([2, 3, 3, 4, -1])) for i in range(6)]
    ranges = spark.createDataFrame(data, "k string, lo int, up int")
    expected = quality.check_exclusive_ranges(ranges, "lo", "up", ["k"], gaps)
    got = quality.check_exclusive_ranges(ranges, "lo", "up", ["k"], gaps, busy_keys=True)
    assert canon(got.collect()) == canon(expected.collect())


def test_ordered_calculations_of_empty_tables(spark):
    none = spark.createDataFrame([], "id int, g string, v int")
    assert ordered.with_running(none, "v", "run", ["id"], ["g"]).count() == 0
    assert ordered.with_neighbour(none, "v", "near", ["id"]).count() == 0
    assert ordered.rank_in_order(none, "v").count() == 0
