"""Fleet reports on small tables, the laws of the message loads, table comparison and safe replacement."""

import datetime as dt
import random
from statistics import median

import duckdb
import pytest
from pyspark.sql import functions as F

from farebox.operators import compare, reshape, tables
from farebox.operators.incremental import replace_window_partitions
from farebox.plans import reports, stream_loads
from farebox.streaming.messages import read_message_stream
from tests.conftest import canon

COLUMNS = ["msg_id", "event_time", "PULocationID", "total_amount"]


def message(hour, zone, total, day="2024-10-05"):
    return (f'{{"lpep_pickup_datetime": "{day} {hour:02d}:00:00", "lpep_dropoff_datetime": "{day} {hour:02d}:30:00", "PULocationID": {zone}, '
            f'"DOLocationID": 5, "passenger_count": 1, "trip_distance": 2.0, "tip_amount": 0.1, "total_amount": {total}}}')


# Made-up messages: copies far apart, cut-off ones, and a late trip of the day before.
MESSAGES = [message(9, 74, 10.1), "{cut", message(8, 75, 3), message(9, 74, 10.1), message(9, 74, 10.2), message(23, 74, 5, "2024-10-04"),
            "{cut", message(8, 75, 3), message(8, '"75"', 1)]


def test_portions_and_restarts_give_the_same_tables(spark, data_root, scratch):
    def land(name, first, last):
        rows = [(i, "green-trips", None, value) for i, value in enumerate(MESSAGES)][first:last]
        spark.createDataFrame(rows, "msg_id long, topic string, sent_at timestamp, value string").coalesce(1).write.mode("append").parquet(name)

    def load(job, name, folder):
        return job(spark, f"{data_root}/sf0.001", read_message_stream(spark, name, options={"maxFilesPerTrigger": "1"}), folder)
    land(f"{scratch}/whole", 0, 9)
    whole = load(stream_loads.stream_load_trips, f"{scratch}/whole", f"{scratch}/one")
    assert [r.msg_id for r in whole.orderBy("msg_id").collect()] == [0, 2, 4, 5, 8]
    parts = None
    for first, last in ((0, 2), (2, 6), (6, 9)):
        land(f"{scratch}/parts", first, last)
        parts = load(stream_loads.stream_load_trips, f"{scratch}/parts", f"{scratch}/two")
    assert canon(parts.select(*COLUMNS).collect()) == canon(whole.select(*COLUMNS).collect())
    for folder in ("one", "two"):
        kept = stream_loads.quarantined_messages(spark, f"{scratch}/{folder}").collect()
        assert sorted(map(tuple, kept)) == [(1, "{cut"), (6, "{cut")]
    report = load(stream_loads.stream_zone_revenue, f"{scratch}/parts", f"{scratch}/three").collect()
    assert {(str(r.trip_date), r.PULocationID): (r.trips, r.revenue) for r in report} == {
        ("2024-10-05", 74): (2, 20.3), ("2024-10-05", 75): (1, 3.0), ("2024-10-05", None): (1, 1.0), ("2024-10-04", 74): (1, 5.0)}
    # A batch that is stored again, as after a crash, changes nothing.
    again = spark.createDataFrame(list(enumerate(MESSAGES)), "msg_id long, value string")
    stream_loads.store_trips(again, f"{scratch}/two")
    assert stream_loads.stored_trips(spark, f"{scratch}/two").count() == 5


def test_tables_are_compared_by_how_often_rows_occur(spark, scratch):
    rows = [("f", i % 50, None if i % 7 else "x", 0.0) for i in range(400)]
    schema = "file string, a int, b string, c double"
    one = spark.createDataFrame(rows, schema)
    other = spark.createDataFrame([*rows[1:], ("f", 0, None, 0.0), ("g", None, None, -0.0)], schema)
    got = {tuple(r) for r in compare.reconcile(one, other, "file", f"{scratch}/a").collect()}
    assert got == {("f", 400, 400, 1, 1), ("g", 0, 1, 0, 1)}
    found = {tuple(r) for r in spark.read.parquet(f"{scratch}/a/differences").collect()}
    assert found == {("f", 0, "x", 0.0, "missing", 1), ("f", 0, None, 0.0, "extra", 1), ("g", None, None, 0.0, "extra", 1)}
    same = compare.reconcile(one, one.orderBy(F.rand(1)), "file", f"{scratch}/b")
    assert [tuple(r) for r in same.collect()] == [("f", 400, 400, 0, 0)]


@pytest.fixture
def days(spark, scratch):
    name = f"days_{scratch.rsplit('-', 1)[1].lower()}"
    rows = [(i, dt.datetime(2024, 1, 1 + i % 3, i), dt.date(2024, 1, 1 + i % 3)) for i in range(6)]
    df = spark.createDataFrame(rows, "id int, at timestamp_ntz, day date")
    df.write.partitionBy("day").option("path", f"{scratch}/days").saveAsTable(name)
    return name


def test_a_stopped_write_leaves_the_old_partition(spark, days):
    bad = spark.table(days).where("id = 0").withColumn("id", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        tables.point_partitions(spark, days, bad, "day")
    assert spark.table(days).count() == 6
    tables.point_partitions(spark, days, spark.table(days).where("id = 0"), "day")
    assert sorted(r.id for r in spark.table(days).collect()) == [0, 1, 2, 4, 5]


def test_an_emptied_date_stays_empty(spark, days):
    replace_window_partitions(spark, days, spark.table(days).where("id = 4"), "at", "2024-01-02", "2024-01-04", "day")
    replace_window_partitions(spark, days, spark.table(days).limit(0), "at", "2024-01-02", "2024-01-03", "day")
    assert sorted(r.id for r in spark.table(days).collect()) == [0, 3]


def test_truncate_insert_drops_all_old_rows(spark, days):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        one = spark.createDataFrame([(9, dt.datetime(2024, 1, 2), dt.date(2024, 1, 2))], "id int, at timestamp_ntz, day date")
        assert [r.id for r in tables.truncate_insert(one, days).collect()] == [9]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def test_week_spine_counts_boundaries(spark):
    assert [r[0] for r in reshape.date_spine(spark, "week", dt.date(2024, 1, 5), dt.date(2024, 1, 9)).collect()] == [dt.date(2024, 1, 5)]


def test_fares_are_estimated_from_earlier_trips(spark, sf):
    rows = reports.estimate_trip_fares(spark, sf).collect()
    known = [r[0] for r in spark.read.parquet(f"{sf}/yellow_trips.parquet").where("source_file < 'yellow_tripdata_2024-11'").select("fare_amount").collect()]
    middle, paid = median(known), [r for r in rows if r.fare_amount > 0]
    assert all(r.expected_fare is not None for r in rows)
    off = sum(abs(r.expected_fare - r.fare_amount) for r in paid)
    assert off <= 0.5 * sum(abs(middle - r.fare_amount) for r in paid)
