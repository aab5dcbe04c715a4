"""Small cases with literal results for merges, checks and sources."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import surrogate_key, width_bucket
from farebox.operators import quality as Q
from farebox.operators.incremental import delete_insert, merge_insert_new_bucketed
from farebox.operators.reshape import date_spine, union_by_pattern
from farebox.operators.tables import read_range, replace_table, write_range_partitioned
from farebox.plans import loading, stream_jobs
from farebox.plans.staging import refresh_window_table
from farebox.schemas import YELLOW_COLUMNS
from farebox.session import run_folder
from farebox.sources.files import scan_periods
from farebox.streaming.messages import encode_trip_message
from tests.conftest import canon


@pytest.mark.parametrize("job", ["stream_parse_trips", "stream_threshold_count", "stream_tumbling_location_count",
                                 "stream_hourly_tips", "stream_session_streak"])
def test_streams_read_a_folder_of_files(spark, sf, scratch, job):
    spark.read.parquet(f"{sf}/trip_messages.parquet").repartition(3).write.parquet(f"{scratch}/trip_messages.parquet")
    whole, split = (canon([tuple(r) for r in getattr(stream_jobs, job)(spark, root).collect()]) for root in (sf, scratch))
    assert whole and split == whole


def test_session_job_restores_its_setting(spark, sf):
    name = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(name, None)
    stream_jobs.stream_session_streak(spark, sf)
    assert spark.conf.get(name, None) == before


def test_months_merge_into_one_bucketed_table(spark):
    folder = run_folder(spark, "bucketed")
    table = "bucketed_" + folder.rsplit("-", 1)[1]

    def load(first, last):
        rows = spark.range(first, last).select(F.col("id").cast("string").alias("key"), "id")
        return merge_insert_new_bucketed(spark, table, rows, "key", f"{folder}/t", buckets=4).count()

    assert load(0, 100) == 100
    files = spark.table(table).select("_metadata.file_name").distinct().count()
    assert files <= 8  # eight tasks, one file each
    assert load(50, 150) == 150
    assert load(50, 150) == 150


def test_delete_insert_keeps_rows_without_key(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "id string, day string")
    rows(("old-null", None), ("old-a", "a"), ("old-b", "b")).write.partitionBy("day").parquet(f"{scratch}/t")
    got = delete_insert(spark, f"{scratch}/t", rows(("new-null", None), ("new-a", "a")), F.col("day"), "day")
    assert sorted(r.id for r in got.collect()) == ["new-a", "new-null", "old-b", "old-null"]


def test_replaced_table_drops_old_partitions_in_dynamic_mode(spark, scratch):
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        for value in (1, 2):
            out = replace_table(spark.createDataFrame([(value, value)], "a int, p int"), f"{scratch}/t", ["p"])
        assert [r.a for r in out.collect()] == [2]
    finally:
        spark.conf.set(key, before)


def test_portable_width_bucket(spark):
    got = spark.createDataFrame([(x,) for x in (12.0, 3.0, 4.0, 11.0)], "x double").select(
        width_bucket("x", 0, 10, 5, portable=True)).collect()
    assert [r[0] for r in got] == [7, 2, 3, 6]


def test_recency_by_date_ignores_the_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8),)], "t timestamp_ntz")
    now = F.lit("2024-01-31 12:00:00").cast("timestamp_ntz")
    assert Q.check_recency(df, "t", now, "day", 30, ignore_time_component=True).count() == 0
    assert Q.check_recency(df, "t", now, "day", 30).count() == 1


def test_equality_needs_equal_columns(spark):
    a, b = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(1, 2)], "x int, y int")
    with pytest.raises(ValueError):
        Q.check_equality(a, b)
    assert Q.check_equality(a, b, compare_columns=["x"]).count() == 0
    assert Q.check_equality(a, b, exclude_columns=["y"]).count() == 0


def test_periods_of_two_services(spark, scratch):
    from tests.conftest import os
    for name, ddl, row in (("yellow_tripdata_2024-01", "VendorID bigint, tip double", (1, 2.0)),
                           ("green_tripdata_2024-02", "VendorID string, trip_type int", ("2", 1))):
        spark.createDataFrame([row], ddl).coalesce(1).write.parquet(f"{scratch}/{name}")
        part = next(f for f in os.listdir(f"{scratch}/{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/landed", exist_ok=True)
        os.link(f"{scratch}/{name}/{part}", f"{scratch}/landed/{name}.parquet")
    got = scan_periods(spark, f"{scratch}/landed", ["yellow", "green"], "2024-01", "2024-03")
    assert sorted((r.service, r.month, r.VendorID, r.tip, r.trip_type) for r in got.collect()) == [
        ("green", "2024-02", "2", None, 1), ("yellow", "2024-01", "1", 2.0, None)]


def test_messages_keep_wall_clock_times(spark):
    trip = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "t timestamp_ntz")
    for name, kind in (("PULocationID", "int"), ("DOLocationID", "int"), ("passenger_count", "double"),
                       ("trip_distance", "double"), ("tip_amount", "double"), ("total_amount", "double")):
        trip = trip.withColumn(name, F.lit(None).cast(kind))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert '"2024-03-10 02:30:00"' in trip.select(encode_trip_message(trip, "t", "t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_spines_of_hours_and_quarters(spark):
    hours = date_spine(spark, "hour", dt.date(2024, 3, 10), dt.datetime(2024, 3, 10, 3)).collect()
    assert [r.date_hour for r in hours] == [dt.datetime(2024, 3, 10, h) for h in range(3)]
    quarters = date_spine(spark, "quarter", dt.date(2023, 10, 1), dt.date(2024, 7, 1)).collect()
    assert [r.date_quarter for r in quarters] == [dt.date(2023, 10, 1), dt.date(2024, 1, 1), dt.date(2024, 4, 1)]
    assert date_spine(spark, "minute", dt.date(2024, 1, 1), dt.date(2024, 1, 2)).count() == 1440


def test_surrogate_key_with_empty_nulls(spark):
    got = spark.createDataFrame([("a", None)], "x string, y string").select(surrogate_key(["x", "y"], nulls_as_empty=True))
    assert got.first()[0] == hashlib.md5(b"a-").hexdigest()


def test_union_over_several_databases(spark, scratch):
    for year in (1, 2):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS farebox_union_{year} LOCATION '{scratch}/{year}'")
        spark.createDataFrame([(year,)], "x int").write.mode("overwrite").option("path", f"{scratch}/{year}/t") \
            .saveAsTable(f"farebox_union_{year}.trips")
    got = union_by_pattern(spark, "farebox_union_%", "trips")
    assert canon(tuple(r) for r in got.collect()) == [("farebox_union_1.trips", 1), ("farebox_union_2.trips", 2)]


def test_window_refresh_leaves_other_days_files(spark, scratch):
    table = "window_files_" + scratch.rsplit("-", 1)[1].lower()
    days = spark.sql("SELECT id, timestamp_ntz'2024-03-01' + make_dt_interval(id) AS t FROM range(4)")
    refresh_window_table(spark, table, f"{scratch}/t", days, "t", "2024-03-01", "2024-03-05", "day")

    def files():
        return {r.day.day: r.f for r in spark.table(table).select("day", F.col("_metadata.file_path").alias("f")).collect()}

    before = files()
    refresh_window_table(spark, table, f"{scratch}/t", days.where("id = 1"), "t", "2024-03-02", "2024-03-04", "day")
    after = files()
    assert after.keys() == {1, 2, 4}
    assert (after[1], after[4]) == (before[1], before[4]) and after[2] != before[2]


def test_range_reads_only_its_folders(spark, scratch):
    years = spark.createDataFrame([(y,) for y in (1999, 2000, 2004, 2007, 2012, 2031)], "year bigint")
    write_range_partitioned(years, f"{scratch}/t", "year", 2000, 2030, 5, ["year"])

    def read(first, last):
        return read_range(spark, f"{scratch}/t", "year", first, last, 2000, 2030, 5)

    assert sorted(r.year for r in read(2004, 2007).collect()) == [2004, 2007]
    plan = read(2004, 2007)._jdf.queryExecution().executedPlan().toString()
    folders = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "year_range" in folders and ">= 2000" in folders and "<= 2007" in folders
    assert sorted(r.year for r in read(1999, 2001).collect()) == [1999, 2000]
    assert sorted(r.year for r in read(2012, 2040).collect()) == [2012, 2031]


def test_months_reach_the_merge_unshuffled(spark, scratch, monkeypatch):
    trip = {"VendorID": 1, "tpep_pickup_datetime": "2024-01-31 10:00:00", "fare_amount": 9.5}
    columns = [(name, kind) for name, kind in YELLOW_COLUMNS if name in trip]
    files = [f"yellow_tripdata_2024-{month}.parquet" for month in ("01", "02", "02")]
    trips = spark.createDataFrame([(*trip.values(), file) for file in files], [*trip, "source_file"])
    plans, merge = [], loading.merge_insert_new_bucketed

    def watched(session, table, source, *args, **kwargs):
        plans.append(source._jdf.queryExecution().executedPlan().toString())
        return merge(session, table, source, *args, **kwargs)

    monkeypatch.setattr(loading, "merge_insert_new_bucketed", watched)
    table = "months_" + run_folder(spark, "months").rsplit("-", 1)[1]
    out = loading.backfill_months(spark, trips, columns, list(trip), table, f"{scratch}/t")
    assert [r.filename for r in out.collect()] == files[:1]
    assert len(plans) == 1 and "Exchange" not in plans[0]
