"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans import loading, trips


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_filters_and_prunes_columns(spark, sf):
    plan = plan_of(trips.zone_revenue_on_day(spark, sf))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), GreaterThanOrEqual(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,PULocationID:bigint,fare_amount:double>" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_latest_trip_per_base_combines_before_the_shuffle(spark, sf):
    plan = plan_of(trips.latest_trip_per_base(spark, sf))
    assert "partial_max" in plan


def test_dropoff_date_filter_reads_only_its_partitions(spark, sf, scratch):
    table = loading.partitioned_trips(spark, sf, f"{scratch}/p")
    q = loading.vendors_between(table, "2024-03-01", "2024-03-15")
    plan = plan_of(q)
    assert "PartitionFilters: [isnotnull(dropoff_date" in plan
    files = {r[0] for r in table.where((F.col("dropoff_date") >= "2024-03-01") & (F.col("dropoff_date") <= "2024-03-15"))
             .select(F.input_file_name()).collect()}
    assert files and all("dropoff_date=2024-03-" in f for f in files)
