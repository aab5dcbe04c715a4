"""Jobs whose result SQL does not fully state, checked by brute force."""

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from farebox.plans import checks, loading, staging, stream_jobs
from farebox.schemas import TRIP_KEY
from tests.conftest import canon


def test_quality_report_counts_equal_the_checks(spark, sf):
    report = {r.check_name: (r.failures, r.status) for r in checks.trip_quality_report(spark, sf).collect()}
    assert len(report) == 17
    for name, (failures, status) in report.items():
        out = getattr(checks, name)(spark, sf)
        if name == "check_staged_fhv_rowcount":
            expected = out.agg(F.sum("diff")).first()[0] or 0
        elif name == "check_green_fewer_than_yellow":
            expected = out.agg(F.sum("delta")).first()[0] or 0
        else:
            expected = out.count()
        assert failures == expected, name
        if failures == 0:
            assert status == "pass"
        else:
            assert status == ("error" if name in checks.ERROR_CHECKS else "warn"), name


def test_staged_window_has_one_row_per_valid_key(spark, sf, duck):
    staged = staging.stage_trips_window(spark, sf)
    keys = canon([tuple(r) for r in staged.select(*TRIP_KEY).collect()])
    assert len(keys) == len(set(keys))
    want = duck.sql("""
        SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount
        FROM yellow_trips
        WHERE tpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND tpep_pickup_datetime < TIMESTAMP '2024-04-01'
          AND tpep_dropoff_datetime IS NOT NULL AND NOT trip_distance < 0 AND NOT fare_amount < 0
          AND NOT total_amount < 0""").fetchall()
    assert keys == canon(want)
    names = duck.sql("SELECT payment_type_id, payment_type_name FROM payment_types").fetchall()
    lookup = dict(names)
    for r in staged.select("payment_type", "payment_type_name").distinct().collect():
        assert lookup.get(r.payment_type) == r.payment_type_name


def test_daily_report_trips_and_fares(spark, sf, duck):
    got = {(r.trip_date, r.service_type, r.payment_type_name): (r.trips, r.total_fare)
           for r in staging.daily_trip_report(spark, sf).collect()}
    want = duck.sql("""
        WITH u AS (
          SELECT 'yellow' AS s, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, PULocationID AS pu,
                 DOLocationID AS dl, fare_amount AS f, trip_distance AS td, total_amount AS t, payment_type AS pt
          FROM yellow_trips
          UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, TRY_CAST(PULocationID AS BIGINT),
                 TRY_CAST(DOLocationID AS BIGINT), fare_amount, trip_distance, total_amount, payment_type FROM green_trips),
        k AS (SELECT s, p, d, pu, dl, f, max(pt) AS pt FROM u
              WHERE p >= TIMESTAMP '2024-03-01' AND p < TIMESTAMP '2024-04-01' AND d IS NOT NULL
                AND NOT td < 0 AND NOT f < 0 AND NOT t < 0 GROUP BY ALL)
        SELECT CAST(p AS DATE), s, COUNT(*), ROUND(SUM(f), 2) FROM k GROUP BY 1, 2""").fetchall()
    per_day = {}
    for (d, s, _), (n, fare) in got.items():
        a, b = per_day.get((d, s), (0, 0.0))
        per_day[(d, s)] = (a + n, b + fare)
    assert {k: (v[0], round(v[1], 2)) for k, v in per_day.items()} == {(r[0], r[1]): (r[2], round(r[3], 2)) for r in want}


def _api_records(sf):
    pages = pd.read_parquet(f"{sf}/api_pages.parquet")
    records = {}
    for _, p in pages.iterrows():
        if p.http_status != 200:
            continue
        body = json.loads(p.body)
        if isinstance(body, list):
            for rec in body:
                records[rec["trip_id"]] = rec
    return records


def test_publish_round_trip(spark, sf):
    out = stream_jobs.publish_trip_messages(spark, sf)
    seqs = [r.seq for r in out.select("seq").collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))
    green = pd.read_parquet(f"{sf}/green_trips.parquet")
    assert len(seqs) == len(green)
    msgs = [json.loads(r.value) for r in out.collect()]
    assert all(set(m) == {"lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
                          "passenger_count", "trip_distance", "tip_amount", "total_amount"} for m in msgs)
    assert all(m["tip_amount"] is not None and isinstance(m["PULocationID"], int) for m in msgs)
    assert sorted(m["lpep_pickup_datetime"] for m in msgs) == sorted(
        green.lpep_pickup_datetime.dt.strftime("%Y-%m-%d %H:%M:%S"))


def test_write_repartitioned_month(spark, sf, duck):
    files = loading.write_repartitioned_trips(spark, sf).collect()
    n = duck.sql("SELECT COUNT(*) FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.parquet'").fetchall()[0][0]
    assert len(files) == 4 and sum(f.rows for f in files) == n and all(f.size_bytes > 0 for f in files)


def test_quality_report_on_corrupted_copy(spark, data_root, scratch):
    """The report and the single checks agree when every check has failures."""
    small = f"{data_root}/sf0.001"
    for t in ("yellow_trips", "fhv_trips", "taxi_zones", "payment_types"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    # Deliberately corrupted copy of the green trips: voided payment codes and unknown drop-off zones.
    g = spark.read.parquet(f"{small}/green_trips.parquet").withColumn("_i", F.monotonically_increasing_id())
    g = (g.withColumn("payment_type", F.when(F.col("_i") % 7 == 0, F.lit(5))
                      .when(F.col("_i") % 11 == 0, F.lit(6)).otherwise(F.col("payment_type")))
         .withColumn("DOLocationID", F.when(F.col("_i") % 5 == 0, F.lit("999")).otherwise(F.col("DOLocationID")))
         .drop("_i"))
    g.write.parquet(f"{scratch}/green_trips.parquet")
    report = {r.check_name: r.failures for r in checks.trip_quality_report(spark, scratch).collect()}
    assert report["check_no_voided_payments"] == checks.check_no_voided_payments(spark, scratch).count() == 2
    assert report["check_dropoff_zone_exists"] == checks.check_dropoff_zone_exists(spark, scratch).count() > 0


def test_mart_questions_read_the_stored_mart(spark, sf):
    from farebox.plans import trips
    stored = trips.monthly_zone_revenue(spark, sf)
    path = stored.inputFiles()[0].rsplit("/", 1)[0]
    assert canon(trips.top_zones_by_year(spark, sf, mart_path=path).collect()) == \
        canon(trips.top_zones_by_year(spark, sf).collect())
    assert trips.monthly_trip_total(spark, sf, mart_path=path).first()[0] == \
        trips.monthly_trip_total(spark, sf).first()[0]


def test_backfill_from_monthly_files_skips_missing_months(spark, data_root, scratch, duck):
    small = spark.read.parquet(f"{data_root}/sf0.01/yellow_trips.parquet")
    months = [r[0] for r in small.select(F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)).distinct().collect()]
    jvm = spark.sparkContext._jvm
    fs_conf = spark.sparkContext._jsc.hadoopConfiguration()
    for m in sorted(months):
        if m == "2024-06":
            continue  # a month that never landed
        part_dir = f"{scratch}/tmp/{m}"
        small.where(F.col("source_file") == f"yellow_tripdata_{m}.parquet").drop("source_file") \
            .coalesce(1).write.parquet(part_dir)
        src = [p for p in spark.read.parquet(part_dir).inputFiles()][0]
        path = jvm.org.apache.hadoop.fs.Path(src)
        path.getFileSystem(fs_conf).rename(path, jvm.org.apache.hadoop.fs.Path(f"{scratch}/land/yellow_tripdata_{m}.parquet"))
    out = loading.backfill_monthly_files(spark, f"{scratch}/land", "yellow", "2024-01", "2024-12",
                                         "farebox_backfill_files_test", f"{scratch}/table")
    want = duck.sql(f"SELECT * FROM ({loading.BACKFILL_YELLOW_YEAR_SQL}) WHERE filename <> 'yellow_tripdata_2024-06.parquet'")
    got = out.select("unique_row_id", "filename", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                     "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "total_amount", "payment_type")
    # June never landed, so rows first delivered in June may come from July instead: compare the other months.
    got_rows = [tuple(r) for r in got.collect() if r.filename not in ("yellow_tripdata_2024-07.parquet",)]
    want_rows = [r for r in want.fetchall() if r[1] != "yellow_tripdata_2024-07.parquet"]
    assert canon(got_rows) == canon(want_rows)
    spark.sql("DROP TABLE farebox_backfill_files_test")
