"""Staged trips for a pickup window and the daily report built on them.

Staging drops invalid rows, keeps one row per composite trip key and adds the
payment name.  Both the staging table and the report are refreshed one time
window at a time: rows of the window are replaced, the rest stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import money_sum, ntz
from farebox.operators.incremental import (
    ensure_partitioned_table, replace_time_interval, replace_window_partitions,
)
from farebox.operators.relational import latest_per_key, lookup_join
from farebox.plans.common import canonical_green, canonical_yellow, green, payments, yellow
from farebox.schemas import TRIP_KEY
from farebox.session import run_folder

# Columns of a staged trip besides its key, taken from one surviving row.
STAGED_PAYLOAD = ["vendor_id", "trip_distance", "tip_amount", "total_amount", "payment_type"]


def in_window(col: str, start: str, end: str) -> Column:
    return (F.col(col) >= ntz(start)) & (F.col(col) < ntz(end))


def stage_trips(trips: DataFrame, payment_lookup: DataFrame, start: str, end: str) -> DataFrame:
    """Stage canonical trips of the pickup window ``[start, end)``.

    Rows without a drop-off time, or with a negative distance, fare or total
    are invalid.  One row per composite key survives (the greatest by its
    other columns, so reruns pick the same one); the pick is an aggregate
    that combines before the shuffle.  An unknown payment code gives a NULL
    name.
    """
    valid = trips.where(in_window("pickup_datetime", start, end)
                        & F.col("dropoff_datetime").isNotNull()
                        & (F.coalesce(F.least("trip_distance", "fare_amount", "total_amount"), F.lit(0.0)) >= 0))
    one = latest_per_key(valid, TRIP_KEY, [F.col(c) for c in STAGED_PAYLOAD], STAGED_PAYLOAD)
    names = payment_lookup.select(F.col("payment_type_id").alias("payment_type"), "payment_type_name")
    staged = lookup_join(one, names, "payment_type", "left")
    return staged.select(*TRIP_KEY, *STAGED_PAYLOAD, "payment_type_name")


def staged_yellow(spark: SparkSession, root: str, start: str, end: str) -> DataFrame:
    return stage_trips(canonical_yellow(yellow(spark, root)), payments(spark, root), start, end)


def refresh_staging(spark: SparkSession, table: str, staged: DataFrame, start: str, end: str) -> DataFrame:
    """Replace the window's rows of the staging table (a Parquet path) with ``staged``."""
    return replace_time_interval(spark, table, staged, "pickup_datetime", ntz(start), ntz(end))


def _run_table(spark: SparkSession, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    return f"{job}_{folder.rsplit('-', 1)[1]}", folder


def refresh_window_table(spark: SparkSession, table: str, location: str, rows: DataFrame, ts: str,
                         start: str, end: str, partition_col: str) -> DataFrame:
    """Replace the window's partitions of a date-partitioned table with ``rows``.

    Only the partitions of the window's dates are rewritten, so the cost of
    a refresh follows the window, not the table.
    """
    ensure_partitioned_table(spark, table, rows.withColumn(partition_col, F.to_date(ts)), partition_col,
                             location)
    out = replace_window_partitions(spark, table, rows, ts, start, end, partition_col)
    return out.drop(partition_col)


def stage_trips_window(spark: SparkSession, root: str, start: str = "2024-03-01",
                       end: str = "2024-04-01") -> DataFrame:
    """Stage yellow trips of one pickup window into the staging table.

    The staging table is partitioned by pickup date; only the window's
    partitions are rewritten.
    """
    table, folder = _run_table(spark, "stage_trips_window")
    return refresh_window_table(spark, table, f"{folder}/staged_trips", staged_yellow(spark, root, start, end),
                                "pickup_datetime", start, end, "pickup_date")


def daily_report(staged: DataFrame) -> DataFrame:
    """Trips and fares by pickup date, service and payment name."""
    return staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "service_type",
                          "payment_type_name").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("fare_amount").alias("total_fare"),
        money_sum("total_amount").alias("total_amount"))


def daily_trip_report(spark: SparkSession, root: str, start: str = "2024-03-01",
                      end: str = "2024-04-01") -> DataFrame:
    """Daily report over a window of staged yellow and green trips.

    Each service is staged on its own (one row per key within a service);
    the report table's rows for the window's dates are replaced.
    """
    pay = payments(spark, root)
    y = stage_trips(canonical_yellow(yellow(spark, root)), pay, start, end).withColumn("service_type", F.lit("yellow"))
    g = stage_trips(canonical_green(green(spark, root)), pay, start, end).withColumn("service_type", F.lit("green"))
    report = daily_report(y.unionByName(g))
    table, folder = _run_table(spark, "daily_trip_report")
    return refresh_window_table(spark, table, f"{folder}/report", report, "trip_date", start, end, "report_date")


# DuckDB statements of staging and the report.  The surviving row of a repeated
# key is the greatest by (vendor, distance, tip, total, payment), NULL lowest.
def _staged_sql(select: str, table: str, start: str, end: str) -> str:
    return f"""
WITH t AS (SELECT {select} FROM {table}),
v AS (SELECT * FROM t WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
        AND dropoff_datetime IS NOT NULL AND COALESCE(least(trip_distance, fare_amount, total_amount), 0) >= 0),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_datetime, dropoff_datetime, pickup_location_id,
                                   dropoff_location_id, fare_amount
                                   ORDER BY vendor_id DESC NULLS LAST, trip_distance DESC NULLS LAST,
                                            tip_amount DESC NULLS LAST, total_amount DESC NULLS LAST,
                                            payment_type DESC NULLS LAST) AS rn FROM v)
SELECT r.pickup_datetime, r.dropoff_datetime, r.pickup_location_id, r.dropoff_location_id, r.fare_amount,
       r.vendor_id, r.trip_distance, r.tip_amount, r.total_amount, r.payment_type, p.payment_type_name
FROM r LEFT JOIN payment_types p ON r.payment_type = p.payment_type_id WHERE rn = 1
"""


_YELLOW_SELECT = ("tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, "
                  "PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, fare_amount, "
                  "VendorID AS vendor_id, trip_distance, tip_amount, total_amount, "
                  "CAST(payment_type AS BIGINT) AS payment_type")
_GREEN_SELECT = ("lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime, "
                 "TRY_CAST(trim(PULocationID) AS BIGINT) AS pickup_location_id, "
                 "TRY_CAST(trim(DOLocationID) AS BIGINT) AS dropoff_location_id, fare_amount, "
                 "TRY_CAST(trim(VendorID) AS BIGINT) AS vendor_id, trip_distance, tip_amount, total_amount, "
                 "CAST(payment_type AS BIGINT) AS payment_type")

STAGE_TRIPS_WINDOW_SQL = _staged_sql(_YELLOW_SELECT, "yellow_trips", "2024-03-01", "2024-04-01")

DAILY_TRIP_REPORT_SQL = f"""
WITH s AS (SELECT 'yellow' AS service_type, * FROM ({STAGE_TRIPS_WINDOW_SQL})
           UNION ALL
           SELECT 'green', * FROM ({_staged_sql(_GREEN_SELECT, "green_trips", "2024-03-01", "2024-04-01")}))
SELECT CAST(pickup_datetime AS DATE) AS trip_date, service_type, payment_type_name, COUNT(*) AS trips,
       CAST(ROUND(SUM(CAST(fare_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_fare,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_amount
FROM s GROUP BY 1, 2, 3
"""
