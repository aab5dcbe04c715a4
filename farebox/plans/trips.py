"""Trip analytics: daily and monthly reports, lookups, top-k questions and
the canonical trip model.

Lookups against the 265-row zone table are broadcast after a size check;
aggregation happens before any join so that only aggregated rows meet the
lookup.  Money is summed as decimals and rounded to cents, so totals do not
depend on how rows are spread over partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import (
    date_lit, date_parts, duration_hours, file_month, money_sum, ntz, row_fingerprint, safe_add,
    safe_divide, safe_subtract, width_bucket,
)
from farebox.operators.relational import (
    column_values, conditional_share, latest_per_key, lookup_join, scalar_lookup, top_k,
)
from farebox.operators.reshape import date_spine, pivot, unpivot
from farebox.operators.tables import replace_table
from farebox.plans.common import (
    canonical_green, canonical_yellow, fhv, green, text_id, yellow, zones,
)
from farebox.schemas import GREEN_FINGERPRINT
from farebox.session import run_folder
from farebox.sources.files import scan_union_by_name


def _day_range(col: str, day: str):
    start = dt.date.fromisoformat(day)
    nxt = (start + dt.timedelta(days=1)).isoformat()
    return (F.col(col) >= ntz(day)) & (F.col(col) < ntz(nxt))


# ------------------------------------------------------------ daily reports

ZONE_REVENUE_ON_DAY_SQL = """
SELECT t.PULocationID, z.Zone,
       CAST(ROUND(SUM(CAST(t.fare_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_amount
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-03-18 00:00:00'
  AND t.tpep_pickup_datetime <  TIMESTAMP '2024-03-19 00:00:00'
GROUP BY t.PULocationID, z.Zone
ORDER BY total_amount DESC, t.PULocationID
"""


def zone_revenue_on_day(spark: SparkSession, root: str, day: str = "2024-03-18") -> DataFrame:
    """Fare revenue per pickup zone for one day, highest first.

    The revenue column is named ``total_amount`` but sums ``fare_amount``,
    as the report has always done.  Trips of unknown zones still count.
    """
    trips = yellow(spark, root, ["tpep_pickup_datetime", "PULocationID", "fare_amount"])
    rev = (trips.where(_day_range("tpep_pickup_datetime", day))
           .groupBy("PULocationID").agg(money_sum("fare_amount").alias("total_amount")))
    z = zones(spark, root).select(F.col("LocationID").alias("PULocationID"), "Zone")
    out = lookup_join(rev, z, "PULocationID", "left")
    return out.select("PULocationID", "Zone", "total_amount").orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("PULocationID").asc())


TRIPS_ON_DAY_SQL = """
SELECT COUNT(*) AS trips FROM yellow_trips
WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2024-11-15'
"""


def trips_on_day(spark: SparkSession, root: str, day: str = "2024-11-15") -> DataFrame:
    """Trips whose pickup falls on one calendar day, whatever file held them."""
    trips = yellow(spark, root, ["tpep_pickup_datetime"])
    return trips.where(_day_range("tpep_pickup_datetime", day)).agg(F.count(F.lit(1)).alias("trips"))


SHORT_TRIP_COUNT_SQL = """
SELECT COUNT(*) AS trip_count FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'
  AND trip_distance <= 1
"""


def short_trip_count(spark: SparkSession, root: str, start: str = "2024-11-01", end: str = "2024-12-01",
                     max_distance: float = 1.0) -> DataFrame:
    """Trips in ``[start, end)`` with a distance of at most ``max_distance`` miles."""
    t = green(spark, root, ["lpep_pickup_datetime", "trip_distance"])
    cond = ((F.col("lpep_pickup_datetime") >= ntz(start)) & (F.col("lpep_pickup_datetime") < ntz(end))
            & (F.col("trip_distance") <= max_distance))
    return t.where(cond).agg(F.count(F.lit(1)).alias("trip_count"))


LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_day, trip_distance, lpep_pickup_datetime
FROM green_trips WHERE trip_distance <= 100
ORDER BY trip_distance DESC, lpep_pickup_datetime LIMIT 1
"""


def longest_trip_day(spark: SparkSession, root: str, cap: float = 100.0) -> DataFrame:
    """Pickup day of the longest trip at or under an outlier cap."""
    t = green(spark, root, ["lpep_pickup_datetime", "trip_distance"]).where(F.col("trip_distance") <= cap)
    best = top_k(t, [F.col("trip_distance").desc(), F.col("lpep_pickup_datetime").asc()], 1)
    return best.select(F.to_date("lpep_pickup_datetime").alias("pickup_day"), "trip_distance",
                       "lpep_pickup_datetime")


LARGEST_TIP_DROPOFF_SQL = """
WITH t AS (
  SELECT TRY_CAST(DOLocationID AS BIGINT) AS DOLocationID, tip_amount FROM green_trips
  WHERE TRY_CAST(PULocationID AS BIGINT) = 74
    AND lpep_pickup_datetime >= TIMESTAMP '2024-11-01' AND lpep_pickup_datetime < TIMESTAMP '2024-12-01'),
g AS (SELECT DOLocationID, MAX(tip_amount) AS max_tip FROM t GROUP BY DOLocationID
      ORDER BY max_tip DESC NULLS LAST, DOLocationID LIMIT 1)
SELECT g.DOLocationID, z.Zone AS drop_zone, g.max_tip,
       (SELECT Zone FROM taxi_zones WHERE LocationID = 74) AS pickup_zone
FROM g LEFT JOIN taxi_zones z ON g.DOLocationID = z.LocationID
"""


def largest_tip_dropoff(spark: SparkSession, root: str, pickup_zone: int = 74,
                        start: str = "2024-11-01", end: str = "2024-12-01") -> DataFrame:
    """Drop-off zone with the largest single tip from one pickup zone in a period."""
    t = green(spark, root, ["lpep_pickup_datetime", "PULocationID", "DOLocationID", "tip_amount"])
    t = t.select(text_id("PULocationID").alias("pu"), text_id("DOLocationID").alias("DOLocationID"),
                 "lpep_pickup_datetime", "tip_amount")
    t = t.where((F.col("pu") == pickup_zone) & (F.col("lpep_pickup_datetime") >= ntz(start))
                & (F.col("lpep_pickup_datetime") < ntz(end)))
    per_zone = t.groupBy("DOLocationID").agg(F.max("tip_amount").alias("max_tip"))
    best = top_k(per_zone, [F.col("max_tip").desc_nulls_last(), F.col("DOLocationID").asc_nulls_last()], 1)
    z = zones(spark, root)
    best = scalar_lookup(best, z, "DOLocationID", "LocationID", "Zone", "drop_zone")
    best = best.withColumn("_pz", F.lit(pickup_zone).cast("bigint"))
    best = scalar_lookup(best, z, "_pz", "LocationID", "Zone", "pickup_zone")
    return best.select("DOLocationID", "drop_zone", "max_tip", "pickup_zone")


LEAST_FREQUENT_PICKUP_ZONE_SQL = """
SELECT z.Zone, COUNT(*) AS cnt
FROM yellow_trips t JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.source_file = 'yellow_tripdata_2024-11.parquet'
GROUP BY z.Zone ORDER BY cnt, z.Zone LIMIT 1
"""


def least_frequent_pickup_zone(spark: SparkSession, root: str,
                               source_file: str = "yellow_tripdata_2024-11.parquet") -> DataFrame:
    """Zone name with the fewest pickups in one monthly file.

    Zones are counted by name, so ids that share a name count together;
    zones without trips do not appear.
    """
    t = yellow(spark, root, ["source_file", "PULocationID"]).where(F.col("source_file") == source_file)
    per_id = t.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    z = zones(spark, root).select(F.col("LocationID").alias("PULocationID"), "Zone")
    per_zone = lookup_join(per_id, z, "PULocationID", "inner").groupBy("Zone").agg(F.sum("n").alias("cnt"))
    return top_k(per_zone, [F.col("cnt").asc(), F.col("Zone").asc()], 1).select("Zone", "cnt")


LONGEST_TRIP_HOURS_SQL = """
SELECT MAX((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600.0) AS max_hours
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-11.parquet'
"""


def longest_trip_hours(spark: SparkSession, root: str,
                       source_file: str = "yellow_tripdata_2024-11.parquet") -> DataFrame:
    """Longest trip duration in hours in one monthly file (negative allowed)."""
    t = yellow(spark, root, ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime"])
    t = t.where(F.col("source_file") == source_file)
    return t.agg(F.max(duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("max_hours"))


WAREHOUSE_TRIP_COUNTS_SQL = """
SELECT COUNT(*) AS total_trips, COUNT(DISTINCT PULocationID) AS distinct_pickup_zones,
       COUNT(*) FILTER (WHERE fare_amount = 0) AS zero_fare_trips
FROM yellow_trips
"""


def warehouse_trip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table counts: trips, distinct pickup zones and zero-fare trips."""
    t = yellow(spark, root, ["PULocationID", "fare_amount"])
    return t.agg(F.count(F.lit(1)).alias("total_trips"),
                 F.count_distinct("PULocationID").alias("distinct_pickup_zones"),
                 F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"))


ZONE_PAIR_TRIPS_SQL = """
WITH g AS (SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
                  CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_amount
           FROM yellow_trips GROUP BY PULocationID, DOLocationID)
SELECT g.PULocationID, g.DOLocationID, pz.Zone AS pickup_zone, dz.Zone AS dropoff_zone, g.trips, g.total_amount
FROM g LEFT JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
       LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
"""


def zone_pair_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips and revenue per pickup/drop-off zone pair with both zone names.

    The pair totals are aggregated first; the one zone lookup is then joined
    twice, once per role.
    """
    t = yellow(spark, root, ["PULocationID", "DOLocationID", "total_amount"])
    pairs = t.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("total_amount"))
    z = zones(spark, root).select("LocationID", "Zone")
    pu = z.select(F.col("LocationID").alias("PULocationID"), F.col("Zone").alias("pickup_zone"))
    do = z.select(F.col("LocationID").alias("DOLocationID"), F.col("Zone").alias("dropoff_zone"))
    out = lookup_join(lookup_join(pairs, pu, "PULocationID", "left"), do, "DOLocationID", "left")
    return out.select("PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone", "trips", "total_amount")


TRIPS_WITH_ZONE_NAMES_SQL = """
SELECT t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID,
       (SELECT z.Zone FROM taxi_zones z WHERE z.LocationID = t.PULocationID) AS pickup_zone,
       (SELECT z.Zone FROM taxi_zones z WHERE z.LocationID = t.DOLocationID) AS dropoff_zone,
       t.total_amount
FROM yellow_trips t
WHERE CAST(t.tpep_pickup_datetime AS DATE) = DATE '2024-01-15'
"""


def trips_with_zone_names(spark: SparkSession, root: str, day: str = "2024-01-15") -> DataFrame:
    """Trips of one day with both zone names looked up one value per trip.

    An id matching several zones makes the job fail instead of picking one.
    """
    t = yellow(spark, root, ["tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount"])
    t = t.where(_day_range("tpep_pickup_datetime", day))
    z = zones(spark, root)
    t = scalar_lookup(t, z, "PULocationID", "LocationID", "Zone", "pickup_zone")
    t = scalar_lookup(t, z, "DOLocationID", "LocationID", "Zone", "dropoff_zone")
    return t.select("tpep_pickup_datetime", "PULocationID", "DOLocationID", "pickup_zone", "dropoff_zone",
                    "total_amount")


# ------------------------------------------------------------ canonical model and mart

def unified_trips(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green trips in one canonical model tagged with the service."""
    y = canonical_yellow(yellow(spark, root)).withColumn("service_type", F.lit("Yellow"))
    g = canonical_green(green(spark, root)).withColumn("service_type", F.lit("Green"))
    cols = ["service_type", "vendor_id", "pickup_datetime", "dropoff_datetime", "pickup_location_id",
            "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount", "tip_amount",
            "total_amount", "payment_type"]
    return y.select(*cols).unionByName(g.select(*cols))


UNIFY_TRIPS_SQL = """
SELECT 'Yellow' AS service_type, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, CAST(passenger_count AS BIGINT) AS passenger_count,
       trip_distance, fare_amount, tip_amount, total_amount, CAST(payment_type AS BIGINT) AS payment_type
FROM yellow_trips
UNION ALL
SELECT 'Green', TRY_CAST(VendorID AS BIGINT), lpep_pickup_datetime, lpep_dropoff_datetime,
       TRY_CAST(PULocationID AS BIGINT), TRY_CAST(DOLocationID AS BIGINT), CAST(passenger_count AS BIGINT),
       trip_distance, fare_amount, tip_amount, total_amount, CAST(payment_type AS BIGINT)
FROM green_trips
"""


def unify_trips(spark: SparkSession, root: str) -> DataFrame:
    """Persist the canonical trip model and return the stored table."""
    return replace_table(unified_trips(spark, root), run_folder(spark, "unify_trips") + "/trips")


def monthly_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue and trip count per pickup zone and service."""
    return trips.groupBy(
        F.col("pickup_location_id").alias("revenue_zone"),
        F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
        "service_type",
    ).agg(money_sum("total_amount").alias("revenue_monthly_total_amount"),
          F.count(F.lit(1)).alias("total_monthly_trips"))


MONTHLY_ZONE_REVENUE_SQL = f"""
WITH u AS ({UNIFY_TRIPS_SQL})
SELECT pickup_location_id AS revenue_zone, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type,
       CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS revenue_monthly_total_amount,
       COUNT(*) AS total_monthly_trips
FROM u GROUP BY 1, 2, 3
"""


def monthly_zone_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Persist the monthly zone revenue mart and return the stored table."""
    mart = monthly_revenue(unified_trips(spark, root))
    return replace_table(mart, run_folder(spark, "monthly_zone_revenue") + "/mart")


TOP_ZONES_BY_YEAR_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL}),
g AS (SELECT z.Zone AS zone, CAST(ROUND(SUM(CAST(m.revenue_monthly_total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_revenue
      FROM m JOIN taxi_zones z ON m.revenue_zone = z.LocationID
      WHERE m.service_type = 'Green' AND year(m.revenue_month) = 2024 GROUP BY z.Zone)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, zone) AS INTEGER) AS rank, zone, total_revenue
FROM g ORDER BY total_revenue DESC, zone LIMIT 5
"""


def _mart(spark: SparkSession, root: str, mart_path: str | None) -> DataFrame:
    """The stored monthly mart when a path is given, else the mart computed from the trips."""
    if mart_path:
        return spark.read.parquet(mart_path)
    return monthly_revenue(unified_trips(spark, root))


def top_zones_by_year(spark: SparkSession, root: str, service: str = "Green", year: int = 2024,
                      k: int = 5, mart_path: str | None = None) -> DataFrame:
    """The ``k`` highest-revenue pickup zone names for a service and year.

    Reads the stored monthly mart at ``mart_path`` when given, so the
    question costs a scan of the mart rather than of the trips.
    """
    mart = _mart(spark, root, mart_path)
    m = mart.where((F.col("service_type") == service) & (F.year("revenue_month") == year))
    z = zones(spark, root).select(F.col("LocationID").alias("revenue_zone"), F.col("Zone").alias("zone"))
    per = lookup_join(m, z, "revenue_zone", "inner").groupBy("zone").agg(
        money_sum("revenue_monthly_total_amount").alias("total_revenue"))
    best = top_k(per, [F.col("total_revenue").desc_nulls_last(), F.col("zone").asc()], k)
    # At most k rows remain, so numbering them in one partition is cheap.
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("zone").asc())).cast("int"))
    return ranked.select("rank", "zone", "total_revenue")


MONTHLY_TRIP_TOTAL_SQL = f"""
WITH m AS ({MONTHLY_ZONE_REVENUE_SQL})
SELECT CAST(SUM(total_monthly_trips) AS BIGINT) AS total_trips FROM m
WHERE service_type = 'Green' AND revenue_month = DATE '2024-10-01'
"""


def monthly_trip_total(spark: SparkSession, root: str, service: str = "Green", year: int = 2024,
                       month: int = 10, mart_path: str | None = None) -> DataFrame:
    """Trips of one service in one month, summed from the monthly mart (stored or computed)."""
    mart = _mart(spark, root, mart_path)
    month_start = date_lit(f"{year:04d}-{month:02d}-01")
    m = mart.where((F.col("service_type") == service) & (F.col("revenue_month") == month_start))
    return m.agg(F.sum("total_monthly_trips").cast("bigint").alias("total_trips"))


# ------------------------------------------------------------ distributions and reshaping

FARE_HISTOGRAM_SQL = """
WITH b AS (SELECT CASE WHEN fare_amount < 0 THEN 0 WHEN fare_amount >= 100 THEN 11
                       ELSE 1 + CAST(floor((fare_amount - 0) * 10 / (100 - 0)) AS BIGINT) END AS bucket
           FROM yellow_trips)
SELECT CAST(bucket AS BIGINT) AS bucket,
       CASE WHEN bucket = 0 THEN NULL ELSE 0 + (bucket - 1) * 10.0 END AS lower_bound,
       CASE WHEN bucket = 11 THEN NULL ELSE 0 + bucket * 10.0 END AS upper_bound,
       COUNT(*) AS trips
FROM b GROUP BY bucket
"""


def fare_histogram(spark: SparkSession, root: str, min_value: float = 0.0, max_value: float = 100.0,
                   num_buckets: int = 10) -> DataFrame:
    """Histogram of fares in equal-width buckets between fixed bounds.

    Bucket 0 holds fares below the minimum and ``num_buckets + 1`` those at
    or above the maximum; their open bound is NULL.
    """
    t = yellow(spark, root, ["fare_amount"])
    counts = t.groupBy(width_bucket("fare_amount", min_value, max_value, num_buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("trips"))
    width = (max_value - min_value) / num_buckets
    b = F.col("bucket")
    lower = F.when(b == 0, F.lit(None)).otherwise(F.lit(min_value) + (b - 1) * F.lit(width))
    upper = F.when(b == num_buckets + 1, F.lit(None)).otherwise(F.lit(min_value) + b * F.lit(width))
    return counts.select(b.cast("bigint").alias("bucket"), lower.cast("double").alias("lower_bound"),
                         upper.cast("double").alias("upper_bound"), "trips")


DAILY_TRIP_COUNTS_FILLED_SQL = """
WITH spine AS (SELECT CAST(d AS DATE) AS date_day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) r(d)),
c AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date_day, COUNT(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT s.date_day, COALESCE(c.trips, 0) AS trips FROM spine s LEFT JOIN c ON s.date_day = c.date_day
"""


def daily_trip_counts_filled(spark: SparkSession, root: str, start: str = "2024-01-01",
                             end: str = "2025-01-01") -> DataFrame:
    """Trips per pickup day over ``[start, end)``, zero for days without trips."""
    spine = date_spine(spark, "day", dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    t = yellow(spark, root, ["tpep_pickup_datetime"])
    t = t.where((F.col("tpep_pickup_datetime") >= ntz(start)) & (F.col("tpep_pickup_datetime") < ntz(end)))
    counts = t.groupBy(F.to_date("tpep_pickup_datetime").alias("date_day")).agg(F.count(F.lit(1)).alias("trips"))
    out = spine.join(counts, "date_day", "left")
    return out.select("date_day", F.coalesce(F.col("trips"), F.lit(0)).cast("bigint").alias("trips"))


PAYMENT_PIVOT_BY_MONTH_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month,
""" + ",\n".join(f"       COUNT(*) FILTER (WHERE payment_type = {v}) AS payment_{v}" for v in range(7)) + """
FROM yellow_trips GROUP BY 1
"""


def payment_pivot_by_month(spark: SparkSession, root: str, codes: tuple[int, ...] = (0, 1, 2, 3, 4, 5, 6)) -> DataFrame:
    """One row per file month with a trip count per payment code (0, never NULL)."""
    t = yellow(spark, root, ["source_file", "payment_type"]).withColumn("file_month", file_month("source_file"))
    out = pivot(t, ["file_month"], "payment_type", list(codes), agg="sum",
                names=[f"payment_{v}" for v in codes])
    return out.select("file_month", *[F.col(f"payment_{v}").cast("bigint") for v in codes])


FARE_COMPONENTS_UNPIVOT_SQL = """
SELECT VendorID, lpep_pickup_datetime, PULocationID, source_file, field_name, value FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT VendorID, lpep_pickup_datetime, PULocationID, source_file, '{c}' AS field_name, CAST({c} AS VARCHAR) AS value FROM green_trips"
    for c in ("extra", "mta_tax", "ehail_fee", "improvement_surcharge", "congestion_surcharge")) + "\n)"


def fare_components_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Surcharge columns of green trips as one row per trip and component."""
    ids = ["VendorID", "lpep_pickup_datetime", "PULocationID", "source_file"]
    fields = ["extra", "mta_tax", "ehail_fee", "improvement_surcharge", "congestion_surcharge"]
    t = green(spark, root, ids + fields)
    return unpivot(t, cast_to="string", exclude=ids)


def trip_derived_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Per-trip date parts, duration, surcharges, net fare and tip share."""
    t = yellow(spark, root)
    parts = date_parts("tpep_pickup_datetime")
    return t.select(
        "VendorID", "tpep_pickup_datetime",
        parts["date"].alias("pickup_date"), parts["year"].alias("pickup_year"), parts["month"].alias("pickup_month"),
        parts["year_month"].alias("year_month"),
        duration_hours("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_hours"),
        safe_add(["extra", "mta_tax", "improvement_surcharge", "congestion_surcharge"]).cast("double").alias("surcharges"),
        safe_subtract(["total_amount", "tip_amount", "tolls_amount"]).cast("double").alias("net_fare"),
        safe_divide("tip_amount", "fare_amount").alias("tip_share"),
    )


TRIP_DERIVED_AMOUNTS_SQL = """
SELECT VendorID, tpep_pickup_datetime, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
       (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 3600.0 AS duration_hours,
       COALESCE(extra, 0) + COALESCE(mta_tax, 0) + COALESCE(improvement_surcharge, 0) + COALESCE(congestion_surcharge, 0) AS surcharges,
       COALESCE(total_amount, 0) - COALESCE(tip_amount, 0) - COALESCE(tolls_amount, 0) AS net_fare,
       CASE WHEN fare_amount = 0 THEN NULL ELSE tip_amount / fare_amount END AS tip_share
FROM yellow_trips
"""

PAYMENT_TYPE_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, payment_type NULLS FIRST) AS INTEGER) AS rank,
       payment_type, COUNT(*) AS trips
FROM yellow_trips GROUP BY payment_type
"""


def payment_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payment codes, most frequent first, with counts and rank."""
    out = column_values(yellow(spark, root, ["payment_type"]), "payment_type")
    return out.select("rank", "payment_type", F.col("n").alias("trips"))


CARD_SHARE_BY_MONTH_SQL = """
WITH u AS (SELECT 'yellow' AS service, source_file, CAST(payment_type AS BIGINT) AS payment_type FROM yellow_trips
           UNION ALL SELECT 'green', source_file, CAST(payment_type AS BIGINT) FROM green_trips)
SELECT service, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE payment_type = 1) AS card_trips,
       COUNT(*) FILTER (WHERE payment_type = 1) / COUNT(*) AS card_share
FROM u GROUP BY 1, 2
"""


def card_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of credit-card trips per file month and service."""
    y = yellow(spark, root, ["source_file", "payment_type"]).withColumn("service", F.lit("yellow"))
    g = green(spark, root, ["source_file", "payment_type"]).withColumn("service", F.lit("green"))
    u = y.select("service", "source_file", F.col("payment_type").cast("bigint").alias("payment_type")).unionByName(
        g.select("service", "source_file", F.col("payment_type").cast("bigint").alias("payment_type")))
    u = u.withColumn("file_month", file_month("source_file"))
    out = conditional_share(u, F.col("payment_type") == 1, ["service", "file_month"], "card_share")
    return out.select("service", "file_month", F.col("rows").alias("trips"), F.col("matching").alias("card_trips"),
                      "card_share")


# ------------------------------------------------------------ for-hire and green staging

LATEST_TRIP_PER_BASE_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime, PUlocationID FROM (
  SELECT *, row_number() OVER (PARTITION BY dispatching_base_num
            ORDER BY pickup_datetime DESC, dropOff_datetime DESC NULLS LAST, source_file DESC,
                     PUlocationID DESC NULLS LAST) AS rn
  FROM fhv_trips WHERE dispatching_base_num IS NOT NULL) WHERE rn = 1
"""


def latest_trip_per_base(spark: SparkSession, root: str) -> DataFrame:
    """The latest for-hire trip of each dispatching base, kept whole.

    Bases are strongly skewed, so the pick is an aggregate that combines
    partially before the shuffle rather than a window over each base.  Rows
    tied on every ordering column are settled by the larger pickup zone, a
    known zone before a missing one.
    """
    t = fhv(spark, root, ["dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID",
                          "source_file"]).where(F.col("dispatching_base_num").isNotNull())
    return latest_per_key(t, ["dispatching_base_num"],
                          [F.col("pickup_datetime"), F.col("dropOff_datetime"), F.col("source_file")],
                          ["pickup_datetime", "dropOff_datetime", "PUlocationID"])


STAGE_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, pickup_datetime, dropOff_datetime AS dropoff_datetime,
       CAST(PUlocationID AS BIGINT) AS pickup_location_id, CAST(DOlocationID AS BIGINT) AS dropoff_location_id,
       SR_Flag AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""


def staged_fhv(df: DataFrame, keep_source: bool = False) -> DataFrame:
    """For-hire rows with a dispatching base, under the project's names."""
    cols = [
        "dispatching_base_num", "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("PUlocationID").cast("bigint").alias("pickup_location_id"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_location_id"),
        F.col("SR_Flag").alias("sr_flag"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
    ]
    if keep_source:
        cols.append("source_file")
    return df.where(F.col("dispatching_base_num").isNotNull()).select(*cols)


def stage_fhv_trips(spark: SparkSession, root: str) -> DataFrame:
    """Stage for-hire trips: drop rows without a base, rename columns."""
    return staged_fhv(fhv(spark, root))


FINGERPRINT_COLLISIONS_SQL = """
WITH f AS (
  SELECT md5(COALESCE(VendorID, '') || COALESCE(CAST(lpep_pickup_datetime AS VARCHAR), '')
             || COALESCE(CAST(lpep_dropoff_datetime AS VARCHAR), '') || COALESCE(PULocationID, '')
             || COALESCE(DOLocationID, '') || COALESCE(regexp_replace(CAST(fare_amount AS VARCHAR), '\\.0$', ''), '')
             || COALESCE(regexp_replace(CAST(trip_distance AS VARCHAR), '\\.0$', ''), '')) AS unique_row_id,
         VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, trip_distance
  FROM green_trips),
d AS (SELECT DISTINCT * FROM f)
SELECT unique_row_id, COUNT(*) AS variants FROM d GROUP BY unique_row_id HAVING COUNT(*) > 1
"""


def fingerprint_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints shared by different green trips.

    The load fingerprint joins its fields without a separator, so distinct
    trips can collide; identical repeated trips are not collisions.
    """
    t = green(spark, root, GREEN_FINGERPRINT)
    t = t.withColumn("unique_row_id", row_fingerprint(t.schema, GREEN_FINGERPRINT))
    variants = t.groupBy("unique_row_id", *GREEN_FINGERPRINT).agg(F.count(F.lit(1)).alias("_n"))
    return (variants.groupBy("unique_row_id").agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


BLANK_TO_NULL_GREEN_SQL = """
SELECT * REPLACE (NULLIF(VendorID, '') AS VendorID, NULLIF(store_and_fwd_flag, '') AS store_and_fwd_flag,
                  NULLIF(RatecodeID, '') AS RatecodeID, NULLIF(PULocationID, '') AS PULocationID,
                  NULLIF(DOLocationID, '') AS DOLocationID, NULLIF(source_file, '') AS source_file)
FROM green_trips
"""


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; no trimming."""
    return df.select(*[
        F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f"`{f.name}`") for f in df.schema.fields])


def blank_to_null_green(spark: SparkSession, root: str) -> DataFrame:
    """Green trips with empty strings turned into NULL, columns in order."""
    return blank_to_null(green(spark, root))


UNION_TRIP_SERVICES_SQL = """
SELECT 'yellow' AS service, regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, VendorID,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS INTEGER) AS trip_type
FROM yellow_trips
UNION ALL
SELECT 'green', regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), TRY_CAST(VendorID AS BIGINT),
       lpep_pickup_datetime, lpep_dropoff_datetime, TRY_CAST(PULocationID AS BIGINT), TRY_CAST(DOLocationID AS BIGINT),
       CAST(passenger_count AS BIGINT), trip_distance, fare_amount, tip_amount, total_amount,
       CAST(payment_type AS BIGINT), ehail_fee, trip_type
FROM green_trips
"""


def union_trip_services(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green files unioned by column name, tagged with service and month.

    Columns present on one side only are NULL on the other.
    """
    y = yellow(spark, root).select(
        F.lit("yellow").alias("service"), file_month("source_file").alias("file_month"), "VendorID",
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"), "PULocationID", "DOLocationID",
        "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type")
    g = green(spark, root).select(
        F.lit("green").alias("service"), file_month("source_file").alias("file_month"),
        text_id("VendorID").alias("VendorID"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        text_id("PULocationID").alias("PULocationID"), text_id("DOLocationID").alias("DOLocationID"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"), "trip_distance", "fare_amount",
        "tip_amount", "total_amount", F.col("payment_type").cast("bigint").alias("payment_type"),
        "ehail_fee", "trip_type")
    return scan_union_by_name([y, g])


FHV_BASE_MONTHLY_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       COUNT(*) AS trips, COUNT(pickup_location_id) AS trips_with_zone
FROM ({STAGE_FHV_TRIPS_SQL}) GROUP BY 1, 2
"""


def fhv_base_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """For-hire mart: trips per dispatching base and pickup month.

    Built on the staged for-hire trips; ``trips_with_zone`` counts the trips
    whose pickup zone is known.  Bases are skewed, so the counts combine
    partially before the shuffle.
    """
    staged = staged_fhv(fhv(spark, root))
    return staged.groupBy("dispatching_base_num",
                          F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.count("pickup_location_id").alias("trips_with_zone"))


ZONE_REVENUE_RANGE_SQL = """
SELECT t.PULocationID, z.Zone, COUNT(*) AS trips,
       CAST(ROUND(SUM(CAST(t.fare_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS fare_revenue,
       CAST(ROUND(SUM(CAST(t.total_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_revenue
FROM yellow_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
WHERE t.tpep_pickup_datetime >= TIMESTAMP '2024-03-01' AND t.tpep_pickup_datetime < TIMESTAMP '2024-04-01'
GROUP BY t.PULocationID, z.Zone
"""


def zone_revenue_range(spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-04-01") -> DataFrame:
    """Trips, fare revenue and total revenue per pickup zone over ``[start, end)``.

    The range form of the daily zone report: both revenue measures, so the
    fare-only daily figure can be set against what riders paid.
    """
    t = yellow(spark, root, ["tpep_pickup_datetime", "PULocationID", "fare_amount", "total_amount"])
    t = t.where((F.col("tpep_pickup_datetime") >= ntz(start)) & (F.col("tpep_pickup_datetime") < ntz(end)))
    per_zone = t.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), money_sum("fare_amount").alias("fare_revenue"),
        money_sum("total_amount").alias("total_revenue"))
    z = zones(spark, root).select(F.col("LocationID").alias("PULocationID"), "Zone")
    out = lookup_join(per_zone, z, "PULocationID", "left")
    return out.select("PULocationID", "Zone", "trips", "fare_revenue", "total_revenue")
