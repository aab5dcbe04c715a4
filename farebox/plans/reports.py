"""Reports and marts over the staged trips and indicators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import file_month, money_sum, ntz, row_fingerprint, shift_periods
from farebox.operators.quality import check_not_null, check_unique
from farebox.operators.relational import latest_per_key, lookup_join
from farebox.operators.reshape import date_spine
from farebox.operators.tables import replace_table
from farebox.plans.common import fhv, payments, yellow, zones
from farebox.plans.indicators import STAGE_INDICATORS_SQL, stage_indicators
from farebox.plans.trips import STAGE_FHV_TRIPS_SQL, UNIFY_TRIPS_SQL, stage_fhv_trips, unified_trips
from farebox.session import run_folder

# Zone ids that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)
TARGET_RATE = 50.0

FHV_BASE_SKEW_REPORT_SQL = f"""
WITH b AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS trip_month, dispatching_base_num, COUNT(*) AS trips
           FROM ({STAGE_FHV_TRIPS_SQL}) GROUP BY 1, 2)
SELECT trip_month, dispatching_base_num, trips, rank() OVER (PARTITION BY trip_month ORDER BY trips DESC) AS base_rank,
       trips / SUM(trips) OVER (PARTITION BY trip_month) AS share,
       SUM(trips) OVER (PARTITION BY trip_month ORDER BY trips DESC RANGE UNBOUNDED PRECEDING)
         / SUM(trips) OVER (PARTITION BY trip_month) AS cumulative_share
FROM b
"""


def fhv_base_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Share of for-hire trips held by each dispatching base per month, busiest first.

    Trips are counted per base before any window, so a window sorts bases, not trips.
    """
    bases = (stage_fhv_trips(spark, root)
             .groupBy(F.trunc("pickup_datetime", "month").alias("trip_month"), "dispatching_base_num")
             .agg(F.count("*").alias("trips")))
    month = Window.partitionBy("trip_month")
    busiest = month.orderBy(F.desc("trips"))
    total = F.sum("trips").over(month)
    so_far = F.sum("trips").over(busiest.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return bases.select("trip_month", "dispatching_base_num", "trips", F.rank().over(busiest).cast("bigint").alias("base_rank"),
                        (F.col("trips") / total).alias("share"), (so_far / total).alias("cumulative_share"))


FHV_ZONE_COVERAGE_SQL = """
SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, COUNT(*) AS trips,
       COUNT(*) FILTER (PUlocationID IS NULL) AS no_zone,
       COUNT(*) FILTER (PUlocationID IN (SELECT LocationID FROM taxi_zones WHERE LocationID NOT IN (264, 265))) AS known_zone,
       known_zone / trips AS known_share
FROM fhv_trips GROUP BY 1
"""


def fhv_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of for-hire trips with a known pickup zone per file month."""
    per_zone = (fhv(spark, root, ["source_file", "PUlocationID"])
                .groupBy(file_month("source_file").alias("file_month"), "PUlocationID").agg(F.count("*").alias("n")))
    known = (zones(spark, root).where(~F.col("LocationID").isin(*UNKNOWN_ZONES))
             .select(F.col("LocationID").cast("double").alias("PUlocationID"), F.lit(True).alias("known")).distinct())
    joined = lookup_join(per_zone, known, "PUlocationID", "left")

    def counted(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return joined.groupBy("file_month").agg(
        F.sum("n").alias("trips"), counted(F.col("PUlocationID").isNull()).alias("no_zone"),
        counted(F.col("known")).alias("known_zone"), (counted(F.col("known")) / F.sum("n")).alias("known_share"))


BOROUGH_QUARTER_REVENUE_SQL = f"""
WITH t AS (SELECT z.Borough AS borough, service_type, CAST(date_trunc('quarter', pickup_datetime) AS DATE) AS q, total_amount
           FROM ({UNIFY_TRIPS_SQL}) u LEFT JOIN taxi_zones z ON z.LocationID = pickup_location_id
           WHERE year(pickup_datetime) = 2024),
k AS (SELECT DISTINCT borough, service_type FROM t),
q AS (SELECT CAST(unnest(['2024-01-01', '2024-04-01', '2024-07-01', '2024-10-01']) AS DATE) AS q),
r AS (SELECT q.q AS quarter_start, k.borough, k.service_type, COUNT(t.q) AS trips,
             COALESCE(CAST(ROUND(SUM(CAST(total_amount AS DECIMAL(20,6))), 2) AS DOUBLE), 0) AS revenue
      FROM k JOIN q ON true LEFT JOIN t ON t.q = q.q AND t.service_type = k.service_type AND t.borough IS NOT DISTINCT FROM k.borough
      GROUP BY ALL),
p AS (SELECT *, lag(revenue) OVER (PARTITION BY borough, service_type ORDER BY quarter_start) AS before FROM r)
SELECT quarter_start, borough, service_type, trips, revenue,
       CASE WHEN before <> 0 THEN (revenue - before) / before END AS growth FROM p
"""


def borough_quarter_revenue(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Revenue per quarter, pickup borough and service, with the growth over the quarter before.

    A quarter without trips has a row with zeros, so growth always compares neighbours.
    """
    pickup = F.col("pickup_datetime")
    in_year = (pickup >= F.lit(f"{year}-01-01").cast("timestamp_ntz")) & (pickup < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))
    per_zone = (unified_trips(spark, root).where(in_year)
                .groupBy("pickup_location_id", "service_type", F.quarter(pickup).alias("quarter"))
                .agg(F.count("*").alias("trips"), F.sum(F.col("total_amount").cast("decimal(20,6)")).alias("revenue")))
    borough = zones(spark, root).select(F.col("LocationID").cast("bigint").alias("pickup_location_id"), F.col("Borough").alias("borough"))
    per_borough = (lookup_join(per_zone, borough, "pickup_location_id", "left").groupBy("borough", "service_type")
                   .pivot("quarter", [1, 2, 3, 4]).agg(F.sum("trips").alias("trips"), money_sum("revenue").alias("revenue")))
    quarters = [F.struct(F.lit(f"{year}-{3 * q - 2:02d}-01").cast("date").alias("quarter_start"),
                         F.coalesce(f"{q}_trips", F.lit(0)).cast("bigint").alias("trips"),
                         F.coalesce(f"{q}_revenue", F.lit(0.0)).alias("revenue"),
                         (F.coalesce(f"{q - 1}_revenue", F.lit(0.0)) if q > 1 else F.lit(0.0)).alias("before"))
                for q in range(1, 5)]
    rows = per_borough.select("borough", "service_type", F.inline(F.array(*quarters)))
    growth = F.when(F.col("before") != 0, (F.col("revenue") - F.col("before")) / F.col("before"))
    return rows.select("quarter_start", "borough", "service_type", "trips", "revenue", growth.alias("growth"))


INDICATOR_PACE_TO_TARGET_SQL = f"""
WITH s AS (SELECT country_code, year, AVG(rate_pct) AS rate FROM ({STAGE_INDICATORS_SQL})
           WHERE indicator_code = 'NT_BF_EXBF' AND residence_type = '_T' AND wealth_quintile = '_T' GROUP BY 1, 2),
a AS (SELECT * FROM s UNION ALL SELECT NULL, year, AVG(rate) FROM s GROUP BY year),
r AS (SELECT country_code, COUNT(*) AS years_observed, MAX(year) AS latest_year, ROUND(arg_max(rate, year), 6) AS latest_rate,
             CASE WHEN COUNT(*) > 1 THEN ROUND(regr_slope(rate, year), 9) END AS annual_change FROM a GROUP BY 1)
SELECT *, CASE WHEN latest_rate >= 50 THEN 0 WHEN annual_change > 0 THEN (50 - latest_rate) / annual_change END AS years_to_target
FROM r
"""


def indicator_pace_to_target(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of the exclusive-breastfeeding rate, and the years left to the target.

    One row per country and one without a country for the world, whose rate is
    the mean over countries.
    """
    rates = (stage_indicators(spark, root)
             .where("indicator_code = 'NT_BF_EXBF' and residence_type = '_T' and wealth_quintile = '_T'")
             .groupBy("country_code", F.col("year").cast("bigint").alias("year")).agg(F.avg("rate_pct").alias("rate")))
    world = rates.groupBy("year").agg(F.avg("rate").alias("rate")).select(F.lit(None).cast("string").alias("country_code"), "year", "rate")
    paced = rates.unionByName(world).groupBy("country_code").agg(
        F.count("*").alias("years_observed"), F.max("year").alias("latest_year"),
        F.round(F.max_by("rate", "year"), 6).alias("latest_rate"),
        F.when(F.count("*") > 1, F.round(F.regr_slope("rate", "year"), 9)).alias("annual_change"))
    left = (F.when(F.col("latest_rate") >= TARGET_RATE, F.lit(0.0))
            .when(F.col("annual_change") > 0, (F.lit(TARGET_RATE) - F.col("latest_rate")) / F.col("annual_change")))
    return paced.withColumn("years_to_target", left)


TRIP_FACT_KEY = ["service_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "dropoff_location_id", "fare_amount"]
BUILD_TRIP_FACT_SQL = f"""
SELECT DISTINCT md5(concat_ws('-', service_type, COALESCE(CAST(pickup_datetime AS VARCHAR), ''),
                              COALESCE(CAST(dropoff_datetime AS VARCHAR), ''), COALESCE(CAST(pickup_location_id AS VARCHAR), ''),
                              COALESCE(CAST(dropoff_location_id AS VARCHAR), ''),
                              COALESCE(regexp_replace(CAST(fare_amount AS VARCHAR), '\\.0$', ''), ''))) AS trip_id,
       service_type, pickup_datetime, dropoff_datetime, pickup_location_id, p.Borough AS pickup_borough, p.Zone AS pickup_zone,
       dropoff_location_id, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, fare_amount
FROM ({UNIFY_TRIPS_SQL}) LEFT JOIN taxi_zones p ON p.LocationID = pickup_location_id
LEFT JOIN taxi_zones d ON d.LocationID = dropoff_location_id
"""


def build_trip_fact(spark: SparkSession, root: str) -> DataFrame:
    """Store the trip fact mart: one row per trip key, with both zones and the payment name.

    A trip delivered again appears once.  The stored table is checked: the job
    fails when an id is missing or repeated.
    """
    one = latest_per_key(unified_trips(spark, root), TRIP_FACT_KEY, [F.col("total_amount"), F.col("payment_type")],
                         ["total_amount", "payment_type"])
    fact = one.withColumn("trip_id", row_fingerprint(one.schema, TRIP_FACT_KEY, "-"))
    for end in ("pickup", "dropoff"):
        zone = zones(spark, root).select(F.col("LocationID").cast("bigint").alias(f"{end}_location_id"),
                                         F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone"))
        fact = lookup_join(fact, zone, f"{end}_location_id", "left")
    names = payments(spark, root).select(F.col("payment_type_id").cast("bigint").alias("payment_type"), "payment_type_name")
    fact = lookup_join(fact, names, "payment_type", "left").select(
        "trip_id", "service_type", "pickup_datetime", "dropoff_datetime", "pickup_location_id", "pickup_borough", "pickup_zone",
        "dropoff_location_id", "dropoff_borough", "dropoff_zone", "fare_amount", "total_amount", "payment_type_name")
    stored = replace_table(fact, run_folder(spark, "build_trip_fact") + "/trips")
    if check_not_null(stored, "trip_id").limit(1).count() or check_unique(stored, "trip_id").limit(1).count():
        raise ValueError("trip_id is missing or repeated in the stored fact table")
    return stored


HOURLY_DEMAND_CHANGE_SQL = """
WITH spine AS (SELECT d AS date_hour FROM range(TIMESTAMP '2024-03-01', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) r(d)),
c AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS date_hour, COUNT(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT s.date_hour, COALESCE(c.trips, 0) AS trips, COALESCE(b.trips, 0) AS trips_week_before,
       COALESCE(c.trips, 0) - COALESCE(b.trips, 0) AS change
FROM spine s LEFT JOIN c ON c.date_hour = s.date_hour LEFT JOIN c b ON b.date_hour = s.date_hour - INTERVAL 7 DAY
"""


def hourly_demand_change(spark: SparkSession, root: str, start: str = "2024-03-01",
                         end: str = "2024-04-01") -> DataFrame:
    """Yellow pickups of each hour in ``[start, end)`` against the same hour a week before.

    Hours without trips count zero, so quiet hours show in the report too.
    """
    spine = date_spine(spark, "hour", dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    pickup = F.col("tpep_pickup_datetime")
    hour = F.concat(F.substring(pickup.cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    counts = (yellow(spark, root, ["tpep_pickup_datetime"])
              .where((pickup >= shift_periods("week", -1, ntz(start))) & (pickup < ntz(end)))
              .groupBy(hour.alias("date_hour")).agg(F.count(F.lit(1)).alias("trips")))
    before = counts.select(shift_periods("week", 1, "date_hour").alias("date_hour"),
                           F.col("trips").alias("trips_week_before"))
    filled = spine.join(counts, "date_hour", "left").join(before, "date_hour", "left").na.fill(0)
    return filled.withColumn("change", F.col("trips") - F.col("trips_week_before"))


INDICATOR_EQUITY_GAPS_SQL = f"""
WITH rates AS (SELECT country_code, indicator_code, year,
    AVG(rate_pct) FILTER (WHERE residence_type = 'U' AND wealth_quintile = '_T') AS urban,
    AVG(rate_pct) FILTER (WHERE residence_type = 'R' AND wealth_quintile = '_T') AS rural,
    AVG(rate_pct) FILTER (WHERE residence_type = '_T' AND wealth_quintile = 'Q1') AS poorest,
    AVG(rate_pct) FILTER (WHERE residence_type = '_T' AND wealth_quintile = 'Q5') AS richest
  FROM ({STAGE_INDICATORS_SQL}) GROUP BY 1, 2, 3),
r AS (SELECT * FROM rates WHERE urban IS NOT NULL AND rural IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) = 1),
w AS (SELECT * FROM rates WHERE poorest IS NOT NULL AND richest IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code ORDER BY year DESC) = 1)
SELECT a.country_code, a.indicator_code, r.year AS residence_year, round(r.urban, 6) AS urban_rate, round(r.rural, 6) AS rural_rate,
       round(r.urban - r.rural, 6) AS residence_gap, w.year AS wealth_year, round(w.poorest, 6) AS poorest_rate,
       round(w.richest, 6) AS richest_rate, round(w.richest - w.poorest, 6) AS wealth_gap
FROM (SELECT DISTINCT country_code, indicator_code FROM rates) a
LEFT JOIN r ON r.country_code = a.country_code AND r.indicator_code = a.indicator_code
LEFT JOIN w ON w.country_code = a.country_code AND w.indicator_code = a.indicator_code
"""


def indicator_equity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gap between town and countryside, and between the richest and the poorest, per country and indicator.

    Each gap comes from the latest year in which both of its groups have a
    rate; a country without such a year keeps its row.
    """
    def rate(residence: str, wealth: str) -> F.Column:
        return F.avg(F.when((F.col("residence_type") == residence) & (F.col("wealth_quintile") == wealth), F.col("rate_pct")))
    rates = stage_indicators(spark, root).groupBy("country_code", "indicator_code", F.col("year").cast("long").alias("year")).agg(
        rate("U", "_T").alias("urban"), rate("R", "_T").alias("rural"), rate("_T", "Q1").alias("poorest"), rate("_T", "Q5").alias("richest"))

    def latest(low: str, high: str) -> F.Column:
        both = F.col(low).isNotNull() & F.col(high).isNotNull()
        return F.max(F.when(both, F.struct("year", F.col(low).alias("low"), F.col(high).alias("high"))))
    found = rates.groupBy("country_code", "indicator_code").agg(latest("rural", "urban").alias("r"), latest("poorest", "richest").alias("w"))

    def rounded(value: F.Column, name: str) -> F.Column:
        return F.round(value, 6).alias(name)
    return found.select(
        "country_code", "indicator_code", F.col("r.year").alias("residence_year"), rounded(F.col("r.high"), "urban_rate"),
        rounded(F.col("r.low"), "rural_rate"), rounded(F.col("r.high") - F.col("r.low"), "residence_gap"),
        F.col("w.year").alias("wealth_year"), rounded(F.col("w.low"), "poorest_rate"), rounded(F.col("w.high"), "richest_rate"),
        rounded(F.col("w.high") - F.col("w.low"), "wealth_gap"))


# Trips in a group whose median is trusted.
MIN_LIKE_TRIPS = 5


def estimate_trip_fares(spark: SparkSession, root: str, learn_until: str = "2024-10", estimate_from: str = "2024-11",
                        estimate_until: str = "2024-12") -> DataFrame:
    """What each trip of the later files should cost, by the trips of the earlier ones.

    The estimate is the median fare of trips with the same rate code and about
    the same distance and duration; without enough of them, of trips with about
    the same distance, and then of all trips.  No amount of the estimated trip
    is looked at.
    """
    trips = yellow(spark, root)
    month = file_month("source_file")
    minutes = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 60
    # Classes grow with the distance and the duration, as the fares of a class then differ by about the same share.
    classed = trips.withColumn("_rate", F.coalesce("RatecodeID", F.lit(0))).withColumn(
        "_distance", F.round(F.log1p(F.greatest(F.coalesce("trip_distance", F.lit(0.0)), F.lit(0.0))) * 12)).withColumn(
        "_duration", F.round(F.log1p(F.greatest(F.coalesce(minutes, F.lit(0.0)), F.lit(0.0))) * 4))
    known = classed.where((month >= "2024-01") & (month <= learn_until) & (F.col("fare_amount") > 0))
    overall = known.agg(F.percentile_approx("fare_amount", 0.5)).first()[0] or 0.0
    result = classed.where(month.between(estimate_from, estimate_until))
    levels = [["_rate", "_distance", "_duration"], ["_rate", "_distance"], ["_distance"]]
    for i, keys in enumerate(levels):
        medians = (known.groupBy(*keys).agg(F.count("*").alias("_n"), F.percentile_approx("fare_amount", 0.5).alias(f"_fare{i}"))
                   .where(F.col("_n") >= MIN_LIKE_TRIPS).drop("_n"))
        result = lookup_join(result, medians, keys, "left")
    return result.select("source_file", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                         "trip_distance", "RatecodeID", "fare_amount",
                         F.coalesce(*(f"_fare{i}" for i in range(len(levels))), F.lit(overall)).alias("expected_fare"))
