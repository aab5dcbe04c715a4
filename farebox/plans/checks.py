"""The declared data checks of the trip tables and their summary report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import file_month, ntz, round_decimal
from farebox.operators import quality as Q
from farebox.operators.relational import lookup_join
from farebox.plans.common import fhv, green, text_id, yellow, zones
from farebox.plans.trips import staged_fhv
from farebox.session import cut_lineage

# Parts that should add up to a yellow trip's total.
TOTAL_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
               "congestion_surcharge"]
PARTS_SUM_SQL = " + ".join(TOTAL_PARTS)

# Yellow payment codes the data dictionary documents, and green codes that must not occur.
ACCEPTED_PAYMENT_CODES = [1, 2, 3, 4, 5, 6]
VOIDED_PAYMENT_CODES = [5, 6]
# Key of a trip used by the uniqueness check.
TRIP_KEY_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "fare_amount"]
RECENCY_NOW = "2025-01-05 00:00:00"


def _parts_sum():
    return F.expr(PARTS_SUM_SQL)


CHECK_PASSENGER_COUNT_NOT_NULL_SQL = """
SELECT source_file, VendorID, tpep_pickup_datetime, PULocationID FROM yellow_trips WHERE passenger_count IS NULL
"""


def check_passenger_count_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips without a passenger count (the meter details are missing)."""
    rows = Q.check_not_null(yellow(spark, root, ["source_file", "VendorID", "tpep_pickup_datetime",
                                                 "PULocationID", "passenger_count"]), "passenger_count")
    return rows.select("source_file", "VendorID", "tpep_pickup_datetime", "PULocationID")


CHECK_ZONE_NAME_UNIQUE_SQL = "SELECT Zone, COUNT(*) AS n FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY Zone HAVING COUNT(*) > 1"


def check_zone_name_unique(spark: SparkSession, root: str) -> DataFrame:
    """Zone names used by more than one zone id, with their count; names are not keys."""
    return Q.check_unique(zones(spark, root), "Zone")


CHECK_PAYMENT_TYPE_ACCEPTED_SQL = """
SELECT payment_type, COUNT(*) AS n FROM yellow_trips
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type
"""


def check_payment_type_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Yellow payment codes outside the documented set 1-6, with how many trips carry each."""
    return Q.check_accepted_values(yellow(spark, root, ["payment_type"]), "payment_type", ACCEPTED_PAYMENT_CODES)


CHECK_FARE_NON_NEGATIVE_SQL = """
SELECT source_file, tpep_pickup_datetime, PULocationID, fare_amount, total_amount FROM yellow_trips WHERE fare_amount < 0
"""


def check_fare_non_negative(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips with a negative fare, such as refunds."""
    cols = ["source_file", "tpep_pickup_datetime", "PULocationID", "fare_amount", "total_amount"]
    return Q.check_sign(yellow(spark, root, cols), "fare_amount", strict=False)


CHECK_NEGATIVE_TOTAL_SCALAR_SQL = """
SELECT actual, expected FROM (SELECT COUNT(*) FILTER (WHERE total_amount < 0) AS actual, CAST(0 AS BIGINT) AS expected
FROM yellow_trips) WHERE actual IS DISTINCT FROM expected
"""


def check_negative_total_scalar(spark: SparkSession, root: str) -> DataFrame:
    """One row (actual, expected) when the number of negative-total trips is not zero."""
    value = yellow(spark, root, ["total_amount"]).agg(F.count_if(F.col("total_amount") < 0).alias("actual"))
    return Q.check_scalar(value, 0)


CHECK_DISTANCE_RANGE_SQL = """
SELECT source_file, tpep_pickup_datetime, trip_distance FROM yellow_trips WHERE trip_distance < 0 OR trip_distance > 100
"""


def check_distance_range(spark: SparkSession, root: str, min_value: float = 0, max_value: float = 100) -> DataFrame:
    """Yellow trips whose distance lies outside 0 to 100 miles, bounds included."""
    t = yellow(spark, root, ["source_file", "tpep_pickup_datetime", "trip_distance"])
    return Q.check_accepted_range(t, "trip_distance", min_value, max_value, inclusive=True)


CHECK_PICKUP_ZONE_AT_LEAST_ONE_SQL = """
SELECT source_file, COUNT(*) AS rows FROM fhv_trips GROUP BY source_file HAVING COUNT(PUlocationID) = 0
"""


def check_pickup_zone_at_least_one(spark: SparkSession, root: str) -> DataFrame:
    """For-hire files in which no trip has a pickup zone, with the file's row count."""
    return Q.check_at_least_one(fhv(spark, root, ["source_file", "PUlocationID"]), "PUlocationID", ["source_file"])


CHECK_BASE_CARDINALITY_EQUALITY_SQL = """
WITH a AS (SELECT dispatching_base_num AS value, COUNT(*) AS n FROM fhv_trips GROUP BY 1),
     b AS (SELECT Affiliated_base_number AS value, COUNT(*) AS n FROM fhv_trips GROUP BY 1)
SELECT 'a' AS side, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def check_base_cardinality_equality(spark: SparkSession, root: str) -> DataFrame:
    """Bases whose count as dispatching base differs from their count as affiliated base."""
    t = fhv(spark, root, ["dispatching_base_num", "Affiliated_base_number"])
    return Q.check_cardinality_equality(t, "dispatching_base_num", t, "Affiliated_base_number")


CHECK_STAGED_FHV_ROWCOUNT_SQL = """
WITH a AS (SELECT source_file, COUNT(*) AS a_rows FROM fhv_trips GROUP BY 1),
     b AS (SELECT source_file, COUNT(*) AS b_rows FROM fhv_trips WHERE dispatching_base_num IS NOT NULL GROUP BY 1)
SELECT a.source_file, a_rows, b_rows, abs(a_rows - b_rows) AS diff FROM a JOIN b USING (source_file)
WHERE a_rows <> b_rows
"""


def check_staged_fhv_rowcount(spark: SparkSession, root: str) -> DataFrame:
    """Files whose staged for-hire row count differs from the raw count, with both counts."""
    raw = fhv(spark, root)
    return Q.check_equal_rowcount(raw, staged_fhv(raw, keep_source=True), ["source_file"])


CHECK_GREEN_FEWER_THAN_YELLOW_SQL = """
WITH g AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, COUNT(*) AS green_rows FROM green_trips GROUP BY 1),
     y AS (SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) AS file_month, COUNT(*) AS yellow_rows FROM yellow_trips GROUP BY 1)
SELECT file_month, green_rows, yellow_rows,
       CASE WHEN green_rows = yellow_rows THEN 1 ELSE green_rows - yellow_rows END AS delta
FROM g JOIN y USING (file_month) WHERE green_rows >= yellow_rows
"""


def check_green_fewer_than_yellow(spark: SparkSession, root: str) -> DataFrame:
    """File months in which green trips are not strictly fewer than yellow trips."""
    g = green(spark, root, ["source_file"]).select(file_month("source_file").alias("file_month"))
    y = yellow(spark, root, ["source_file"]).select(file_month("source_file").alias("file_month"))
    out = Q.check_fewer_rows_than(g, y, ["file_month"])
    return out.select("file_month", F.col("a_rows").alias("green_rows"), F.col("b_rows").alias("yellow_rows"),
                      "delta")


CHECK_PICKUP_ZONES_EQUAL_LOOKUP_SQL = """
WITH a AS (SELECT DISTINCT PULocationID AS location_id FROM yellow_trips),
     b AS (SELECT DISTINCT CAST(LocationID AS BIGINT) AS location_id FROM taxi_zones)
SELECT 'a_minus_b' AS which, location_id FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL SELECT 'b_minus_a', location_id FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""


def check_pickup_zones_equal_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Pickup zone ids missing from the zone lookup, and lookup ids never used as pickup."""
    a = yellow(spark, root, ["PULocationID"]).select(F.col("PULocationID").alias("location_id")).distinct()
    b = zones(spark, root).select(F.col("LocationID").alias("location_id"))
    return Q.check_equality(a, b, ["location_id"])


CHECK_TOTAL_MATCHES_PARTS_SQL = f"""
SELECT source_file, tpep_pickup_datetime, total_amount, CAST(ROUND(CAST({PARTS_SUM_SQL} AS DECIMAL(38,12)), 2) AS DOUBLE) AS parts_sum
FROM yellow_trips WHERE NOT (abs(total_amount - ({PARTS_SUM_SQL})) <= 0.01)
"""


def check_total_matches_parts(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips whose total differs from the sum of its charges by more than a cent."""
    t = yellow(spark, root, ["source_file", "tpep_pickup_datetime", "total_amount", *TOTAL_PARTS])
    bad = Q.check_expression(t, F.abs(F.col("total_amount") - _parts_sum()) <= 0.01)
    return bad.select("source_file", "tpep_pickup_datetime", "total_amount",
                      round_decimal(_parts_sum(), 2).alias("parts_sum"))


CHECK_NO_VOIDED_PAYMENTS_SQL = "SELECT DISTINCT payment_type FROM green_trips WHERE payment_type IN (5, 6)"


def check_no_voided_payments(spark: SparkSession, root: str) -> DataFrame:
    """Voided payment codes (5, 6) that occur in green trips."""
    return Q.check_not_accepted_values(green(spark, root, ["payment_type"]), "payment_type", VOIDED_PAYMENT_CODES)


CHECK_VENDOR_NOT_CONSTANT_SQL = """
SELECT source_file, MIN(VendorID) AS VendorID FROM yellow_trips GROUP BY source_file
HAVING COUNT(DISTINCT VendorID) = 1
"""


def check_vendor_not_constant(spark: SparkSession, root: str) -> DataFrame:
    """Yellow files whose vendor column holds a single value."""
    return Q.check_not_constant(yellow(spark, root, ["source_file", "VendorID"]), "VendorID", ["source_file"])


CHECK_AFFILIATED_BASE_NOT_BLANK_SQL = """
SELECT source_file, pickup_datetime, Affiliated_base_number FROM fhv_trips WHERE trim(Affiliated_base_number, ' ') = ''
"""


def check_affiliated_base_not_blank(spark: SparkSession, root: str) -> DataFrame:
    """For-hire trips whose affiliated base is blank once spaces are trimmed."""
    t = fhv(spark, root, ["source_file", "pickup_datetime", "Affiliated_base_number"])
    return Q.check_not_empty_string(t, "Affiliated_base_number")


CHECK_PASSENGER_NOT_NULL_SHARE_SQL = """
SELECT source_file, COUNT(passenger_count) / COUNT(*) AS share FROM yellow_trips GROUP BY source_file
HAVING COUNT(passenger_count) / COUNT(*) < 0.98 OR COUNT(passenger_count) / COUNT(*) > 1
"""


def check_passenger_not_null_share(spark: SparkSession, root: str, at_least: float = 0.98) -> DataFrame:
    """Yellow files where fewer than 98 percent of trips carry a passenger count."""
    return Q.check_not_null_proportion(yellow(spark, root, ["source_file", "passenger_count"]), "passenger_count",
                                       at_least, 1.0, ["source_file"])


CHECK_PICKUP_RECENCY_SQL = """
SELECT source_file, MAX(tpep_pickup_datetime) AS newest FROM yellow_trips GROUP BY source_file
HAVING MAX(tpep_pickup_datetime) < TIMESTAMP '2025-01-05 00:00:00' - INTERVAL 30 DAY
"""


def check_pickup_recency(spark: SparkSession, root: str, now: str = RECENCY_NOW, days: int = 30) -> DataFrame:
    """Yellow files whose newest pickup is more than 30 days before a fixed now."""
    t = yellow(spark, root, ["source_file", "tpep_pickup_datetime"])
    return Q.check_recency(t, "tpep_pickup_datetime", ntz(now), "day", days, ["source_file"])


CHECK_DROPOFF_ZONE_EXISTS_SQL = """
SELECT TRY_CAST(g.DOLocationID AS BIGINT) AS key_value FROM green_trips g
WHERE g.PULocationID NOT IN ('264', '265') AND TRY_CAST(g.DOLocationID AS BIGINT) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = TRY_CAST(g.DOLocationID AS BIGINT))
"""


def check_dropoff_zone_exists(spark: SparkSession, root: str) -> DataFrame:
    """Green drop-off zone ids with no zone in the lookup (unknown pickup zones ignored)."""
    g = green(spark, root, ["PULocationID", "DOLocationID"])
    return Q.check_relationships(g, text_id("DOLocationID"), zones(spark, root), "LocationID",
                                 from_condition=~F.col("PULocationID").isin("264", "265"))


CHECK_FILE_MONTHS_SEQUENTIAL_SQL = """
WITH m AS (SELECT DISTINCT CAST(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) || '-01' AS DATE) AS file_month FROM fhv_trips),
p AS (SELECT file_month, lag(file_month) OVER (ORDER BY file_month) AS previous FROM m)
SELECT file_month, previous FROM p WHERE previous IS NOT NULL AND file_month <> CAST(previous + INTERVAL 1 MONTH AS DATE)
"""


def loaded_months(df: DataFrame) -> DataFrame:
    """Distinct first-of-month dates of the loaded files."""
    month = F.to_date(F.concat(file_month("source_file"), F.lit("-01")))
    return df.select(month.alias("file_month")).distinct()


def check_file_months_sequential(spark: SparkSession, root: str) -> DataFrame:
    """Loaded for-hire file months that do not follow the previous month."""
    return Q.check_sequential_values(loaded_months(fhv(spark, root, ["source_file"])), "file_month", 1, "month")


CHECK_TRIP_KEY_UNIQUE_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, fare_amount, COUNT(*) AS n
FROM yellow_trips GROUP BY ALL HAVING COUNT(*) > 1
"""


def check_trip_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trip keys (times, zones, fare) that occur more than once, with their count."""
    return Q.check_unique_combination(yellow(spark, root, TRIP_KEY_COLUMNS), TRIP_KEY_COLUMNS)


# Checks whose failures block a load; the others only warn.
ERROR_CHECKS = {"check_fare_non_negative", "check_trip_key_unique", "check_dropoff_zone_exists"}


def trip_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per declared trip check: failure count and pass, warn or error.

    Each table is read once: one aggregate per monthly file (and payment code)
    computes every row-level count together with the statistics the grouped
    checks need.  These few rows are stored, and the totals are summed from
    them.  Only the trip-key check reads the yellow trips again.
    The green pass carries the zone lookup (broadcast) for the drop-off
    relationship and the set of voided codes seen (at most the two codes).
    Every count is a distributed aggregate; nothing is collected.
    """
    y = yellow(spark, root)
    fare_neg = F.col("fare_amount") < 0
    parts_bad = ~(F.abs(F.col("total_amount") - _parts_sum()) <= 0.01)
    per_code = cut_lineage(y.groupBy("source_file", "payment_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("passenger_count").alias("passengers"),
        F.count_if(F.col("passenger_count").isNull()).alias("passenger_null"),
        F.count_if(fare_neg).alias("fare_negative"),
        F.count_if(F.col("total_amount") < 0).alias("total_negative"),
        F.count_if((F.col("trip_distance") < 0) | (F.col("trip_distance") > 100)).alias("distance_out"),
        F.count_if(parts_bad).alias("parts_bad"),
        F.min("VendorID").alias("vendor_lo"), F.max("VendorID").alias("vendor_hi"),
        F.max("tpep_pickup_datetime").alias("newest"),
    ))
    extremes = {"vendor_lo": F.min, "vendor_hi": F.max, "newest": F.max}
    per_file = per_code.groupBy("source_file").agg(
        *(extremes.get(c, F.sum)(c).alias(c) for c in per_code.columns if c not in ("source_file", "payment_type")))
    recency_limit = F.timestamp_add("DAY", F.lit(-30), ntz(RECENCY_NOW))
    share = F.col("passengers") / F.col("rows")
    yellow_totals = per_file.agg(
        F.sum("passenger_null").alias("check_passenger_count_not_null"),
        F.sum("fare_negative").alias("check_fare_non_negative"),
        F.when(F.sum("total_negative") != 0, 1).otherwise(0).alias("check_negative_total_scalar"),
        F.sum("distance_out").alias("check_distance_range"),
        F.sum("parts_bad").alias("check_total_matches_parts"),
        F.count_if(F.col("vendor_lo") == F.col("vendor_hi")).alias("check_vendor_not_constant"),
        F.count_if((share < 0.98) | (share > 1)).alias("check_passenger_not_null_share"),
        F.count_if(F.col("newest") < recency_limit).alias("check_pickup_recency"),
    )
    yellow_months = per_file.groupBy(file_month("source_file").alias("file_month")).agg(
        F.sum("rows").alias("yellow_rows"))
    payment_bad = Q.check_accepted_values(per_code, "payment_type", ACCEPTED_PAYMENT_CODES).agg(
        F.count(F.lit(1)).alias("check_payment_type_accepted"))
    key_dupes = check_trip_key_unique(spark, root).agg(F.count(F.lit(1)).alias("check_trip_key_unique"))

    # Green: one pass per file for the row counts, voided codes and orphan drop-off zones.
    g = green(spark, root, ["source_file", "payment_type", "PULocationID", "DOLocationID"])
    zone_ids = zones(spark, root).select(F.col("LocationID").alias("_zone")).distinct()
    g = lookup_join(g.withColumn("_do", text_id("DOLocationID")), zone_ids, F.col("_do") == F.col("_zone"), "left")
    orphan = (~F.col("PULocationID").isin("264", "265") & F.col("_do").isNotNull() & F.col("_zone").isNull())
    green_files = cut_lineage(g.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("green_rows"),
        F.collect_set(F.when(F.col("payment_type").isin(VOIDED_PAYMENT_CODES), F.col("payment_type"))).alias("voided"),
        F.count_if(orphan).alias("orphans")))
    green_months = green_files.groupBy(file_month("source_file").alias("file_month")).agg(
        F.sum("green_rows").alias("green_rows"))
    months = green_months.join(yellow_months, "file_month", "inner")
    fewer = months.agg(F.coalesce(F.sum(
        F.when(F.col("green_rows") == F.col("yellow_rows"), 1)
        .when(F.col("green_rows") > F.col("yellow_rows"), F.col("green_rows") - F.col("yellow_rows"))
        .otherwise(0)), F.lit(0)).alias("check_green_fewer_than_yellow"))
    green_totals = green_files.agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("voided")))).alias("check_no_voided_payments"),
        F.sum("orphans").alias("check_dropoff_zone_exists"))

    f = fhv(spark, root, ["source_file", "PUlocationID", "dispatching_base_num", "Affiliated_base_number"])
    fhv_files = cut_lineage(f.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count("PUlocationID").alias("zones"),
        F.count("dispatching_base_num").alias("staged"),
        F.count_if(F.trim(F.col("Affiliated_base_number")) == "").alias("blank_affiliated")))
    fhv_totals = fhv_files.agg(
        F.count_if(F.col("zones") == 0).alias("check_pickup_zone_at_least_one"),
        # A file of which nothing was staged has no staged count to compare with.
        F.sum(F.when(F.col("staged") > 0, F.abs(F.col("rows") - F.col("staged")))).alias("check_staged_fhv_rowcount"),
        F.sum("blank_affiliated").alias("check_affiliated_base_not_blank"))
    months_seq = Q.check_sequential_values(
        fhv_files.select(F.to_date(F.concat(file_month("source_file"), F.lit("-01"))).alias("file_month")).distinct(),
        "file_month", 1, "month").agg(F.count(F.lit(1)).alias("check_file_months_sequential"))

    parts = [yellow_totals, payment_bad, key_dupes, fewer, green_totals, fhv_totals, months_seq]
    # Each part is one aggregate row; their counts are stacked, not joined.
    long = Q.long_failures(parts[0])
    for p in parts[1:]:
        long = long.unionByName(Q.long_failures(p))
    long = long.select("check_name", F.coalesce(F.col("failures"), F.lit(0)).alias("failures"))
    return Q.check_report(long, ERROR_CHECKS)


def _count_sql(name: str, sql: str, measure: str = "COUNT(*)") -> str:
    return f"SELECT '{name}' AS check_name, CAST(COALESCE({measure}, 0) AS BIGINT) AS failures FROM ({sql})"


TRIP_QUALITY_REPORT_SQL = "SELECT check_name, failures, CASE WHEN failures > 0 AND check_name IN (" + \
    ", ".join(f"'{n}'" for n in sorted(ERROR_CHECKS)) + \
    ") THEN 'error' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM (\n" + "\nUNION ALL\n".join([
        _count_sql("check_passenger_count_not_null", CHECK_PASSENGER_COUNT_NOT_NULL_SQL),
        _count_sql("check_payment_type_accepted", CHECK_PAYMENT_TYPE_ACCEPTED_SQL),
        _count_sql("check_fare_non_negative", CHECK_FARE_NON_NEGATIVE_SQL),
        _count_sql("check_negative_total_scalar", CHECK_NEGATIVE_TOTAL_SCALAR_SQL),
        _count_sql("check_distance_range", CHECK_DISTANCE_RANGE_SQL),
        _count_sql("check_pickup_zone_at_least_one", CHECK_PICKUP_ZONE_AT_LEAST_ONE_SQL),
        _count_sql("check_staged_fhv_rowcount", CHECK_STAGED_FHV_ROWCOUNT_SQL, "SUM(diff)"),
        _count_sql("check_green_fewer_than_yellow", CHECK_GREEN_FEWER_THAN_YELLOW_SQL, "SUM(delta)"),
        _count_sql("check_total_matches_parts", CHECK_TOTAL_MATCHES_PARTS_SQL),
        _count_sql("check_no_voided_payments", CHECK_NO_VOIDED_PAYMENTS_SQL),
        _count_sql("check_vendor_not_constant", CHECK_VENDOR_NOT_CONSTANT_SQL),
        _count_sql("check_affiliated_base_not_blank", CHECK_AFFILIATED_BASE_NOT_BLANK_SQL),
        _count_sql("check_passenger_not_null_share", CHECK_PASSENGER_NOT_NULL_SHARE_SQL),
        _count_sql("check_pickup_recency", CHECK_PICKUP_RECENCY_SQL),
        _count_sql("check_dropoff_zone_exists", CHECK_DROPOFF_ZONE_EXISTS_SQL),
        _count_sql("check_file_months_sequential", CHECK_FILE_MONTHS_SEQUENTIAL_SQL),
        _count_sql("check_trip_key_unique", CHECK_TRIP_KEY_UNIQUE_SQL),
    ]) + "\n)"
