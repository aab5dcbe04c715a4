"""Loading trip files into permanent tables.

The monthly merge stamps each row with a load fingerprint and the file name
and inserts only rows whose fingerprint the table lacks, so reruns add
nothing.  Permanent trip tables are catalog tables bucketed by fingerprint,
so a merge reads the table's fingerprints without a shuffle and only appends
files.  A backfill gives the result of merging months one at a time in order,
computed in one job.  Other loaders append, replace a dimension, convert CSV
to Parquet, or lay a table out by drop-off date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import file_month, row_fingerprint
from farebox.operators.incremental import merge_insert_new_bucketed
from farebox.operators.tables import (
    append_table, create_if_absent, path_exists, replace_table, truncate_insert, write_date_partitioned,
    write_repartitioned,
)
from farebox.plans.common import fhv, green, yellow
from farebox.schemas import GREEN_COLUMNS, GREEN_FINGERPRINT, YELLOW_COLUMNS, YELLOW_FINGERPRINT
from farebox.session import run_folder
from farebox.sources.files import external_table, list_files, load_lookup, scan_csv_typed, scan_periods
from farebox.sources.tables import read_table


def declared(df: DataFrame, columns: list[tuple[str, str]], keep: list[str] = ()) -> DataFrame:
    """Cast a file's columns to their declared types, in declared order."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns], *keep)


def stamp(df: DataFrame, fingerprint: list[str], filename) -> DataFrame:
    """Prepend ``unique_row_id`` (load fingerprint) and ``filename``."""
    uid = row_fingerprint(df.schema, fingerprint).alias("unique_row_id")
    fname = (F.lit(filename) if isinstance(filename, str) else filename).alias("filename")
    return df.select(uid, fname, *df.columns)


# Hash buckets of the permanent trip tables, by load fingerprint.
TRIP_TABLE_BUCKETS = 64


def tasks_per_bucket(spark: SparkSession, buckets: int) -> int:
    """Write tasks for each bucket, so that a load uses about the session's shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets)


def run_table(spark: SparkSession, job: str) -> tuple[str, str]:
    """A catalog table name and its folder, new for each run of ``job``."""
    folder = run_folder(spark, job)
    return f"{job}_{folder.rsplit('-', 1)[1]}", folder


def load_month_merge(spark: SparkSession, rows: DataFrame, columns: list[tuple[str, str]],
                     fingerprint: list[str], file_name: str, table: str, location: str,
                     buckets: int = TRIP_TABLE_BUCKETS) -> DataFrame:
    """Merge one monthly file into the permanent ``table``; returns the table.

    The table is bucketed by fingerprint, so each monthly merge shuffles
    only the month's rows, never the table.  ``buckets`` sizes a new table.
    """
    staged = stamp(declared(rows, columns), fingerprint, file_name)
    return merge_insert_new_bucketed(spark, table, staged, "unique_row_id", location, buckets,
                                     tasks_per_bucket(spark, buckets))


def load_yellow_month_merge(spark: SparkSession, root: str,
                            file_name: str = "yellow_tripdata_2024-03.parquet",
                            table: str | None = None, buckets: int = TRIP_TABLE_BUCKETS) -> DataFrame:
    """Load one monthly yellow file into a permanent table, insert-only.

    ``table`` names a permanent table that may hold earlier months; without it
    the run gets a table of its own.
    """
    rows = yellow(spark, root).where(F.col("source_file") == file_name)
    new_table, folder = run_table(spark, "yellow_tripdata")
    return load_month_merge(spark, rows, YELLOW_COLUMNS, YELLOW_FINGERPRINT, file_name, table or new_table,
                            f"{folder}/table", buckets)


def load_green_month_merge(spark: SparkSession, root: str,
                           file_name: str = "green_tripdata_2024-10.csv",
                           table: str | None = None, buckets: int = TRIP_TABLE_BUCKETS) -> DataFrame:
    """Load one monthly green file into a permanent text-typed table, insert-only.

    ``table`` names a permanent table that may hold earlier months; without it
    the run gets a table of its own.
    """
    rows = green(spark, root).where(F.col("source_file") == file_name)
    new_table, folder = run_table(spark, "green_tripdata")
    return load_month_merge(spark, rows, GREEN_COLUMNS, GREEN_FINGERPRINT, file_name, table or new_table,
                            f"{folder}/table", buckets)


def backfill_months(spark: SparkSession, rows: DataFrame, columns: list[tuple[str, str]],
                    fingerprint: list[str], table: str, location: str) -> DataFrame:
    """Backfill monthly files (``source_file`` per row) into ``table`` in month order.

    Equal to merging the months one at a time: a row is kept when no
    earlier month holds its fingerprint, and the insert-only merge then
    skips fingerprints the table already has.
    """
    typed = declared(rows, columns, keep=["source_file"])
    staged = stamp(typed, fingerprint, F.col("source_file")).drop("source_file") \
        .withColumn("_month", file_month("filename"))
    return merge_insert_new_bucketed(spark, table, staged, "unique_row_id", location, TRIP_TABLE_BUCKETS,
                                     tasks_per_bucket(spark, TRIP_TABLE_BUCKETS), period="_month")


def backfill_yellow_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Backfill the twelve monthly yellow files of a year into an empty table."""
    # A prefix of the name is a filter that the scan applies to its row groups.
    rows = yellow(spark, root).where(F.col("source_file").startswith(f"yellow_tripdata_{year:04d}-"))
    table, folder = run_table(spark, "yellow_tripdata_backfill")
    out = backfill_months(spark, rows, YELLOW_COLUMNS, YELLOW_FINGERPRINT, table, f"{folder}/table")
    return out.select("unique_row_id", "filename", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "total_amount",
                      "payment_type")


def ingest_yellow_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Append yellow rows, cast to their declared types, to a new table.

    Nothing is filtered, repaired or deduplicated and no index column is
    added; a second load would double every row.
    """
    table = run_folder(spark, "ingest_yellow_to_table") + "/yellow_taxi_data"
    return append_table(declared(yellow(spark, root), YELLOW_COLUMNS), table)


def load_fhv_year(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Append every present monthly for-hire file of a year to one table.

    Missing months are simply absent.  Returns the rows loaded per file,
    counted from the stored table.
    """
    rows = fhv(spark, root).where(F.col("source_file").startswith(f"fhv_tripdata_{year:04d}-"))
    table = run_folder(spark, "load_fhv_year") + "/fhv_tripdata"
    stored = append_table(rows, table)
    return stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))


def load_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Replace the zone dimension table; literal ``NA`` text stays text."""
    z = load_lookup(read_table(spark, root, "taxi_zones"), "LocationID", "int").select(
        F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"), "service_zone")
    return replace_table(z, run_folder(spark, "load_zone_lookup") + "/zones")


def partitioned_trips(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Yellow trips stored by drop-off date, clustered by vendor inside."""
    return write_date_partitioned(yellow(spark, root), table, "tpep_dropoff_datetime", ["VendorID"],
                                  "dropoff_date", tiebreak=["tpep_pickup_datetime"])


def build_partitioned_trips(spark: SparkSession, root: str) -> DataFrame:
    """Build the drop-off-date partitioned trip table and return it."""
    table = run_folder(spark, "build_partitioned_trips") + "/yellow_partitioned"
    out = partitioned_trips(spark, root, table)
    return out.select("dropoff_date", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
                      "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "total_amount", "source_file")


def vendors_between(table: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct vendors with a drop-off date in ``[first, last]``.

    The filter names the partition column, so only those folders are read.
    """
    d = F.col("dropoff_date")
    return (table.where((d >= F.lit(first).cast("date")) & (d <= F.lit(last).cast("date")))
            .select("VendorID").distinct())


def vendors_in_dropoff_range(spark: SparkSession, root: str, first: str = "2024-03-01",
                             last: str = "2024-03-15", table: str | None = None) -> DataFrame:
    """Distinct vendors with a drop-off between two dates, from the partitioned table.

    ``table`` is the folder of a table that ``partitioned_trips`` stored; only
    its days in the range are read.  Without it the table is built first.
    """
    if table:
        return vendors_between(spark.read.parquet(table), first, last)
    table = run_folder(spark, "vendors_in_dropoff_range") + "/yellow_partitioned"
    return vendors_between(partitioned_trips(spark, root, table), first, last)


def write_repartitioned_trips(spark: SparkSession, root: str, n: int = 4,
                              file_name: str = "yellow_tripdata_2024-11.parquet") -> DataFrame:
    """Rewrite one month as exactly ``n`` Parquet files; report each file."""
    rows = yellow(spark, root).where(F.col("source_file") == file_name)
    return write_repartitioned(rows, run_folder(spark, "write_repartitioned_trips") + "/out", n)


# ------------------------------------------------------------ file conversion and strict reads

def convert_csv_to_parquet(spark: SparkSession, csv_folder: str, out_folder: str,
                           columns: list[tuple[str, str]] | None = None, glob: str = "*.csv.gz") -> DataFrame:
    """Convert each CSV file of a folder to Parquet, skipping done files.

    Each CSV ``name`` gets the output folder ``<out_folder>/file_name=<name>``;
    files whose output already exists are not read or written again.  All
    pending files are converted by one job (a gzip file is one task).
    ``columns`` declares the schema; without it types are inferred.  Returns
    one row per CSV: its row count, which is kept beside the output, and the
    row count of its Parquet output.
    """
    csvs = list_files(spark, csv_folder, glob).select("path", "file_name")
    done = set()
    if path_exists(spark, out_folder):
        # Output folders are named file_name=<csv name>; listing them reads no data.
        outputs = list_files(spark, out_folder, "*.parquet").select(
            F.regexp_extract("path", r"/file_name=([^/]+)/", 1).alias("done"))
        done = {r.done for r in outputs.distinct().collect()}
    landed = csvs.collect()
    pending = [r.path for r in landed if r.file_name not in done]

    def read(paths):
        if columns:
            df = (spark.read.schema(", ".join(f"`{n}` {t}" for n, t in columns)).option("header", True)
                  .option("mode", "FAILFAST").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths))
        else:
            df = spark.read.csv(paths, header=True, inferSchema=True)
        return df.withColumn("file_name", F.col("_metadata.file_name"))

    if pending:
        (read(pending).write.mode("append").partitionBy("file_name").parquet(out_folder))
    # The underscore hides the counts from readers of the output folder.
    counts = f"{out_folder}/_csv_rows"
    counted = {r.file_name for r in spark.read.parquet(counts).collect()} if path_exists(spark, counts) else set()
    if uncounted := [r.path for r in landed if r.file_name not in counted]:
        (read(uncounted).groupBy("file_name").agg(F.count(F.lit(1)).alias("csv_rows"))
         .write.mode("append").parquet(counts))
    csv_rows = spark.read.parquet(counts).join(csvs.select("file_name"), "file_name", "left_semi")
    pq_rows = spark.read.parquet(out_folder).groupBy("file_name").agg(F.count(F.lit(1)).alias("parquet_rows"))
    return csv_rows.join(pq_rows, "file_name", "left")


def read_trip_csv_strict(spark: SparkSession, csv_paths: str | list[str]) -> DataFrame:
    """Yellow CSV files read with the declared types; a malformed value fails the job.

    All columns are stored first: a query that selects a few columns would
    otherwise parse, and check, only those.
    """
    return replace_table(scan_csv_typed(spark, csv_paths, YELLOW_COLUMNS), run_folder(spark, "trip_csv") + "/typed")


# ------------------------------------------------------------ DuckDB statements of the loads

def _fingerprint_sql(columns: list[tuple[str, str]], fields: list[str]) -> str:
    types = dict(columns)
    parts = []
    for c in fields:
        text = f"CAST({c} AS VARCHAR)"
        if types[c] == "double":
            text = f"regexp_replace({text}, '\\.0$', '')"
        parts.append(f"COALESCE({text}, '')")
    return "md5(" + " || ".join(parts) + ")"


_YELLOW_COLS_SQL = ", ".join(n for n, _ in YELLOW_COLUMNS)
_GREEN_COLS_SQL = ", ".join(n for n, _ in GREEN_COLUMNS)

LOAD_YELLOW_MONTH_MERGE_SQL = f"""
SELECT {_fingerprint_sql(YELLOW_COLUMNS, YELLOW_FINGERPRINT)} AS unique_row_id, source_file AS filename, {_YELLOW_COLS_SQL}
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.parquet'
"""

LOAD_GREEN_MONTH_MERGE_SQL = f"""
SELECT {_fingerprint_sql(GREEN_COLUMNS, GREEN_FINGERPRINT)} AS unique_row_id, source_file AS filename, {_GREEN_COLS_SQL}
FROM green_trips WHERE source_file = 'green_tripdata_2024-10.csv'
"""

BACKFILL_YELLOW_YEAR_SQL = f"""
WITH f AS (SELECT {_fingerprint_sql(YELLOW_COLUMNS, YELLOW_FINGERPRINT)} AS unique_row_id, source_file AS filename,
                  regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) AS month, *
           FROM yellow_trips WHERE regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})', 1) LIKE '2024-%'),
k AS (SELECT *, MIN(month) OVER (PARTITION BY unique_row_id) AS first_month FROM f)
SELECT unique_row_id, filename, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
       trip_distance, fare_amount, total_amount, payment_type
FROM k WHERE month = first_month
"""

INGEST_YELLOW_TO_TABLE_SQL = f"SELECT {_YELLOW_COLS_SQL} FROM yellow_trips"

LOAD_FHV_YEAR_SQL = """
SELECT source_file, COUNT(*) AS rows_loaded FROM fhv_trips
WHERE regexp_extract(source_file, '(\\d{4}-\\d{2})', 1) LIKE '2024-%' GROUP BY source_file
"""

LOAD_ZONE_LOOKUP_SQL = """
SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
"""

BUILD_PARTITIONED_TRIPS_SQL = """
SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       PULocationID, DOLocationID, trip_distance, fare_amount, total_amount, source_file
FROM yellow_trips
"""

VENDORS_IN_DROPOFF_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
"""


# Columns and fingerprint fields of each service's monthly files.
FILE_LAYOUTS = {"yellow": (YELLOW_COLUMNS, YELLOW_FINGERPRINT), "green": (GREEN_COLUMNS, GREEN_FINGERPRINT)}


def landed_rows(spark: SparkSession, folder: str, service: str, start: str, end: str) -> DataFrame:
    """Rows of the landed monthly files of a service, with their file's name as ``source_file``."""
    name = F.concat(F.lit(f"{service}_tripdata_"), F.col("month"), F.lit(".parquet"))
    return scan_periods(spark, folder, [service], start, end).withColumn("source_file", name)


def backfill_monthly_files(spark: SparkSession, folder: str, service: str, start: str, end: str,
                           table: str, location: str) -> DataFrame:
    """Backfill the monthly files of one service found in ``folder`` for ``[start, end]`` months.

    Files are named ``<service>_tripdata_<yyyy-MM>.parquet``; missing months
    are skipped.  The months are merged as if one at a time in calendar
    order into the bucketed permanent ``table``.
    """
    columns, fingerprint = FILE_LAYOUTS[service]
    return backfill_months(spark, landed_rows(spark, folder, service, start, end), columns, fingerprint, table, location)


def merge_landed_months(spark: SparkSession, folder: str, service: str, start: str, end: str,
                        table: str, location: str) -> DataFrame:
    """Take a range of landed monthly files into the permanent ``table`` by way of a staging table.

    ``<table>_staging`` is created once, keeps its definition and is refilled
    with the range's files in their declared types, so a load can be looked
    at, or repeated, without the files.  Rows the permanent table has are
    skipped.  ``location`` is the folder of both tables.
    """
    columns, fingerprint = FILE_LAYOUTS[service]
    typed = declared(landed_rows(spark, folder, service, start, end), columns, keep=["source_file"])
    create_if_absent(typed, f"{location}/staging", schema_only=True)
    external_table(spark, f"{table}_staging", f"{location}/staging")
    staged = truncate_insert(typed, f"{table}_staging")
    return backfill_months(spark, staged, columns, fingerprint, table, f"{location}/table")
