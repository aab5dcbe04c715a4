"""Load a range of monthly trip files of several services, with the outcome of every file."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.columns import file_month
from farebox.operators.incremental import merge_insert_new_bucketed
from farebox.operators.tables import append_table, create_if_absent, truncate_insert
from farebox.plans.loading import FILE_LAYOUTS, TRIP_TABLE_BUCKETS, declared, stamp, tasks_per_bucket
from farebox.session import cut_lineage, run_folder
from farebox.sources.files import external_table


def load_months(spark: SparkSession, rows: DataFrame, service: str, start: str, end: str, table: str, location: str) -> DataFrame:
    """Merge the files of ``[start, end]`` months into the permanent ``table``; returns each file's outcome.

    ``rows`` are trips with their file's name in ``source_file``.  The result
    is that of merging the months one at a time in calendar order: a trip goes
    in with the first file that has it, unless the table holds it already.
    ``<table>_staging`` keeps its definition and is refilled with the range's
    rows.  Months without a file are skipped.
    """
    columns, fingerprint = FILE_LAYOUTS[service]
    wanted = declared(rows.where(file_month("source_file").between(start, end)), columns, keep=["source_file"])
    create_if_absent(wanted, f"{location}/staging", schema_only=True)
    external_table(spark, f"{table}_staging", f"{location}/staging")
    refilled = truncate_insert(wanted, f"{table}_staging")
    staged = stamp(refilled, fingerprint, F.col("source_file")).drop("source_file").withColumn("_month", file_month("filename"))

    def rows_by_month(rows: DataFrame, filename: str, count: str) -> DataFrame:
        return rows.groupBy(file_month(filename).alias("file_month")).agg(F.count("*").alias(count))

    held = spark.table(table) if spark.catalog.tableExists(table) else staged.limit(0)
    rows_before = held.count()
    before = cut_lineage(rows_by_month(held, "filename", "before"))
    merged = merge_insert_new_bucketed(spark, table, staged, "unique_row_id", f"{location}/table", TRIP_TABLE_BUCKETS,
                                       tasks_per_bucket(spark, TRIP_TABLE_BUCKETS), period="_month")

    files = (rows_by_month(refilled, "source_file", "rows_read").join(rows_by_month(merged, "filename", "after"), "file_month", "left")
             .join(before, "file_month", "left").na.fill(0).withColumn("rows_inserted", F.col("after") - F.col("before")))
    # One row for each month of the range.
    so_far = F.sum("rows_inserted").over(Window.partitionBy("service").orderBy("file_month"))
    outcome = files.withColumn("service", F.lit(service)).select(
        "service", "file_month", "rows_read", "rows_inserted",
        (F.col("rows_read") - F.col("rows_inserted")).alias("rows_skipped"), (so_far + rows_before).alias("table_rows"))
    # Stored, because the next load changes both tables that it is counted from.
    return append_table(outcome, f"{run_folder(spark, 'load_outcome')}/{service}")


def load_service_months(spark: SparkSession, trips: dict[str, DataFrame], start: str, end: str, tables: dict[str, str],
                        location: str) -> DataFrame:
    """Load the monthly files of every service in ``trips`` into its permanent table; one outcome row per file.

    ``tables`` names each service's table, whose files lie below ``location``.
    Running a range again inserts nothing.
    """
    return reduce(DataFrame.union, [load_months(spark, rows, service, start, end, tables[service], f"{location}/{service}")
                                    for service, rows in trips.items()])
