"""Typed views of the input tables shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import file_month
from farebox.sources.tables import read_table


def yellow(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "yellow_trips", columns)


def green(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "green_trips", columns)


def fhv(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "fhv_trips", columns)


def zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone lookup with a bigint key that matches the trip location ids."""
    z = read_table(spark, root, "taxi_zones")
    return z.withColumn("LocationID", F.col("LocationID").cast("bigint"))


def payments(spark: SparkSession, root: str) -> DataFrame:
    p = read_table(spark, root, "payment_types")
    return p.withColumn("payment_type_id", F.col("payment_type_id").cast("bigint"))


def text_id(col: str) -> F.Column:
    """A zone or vendor id held as decimal text, read as an integer."""
    return F.trim(F.col(col)).try_cast("bigint")


def with_file_month(df: DataFrame, source_file: str = "source_file") -> DataFrame:
    return df.withColumn("file_month", file_month(source_file))


def canonical_yellow(df: DataFrame) -> DataFrame:
    """Yellow rows under the canonical snake-case trip names."""
    return df.select(
        F.col("VendorID").alias("vendor_id"),
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
        F.col("PULocationID").alias("pickup_location_id"),
        F.col("DOLocationID").alias("dropoff_location_id"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        "trip_distance", "fare_amount", "tip_amount", "total_amount",
        F.col("payment_type").cast("bigint").alias("payment_type"),
    )


def canonical_green(df: DataFrame) -> DataFrame:
    """Green rows under the canonical names; text ids read as integers."""
    return df.select(
        text_id("VendorID").alias("vendor_id"),
        F.col("lpep_pickup_datetime").alias("pickup_datetime"),
        F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
        text_id("PULocationID").alias("pickup_location_id"),
        text_id("DOLocationID").alias("dropoff_location_id"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        "trip_distance", "fare_amount", "tip_amount", "total_amount",
        F.col("payment_type").cast("bigint").alias("payment_type"),
    )
