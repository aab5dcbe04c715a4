"""Compare two large tables row by row, without shuffling the rows that agree.

Rows are dealt into hash buckets.  Equal tables have equal checksums in every
bucket, and these are all that is exchanged; only rows of buckets that differ
are then counted one against the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Buckets of each group of rows.  More of them single out the rows that differ more closely.
BUCKETS = 1024


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash of all columns in which NULLs count with their place; 0 and -0 are equal."""
    values = [F.col(f"`{name}`") + 0.0 if kind in ("double", "float") else F.col(f"`{name}`") for name, kind in df.dtypes]
    return F.xxhash64(F.lit(seed), *values, *(value.isNull() for value in values))


def checksums(df: DataFrame, group: str, buckets: int = BUCKETS) -> DataFrame:
    """``group, bucket, rows, checksum``; the checksum depends on how often each row occurs, not on the order."""
    placed = df.select(F.col(group), F.pmod(row_hash(df), F.lit(buckets)).cast("int").alias("bucket"),
                       row_hash(df, 1).cast("decimal(20,0)").alias("hash"))
    return placed.groupBy(group, "bucket").agg(F.count("*").alias("rows"), F.sum("hash").alias("checksum"))


def differing_rows(original: DataFrame, copy: DataFrame, sums: DataFrame, group: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows that ``copy`` lacks or has too often, with ``difference`` (missing or extra) and ``times``.

    ``sums`` are the buckets of both tables side by side.  NULLs are equal.
    """
    # At most one row for each bucket of a group that differs.
    differ = (sums.where(~(F.col("checksum").eqNullSafe(F.col("copy_checksum")) & F.col("rows").eqNullSafe(F.col("copy_rows"))))
              .select(F.col(group).alias("_group"), F.col("bucket").alias("_bucket")))

    def counted(df: DataFrame, times: int) -> DataFrame:
        placed = df.withColumn("_in", F.pmod(row_hash(df), F.lit(buckets)).cast("int"))
        same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_in") == F.col("_bucket"))
        return placed.join(differ, same, "left_semi").drop("_in").withColumn("_times", F.lit(times))

    both = counted(original, 1).unionByName(counted(copy, -1))
    surplus = both.groupBy(*original.columns).agg(F.sum("_times").alias("_times")).where("_times <> 0")
    return surplus.select(*original.columns, F.when(F.col("_times") > 0, "missing").otherwise("extra").alias("difference"),
                          F.abs("_times").alias("times"))


def reconcile(original: DataFrame, copy: DataFrame, group: str, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Rows of both tables and their differences per ``group``; the differing rows are stored in ``folder``.

    Returns ``group, original_rows, copy_rows, missing_rows, extra_rows``.  A
    row counts as often as it occurs, so a changed row is one missing and one
    extra row.  Both tables have the same columns.
    """
    spark = original.sparkSession
    ours, theirs = checksums(original, group, buckets), checksums(copy.select(*original.columns), group, buckets)
    theirs = theirs.select(F.col(group).alias("_group"), F.col("bucket").alias("_bucket"), F.col("rows").alias("copy_rows"),
                           F.col("checksum").alias("copy_checksum"))
    same = ours[group].eqNullSafe(theirs["_group"]) & (ours["bucket"] == theirs["_bucket"])
    sums = ours.join(theirs, same, "full").select(
        F.coalesce(group, "_group").alias(group), F.coalesce("bucket", "_bucket").alias("bucket"), "rows", "checksum", "copy_rows", "copy_checksum")
    sums.write.mode("overwrite").parquet(f"{folder}/checksums")
    sums = spark.read.parquet(f"{folder}/checksums")
    differing_rows(original, copy, sums, group, buckets).write.mode("overwrite").parquet(f"{folder}/differences")
    differences = spark.read.parquet(f"{folder}/differences")

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("difference") == kind, F.col("times")).otherwise(0)).alias(f"{kind}_rows")
    counted = differences.groupBy(F.col(group).alias("_group")).agg(total("missing"), total("extra"))
    rows = sums.groupBy(group).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("original_rows"),
                                   F.coalesce(F.sum("copy_rows"), F.lit(0)).alias("copy_rows"))
    return rows.join(counted, rows[group].eqNullSafe(counted["_group"]), "left").drop("_group").na.fill(0, ["missing_rows", "extra_rows"])
