"""Writing tables: replace, append, create once, partitioned layouts, reports.

Tables are Parquet folders addressed by path (or catalog names where a
catalog is wanted).  Writes go through Spark's commit protocol, so a failed
task or a lost executor leaves no partial files behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import cut_lineage
from farebox.sources.files import list_files

# Name that Spark gives the partition without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop) filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its (Hadoop) filesystem."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def replace_table(df: DataFrame, path: str, partition_by: list[str] = ()) -> DataFrame:
    """Full rebuild of data and schema at ``path``; returns the stored table."""
    # A rebuild drops every old partition, whatever mode the session prefers.
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_from_itself(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with a result computed from that table.

    The result is first materialised in the shared checkpoint folder, so the
    plan no longer reads the files that the overwrite removes.
    """
    return replace_table(cut_lineage(df), path)


def create_if_absent(df: DataFrame, path: str, schema_only: bool = False) -> DataFrame:
    """Create the table once; later calls leave it as it is."""
    (df.limit(0) if schema_only else df).write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Add rows without deduplication; the first call creates the table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def truncate_insert(df: DataFrame, table: str) -> DataFrame:
    """Replace the rows of a catalog table but keep its definition.

    Columns are matched by name and written in the table's order.  All old
    rows go, also from partitions that ``df`` has no row for.
    """
    spark = df.sparkSession
    with overwrite_mode(spark, "static"):
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Hold the session's partition overwrite mode for inserts into catalog tables, which take no option for it."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def table_location(spark: SparkSession, table: str) -> str:
    """Folder of a catalog table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return details.where("col_name = 'Location'").first().data_type


def point_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str) -> None:
    """Replace the partitions of ``table`` that ``rows`` touch, by new folders that the table is then pointed to.

    Readers see a partition's old rows until its new ones are complete, and a
    job that stops while it writes leaves the table as it was.  The folders lie
    under a hidden folder of the table, so a search for partitions does not
    bring old rows back.
    """
    folder = f"{table_location(spark, table)}/_versions/{uuid.uuid4().hex}"
    rows.select(*spark.table(table).columns).write.partitionBy(partition_col).parquet(folder)
    paths = list_files(spark, folder, "*.parquet").select(F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("part")).distinct()
    for part in sorted(r.part for r in paths.collect()):
        value = unquote(part.split("=", 1)[1])
        spec = f"PARTITION ({partition_col} = {'null' if value == NULL_PARTITION else repr(value)})"
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {spec} LOCATION '{folder}/{part}'")
        spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{folder}/{part}'")
    spark.catalog.refreshTable(table)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_date_partitioned(df: DataFrame, path: str, ts: str, cluster_by: list[str],
                           partition_col: str, tiebreak: list[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Store ``df`` partitioned by the date of ``ts`` and clustered inside.

    Rows are range-partitioned on (date, cluster columns, tie-break), so a
    date that holds a large share of the rows is split over several tasks
    instead of one, and each task writes rows sorted by the cluster columns;
    Parquet row-group statistics then let filters on them skip data.  A
    filter on ``partition_col`` reads only the matching folders.
    """
    staged = df.withColumn(partition_col, F.to_date(F.col(ts)))
    keys = [partition_col, *cluster_by, *tiebreak]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = staged.repartitionByRange(n, *keys).sortWithinPartitions(partition_col, *cluster_by)
    laid.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def range_bucket(field: str, start: int, end: int, interval: int) -> F.Column:
    """Integer-range partition value: ``start + k*interval``; outside -> NULL.

    Values outside ``[start, end)`` (and NULL) share one overflow partition,
    which Spark writes as the default NULL partition folder.
    """
    c = F.col(field)
    inside = (c >= start) & (c < end)
    return F.when(inside, F.lit(start) + F.floor((c - F.lit(start)) / F.lit(interval)) * F.lit(interval)).cast("bigint")


def write_range_partitioned(df: DataFrame, path: str, field: str, start: int, end: int, interval: int,
                            cluster_by: list[str], partition_col: str = "year_range") -> DataFrame:
    """Store ``df`` in integer-range partitions of ``field``, clustered inside."""
    staged = df.withColumn(partition_col, range_bucket(field, start, end, interval))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = staged.repartitionByRange(n, partition_col, *cluster_by).sortWithinPartitions(partition_col, *cluster_by)
    laid.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def read_range(spark: SparkSession, path: str, field: str, first: int, last: int, start: int, end: int,
               interval: int, partition_col: str = "year_range") -> DataFrame:
    """Rows with ``field`` in ``[first, last]`` of a table that :func:`write_range_partitioned` stored.

    ``start``, ``end`` and ``interval`` are those of the write.  Only the
    folders that can hold such rows are read.
    """
    folder = F.col(partition_col)
    wanted = folder.between(first - (first - start) % interval, last)
    if first < start or last >= end:
        wanted = wanted | folder.isNull()
    return spark.read.parquet(path).where(wanted & F.col(field).between(first, last))


def file_report(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a Parquet table: name, size and row count."""
    df = spark.read.parquet(path)
    return (df.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_size").alias("size_bytes"))
            .groupBy("file_name").agg(F.max("size_bytes").cast("bigint").alias("size_bytes"),
                                      F.count(F.lit(1)).alias("rows")))


def write_repartitioned(df: DataFrame, path: str, n: int) -> DataFrame:
    """Overwrite ``path`` with exactly ``n`` data files and report them."""
    df.repartition(n).write.mode("overwrite").parquet(path)
    return file_report(df.sparkSession, path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 100_000,
               properties: dict[str, str] | None = None, num_partitions: int | None = None) -> None:
    """Batched write into a database table over JDBC.

    ``num_partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
