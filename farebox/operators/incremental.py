"""Incremental loads into Parquet tables: insert-only merge, upsert,
delete+insert and time-window replacement.

Plain Parquet has no row-level DML, so a merge that changes existing rows
computes the new state of what it touches, cuts its lineage into the shared
checkpoint folder and overwrites it.  On tables partitioned by a date derived
from the key only the partitions the batch touches are read and rewritten
(dynamic partition overwrite); unpartitioned tables are rewritten whole.  The
insert-only merges only append new files, and the bucketed variant reads the
target's keys without a shuffle.  All of them are idempotent: running the same
batch twice gives the same table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.relational import lookup_join
from farebox.operators.tables import path_exists, point_partitions, replace_from_itself
from farebox.session import cut_lineage


def _null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, or an empty frame with ``like``'s schema."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], like.schema)


def merge_insert_new(spark: SparkSession, target_path: str, source: DataFrame, key: str) -> DataFrame:
    """Append source rows whose ``key`` the target lacks; never update.

    The source is not deduplicated: twins inside one batch are both
    inserted, and a rerun inserts nothing.  The target's keys are reduced to
    distinct values before the anti join, so a key repeated many times in the
    target does not skew the join.  Only new files are written; existing
    ones are never rewritten.  Returns the stored table.
    """
    if not path_exists(spark, target_path):
        source.limit(0).write.mode("ignore").parquet(target_path)
    target_keys = spark.read.parquet(target_path).select(key).distinct()
    source.join(target_keys, key, "left_anti").write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def merge_insert_partitions(target_path: str, source: DataFrame, key: str, partition_col: str) -> None:
    """Append source rows whose ``key`` the target lacks to a folder partitioned by ``partition_col``.

    The partition column must follow from the key, so only the partitions that
    the source touches are compared.  A repeated merge adds nothing.  The
    source is not deduplicated.
    """
    spark = source.sparkSession
    new_rows = source
    if path_exists(spark, target_path):
        touched = [r[0] for r in source.select(partition_col).distinct().collect()]
        stored = spark.read.schema(source.schema).parquet(target_path).where(_in_values(partition_col, touched))
        new_rows = source.join(stored.select(key).distinct(), key, "left_anti").select(*source.columns)
    (_laid_out(new_rows, partition_col, [key]).write.mode("append").partitionBy(partition_col).parquet(target_path))


def first_delivery(rows: DataFrame, key: str, period: str) -> DataFrame:
    """Rows from the earliest ``period`` in which their ``key`` occurs.

    Equals merging the periods one at a time in order with
    :func:`merge_insert_new`: every copy of the first period that has a key
    is kept, later re-deliveries are not, and rows without a key all stay.
    The rows are shuffled by key once, or not at all when they already are.
    """
    first = F.min(period).over(Window.partitionBy(key))
    return rows.withColumn("_first", first).where((F.col(period) == F.col("_first")) | F.col(key).isNull()).drop("_first")


def backfill(spark: SparkSession, target_path: str, rows: DataFrame, key: str, period: str) -> DataFrame:
    """Load several periods into a table as if merged one period at a time."""
    kept = first_delivery(rows, key, period).drop(period)
    return merge_insert_new(spark, target_path, kept, key)


def assert_unique_keys(df: DataFrame, keys: list[str]) -> None:
    """Raise when a key combination occurs more than once."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1)
    if dup.count():
        raise ValueError(f"the source repeats a key of {keys}")


def _in_values(col: str, values: list) -> Column:
    cond = F.col(col).isin([v for v in values if v is not None])
    return cond | F.col(col).isNull() if None in values else cond


def _write_partitions(df: DataFrame, path: str, partition_col: str, spread: list[str] = ()) -> DataFrame:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for."""
    (_laid_out(df, partition_col, list(spread)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return df.sparkSession.read.parquet(path)


def merge_upsert(spark: SparkSession, target_path: str, source: DataFrame, keys: list[str],
                 partition_col: str | None = None) -> DataFrame:
    """Update target rows whose key is in the source and insert the others.

    A source that repeats a key is rejected.  Keys compare NULL-safe.  When
    the folder is partitioned by ``partition_col`` (a column derived from the
    key, present in the source), only the partitions the source touches are
    read and rewritten; otherwise the whole table is.
    """
    assert_unique_keys(source, keys)
    target = read_or_empty(spark, target_path, source)
    if partition_col:
        values = [r[0] for r in source.select(partition_col).distinct().collect()]
        target = target.where(_in_values(partition_col, values))
    src_keys = source.select(*keys)
    kept = target.join(src_keys, _null_safe(target, src_keys, keys), "left_anti")
    new_state = kept.unionByName(source.select(*target.columns))
    if partition_col:
        return _write_partitions(cut_lineage(new_state), target_path, partition_col, keys)
    return replace_from_itself(new_state, target_path)


def delete_insert(spark: SparkSession, target_path: str, source: DataFrame, key: Column,
                  partition_col: str | None = None) -> DataFrame:
    """Replace every target row whose incremental key occurs in the source.

    Target rows with a NULL key stay.  Only the source's distinct keys are
    shuffled against the target.  When the folder is partitioned by the key
    itself (``partition_col``, present in the source), the source simply
    replaces the partitions it holds and the target is not read.
    """
    if partition_col:
        spread = [c for c in source.columns if c != partition_col][:3]
        out = _write_partitions(source.where(F.col(partition_col).isNotNull()), target_path, partition_col, spread)
        # Rows without a key are added; replacing their partition would delete the target's.
        source.where(F.col(partition_col).isNull()).write.mode("append").partitionBy(partition_col).parquet(target_path)
        return spark.read.schema(out.schema).parquet(target_path)
    target = read_or_empty(spark, target_path, source)
    src_keys = source.select(key.alias("_k")).distinct()
    kept = lookup_join(target.withColumn("_k", key), src_keys, "_k", "left_anti").drop("_k")
    return replace_from_itself(kept.unionByName(source), target_path)


def replace_time_interval(spark: SparkSession, target_path: str, source: DataFrame, ts: str,
                          start, end) -> DataFrame:
    """Refresh ``[start, end)`` of a table from ``source``.

    Target rows outside the window (or with a NULL time) stay; source rows
    inside the window are inserted and the rest of the source is ignored.  An
    empty source empties the window.
    """
    target = read_or_empty(spark, target_path, source)
    dtype = source.schema[ts].dataType.simpleString()

    def bound(v) -> Column:
        return v if isinstance(v, Column) else F.lit(str(v)).cast(dtype)

    def inside(df: DataFrame) -> Column:
        return (df[ts] >= bound(start)) & (df[ts] < bound(end))

    kept = target.where(~inside(target) | target[ts].isNull())
    return replace_from_itself(kept.unionByName(source.where(inside(source))), target_path)


def _window_dates(start: str, end: str) -> list[dt.date]:
    """Calendar dates touched by ``[start, end)``."""
    first = dt.datetime.fromisoformat(str(start))
    last = dt.datetime.fromisoformat(str(end)) - dt.timedelta(microseconds=1)
    days = (last.date() - first.date()).days
    return [first.date() + dt.timedelta(days=i) for i in range(days + 1)]


def ensure_partitioned_table(spark: SparkSession, table: str, like: DataFrame, partition_col: str,
                             location: str) -> None:
    """Create an external Parquet table partitioned by ``partition_col`` if absent."""
    if not spark.catalog.tableExists(table):
        like.limit(0).write.partitionBy(partition_col).option("path", location).saveAsTable(table)


def replace_window_partitions(spark: SparkSession, table: str, source: DataFrame, ts: str, start: str,
                              end: str, partition_col: str) -> DataFrame:
    """Refresh ``[start, end)`` of a catalog table partitioned by the date of ``ts``.

    Only the partitions of the window's dates are rewritten: their rows
    outside the window are kept, the source's rows inside it are inserted,
    and the rest of the table is not read or written.  Only dates that the
    window covers in part have rows to keep.  A window date left
    without rows is dropped from the table's partition list; the table is
    external, so no file is deleted.  Returns the table.
    """
    dates = _window_dates(start, end)
    lo, hi = F.lit(str(start)).cast(source.schema[ts].dataType), F.lit(str(end)).cast(source.schema[ts].dataType)
    incoming = source.where((F.col(ts) >= lo) & (F.col(ts) < hi)).withColumn(partition_col, F.to_date(ts))
    current = spark.table(table)
    first, last = (dt.datetime.fromisoformat(str(t)) for t in (start, end))
    midnight = dt.time()
    partly = [d for d in dates if dt.datetime.combine(d, midnight) < first
              or dt.datetime.combine(d + dt.timedelta(days=1), midnight) > last]
    rows = incoming.select(*current.columns)
    if partly:
        kept = current.where(F.col(partition_col).isin(partly)
                             & ~((F.col(ts) >= lo) & (F.col(ts) < hi)).eqNullSafe(F.lit(True)))
        rows = cut_lineage(kept).unionByName(rows)

    def files() -> set[str]:
        return set(spark.table(table).where(F.col(partition_col).isin(dates)).inputFiles())

    before = files()
    _overwrite_partitions(spark, table, rows, partition_col, [ts])
    # A date that still has its old files got no row.
    left = {path.rsplit("/", 2)[1] for path in before & files()}
    for d in dates:
        if f"{partition_col}={d.isoformat()}" in left:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_col} = '{d.isoformat()}')")
    return spark.table(table)


def _laid_out(rows: DataFrame, partition_col: str | None, spread: list[str]) -> DataFrame:
    """Rows range-partitioned by (partition, spread columns) before a partitioned write.

    Each task then holds a few neighbouring partitions, so a write adds few
    files per partition, and a partition holding many rows is split over
    several tasks by the spread columns.
    """
    if not partition_col:
        return rows
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, partition_col, *spread)


def _overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_col: str,
                          spread: list[str] = ()) -> None:
    """Replace exactly the partitions that ``rows`` touch; the old ones stay readable until then."""
    point_partitions(spark, table, _laid_out(rows, partition_col, list(spread)), partition_col)


def delete_insert_partitions(spark: SparkSession, table: str, source: DataFrame, partition_col: str) -> DataFrame:
    """Delete+insert on a catalog table partitioned by the incremental key.

    Every partition whose key occurs in the source is replaced by the
    source's rows, without reading the target at all; source rows with a
    NULL key are appended and the target's NULL-key rows stay.
    """
    _overwrite_partitions(spark, table, source.where(F.col(partition_col).isNotNull()), partition_col,
                          [c for c in source.columns if c != partition_col][:3])
    source.where(F.col(partition_col).isNull()).select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


def merge_upsert_partitions(spark: SparkSession, table: str, source: DataFrame, keys: list[str],
                            partition_col: str) -> DataFrame:
    """Upsert into a catalog table whose partition column derives from the key.

    Only the partitions the source touches are read and rewritten: their
    rows whose key is absent from the source stay, and every source row is
    written.  A source that repeats a key is rejected.
    """
    source = cut_lineage(source)  # read four times below
    assert_unique_keys(source, keys)
    values = [r[0] for r in source.select(partition_col).distinct().collect()]
    in_scope = F.col(partition_col).isin([v for v in values if v is not None])
    if None in values:
        in_scope = in_scope | F.col(partition_col).isNull()
    current = spark.table(table).where(in_scope)
    src_keys = source.select(*keys)
    kept = current.join(src_keys, _null_safe(current, src_keys, keys), "left_anti")
    _overwrite_partitions(spark, table, cut_lineage(kept.unionByName(source.select(*current.columns))),
                          partition_col, keys)
    return spark.table(table)


def new_rows_in_buckets(spark: SparkSession, table: str, source: DataFrame, key: str, tasks: int,
                        period: str | None = None) -> DataFrame:
    """Source rows that the bucketed ``table`` lacks, shuffled once, into ``tasks`` partitions by ``key``.

    With ``period``, only rows of the earliest period that has their key.
    ``tasks`` is a multiple of the table's buckets.  When it equals them, the
    table's keys are read without a shuffle.
    """
    # The only shuffle of whole rows: all that follows keeps its partitions.
    rows = source.repartition(tasks, key)
    if period:
        rows = first_delivery(rows, key, period)
    held = spark.table(table).select(key).distinct().repartition(tasks, key)
    # An anti join would be moved below the shuffle and add another one.
    return rows.join(held.withColumn("_held", F.lit(True)), key, "left").where(F.col("_held").isNull()).drop("_held")


def merge_insert_new_bucketed(spark: SparkSession, table: str, source: DataFrame, key: str, location: str,
                              buckets: int = 64, tasks_per_bucket: int = 1, period: str | None = None) -> DataFrame:
    """Insert-only merge into a catalog table bucketed by ``key``.

    The target is stored in ``buckets`` hash buckets of the key, so the
    join reads the target's keys already partitioned and only the (much
    smaller) incoming batch is shuffled, once; with several tasks per bucket
    the target's keys are shuffled too.  The table is never rewritten, each
    load appends new bucket files.  Same semantics as
    :func:`merge_insert_new`; with ``period``, a column of the source, those
    of merging its periods one at a time (:func:`first_delivery`).
    """
    if not spark.catalog.tableExists(table):
        (source.drop(period or "").limit(0).write.bucketBy(buckets, key).sortBy(key)
         .option("path", location).saveAsTable(table))
    # A multiple of the buckets, so each task writes to one bucket only: a load adds
    # ``tasks_per_bucket`` files per bucket, and large loads can use the whole cluster.
    new_rows = new_rows_in_buckets(spark, table, source, key, tasks_per_bucket * buckets, period)
    new_rows.select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)
