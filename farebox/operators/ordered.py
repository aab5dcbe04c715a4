"""Ordered calculations over groups of any size.

A window function puts a whole group into one task.  Here the rows are first
cut into ranges in their order, about as many as the session has shuffle
partitions, and equal values may be spread over several ranges.  The
calculation runs inside each range, and each range takes what it needs from
the ranges before it: one row per range, however large the table is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.relational import lookup_join
from farebox.session import cut_lineage

RUNNING = {"sum": F.sum, "max": F.max, "min": F.min}


def in_ranges(df: DataFrame, partition_by: list[str], order_by: list[str]) -> DataFrame:
    """``df`` sorted into ranges: ``_range`` is the range's number, ``_row`` settles the order of equal rows.

    The ranges are stored, since their bounds come from a sample that another
    run would draw anew.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    return cut_lineage(numbered.repartitionByRange(ranges, *partition_by, *order_by, "_row")
                       .withColumn("_range", F.spark_partition_id()))


def _with_carried(ranged: DataFrame, total: Column, carry, partition_by: list[str], descending: bool = False) -> DataFrame:
    """Add ``_carried``: what ``carry`` makes of ``total`` over the ranges before (or after) each one, by group.

    Only groups that reach over several ranges carry anything, and each range
    begins inside one group at most, so the side that is joined has no more
    rows than there are ranges.
    """
    totals = ranged.groupBy("_range", *partition_by).agg(total.alias("_total"))
    order = F.desc("_range") if descending else F.asc("_range")
    earlier = Window.partitionBy(*partition_by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.withColumn("_carried", carry("_total").over(earlier)).where(F.col("_carried").isNotNull())
               .select("_range", "_carried", *(F.col(c).alias(f"_of_{c}") for c in partition_by)))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in partition_by), F.lit(True))
    return (ranged.join(F.broadcast(carried.withColumnRenamed("_range", "_of_range")), (F.col("_range") == F.col("_of_range")) & same, "left")
            .drop("_of_range", *(f"_of_{c}" for c in partition_by)))


def with_running(df: DataFrame, value: str, name: str, order_by: list[str], partition_by: list[str] = (),
                 how: str = "sum", include_row: bool = True) -> DataFrame:
    """Add the running ``sum``, ``max`` or ``min`` of ``value`` up to each row (or before it).

    Rows with equal order take an arbitrary order among themselves.  NULL
    values are skipped; where there is no value yet the result is NULL.
    """
    function, keys = RUNNING[how], list(partition_by)
    ranged = _with_carried(in_ranges(df, keys, order_by), function(value), function, keys)
    rows = Window.partitionBy("_range", *keys).orderBy(*order_by, "_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_row else -1)
    inside, before = function(value).over(rows), F.col("_carried")
    if how == "sum":
        both = F.coalesce(inside + before, inside, before)
    else:
        both = F.greatest(inside, before) if how == "max" else F.least(inside, before)
    return ranged.withColumn(name, both).drop("_row", "_range", "_carried")


def with_neighbour(df: DataFrame, column: str, name: str, order_by: list[str], partition_by: list[str] = (),
                   following: bool = False) -> DataFrame:
    """Add ``column`` of the row before each one (or after it) in its group; NULL at the group's end.

    NULLs of ``order_by`` come first.
    """
    keys = list(partition_by)
    place = F.struct(*(F.struct(F.col(c).isNotNull(), F.col(c)) for c in [*order_by, "_row"]))
    edge = (F.min if following else F.max)(F.struct(place.alias("place"), F.col(column).alias("value")))

    def nearest(total: str) -> Column:
        return F.last(total)
    ranged = _with_carried(in_ranges(df, keys, order_by), edge, nearest, keys, descending=following)
    order = Window.partitionBy("_range", *keys).orderBy(*order_by, "_row")
    shift = F.lead if following else F.lag
    is_edge = shift(F.lit(1)).over(order).isNull()
    return (ranged.withColumn("_edge", is_edge).withColumn("_inside", shift(column).over(order))
            .withColumn(name, F.when(F.col("_edge"), F.col("_carried.value")).otherwise(F.col("_inside")))
            .drop("_row", "_range", "_carried", "_edge", "_inside"))


def rank_in_order(df: DataFrame, value: str, name: str = "rank", partition_by: list[str] = ()) -> DataFrame:
    """Add the rank of ``value``, ascending, in each group, with gaps after ties; NULL comes first.

    Equal to ``rank()``, but the rows are counted by value first, and the
    counts are added up over ranges, so that no task holds a whole group.
    """
    keys = [*partition_by, value]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    before = with_running(counts, "_n", "_before", [value], partition_by, include_row=False)
    ranks = before.select(*(F.struct(F.col(k).isNull(), F.col(k)).alias(f"_k{i}") for i, k in enumerate(keys)),
                          (F.coalesce("_before", F.lit(0)) + 1).alias(name))
    keyed = df.select("*", *(F.struct(F.col(k).isNull(), F.col(k)).alias(f"_k{i}") for i, k in enumerate(keys)))
    return lookup_join(keyed, ranks, [f"_k{i}" for i in range(len(keys))], "inner").select(*df.columns, name)
