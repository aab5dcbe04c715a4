"""Relational building blocks over DataFrames.

Most filters, projections, joins and aggregates are single DataFrame calls
and are written inline by the jobs.  The helpers here carry a decision that
matters at scale: when a lookup may be broadcast, how to pick one row per key
without sending a hot key to one task, and how to number rows without a
single-partition window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

try:
    from py4j.protocol import Py4JError as _Py4JError
except ImportError:  # sessions without a JVM gateway
    _Py4JError = AttributeError

# Largest lookup, in rows and in estimated bytes, that a join ships to every executor.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (file sizes for scans; an over-estimate after joins).

    ``None`` when the session does not expose plan statistics.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except (AttributeError, _Py4JError):
        return None


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``df`` is small enough to copy to every executor.

    Both the plan's size estimate and the row count (which reads at most
    ``max_rows + 1`` rows) must be under their limits.
    """
    size = estimated_bytes(df)
    if size is not None and size > max_bytes:
        return False
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a fact table to a lookup, broadcasting the lookup when it is small.

    The size is checked first; a larger lookup takes a shuffle join and
    adaptive execution decides at run time.
    """
    side = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return fact.join(side, on, how)


def scalar_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, value: str,
                  alias: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``alias`` = the single ``value`` of ``dim`` whose key matches.

    Mirrors a correlated scalar subquery: NULL when nothing matches, and an
    error when a fact row's key is held by several lookup rows, raised as
    that row is read instead of picking one.  The lookup is reduced to one
    row per key (with its row count) before the join.
    """
    lk = dim.groupBy(F.col(dim_key).alias("_lk_key")).agg(
        F.count(F.lit(1)).alias("_lk_n"), F.first(value).alias("_lk_v"))
    side = F.broadcast(lk) if fits_broadcast(dim, max_rows) else lk
    joined = fact.join(side, fact[fact_key] == side["_lk_key"], "left")
    many = F.raise_error(F.concat(F.lit(f"more than one row in the lookup for {dim_key} = "),
                                  F.col("_lk_key").cast("string")))
    checked = F.when(F.col("_lk_n") > 1, many).otherwise(F.col("_lk_v")).cast(dim.schema[value].dataType)
    return joined.withColumn(alias, checked).drop("_lk_key", "_lk_n", "_lk_v")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order``.

    ``order`` entries are compared left to right, larger wins, and a NULL
    loses to any value.  The pick is an aggregate (``max`` of a struct), so it
    combines partially before the shuffle and a key holding a large share of
    the rows does not pile up in one task.  The winning row is kept whole.
    """
    ordered = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def deduplicate(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """First row per partition in ``order_by`` order (QUALIFY row_number = 1).

    Rows with NULLs in other columns are kept.  Spark plans this with a
    per-partition group limit before the window.  For keys that can be very
    hot prefer :func:`latest_per_key`, which aggregates partially.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k(df: DataFrame, order_by: list[Column], k: int) -> DataFrame:
    """Highest ``k`` rows by ``order_by``: a single sorted take, no full sort."""
    return df.orderBy(*order_by).limit(k)


def rank_within(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str = "rank") -> DataFrame:
    """Rank with gaps after ties inside each partition."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition_by).orderBy(*order_by)))


def rank_by_value(df: DataFrame, partition_by: list[str], value: str, name: str = "rank") -> DataFrame:
    """Rank with gaps of ``value`` ascending inside each partition, at scale.

    A rank is one plus the number of rows with a smaller value, so the window
    runs over the distinct values (with their counts) rather than over every
    row, and the ranks are joined back.  Partitions with few keys therefore
    stay cheap however many rows they hold.
    """
    counts = df.groupBy(*partition_by, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_by).orderBy(F.col(value).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*partition_by, value,
                          (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).alias(name))
    keys = partition_by + [value]
    side = F.broadcast(ranks) if fits_broadcast(ranks) else ranks
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(side[k]) for k in keys])
    return df.join(side, cond, "inner").select(df["*"], side[name])


def partition_average(df: DataFrame, partition_by: list[str], col: str, name: str) -> DataFrame:
    """Put the group mean of ``col`` on every row of the group."""
    means = df.groupBy(*partition_by).agg(F.avg(col).alias(name))
    return df.join(means, partition_by, "left")


def previous_value(col: str, partition_by: list[str], order_by: list[Column]) -> Column:
    return F.lag(col).over(Window.partitionBy(*partition_by).orderBy(*order_by))


def next_value(col: str, partition_by: list[str], order_by: list[Column]) -> Column:
    return F.lead(col).over(Window.partitionBy(*partition_by).orderBy(*order_by))


def conditional_share(df: DataFrame, condition: Column, keys: list[str] = (), name: str = "share") -> DataFrame:
    """Count and share of rows meeting ``condition``, per group or overall."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(condition).alias("matching")]
    g = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    return g.withColumn(name, F.col("matching") / F.col("rows"))


def column_values(df: DataFrame, column: str, order_desc_count: bool = True,
                  max_records: int | None = None, where: Column | None = None,
                  default: list | None = None) -> DataFrame:
    """Distinct values of a column with their counts, most frequent first.

    NULL is a value of its own.  ``rank`` numbers the values in that order
    (ties by value).  The values are sorted by a distributed range sort and
    numbered per sorted partition, so no single task sees every value; with
    ``max_records`` only the top values are kept.
    """
    src = df.where(where) if where is not None else df
    if default is not None and not src.limit(1).count():
        # An empty input answers with the given default values, in order.
        rows = [(i + 1, v, 0) for i, v in enumerate(default)]
        return df.sparkSession.createDataFrame(rows, f"rank int, `{column}` {df.schema[column].dataType.simpleString()}, n bigint") \
            .select(column, "n", "rank")
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc() if order_desc_count else F.col("n").asc(), F.col(column).asc_nulls_first()]
    if max_records:
        top = counts.orderBy(*order).limit(max_records)
        # At most max_records rows remain, so one window partition is enough.
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    ranked = with_sequence(counts.orderBy(*order), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def with_sequence(df: DataFrame, name: str = "seq") -> DataFrame:
    """Number rows 1..n without moving them to one partition.

    Each row gets its position inside its partition; a small table of
    partition sizes (one row per partition) gives each partition's offset.
    The input must be deterministic, as a file scan is; on a sorted input the
    numbers follow the sort order.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select("_pid", (F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + local + 1)
            .drop("_pid", "_mid", "_off"))


def star(df: DataFrame, exclude: list[str] = (), prefix: str = "", suffix: str = "",
         relation_alias: str | None = None) -> list[Column]:
    """All columns but ``exclude`` (matched without case), optionally renamed.

    Returns Column objects for ``select``; ``relation_alias`` qualifies them
    when the frame is aliased in a join.
    """
    skip = {c.lower() for c in exclude}
    qual = f"{relation_alias}." if relation_alias else ""
    return [F.col(f"{qual}`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in skip]


def fill_missing(df: DataFrame, value=0, columns: list[str] | None = None) -> DataFrame:
    """Replace missing numbers with ``value`` (all numeric columns by default)."""
    return df.na.fill(value, subset=columns)
