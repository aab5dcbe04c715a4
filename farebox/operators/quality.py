"""Data-quality checks.

Every check returns the rows that violate it, so an empty result means the
check passes.  A predicate that evaluates to NULL passes unless stated.
Grouped checks aggregate before they compare, so their cost is one pass and
one shuffle of partial aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.ordered import with_neighbour
from farebox.operators.relational import lookup_join


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their count ``n``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Values outside ``values`` with their count ``n``; NULL is not reported."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def check_not_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct forbidden values that occur."""
    return df.where(F.col(col).isin(values)).select(col).distinct()


def check_sign(df: DataFrame, col: str, strict: bool) -> DataFrame:
    """Rows breaching ``positive`` (strict) or ``non_negative``."""
    return df.where(F.col(col) <= 0) if strict else df.where(F.col(col) < 0)


def check_scalar(value: DataFrame, expected) -> DataFrame:
    """One row (actual, expected) when a one-value query differs from ``expected``.

    A NULL actual differs, and so does a query that returns no row.
    """
    actual = value.agg(F.first(value.columns[0]).alias("actual"))
    out = actual.withColumn("expected", F.lit(expected).cast(actual.schema["actual"].dataType))
    return out.where(~F.col("actual").eqNullSafe(F.col("expected")))


def check_accepted_range(df: DataFrame, col: str, min_value=None, max_value=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows outside optional bounds."""
    c = F.col(col)
    bad = []
    if min_value is not None:
        bad.append(c < min_value if inclusive else c <= min_value)
    if max_value is not None:
        bad.append(c > max_value if inclusive else c >= max_value)
    if not bad:
        raise ValueError("give min_value or max_value")
    return df.where(reduce(lambda a, b: a | b, bad))


def check_at_least_one(df: DataFrame, col: str, group_by: list[str] = ()) -> DataFrame:
    """Groups with no non-NULL ``col``, with their row count ``rows``.

    Ungrouped, the check stops at the first non-NULL value it finds (a
    one-row probe) and counts the table only when it fails; an empty table
    fails.
    """
    if not group_by:
        if df.where(F.col(col).isNotNull()).limit(1).count():
            return df.sparkSession.createDataFrame([], "rows bigint")
        return df.agg(F.count(F.lit(1)).alias("rows"))
    aggs = [F.count(col).alias("_nn"), F.count(F.lit(1)).alias("rows")]
    return df.groupBy(*group_by).agg(*aggs).where(F.col("_nn") == 0).drop("_nn")


def check_cardinality_equality(a: DataFrame, col_a: str, b: DataFrame, col_b: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged ``a`` or ``b``.

    NULL is a value on each side.
    """
    ca = a.groupBy(F.col(col_a).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    cb = b.groupBy(F.col(col_b).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return (ca.subtract(cb).select(F.lit("a").alias("side"), "value", "n")
            .unionByName(cb.subtract(ca).select(F.lit("b").alias("side"), "value", "n")))


def _grouped_counts(a: DataFrame, b: DataFrame, group_by: list[str]) -> DataFrame:
    ca = a.groupBy(*group_by).agg(F.count(F.lit(1)).alias("a_rows"))
    cb = b.groupBy(*group_by).agg(F.count(F.lit(1)).alias("b_rows"))
    if not group_by:
        # Two one-row totals, aligned on a constant key.
        return ca.withColumn("_k", F.lit(1)).join(cb.withColumn("_k", F.lit(1)), "_k", "full").drop("_k")
    return ca.join(cb, group_by, "full")


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: list[str] = (), strict: bool = False) -> DataFrame:
    """Groups whose row counts differ, with ``diff = |a_rows - b_rows|``.

    A group present on one side only has a NULL difference and passes unless
    ``strict``; the failure count of the check is the sum of ``diff``.
    """
    j = _grouped_counts(a, b, list(group_by))
    a_rows, b_rows = F.col("a_rows"), F.col("b_rows")
    if strict:
        a_rows, b_rows = F.coalesce(a_rows, F.lit(0)), F.coalesce(b_rows, F.lit(0))
    return (j.select(*group_by, a_rows.alias("a_rows"), b_rows.alias("b_rows"),
                     F.abs(a_rows - b_rows).alias("diff")).where(F.col("diff") > 0))


def check_fewer_rows_than(a: DataFrame, b: DataFrame, group_by: list[str] = (), strict: bool = False) -> DataFrame:
    """Groups where ``a`` is not strictly smaller than ``b``.

    ``delta`` is the excess, or 1 on a tie; one-sided groups pass unless
    ``strict``.
    """
    j = _grouped_counts(a, b, list(group_by))
    a_rows, b_rows = F.col("a_rows"), F.col("b_rows")
    if strict:
        a_rows, b_rows = F.coalesce(a_rows, F.lit(0)), F.coalesce(b_rows, F.lit(0))
    delta = F.when(a_rows == b_rows, F.lit(1)).when(a_rows > b_rows, a_rows - b_rows).otherwise(F.lit(0))
    return (j.select(*group_by, a_rows.alias("a_rows"), b_rows.alias("b_rows"), delta.alias("delta"))
            .where(F.col("delta") > 0))


def check_equality(a: DataFrame, b: DataFrame, compare_columns: list[str] | None = None,
                   exclude_columns: list[str] | None = None, precision: int | None = None) -> DataFrame:
    """Symmetric set difference tagged ``a_minus_b`` or ``b_minus_a``.

    Multiplicity is ignored and NULLs compare equal.  ``precision`` rounds
    numeric columns first (0 means no rounding).
    """
    if compare_columns and exclude_columns:
        raise ValueError("give compare_columns or exclude_columns, not both")
    cols = compare_columns or [c for c in a.columns if c not in (exclude_columns or [])]
    ignored = {c.lower() for c in exclude_columns or []}
    other = {c.lower() for c in b.columns} - ignored
    wanted = {c.lower() for c in cols}
    if wanted - other or (not compare_columns and other - wanted):
        raise ValueError("the two relations do not share the compared columns")

    def prep(df: DataFrame) -> DataFrame:
        out = []
        for c in cols:
            col = F.col(c)
            if precision and df.schema[c].dataType.typeName() in ("double", "float", "decimal"):
                col = F.round(col.cast("decimal(38,12)"), precision)
            out.append(col.alias(c))
        return df.select(*out)

    pa, pb = prep(a), prep(b)
    return (pa.subtract(pb).select(F.lit("a_minus_b").alias("which"), *cols)
            .unionByName(pb.subtract(pa).select(F.lit("b_minus_a").alias("which"), *cols)))


def check_expression(df: DataFrame, expression: str | Column, col: str | None = None) -> DataFrame:
    """Rows where the expression is false (NULL passes).

    With ``col``, the expression is appended to that column, as in
    ``check_expression(df, "> 0", "fare")``.
    """
    if isinstance(expression, str):
        expr = F.expr(f"`{col}` {expression}" if col else expression)
    else:
        expr = expression
    return df.where(~expr)


def check_exclusive_ranges(df: DataFrame, lower: str, upper: str, partition_by: list[str] = (),
                           gaps: str = "allowed", zero_length_range_allowed: bool = False,
                           busy_keys: bool = False) -> DataFrame:
    """Ranges that are inverted, have a NULL bound, or overlap the next one.

    Within each partition ranges are ordered by (lower, upper).  ``gaps``
    ``allowed``, ``not_allowed`` or ``required`` make ``upper`` compare
    ``<=``, ``=`` or ``<`` with the next range's ``lower``.  With ``busy_keys``
    a partition's ranges are dealt over several tasks, which costs a stored
    copy of ``df``.
    """
    order = [F.col(lower), F.col(upper)]
    w = Window.partitionBy(*partition_by).orderBy(*order)
    nxt = F.lead(lower).over(w)
    is_last = F.lead(F.lit(1)).over(w).isNull()
    lo, up = F.col(lower), F.col(upper)
    inverted_ok = lo <= up if zero_length_range_allowed else lo < up
    if gaps == "allowed":
        next_ok = up <= F.col("_next")
    elif gaps == "not_allowed":
        next_ok = up == F.col("_next")
    elif gaps == "required":
        next_ok = up < F.col("_next")
    else:
        raise ValueError(f"gaps must be allowed, not_allowed or required, not {gaps!r}")
    if busy_keys:
        found = with_neighbour(df.withColumn("_lower", F.struct(lower)), "_lower", "_found", [lower, upper], partition_by, following=True)
        staged = found.select(*df.columns, F.col(f"_found.{lower}").alias("_next"), F.col("_found").isNull().alias("_last"))
    else:
        staged = df.withColumn("_next", nxt).withColumn("_last", is_last)
    valid = F.coalesce(inverted_ok & (next_ok | F.col("_last")), F.lit(False))
    return staged.where(~valid).drop("_next", "_last")


def check_not_constant(df: DataFrame, col: str, group_by: list[str] = ()) -> DataFrame:
    """Groups whose ``col`` holds exactly one distinct non-NULL value.

    Tested as ``min = max``, which aggregates partially and needs no
    distinct count; an all-NULL group passes.
    """
    aggs = [F.min(col).alias("_lo"), F.max(col).alias("_hi")]
    g = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return g.where(F.col("_lo") == F.col("_hi")).select(*group_by, F.col("_lo").alias(col))


def check_not_empty_string(df: DataFrame, col: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose ``col`` is the empty string, after trimming spaces if asked."""
    c = F.trim(F.col(col)) if trim_whitespace else F.col(col)
    return df.where(c == "")


def check_not_null_proportion(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                              group_by: list[str] = ()) -> DataFrame:
    """Groups whose non-NULL share of ``col`` lies outside inclusive bounds."""
    share = (F.count(col) / F.count(F.lit(1))).alias("share")
    g = df.groupBy(*group_by).agg(share) if group_by else df.agg(share)
    return g.where((F.col("share") < at_least) | (F.col("share") > at_most))


def check_recency(df: DataFrame, field: str, now: Column, datepart: str, interval: int,
                  group_by: list[str] = (), ignore_time_component: bool = False) -> DataFrame:
    """Groups whose newest ``field`` is older than ``now`` minus the interval.

    An empty table has no group and passes.  ``now`` is a Column so runs are
    repeatable.
    """
    newest = F.max(F.to_date(field) if ignore_time_component else F.col(field)).alias("newest")
    g = df.groupBy(*group_by).agg(newest) if group_by else df.agg(newest)
    threshold = F.timestamp_add(datepart.upper(), F.lit(-interval), now)
    if ignore_time_component:
        threshold = F.to_date(threshold)
    return g.where(F.col("newest") < threshold)


def check_relationships(df: DataFrame, col: Column | str, to: DataFrame, field: str,
                        from_condition: Column | None = None, to_condition: Column | None = None,
                        alias: str = "key_value") -> DataFrame:
    """Non-NULL child keys with no parent, after a filter on each side.

    Repeated child rows are all reported.  The parent keys are reduced to
    distinct values and broadcast when small.
    """
    child = df.where(from_condition) if from_condition is not None else df
    parent = to.where(to_condition) if to_condition is not None else to
    keys = child.select(_c(col).alias(alias)).where(F.col(alias).isNotNull())
    parents = parent.select(F.col(field).cast(keys.schema[alias].dataType).alias(alias)).distinct()
    return lookup_join(keys, parents, alias, "left_anti")


def check_sequential_values(df: DataFrame, col: str, interval: int = 1, datepart: str | None = None,
                            group_by: list[str] = ()) -> DataFrame:
    """Values that are not the previous value plus one step.

    The first value of each group passes; a repeated value fails.  Output is
    the failing rows with ``previous``.
    """
    if group_by:
        w = Window.partitionBy(*group_by).orderBy(F.col(col))
        staged = df.select(*group_by, col).withColumn("previous", F.lag(col).over(w))
    else:
        # Ungrouped, the order spans the whole table: split it by value ranges.
        staged = with_neighbour(df.select(col), col, "previous", [col])
    if datepart is None:
        expected = F.col("previous") + F.lit(interval)
    elif datepart == "month":
        expected = F.add_months(F.col("previous"), interval)
    elif datepart == "day":
        expected = F.date_add(F.col("previous"), interval)
    else:
        expected = F.timestamp_add(datepart.upper(), F.lit(interval), F.col("previous"))
    return staged.where(F.col("previous").isNotNull() & (F.col(col) != expected))


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key combinations that occur more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def row_failures(df: DataFrame, failing: dict[str, Column], where: dict[str, Column] | None = None) -> DataFrame:
    """Failure counts of many row-level checks in one pass.

    ``failing`` maps a check name to the condition that marks a failing row
    (NULL passes); ``where`` optionally limits a check to some rows.  All
    counts come from one aggregate over ``df``.  Returns one row with a
    bigint column per check.
    """
    where = where or {}
    aggs = []
    for name, cond in failing.items():
        bad = F.coalesce(cond, F.lit(False))
        if name in where:
            bad = bad & F.coalesce(where[name], F.lit(False))
        aggs.append(F.count_if(bad).alias(name))
    return df.agg(*aggs)


def long_failures(failures: DataFrame) -> DataFrame:
    """A one-row frame of failure counts as rows of (check_name, failures)."""
    names = failures.columns
    return failures.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot(
        [], names, "check_name", "failures")


def check_report(failures: DataFrame, error_checks: set[str] = frozenset(),
                 warn_if: int = 0, error_if: int = 0,
                 thresholds: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """One row per check with its status.

    ``failures`` is either one row with a bigint column per check, or rows
    of (check_name, failures), such as the union of several groups of
    checks.  A check in ``error_checks`` is ``error`` when its count exceeds
    ``error_if``; any other failing check is ``warn`` (count above
    ``warn_if``); else ``pass``.  ``thresholds`` gives a check its own
    (warn_if, error_if), in which case it errors above its own ``error_if``
    whether listed or not.
    """
    long = failures if failures.columns == ["check_name", "failures"] else long_failures(failures)
    thresholds = thresholds or {}
    warn_at = F.lit(warn_if)
    error_at = F.when(F.col("check_name").isin(sorted(error_checks)), F.lit(error_if))
    for name, (w, e) in thresholds.items():
        warn_at = F.when(F.col("check_name") == name, F.lit(w)).otherwise(warn_at)
        error_at = F.when(F.col("check_name") == name, F.lit(e)).otherwise(error_at)
    status = (F.when(error_at.isNotNull() & (F.col("failures") > error_at), F.lit("error"))
              .when(F.col("failures") > warn_at, F.lit("warn"))
              .otherwise(F.lit("pass")))
    return long.select("check_name", F.col("failures").cast("bigint"), status.alias("status"))
