"""Set operations, pivot and unpivot, and generated series."""

from __future__ import annotations

import datetime as dt
import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.naming import slugify


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates."""
    return a.union(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``; NULLs compare equal."""
    return a.subtract(b)


def union_relations(relations: list[tuple[str, DataFrame]], column_override: dict[str, str] | None = None,
                    include: list[str] = (), exclude: list[str] = (),
                    source_column_name: str | None = "_source_relation",
                    where: str | None = None) -> DataFrame:
    """Union inputs over the superset of their columns.

    Columns appear in first-seen order and take the type they have in the
    first input that has them (``column_override`` wins); an input lacking a
    column gets NULL.  Each row is tagged with its input's name and every
    input may be filtered by ``where`` first.  Names are matched without
    regard to case.
    """
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, str] = {}
    for _, df in relations:
        for f in df.schema.fields:
            k = f.name.lower()
            if (inc and k not in inc) or k in exc or k in types:
                continue
            order.append(f.name)
            types[k] = f.dataType.simpleString()
    for name, t in (column_override or {}).items():
        types[name.lower()] = t
    out = None
    for name, df in relations:
        src = df.where(where) if where else df
        present = {f.name.lower(): f.name for f in src.schema.fields}
        cols = [F.lit(name).alias(source_column_name)] if source_column_name else []
        for c in order:
            t = types[c.lower()]
            if c.lower() in present:
                cols.append(F.col(f"`{present[c.lower()]}`").cast(t).alias(c))
            else:
                cols.append(F.lit(None).cast(t).alias(c))
        part = src.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _like_to_glob(pattern: str) -> str:
    return pattern.replace("*", "[*]").replace("?", "[?]").replace("%", "*").replace("_", "?")


def relations_by_pattern(spark: SparkSession, database: str, table_pattern: str,
                         exclude: str = "") -> list[str]:
    """Catalog tables of ``database`` whose names match a LIKE pattern.

    Matching ignores case; ``exclude`` is a LIKE pattern of names to skip.
    Only catalog metadata is read.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database))
    keep = [n for n in names if fnmatch.fnmatchcase(n.lower(), _like_to_glob(table_pattern.lower()))]
    if exclude:
        keep = [n for n in keep if not fnmatch.fnmatchcase(n.lower(), _like_to_glob(exclude.lower()))]
    return keep


def union_by_pattern(spark: SparkSession, database: str, table_pattern: str, exclude: str = "",
                     **kwargs) -> DataFrame:
    """Union all tables whose names match ``table_pattern`` (see union_relations).

    ``database`` with a ``%`` is a LIKE pattern of databases; rows are then
    tagged ``database.table``.
    """
    if "%" in database:
        glob = _like_to_glob(database.lower())
        databases = sorted(d.name for d in spark.catalog.listDatabases() if fnmatch.fnmatchcase(d.name.lower(), glob))
        names = [f"{d}.{n}" for d in databases for n in relations_by_pattern(spark, d, table_pattern, exclude)]
        relations = [(n, spark.table(n)) for n in names]
    else:
        relations = [(n, spark.table(f"{database}.{n}"))
                     for n in relations_by_pattern(spark, database, table_pattern, exclude)]
    if not relations:
        raise ValueError(f"no table of {database} matches {table_pattern!r}")
    return union_relations(relations, **kwargs)


_COMPARISONS = {
    "=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<>": lambda c, v: c != v,
    "<": lambda c, v: c < v, "<=": lambda c, v: c <= v, ">": lambda c, v: c > v, ">=": lambda c, v: c >= v,
}


def pivot(df: DataFrame, keys: list[str], column: str, values: list, agg: str = "sum",
          then_value=1, else_value=0, prefix: str = "", suffix: str = "",
          quote_identifiers: bool = True, names: list[str] | None = None, cmp: str = "=",
          distinct: bool = False) -> DataFrame:
    """One aggregate column per value of ``column``.

    Each cell is ``agg(CASE WHEN column <cmp> value THEN then ELSE else END)``,
    so a value absent from a group gives 0 rather than NULL; ``distinct``
    aggregates distinct cell values.  Unquoted names are slugified; ``names``
    sets them explicitly.
    """
    if cmp not in _COMPARISONS:
        raise ValueError(f"unsupported comparison {cmp!r}")
    fn = {"sum": F.sum_distinct, "count": F.count_distinct}.get(agg) if distinct else getattr(F, agg)
    if fn is None:
        raise ValueError(f"no distinct form of {agg!r}")
    out_cols = []
    for i, v in enumerate(values):
        if names:
            alias = names[i]
        else:
            alias = f"{prefix}{v}{suffix}"
            alias = alias if quote_identifiers else slugify(alias)
        cell = F.when(_COMPARISONS[cmp](F.col(column), F.lit(v)), F.lit(then_value)).otherwise(F.lit(else_value))
        out_cols.append(fn(cell).alias(alias))
    return df.groupBy(*keys).agg(*out_cols)


def unpivot(df: DataFrame, cast_to: str = "string", exclude: list[str] = (), remove: list[str] = (),
            field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Columns become rows of (field name, value); NULL values stay as rows.

    ``exclude`` columns are kept as identifiers, in the order given, and
    ``remove`` columns are dropped.  Runs as one pass (``Expand``), not one scan per column.
    """
    ids = list(exclude)
    vals = [c for c in df.columns if c not in exclude and c not in remove]
    cast = df.select(*ids, *[F.col(c).cast(cast_to).alias(c) for c in vals])
    return cast.unpivot(ids, vals, field_name, value_name)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to ``upper_bound``."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_DAYS = {"day": 1, "week": 7}
MONDAY = dt.date(1970, 1, 5)
_MONTHS = {"month": 1, "quarter": 3, "year": 12}
_MINUTES = {"minute": 1, "hour": 60}


def date_spine(spark: SparkSession, datepart: str, start: dt.date, end: dt.date) -> DataFrame:
    """One ``date_<datepart>`` row per period from ``start``; ``end`` excluded.

    Hours and minutes are times without a zone and take dates (midnight) or
    datetimes as bounds; the other periods are dates.  The number of rows is
    the number of period boundaries between the bounds; weeks begin on Monday.
    """
    if datepart in _DAYS:
        first, last = ((day - MONDAY).days // _DAYS[datepart] for day in (start, end))
        n = last - first
    elif datepart in _MONTHS:
        size = _MONTHS[datepart]
        n = (end.year * 12 + end.month - 1) // size - (start.year * 12 + start.month - 1) // size
    elif datepart in _MINUTES:
        first, last = (dt.datetime.fromisoformat(d.isoformat()) for d in (start, end))
        n = -((first - last) // dt.timedelta(minutes=_MINUTES[datepart]))
    else:
        raise ValueError(f"unsupported datepart {datepart!r}")
    if n <= 0:
        raise ValueError("the date range is empty")
    i = F.col("id").cast("int")
    if datepart in _DAYS:
        d = F.date_add(F.lit(start), i * _DAYS[datepart])
    elif datepart in _MONTHS:
        d = F.add_months(F.lit(start), i * _MONTHS[datepart])
    else:
        d = F.lit(first.isoformat(" ")).cast("timestamp_ntz") + F.make_dt_interval(mins=i * _MINUTES[datepart])
    return spark.range(n).select(d.alias(f"date_{datepart}"))
