"""Scalar Column expressions.

Each function takes and returns ``pyspark.sql.Column`` objects so it composes
into ``select``/``where`` and stays inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text forms

def number_text(c) -> Column:
    """Plain decimal text of a double: shortest digits, no exponent, no ``.0``.

    ``10.0`` gives ``10``, ``1.0E7`` gives ``10000000`` and ``5.0E-4`` gives
    ``0.0005``; this is how a database prints a float8 in text form.
    """
    c = _col(c)
    s = c.cast("string")
    plain = F.when(s.endswith(".0"), s.substr(F.lit(1), F.length(s) - 2)).otherwise(s)
    # Exponent forms go through an exact decimal and lose trailing zeros.
    small = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$", "")
    large = s.try_cast("decimal(38,0)").cast("string")
    expo = F.when(F.abs(c) >= F.lit(1e20), large).otherwise(small)
    return F.when(s.contains("E"), F.coalesce(expo, s)).otherwise(plain)


def text_form(c, dtype: T.DataType) -> Column:
    """Text form of a typed value, used when hashing rows."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return number_text(c)
    return c.cast("string")


def row_fingerprint(df_schema: T.StructType, cols: list[str], separator: str = "") -> Column:
    """MD5 of the text forms of ``cols`` joined by ``separator``; NULL is ``''``.

    With the default empty separator, (1, 23) and (12, 3) collide; that is the
    loader's documented behaviour and ``separator`` is there to avoid it.
    """
    types = {f.name: f.dataType for f in df_schema.fields}
    parts = [F.coalesce(text_form(F.col(c), types[c]), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(separator, *parts))


# Text written for a NULL field inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(cols: list, nulls_as_empty: bool = False) -> Column:
    """MD5 of the fields as text joined by ``-``.

    NULL is written as a marker, or as empty text with ``nulls_as_empty``,
    which gives the keys of tables built before the marker existed.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("" if nulls_as_empty else SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


# ---------------------------------------------------------------- dates

def year_from_period(c) -> Column:
    """Integer year before the first ``-`` of a period such as ``2019-08``."""
    return F.split(_col(c).cast("string"), "-").getItem(0).cast("bigint")


def file_month(source_file) -> Column:
    """The ``yyyy-MM`` embedded in a monthly file name."""
    return F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})", 1)


def date_parts(ts) -> dict[str, Column]:
    """Date, year, month and ``yyyy-MM`` label of a timestamp."""
    ts = _col(ts)
    return {
        "date": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "year_month": F.date_format(ts, "yyyy-MM"),
    }


def duration_hours(start, end) -> Column:
    """Whole seconds of ``end`` minus whole seconds of ``start``, in hours."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


# ---------------------------------------------------------------- arithmetic

def safe_add(cols: list) -> Column:
    """Sum across columns with NULL read as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(cols: list) -> Column:
    """First column minus the others, NULL read as 0."""
    return reduce(lambda a, b: a - b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_divide(numerator, denominator) -> Column:
    """Fractional division that gives NULL on a zero denominator."""
    d = _col(denominator).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(_col(numerator).cast("double") / d)


def round_decimal(c, places: int = 2) -> Column:
    """Round after a cast to decimal, so halves round away from zero."""
    return F.round(_col(c).cast("decimal(38,12)"), places).cast("double")


def money_sum(c, places: int = 2) -> Column:
    """Exact decimal sum of an amount, rounded and returned as a double.

    Summing decimals keeps the total independent of how rows are spread over
    partitions, which a floating-point sum is not.
    """
    return F.round(F.sum(_col(c).cast("decimal(20,6)")), places).cast("double")


def width_bucket(expr, min_value: float, max_value: float, num_buckets: int,
                 portable: bool = False) -> Column:
    """Equal-width histogram bucket.

    The standard form gives 0 below ``min_value`` and ``num_buckets + 1`` at or
    above ``max_value``.  ``portable=True`` reproduces the generic SQL formula,
    which tests ``x mod width`` and has no lower clamp.
    """
    x = _col(expr)
    if not portable:
        return F.width_bucket(x, F.lit(min_value), F.lit(max_value), F.lit(num_buckets))
    width = (F.lit(max_value) - F.lit(min_value)) / F.lit(num_buckets)
    raw = (x - F.lit(min_value)) / width
    on_edge = (x % width) == 0
    return (F.least(F.ceil(raw), F.lit(num_buckets + 1)) + F.when(on_edge, 1).otherwise(0)).cast("bigint")


# Earth radius in miles and the miles-to-kilometres factor of the distance.
EARTH_RADIUS_MI = 3961
MI_TO_KM = 1.60934


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin(F.radians((lat2 - lat1) / 2)), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
         * F.pow(F.sin(F.radians((lon2 - lon1) / 2)), 2))
    dist = F.lit(2) * F.lit(EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return dist * F.lit(MI_TO_KM) if unit == "km" else dist


# ---------------------------------------------------------------- URLs

def url_host(c) -> Column:
    """Host of a URL: scheme prefixes removed, text before ``/`` and ``?``."""
    s = _col(c)
    for prefix in ("android-app://", "http://", "https://"):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(c) -> Column:
    """Path of a URL without the leading ``/`` and the query string.

    With neither ``/`` nor ``?`` the whole stripped URL comes back, as the
    string-slicing formula this mirrors does.
    """
    s = _col(c)
    for prefix in ("http://", "https://"):
        s = F.replace(s, F.lit(prefix), F.lit(""))
    slash = F.coalesce(F.nullif(F.locate("/", s), F.lit(0)), F.locate("?", s) - 1)
    tail = F.substring(s, slash + 1, F.length(s))
    return F.split_part(F.when(slash < 0, s).otherwise(tail), F.lit("?"), F.lit(1))


def url_parameter(c, name: str) -> Column:
    """Value after the first ``name=`` up to ``&``; empty gives NULL."""
    value = F.split_part(F.split_part(_col(c), F.lit(f"{name}="), F.lit(2)), F.lit("&"), F.lit(1))
    return F.nullif(value, F.lit(""))


# ---------------------------------------------------------------- literals

def ntz(text: str) -> Column:
    """A wall-clock timestamp literal (no zone), e.g. ``ntz("2024-03-18")``."""
    return F.lit(text).cast("timestamp_ntz")


def date_lit(text: str) -> Column:
    """A date literal from ``yyyy-MM-dd`` text."""
    return F.lit(text).cast("date")


def shift_periods(part: str, n: int, ts) -> Column:
    """``ts`` moved by ``n`` periods of ``part`` (day, week, month, hour, ...)."""
    return F.timestamp_add(part.upper(), F.lit(n), _col(ts))


def periods_between(part: str, start, end) -> Column:
    """Number of ``part`` boundaries crossed from ``start`` to ``end``.

    Both times are truncated to the period first, so 23:59 to 00:01 is one
    day, as a date difference in SQL counts it.
    """
    unit = part.lower()
    trunc = "week" if unit == "week" else unit
    return F.timestamp_diff(part.upper(), F.date_trunc(trunc, _col(start)), F.date_trunc(trunc, _col(end)))
