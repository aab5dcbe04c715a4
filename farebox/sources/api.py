"""Landed pages of a paginated JSON API turned into relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One trip record of the trip API, as a STRUCT type.
_POINT = "STRUCT<at: STRING, lat: DOUBLE, lon: DOUBLE>"
API_TRIP_TYPE = (
    "STRUCT<trip_id: BIGINT, vendor_name: STRING, "
    f"pickup: {_POINT}, dropoff: {_POINT}, "
    "passenger_count: BIGINT, trip_distance: DOUBLE, payment_type: STRING, "
    "fare: STRUCT<fare_amt: DOUBLE, surcharge: DOUBLE, tip_amt: DOUBLE, tolls_amt: DOUBLE, total_amt: DOUBLE>, "
    "rate_code: STRING, "
    "stops: ARRAY<STRUCT<seq: BIGINT, lat: DOUBLE, lon: DOUBLE>>>"
)


def scan_json_pages(spark: SparkSession, paths: str | list[str], record_type: str = API_TRIP_TYPE) -> DataFrame:
    """Records of JSON pages stored as files, one array per file.

    Each file is one page; an empty page (``[]``) adds no row.
    """
    pages = spark.read.text(paths, wholetext=True)
    return pages.select(F.explode(F.from_json("value", f"ARRAY<{record_type}>")).alias("r")).select("r.*")


def page_records(pages: DataFrame, record_type: str = API_TRIP_TYPE, body: str = "body",
                 status: str = "http_status") -> DataFrame:
    """Records of landed pages held as text; failed fetches are skipped.

    Only pages answered with status 200 whose body is a JSON array count; an
    error object or the final empty page yields nothing.
    """
    array = F.from_json(F.col(body), f"ARRAY<{record_type}>")
    ok = (F.col(status) == 200) & F.ltrim(F.col(body)).startswith("[")
    return pages.where(ok).select(F.explode(array).alias("r")).select("r.*")


def flatten(df: DataFrame, sep: str = "__", skip: tuple[str, ...] = ()) -> DataFrame:
    """Nested struct fields become top-level columns named ``parent__child``."""
    cols = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                cols.append(F.col(f"`{f.name}`.`{sub.name}`").alias(f"{f.name}{sep}{sub.name}"))
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = df.select(*cols)
    if any(isinstance(f.dataType, T.StructType) for f in out.schema.fields):
        return flatten(out, sep, skip)
    return out


def normalize_nested(records: DataFrame, key: str, child: str, position: str = "position") -> tuple[DataFrame, DataFrame]:
    """Split nested records into a parent table and a child table.

    The parent keeps one row per ``key`` (a page landed twice repeats its
    records) with structs flattened; the child has one row per element of the
    ``child`` array, carrying ``key`` and the element's position.
    """
    unique = records.dropDuplicates([key])
    parent = flatten(unique.drop(child))
    children = (unique.select(key, F.posexplode(child).alias(position, "_e"))
                .select(key, position, "_e.*"))
    return parent, children
