import math

import pytest
from pyspark.sql import functions as F

from farebox.functions import columns as C


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_number_text_matches_database_float_text(spark):
    data = [(10.0,), (0.54,), (1e7,), (0.0005,), (-0.0,), (123456.789,), (-17.31,), (None,)]
    got = one(spark, C.number_text("d"), data, "d double")
    assert got == ["10", "0.54", "10000000", "0.0005", "-0", "123456.789", "-17.31", None]


def test_fingerprint_has_no_separator_so_locations_collide(spark):
    df = spark.createDataFrame([(1, 1, 23, 10.0), (1, 12, 3, 10.0), (1, 12, 3, None)],
                               "v bigint, pu bigint, do bigint, fare double")
    ids = [r[0] for r in df.select(C.row_fingerprint(df.schema, ["v", "pu", "do", "fare"])).collect()]
    assert ids[0] == ids[1]
    assert ids[2] != ids[1]
    import hashlib
    assert ids[0] == hashlib.md5(b"112310").hexdigest()
    assert ids[2] == hashlib.md5(b"1123").hexdigest()
    sep = [r[0] for r in df.select(C.row_fingerprint(df.schema, ["v", "pu", "do"], separator="|")).collect()]
    assert sep[0] != sep[1]


def test_surrogate_key_writes_null_marker(spark):
    import hashlib
    got = one(spark, C.surrogate_key(["a", "b", "c"]), [("x", None, 2019)], "a string, b string, c bigint")
    assert got == [hashlib.md5(b"x-_dbt_utils_surrogate_key_null_-2019").hexdigest()]


def test_year_from_period(spark):
    assert one(spark, C.year_from_period("p"), [("2019",), ("2019-08",), (None,)], "p string") == [2019, 2019, None]


def test_url_functions_slice_strings(spark):
    data = [("http://x.com:80/a#top",), ("https://h.example/v1/trips?run=r1&page=2&utm_source=loader",),
            ("x.com",), ("x.com?id=1",), ("android-app://app.x/path",), ("?xid=1&id=2",)]
    df = spark.createDataFrame(data, "u string")
    rows = df.select(C.url_host("u"), C.url_path("u"), C.url_parameter("u", "id"), C.url_parameter("u", "page")).collect()
    assert rows[0][:2] == ("x.com:80", "a#top")
    assert rows[1][:2] == ("h.example", "v1/trips") and rows[1][3] == "2"
    assert rows[2][:2] == ("x.com", "x.com")
    assert rows[3][:3] == ("x.com", "", "1")
    assert rows[4][0] == "app.x"
    # A plain substring match: 'id=' also matches inside 'xid='.
    assert rows[5][2] == "1"
    assert rows[0][3] is None


def test_width_bucket_standard_and_portable(spark):
    data = [(12.0,), (-5.0,), (4.0,), (10.0,), (0.0,)]
    std = one(spark, C.width_bucket("x", 0, 10, 5), data, "x double")
    assert std == [6, 0, 3, 6, 1]
    port = one(spark, C.width_bucket("x", 1, 11, 5, portable=True), [(4.0,)], "x double")
    assert port == [3]


def test_haversine_known_distance(spark):
    got = one(spark, C.haversine_distance("a", "b", "c", "d", unit="km"), [(0.0, 0.0, 0.0, 1.0)],
              "a double, b double, c double, d double")[0]
    assert math.isclose(got, 2 * 3961 * math.asin(math.sin(math.radians(0.5))) * 1.60934, rel_tol=1e-12)
    with pytest.raises(ValueError):
        C.haversine_distance("a", "b", "c", "d", unit="nm")


def test_safe_arithmetic(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None), (4, 2, 0)], "a int, b int, c int")
    rows = df.select(C.safe_add(["a", "b", "c"]), C.safe_subtract(["a", "b", "c"]), C.safe_divide("a", "c")).collect()
    assert [tuple(r) for r in rows] == [(4, -2, 1 / 3), (0, 0, None), (6, 2, None)]


def test_duration_uses_whole_seconds(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00", "2024-01-01 12:30:30"), ("2024-01-02 00:00:00", "2024-01-01 23:00:00")],
                               "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    assert [r[0] for r in df.select(C.duration_hours("a", "b")).collect()] == [2.5083333333333333, -1.0]


def test_money_sum_is_exact(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 5, "x double")
    assert df.agg(C.money_sum("x")).first()[0] == 2.0


def test_period_arithmetic(spark):
    df = spark.createDataFrame([("2024-01-31 23:59:00", "2024-02-01 00:01:00")], "a string, b string")
    df = df.select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
    row = df.select(C.periods_between("day", "a", "b"), C.periods_between("month", "a", "b"),
                    C.shift_periods("month", 1, "a")).first()
    assert row[0] == 1 and row[1] == 1 and str(row[2]) == "2024-02-29 23:59:00"
