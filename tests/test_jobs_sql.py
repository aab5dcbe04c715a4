"""Each job against its DuckDB statement over the same tables."""

import pytest

from farebox.plans import  reports, trips
from tests.conftest import canon


def test_flagship_order_is_part_of_the_result(spark, sf, duck):
    got = [tuple(r) for r in trips.zone_revenue_on_day(spark, sf).collect()]
    want = duck.sql(trips.ZONE_REVENUE_ON_DAY_SQL).fetchall()
    assert [(r[0], r[2]) for r in got] == [(r[0], r[2]) for r in want]


@pytest.fixture(scope="module")
def odd_duck(data_root):
    import duckdb
    from tests.conftest import TABLES
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/odd/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trip_fact_has_one_row_per_key(spark, data_root, duck, odd_duck, scale):
    fact = reports.build_trip_fact(spark, f"{data_root}/{scale}")
    con = odd_duck if scale == "odd" else duck
    assert canon([tuple(r) for r in fact.drop("total_amount", "payment_type_name").collect()]) == canon(
        con.sql(reports.BUILD_TRIP_FACT_SQL).fetchall())
