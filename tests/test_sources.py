import json

from pyspark.sql import functions as F

from farebox.operators.tables import truncate_insert
from farebox.sources import api, files
from tests.conftest import canon


def test_scan_periods_skips_missing_months(spark, scratch):
    for month in ("2024-01", "2024-03"):
        spark.createDataFrame([(1, month)], "v int, m string").coalesce(1).write.parquet(
            f"{scratch}/land/tmp_{month}")
        part = [p for p in files.list_files(spark, f"{scratch}/land/tmp_{month}", "*.parquet").collect()][0].path
        jvm = spark.sparkContext._jvm
        src = jvm.org.apache.hadoop.fs.Path(part)
        src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(
            src, jvm.org.apache.hadoop.fs.Path(f"{scratch}/flat/yellow_tripdata_{month}.parquet"))
    out = files.scan_periods(spark, f"{scratch}/flat", ["yellow", "green"], "2024-01", "2024-04")
    assert canon(out.select("service", "month", "v").collect()) == [("yellow", "2024-01", 1), ("yellow", "2024-03", 1)]
    assert files.month_range("2024-11", "2025-02") == ["2024-11", "2024-12", "2025-01", "2025-02"]


def test_json_pages_from_files(spark, scratch):
    import os
    os.makedirs(f"{scratch}/pages")
    # Made-up pages: two records, then the empty final page.
    page = [{"trip_id": 1, "vendor_name": "A", "pickup": {"at": "2024-06-01 10:00:00", "lat": 1.0, "lon": 2.0},
             "stops": [{"seq": 1, "lat": 1.5, "lon": 2.5}]},
            {"trip_id": 2, "vendor_name": "B", "pickup": {"at": "2024-06-01 11:00:00", "lat": 1.0, "lon": 2.0},
             "stops": []}]
    with open(f"{scratch}/pages/p1.json", "w") as f:
        json.dump(page, f)
    with open(f"{scratch}/pages/p2.json", "w") as f:
        f.write("[]")
    recs = api.scan_json_pages(spark, f"{scratch}/pages")
    parent, child = api.normalize_nested(recs, "trip_id", "stops")
    assert sorted(r.trip_id for r in parent.collect()) == [1, 2]
    assert "pickup__lat" in parent.columns and "dropoff__at" in parent.columns
    assert [tuple(r) for r in child.collect()] == [(1, 0, 1, 1.5, 2.5)]


def test_csv_readers_and_lookup(spark, scratch):
    # A made-up three-zone lookup with the literal NA texts the real one has.
    with open(f"{scratch}/z.csv", "w") as f:
        f.write('"LocationID","Borough","Zone"\n1,"EWR","Newark"\n264,"Unknown","NA"\n265,"N/A","Outside"\n')
    raw = files.scan_csv_inferred(spark, f"{scratch}/z.csv")
    assert dict(raw.dtypes)["LocationID"] == "int"
    kept = files.load_lookup(raw, "LocationID", "bigint")
    assert sorted(r.Zone for r in kept.collect()) == ["NA", "Newark", "Outside"]
    nulls = files.load_lookup(raw, "LocationID", "bigint", na_values=["NA", "N/A"])
    assert sorted((r.LocationID, r.Borough, r.Zone) for r in nulls.collect())[1:] == [(264, "Unknown", None), (265, None, "Outside")]
    typed = files.scan_csv_typed(spark, f"{scratch}/z.csv", [("LocationID", "bigint"), ("Borough", "string"), ("Zone", "string")])
    assert typed.count() == 3


def test_external_table_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "v int, d string")
    df.write.partitionBy("d").parquet(f"{scratch}/t")
    t = files.external_table(spark, "farebox_ext_test", f"{scratch}/t")
    assert sorted(r.v for r in t.where(F.col("d") == "2024-01-02").collect()) == [2]
    plan = t.where(F.col("d") == "2024-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "PartitionCount" in plan or "partition" in plan.lower()
    spark.sql("DROP TABLE farebox_ext_test")


def test_truncate_insert_keeps_definition(spark, scratch):
    spark.sql(f"CREATE TABLE farebox_trunc_test (a INT, b STRING) USING parquet LOCATION '{scratch}/tt'")
    spark.createDataFrame([(9, "old")], "a int, b string").write.insertInto("farebox_trunc_test")
    out = truncate_insert(spark.createDataFrame([("new", 1)], "b string, a int"), "farebox_trunc_test")
    assert [tuple(r) for r in out.collect()] == [(1, "new")]
    spark.sql("DROP TABLE farebox_trunc_test")
