import pytest
from pyspark.sql import functions as F

from farebox.functions.columns import ntz
from farebox.operators import incremental as I
from farebox.operators.tables import (
    append_table, create_if_absent, file_report, replace_table, write_date_partitioned, write_range_partitioned,
    write_repartitioned,
)
from tests.conftest import canon


def rows(spark, data):
    return spark.createDataFrame(data, "k string, d string, v int").withColumn("d", F.col("d").cast("timestamp_ntz"))


def test_insert_only_merge_keeps_twins_and_reruns_add_nothing(spark, scratch):
    target = f"{scratch}/t"
    batch = rows(spark, [("a", "2024-01-01", 1), ("a", "2024-01-01", 1), ("b", "2024-01-02", 2)])
    assert I.merge_insert_new(spark, target, batch, "k").count() == 3
    assert I.merge_insert_new(spark, target, batch, "k").count() == 3
    later = rows(spark, [("b", "2024-01-05", 9), ("c", "2024-01-05", 3)])
    assert I.merge_insert_new(spark, target, later, "k").count() == 4


def test_backfill_equals_month_by_month_merges(spark, scratch):
    data = [("a", "2024-01-01", 1, "01"), ("a", "2024-01-01", 1, "01"), ("a", "2024-01-01", 1, "02"),
            ("b", "2024-02-01", 2, "02"), ("c", "2024-03-01", 3, "03"), ("b", "2024-02-01", 2, "03")]
    df = spark.createDataFrame(data, "k string, d string, v int, month string")
    one_job = f"{scratch}/one"
    I.backfill(spark, one_job, df, "k", "month")
    stepwise = f"{scratch}/steps"
    for m in ("01", "02", "03"):
        I.merge_insert_new(spark, stepwise, df.where(F.col("month") == m).drop("month"), "k")
    assert canon(spark.read.parquet(one_job).collect()) == canon(spark.read.parquet(stepwise).collect())
    # A subrange followed by the remaining months gives the same rows; a rerun adds nothing.
    split = f"{scratch}/split"
    I.backfill(spark, split, df.where("month < '02'"), "k", "month")
    I.backfill(spark, split, df.where("month >= '02'"), "k", "month")
    I.backfill(spark, split, df, "k", "month")
    assert canon(spark.read.parquet(split).collect()) == canon(spark.read.parquet(one_job).collect())


def test_upsert_updates_inserts_and_rejects_repeated_keys(spark, scratch):
    target = f"{scratch}/t"
    replace_table(rows(spark, [("a", "2024-01-01", 1), ("b", "2024-01-02", 2), (None, "2024-01-03", 3)]), target)
    source = rows(spark, [("b", "2024-01-02", 20), ("c", "2024-01-04", 30), (None, "2024-01-03", 33)])
    first = canon(I.merge_upsert(spark, target, source, ["k"]).collect())
    assert canon(I.merge_upsert(spark, target, source, ["k"]).collect()) == first
    assert [r[2] for r in first] == [1, 20, 30, 33]
    with pytest.raises(ValueError):
        I.merge_upsert(spark, target, rows(spark, [("x", "2024-01-01", 1), ("x", "2024-01-02", 2)]), ["k"])


def test_delete_insert_replaces_keys_present_in_batch(spark, scratch):
    target = f"{scratch}/t"
    replace_table(rows(spark, [("a", "2024-01-01 08:00:00", 1), ("b", "2024-01-02 09:00:00", 2),
                               ("n", None, 0)]), target)
    batch = rows(spark, [("x", "2024-01-02 10:00:00", 9), ("x", "2024-01-02 10:00:00", 9)])
    key = F.to_date("d")
    first = canon(I.delete_insert(spark, target, batch, key).collect())
    assert canon(I.delete_insert(spark, target, batch, key).collect()) == first
    assert [r[0] for r in first] == ["a", "n", "x", "x"]


def test_replace_time_interval_clears_window_even_when_batch_is_empty(spark, scratch):
    target = f"{scratch}/t"
    replace_table(rows(spark, [("a", "2024-02-28", 1), ("b", "2024-03-05", 2), ("n", None, 0)]), target)
    empty = rows(spark, [])
    out = I.replace_time_interval(spark, target, empty, "d", ntz("2024-03-01"), ntz("2024-04-01"))
    assert sorted(r[0] for r in out.collect()) == ["a", "n"]
    batch = rows(spark, [("c", "2024-03-09", 3), ("z", "2024-05-01", 9)])
    out = I.replace_time_interval(spark, target, batch, "d", "2024-03-01", "2024-04-01")
    assert sorted(r[0] for r in out.collect()) == ["a", "c", "n"]


def test_table_writers(spark, scratch):
    df = rows(spark, [("a", "2024-01-01 08:00:00", 1), ("b", "2024-01-02 09:00:00", 2)])
    assert create_if_absent(df, f"{scratch}/c").count() == 2
    assert create_if_absent(df.limit(1), f"{scratch}/c").count() == 2
    append_table(df, f"{scratch}/ap")
    assert append_table(df, f"{scratch}/ap").count() == 4
    rep = write_repartitioned(spark.range(100), f"{scratch}/r", 4).collect()
    assert len(rep) == 4 and sum(r.rows for r in rep) == 100 and all(r.size_bytes > 0 for r in rep)
    part = write_date_partitioned(df, f"{scratch}/p", "d", ["v"], "day")
    assert sorted(str(r.day) for r in part.select("day").distinct().collect()) == ["2024-01-01", "2024-01-02"]
    years = spark.createDataFrame([(1999,), (2000,), (2013,), (2025,), (None,)], "year bigint")
    stored = write_range_partitioned(years, f"{scratch}/y", "year", 2000, 2025, 1, ["year"])
    got = {r.year: r.year_range for r in stored.collect()}
    assert got == {1999: None, 2000: 2000, 2013: 2013, 2025: None, None: None}
    assert file_report(spark, f"{scratch}/y").count() >= 1


def test_window_partitions_rewrite_only_the_window(spark, scratch):
    table = "farebox_window_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    old = rows(spark, [("a", "2024-02-28 10:00:00", 1), ("b", "2024-03-01 09:00:00", 2),
                       ("c", "2024-03-02 08:00:00", 3), ("d", "2024-03-03 07:00:00", 4)])
    I.ensure_partitioned_table(spark, table, old.withColumn("day", F.to_date("d")), "day", f"{scratch}/t")
    old.withColumn("day", F.to_date("d")).write.insertInto(table)
    batch = rows(spark, [("x", "2024-03-01 12:00:00", 9), ("y", "2024-04-01 00:00:00", 9)])
    # Window from 2024-03-01 06:00 to 2024-03-02 12:00: b is replaced by x, c is dropped.
    out = I.replace_window_partitions(spark, table, batch, "d", "2024-03-01 06:00:00", "2024-03-02 12:00:00", "day")
    assert sorted(r.k for r in out.collect()) == ["a", "d", "x"]
    again = I.replace_window_partitions(spark, table, batch, "d", "2024-03-01 06:00:00", "2024-03-02 12:00:00", "day")
    assert sorted(r.k for r in again.collect()) == ["a", "d", "x"]
    empty = I.replace_window_partitions(spark, table, batch.limit(0), "d", "2024-02-28 00:00:00", "2024-03-02 00:00:00", "day")
    assert sorted(r.k for r in empty.collect()) == ["d"]
    spark.sql(f"DROP TABLE {table}")


def test_partition_merges(spark, scratch):
    table = "farebox_merge_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    old = rows(spark, [("a", "2024-03-01 10:00:00", 1), ("b", "2024-03-01 11:00:00", 2),
                       ("c", "2024-03-02 08:00:00", 3), ("n", None, 0)]).withColumn("day", F.to_date("d"))
    I.ensure_partitioned_table(spark, table, old, "day", f"{scratch}/t")
    old.write.insertInto(table)
    src = rows(spark, [("b", "2024-03-01 11:00:00", 20), ("z", "2024-03-05 00:00:00", 26)]).withColumn("day", F.to_date("d"))
    up = I.merge_upsert_partitions(spark, table, src, ["k", "d"], "day")
    assert sorted((r.k, r.v) for r in up.collect()) == [("a", 1), ("b", 20), ("c", 3), ("n", 0), ("z", 26)]
    again = I.merge_upsert_partitions(spark, table, src, ["k", "d"], "day")
    assert sorted((r.k, r.v) for r in again.collect()) == [("a", 1), ("b", 20), ("c", 3), ("n", 0), ("z", 26)]
    batch = rows(spark, [("q", "2024-03-01 23:00:00", 7), ("m", None, 8)]).withColumn("day", F.to_date("d"))
    out = I.delete_insert_partitions(spark, table, batch, "day")
    assert sorted(r.k for r in out.collect()) == ["c", "m", "n", "q", "z"]
    with pytest.raises(ValueError):
        I.merge_upsert_partitions(spark, table, src.unionByName(src), ["k", "d"], "day")
    spark.sql(f"DROP TABLE {table}")


def test_bucketed_insert_only_merge(spark, scratch):
    table = "farebox_bucketed_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    batch = rows(spark, [("a", "2024-01-01", 1), ("a", "2024-01-01", 1), ("b", "2024-01-02", 2)])
    assert I.merge_insert_new_bucketed(spark, table, batch, "k", f"{scratch}/t", 4).count() == 3
    assert I.merge_insert_new_bucketed(spark, table, batch, "k", f"{scratch}/t", 4).count() == 3
    later = rows(spark, [("b", "2024-01-05", 9), ("c", "2024-01-05", 3)])
    out = I.merge_insert_new_bucketed(spark, table, later, "k", f"{scratch}/t", 4)
    assert sorted((r.k, r.v) for r in out.collect()) == [("a", 1), ("a", 1), ("b", 2), ("c", 3)]
    plan = spark.table(table).select("k").distinct()._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    spark.sql(f"DROP TABLE {table}")


def test_bucketed_merge_of_periods_equals_one_at_a_time(spark, scratch):
    batch = rows(spark, [("a", "2024-01-01", 1), ("a", "2024-01-01", 2), ("a", "2024-02-01", 3), ("b", "2024-02-01", 4),
                         (None, "2024-01-01", 5), (None, "2024-02-01", 6), ("old", "2024-02-01", 7)]).withColumn("month", F.month("d"))
    got = []
    for name, ranges, tasks in (("single", [[1], [2]], 1), ("range", [[1, 2]], 1), ("wide", [[1, 2]], 2)):
        table = f"farebox_periods_{name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        I.merge_insert_new_bucketed(spark, table, rows(spark, [("old", "2023-12-01", 0)]), "k", f"{scratch}/{name}", 4)
        for months in ranges:
            out = I.merge_insert_new_bucketed(spark, table, batch.where(F.col("month").isin(months)), "k", f"{scratch}/{name}", 4,
                                              tasks, period="month")
        got.append(sorted(r.v for r in out.collect()))
        spark.sql(f"DROP TABLE {table}")
    assert got == [[0, 1, 2, 4, 5, 6]] * 3


def test_bucketed_merge_shuffles_rows_once(spark, scratch):
    table, setting = "farebox_one_shuffle", "spark.sql.autoBroadcastJoinThreshold"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    rows(spark, [("a", "2024-01-01", 1), ("b", "2024-02-01", 2)]).withColumn("month", F.month("d")).write.parquet(f"{scratch}/batch")
    batch = spark.read.parquet(f"{scratch}/batch")
    I.merge_insert_new_bucketed(spark, table, batch.drop("month").where("k = 'a'"), "k", f"{scratch}/t", 4)
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # tables too large to broadcast
    try:
        for period in (None, "month"):
            new = I.new_rows_in_buckets(spark, table, batch, "k", 4, period)
            assert new._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
            assert [r.k for r in new.collect()] == ["b"]
    finally:
        spark.conf.set(setting, before)
    spark.sql(f"DROP TABLE {table}")


def test_path_merges_rewrite_only_touched_partitions(spark, scratch):
    target = f"{scratch}/t"
    old = rows(spark, [("a", "2024-03-01 10:00:00", 1), ("b", "2024-03-01 11:00:00", 2),
                       ("c", "2024-03-02 08:00:00", 3)]).withColumn("day", F.to_date("d"))
    old.write.partitionBy("day").parquet(target)
    before = {p for p in spark.read.parquet(target).inputFiles() if "day=2024-03-02" in p}
    src = rows(spark, [("b", "2024-03-01 11:00:00", 20), ("z", "2024-03-05 00:00:00", 26)]).withColumn("day", F.to_date("d"))
    up = I.merge_upsert(spark, target, src, ["k", "d"], partition_col="day")
    assert sorted((r.k, r.v) for r in up.collect()) == [("a", 1), ("b", 20), ("c", 3), ("z", 26)]
    assert {p for p in spark.read.parquet(target).inputFiles() if "day=2024-03-02" in p} == before
    batch = rows(spark, [("q", "2024-03-01 23:00:00", 7)]).withColumn("day", F.to_date("d"))
    out = I.delete_insert(spark, target, batch, F.col("day"), partition_col="day")
    assert sorted(r.k for r in out.collect()) == ["c", "q", "z"]
    assert sorted(r.k for r in I.delete_insert(spark, target, batch, F.col("day"), partition_col="day").collect()) == ["c", "q", "z"]


def test_writes_keep_file_counts_small(spark, scratch):
    table = "farebox_files_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    many = spark.range(0, 2000, 1, 16).select(F.md5(F.col("id").cast("string")).alias("k"), F.col("id").alias("v"))
    out = I.merge_insert_new_bucketed(spark, table, many, "k", f"{scratch}/b", 4)
    assert len(out.inputFiles()) == 4
    spark.sql(f"DROP TABLE {table}")
    days = spark.range(0, 3000, 1, 16).select(
        F.col("id").cast("string").alias("k"),
        (F.lit("2024-03-01").cast("timestamp_ntz") + F.expr("make_dt_interval(0, 0, CAST(id AS INT), 0)")).alias("d"),
        F.col("id").cast("int").alias("v"))
    table = "farebox_layout_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    I.ensure_partitioned_table(spark, table, days.withColumn("day", F.to_date("d")), "day", f"{scratch}/p")
    out = I.replace_window_partitions(spark, table, days, "d", "2024-03-01", "2024-03-04", "day")
    files = out.inputFiles()
    per_day = {}
    for f in files:
        day = f.split("day=")[1].split("/")[0]
        per_day[day] = per_day.get(day, 0) + 1
    assert out.count() == 3000 and len(per_day) == 3
    # Range layout: a task holds neighbouring rows, so files per day stay near tasks per day, not tasks.
    assert sum(per_day.values()) <= int(spark.conf.get("spark.sql.shuffle.partitions")) + len(per_day)
    spark.sql(f"DROP TABLE {table}")
