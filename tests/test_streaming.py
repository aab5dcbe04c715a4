import datetime as dt
import json

from pyspark.sql import functions as F

from farebox.streaming.messages import encode_trip_message, parse_trip_message, read_message_stream
from farebox.streaming.windows import (
    run_to_sink, session_count, session_count_batch, threshold_count, tumbling_count, tumbling_sum, with_event_time,
)
from tests.conftest import canon


def message(t, pu=74, tip=1.0, dist=1.0):
    return json.dumps({"lpep_pickup_datetime": t, "lpep_dropoff_datetime": t, "PULocationID": pu,
                       "DOLocationID": 1, "passenger_count": 1.0, "trip_distance": dist, "tip_amount": tip,
                       "total_amount": 10.0})


def land_batches(spark, folder, batches):
    """Write each batch of message values as its own file, in order."""
    n = 0
    for i, values in enumerate(batches):
        data = [(n + j, "green-trips", dt.datetime(2024, 10, 1), v) for j, v in enumerate(values)]
        n += len(values)
        spark.createDataFrame(data, "msg_id bigint, topic string, sent_at timestamp, value string") \
            .coalesce(1).write.mode("append").parquet(f"{folder}/b{i:03d}")


def stream(spark, folder):
    raw = read_message_stream(spark, folder, options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    return parse_trip_message(raw, keep=["msg_id"])


def test_parse_is_lenient_per_field(spark):
    # Made-up messages: quoted and decimal ids, broken JSON, blank and fractional times.
    values = [message("2024-10-01 00:03:35"), message("2024-10-01 00:03:35").replace("74", '"74"'),
              message("2024-10-01 00:03:35").replace(": 74", ": 74.0"), '{"PULocationID": 74, "trip',
              message(""), message("2024-10-01 00:03:35.5"), "[1, 2]", json.dumps({"trip_distance": "7"}),
              json.dumps({"lpep_pickup_datetime": "2024-10-01 00:03:35", "tip_amount": "NaN", "PULocationID": 3000000000})]
    df = spark.createDataFrame(list(enumerate(values)), "msg_id bigint, value string")
    out = {r.msg_id: r for r in parse_trip_message(df, keep=["msg_id"]).collect()}
    assert out[0].PULocationID == 74 and out[0].event_time == dt.datetime(2024, 10, 1, 0, 3, 35)
    assert out[1].PULocationID is None and out[1].event_time is not None and out[1].tip_amount == 1.0
    assert out[2].PULocationID is None and out[2].DOLocationID == 1
    assert out[3].is_object is False and out[3].PULocationID is None
    assert out[4].event_time is None and out[5].event_time is None
    assert out[6].is_object is False
    assert out[7].is_object is True and out[7].trip_distance is None
    assert out[8].tip_amount is None and out[8].PULocationID is None and out[8].event_time is not None


def test_encode_fills_missing_numbers_and_formats_times(spark):
    df = spark.createDataFrame([("2024-10-01 00:03:35", "74", None, 2.5)],
                               "t string, PULocationID string, passenger_count int, trip_distance double")
    df = df.withColumn("t", F.col("t").cast("timestamp_ntz")).withColumn("DOLocationID", F.lit("7")) \
        .withColumn("tip_amount", F.lit(None).cast("double")).withColumn("total_amount", F.lit(3.0))
    value = json.loads(df.select(encode_trip_message(df, "t", "t")).first()[0])
    assert value == {"lpep_pickup_datetime": "2024-10-01 00:03:35", "lpep_dropoff_datetime": "2024-10-01 00:03:35",
                     "PULocationID": 74, "DOLocationID": 7, "passenger_count": 0.0, "trip_distance": 2.5,
                     "tip_amount": 0.0, "total_amount": 3.0}


# Micro-batches in arrival order.  Rows are dropped against the watermark of
# the batch before, so 00:01:00 (third batch) is late for its closed window
# while 00:06:00 (second batch) still counts in the open one.
BATCHES = [["2024-10-01 00:00:10", "2024-10-01 00:04:59", "2024-10-01 00:05:00", "2024-10-01 00:07:00"],
           ["2024-10-01 00:06:00"], ["2024-10-01 00:01:00"], ["2024-10-01 00:20:00"]]


def test_late_rows_and_open_windows(spark, scratch):
    land_batches(spark, f"{scratch}/src", [[message(t) for t in b] for b in BATCHES])
    counts = tumbling_count(with_event_time(stream(spark, f"{scratch}/src")), "PULocationID")
    out = run_to_sink(counts, f"{scratch}/sink", f"{scratch}/ck")
    got = canon([(r.window_start.strftime("%H:%M"), r.num_trips) for r in out.collect()])
    assert got == [("00:00", 2), ("00:05", 3)]


def test_sessions_merge_within_gap(spark, scratch):
    land_batches(spark, f"{scratch}/src", [[message(t) for t in b] for b in BATCHES])
    sessions = session_count(with_event_time(stream(spark, f"{scratch}/src")), "PULocationID")
    out = run_to_sink(sessions, f"{scratch}/sink", f"{scratch}/ck").collect()
    assert [(r.window_start.strftime("%H:%M:%S"), r.window_end.strftime("%H:%M:%S"), r.num_trips) for r in out] \
        == [("00:00:10", "00:12:00", 5)]
    times = ["2024-10-01 00:00:00", "2024-10-01 00:05:00", "2024-10-01 00:10:01", "2024-10-01 01:00:00"]
    batch = spark.createDataFrame([(i, message(t)) for i, t in enumerate(times)], "msg_id bigint, value string")
    parsed = parse_trip_message(batch, keep=["msg_id"])
    got = sorted(r.num_trips for r in session_count(parsed, "PULocationID").collect())
    assert got == [1, 1, 2]


def test_restart_from_checkpoint_adds_no_duplicates(spark, scratch):
    land_batches(spark, f"{scratch}/src", [[message(t) for t in BATCHES[0]]])
    def job():
        tips = tumbling_sum(with_event_time(stream(spark, f"{scratch}/src")), "tip_amount", "5 minutes")
        return run_to_sink(tips, f"{scratch}/sink", f"{scratch}/ck")
    first = canon(job().collect())
    assert canon(job().collect()) == first
    land_batches(spark, f"{scratch}/src/more", [[message("2024-10-01 00:30:00")]])
    after = canon(job().collect())
    assert len(after) == len(set(after)) and set(first) <= set(after) and len(after) == 2


def test_threshold_count_complete_mode(spark, scratch):
    # Made-up messages: one broken, one without a distance.
    values = [message("2024-10-01 00:00:01", dist=7.5), message("2024-10-01 00:00:02", dist=5.0),
              "not json", json.dumps({"PULocationID": 1})]
    land_batches(spark, f"{scratch}/src", [values])
    parsed = stream(spark, f"{scratch}/src").where(F.col("is_object"))
    out = run_to_sink(threshold_count(parsed, "trip_distance", 5.0), f"{scratch}/sink", f"{scratch}/ck",
                      output_mode="complete")
    assert [tuple(r) for r in out.collect()] == [(3, 1)]


def test_batch_sessions_across_day_buckets_equal_one_pass(spark):
    import random
    rnd = random.Random(11)
    base = dt.datetime(2024, 10, 1, 23, 0, 0)
    rows = []
    for i in range(400):
        loc = rnd.choice([1, 1, 1, 2, 3])
        rows.append((i, base + dt.timedelta(seconds=rnd.randint(0, 7200)), loc))
    # A session that crosses midnight.
    rows += [(900, dt.datetime(2024, 10, 2, 23, 58), 9), (901, dt.datetime(2024, 10, 3, 0, 2), 9)]
    df = spark.createDataFrame(rows, "msg_id bigint, event_time timestamp, PULocationID int")
    two_step = canon(session_count_batch(df, "PULocationID").collect())
    one_pass = canon(session_count(df, "PULocationID").collect())
    assert two_step == one_pass
    assert [r for r in two_step if r[2] == 9][0][3] == 2


def test_batch_writer_replays_without_duplicates(spark, scratch):
    from farebox.streaming.windows import batch_writer, run_to_table
    write = batch_writer(f"{scratch}/table")
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write(batch, 0)
    write(batch, 0)
    write(batch.limit(1), 1)
    assert spark.read.parquet(f"{scratch}/table").count() == 3
    land_batches(spark, f"{scratch}/src", [[message(t) for t in BATCHES[0]]])
    counts = tumbling_count(with_event_time(stream(spark, f"{scratch}/src")), "PULocationID")
    out = run_to_table(counts, f"{scratch}/sink", f"{scratch}/ck")
    assert sorted(r.num_trips for r in out.collect()) == [2]


def test_stream_job_resumes_from_its_sink(spark, sf, scratch):
    from farebox.plans import stream_jobs
    first = canon(stream_jobs.stream_hourly_tips(spark, sf, sink=f"{scratch}/job").collect())
    again = canon(stream_jobs.stream_hourly_tips(spark, sf, sink=f"{scratch}/job").collect())
    assert first == again and len(first) > 0
    land_batches(spark, f"{scratch}/src", [[message("2024-10-01 00:00:10", tip=2.0), message("2024-10-01 03:00:00")]])
    raw = read_message_stream(spark, f"{scratch}/src", options={"recursiveFileLookup": "true"})
    out = stream_jobs.stream_hourly_tips(spark, sf, source=raw, sink=f"{scratch}/own").collect()
    assert [(r.window_start.hour, r.total_tip) for r in out] == [(0, 2.0)]
