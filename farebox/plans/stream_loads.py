"""Permanent tables kept by the trip message stream.

Each micro-batch is merged into tables partitioned by trip date.  Copies of a
message have the same text and so the same date, so a merge compares only the
dates it touches, however long the stream's history is.  All writes can be
repeated: a batch that a restart replays finds its rows in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.columns import money_sum
from farebox.operators.incremental import merge_insert_partitions
from farebox.operators.ordered import with_running
from farebox.operators.relational import lookup_join
from farebox.plans.common import zones
from farebox.plans.stream_jobs import PARSED_COLUMNS, STREAM_PARSE_TRIPS_SQL, parsed_messages, raw_message_stream
from farebox.session import run_folder
from farebox.streaming.messages import parse_trip_message

TRIPS = ("message_key string, msg_id long, event_time timestamp, PULocationID int, DOLocationID int, passenger_count double, "
         "trip_distance double, tip_amount double, total_amount double, trip_date date")
QUARANTINE = "msg_id long, value string, sent_part long"
REPORT = "PULocationID int, Borough string, Zone string, trips long, revenue double, tips double, trip_date date"
# Messages in one partition of the quarantine table, by message number.
QUARANTINE_PART = 10_000_000

STREAM_LOAD_TRIPS_SQL = f"""
SELECT * FROM ({STREAM_PARSE_TRIPS_SQL}) WHERE msg_id IN (SELECT MIN(msg_id) FROM trip_messages GROUP BY value)
"""

STREAM_ZONE_REVENUE_SQL = f"""
SELECT CAST(event_time AS DATE) AS trip_date, PULocationID, Borough, Zone, COUNT(*) AS trips,
       CAST(ROUND(SUM(CAST(COALESCE(total_amount, 0) AS DECIMAL(20,6))), 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(CAST(COALESCE(tip_amount, 0) AS DECIMAL(20,6))), 2) AS DOUBLE) AS tips
FROM ({STREAM_LOAD_TRIPS_SQL}) LEFT JOIN taxi_zones ON LocationID = PULocationID GROUP BY ALL
"""

STREAM_LATENESS_PROFILE_SQL = f"""
WITH late AS (SELECT greatest(0, COALESCE(date_diff('second', event_time, max(event_time) OVER (
                  ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0)) AS lateness_seconds
              FROM ({STREAM_PARSE_TRIPS_SQL}))
SELECT lateness_seconds, COUNT(*) AS messages,
       SUM(COUNT(*)) OVER (ORDER BY lateness_seconds) / (SELECT COUNT(*) FROM late)::DOUBLE AS kept_share
FROM late GROUP BY lateness_seconds
"""


def stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRIPS).parquet(f"{folder}/trips")


def quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without a readable trip, unchanged."""
    return spark.read.schema(QUARANTINE).parquet(f"{folder}/quarantine").drop("sent_part")


def store_trips(messages: DataFrame, folder: str) -> None:
    """Merge ``messages`` (msg_id, value) into the trip and the quarantine table of ``folder``.

    Messages with the same text are one trip, with the smallest number among
    the batch's copies; a trip that is stored already stays as it is.
    """
    parsed = parse_trip_message(messages.groupBy("value").agg(F.min("msg_id").alias("msg_id")), keep=["msg_id", "value"])
    trips = parsed.where("event_time is not null").select(
        F.sha2("value", 256).alias("message_key"), *PARSED_COLUMNS,
        # The date as written, whatever the session's time zone.
        F.to_date(F.substring("lpep_pickup_datetime", 1, 10)).alias("trip_date"))
    merge_insert_partitions(f"{folder}/trips", trips, "message_key", "trip_date")
    unreadable = parse_trip_message(messages, keep=["msg_id", "value"]).where("event_time is null").select(
        "msg_id", "value", F.floor(F.col("msg_id") / QUARANTINE_PART).alias("sent_part"))
    merge_insert_partitions(f"{folder}/quarantine", unreadable, "msg_id", "sent_part")


def _run_batches(source: DataFrame, folder: str, store: Callable[[DataFrame], None]) -> None:
    """Hand every micro-batch of ``source`` to ``store``, until the input available now is read."""
    def held(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            store(batch)
        finally:
            batch.unpersist()

    query = (source.select("msg_id", "value").writeStream.foreachBatch(held)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_load_trips(spark: SparkSession, root: str, source: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Load the trip topic into a permanent table: each trip once, however often and late it was sent.

    Unreadable messages go to a quarantine table beside it.  A run with the
    same ``folder`` resumes where the last one stopped.  Messages are expected
    in the order of their numbers.
    """
    folder = folder or run_folder(spark, "stream_load_trips")
    _run_batches(source or raw_message_stream(spark, root), folder, lambda batch: store_trips(batch, folder))
    return stored_trips(spark, folder).select(*PARSED_COLUMNS)


def report_days(spark: SparkSession, root: str, folder: str, days: list) -> None:
    """Write the report of these days anew from the stored trips."""
    zeros = stored_trips(spark, folder).where(F.col("trip_date").isin(days)).na.fill(0.0, ["total_amount", "tip_amount"])
    sums = zeros.groupBy("trip_date", "PULocationID").agg(
        F.count("*").alias("trips"), money_sum("total_amount").alias("revenue"), money_sum("tip_amount").alias("tips"))
    names = zones(spark, root).select(F.col("LocationID").cast("int").alias("PULocationID"), "Borough", "Zone")
    (lookup_join(sums, names, "PULocationID", "left").repartition("trip_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("trip_date").parquet(f"{folder}/report"))


def stream_zone_revenue(spark: SparkSession, root: str, source: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Keep revenue and tips per day and pickup zone current while trip messages arrive.

    Trips are loaded as by :func:`stream_load_trips`.  A batch then rewrites
    the report of the days that its messages belong to, so late trips correct
    earlier days and nothing is counted twice.
    """
    folder = folder or run_folder(spark, "stream_zone_revenue")

    def store(batch: DataFrame) -> None:
        store_trips(batch, folder)
        days = parse_trip_message(batch).where("event_time is not null").select(F.to_date(F.substring("lpep_pickup_datetime", 1, 10))).distinct()
        report_days(spark, root, folder, [r[0] for r in days.collect()])

    _run_batches(source or raw_message_stream(spark, root), folder, store)
    return spark.read.schema(REPORT).parquet(f"{folder}/report").select(
        "trip_date", "PULocationID", "Borough", "Zone", "trips", "revenue", "tips")


def stream_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many messages arrive how late, and the share that each allowed lateness would keep.

    A message is late by the seconds that its event lies before the latest
    event sent earlier.
    """
    timed = parsed_messages(spark, root).where("event_time is not null").select("msg_id", F.unix_seconds("event_time").alias("second"))
    latest = with_running(timed, "second", "latest", ["msg_id"], how="max", include_row=False)
    late = latest.select(F.greatest(F.coalesce(F.col("latest") - F.col("second"), F.lit(0)), F.lit(0)).cast("long").alias("lateness_seconds"))
    counts = late.groupBy("lateness_seconds").agg(F.count("*").alias("messages"))
    kept = with_running(counts, "messages", "kept", ["lateness_seconds"])
    total = timed.count()
    return kept.select("lateness_seconds", "messages", (F.col("kept") / F.lit(total)).alias("kept_share"))
