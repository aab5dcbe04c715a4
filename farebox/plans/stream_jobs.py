"""Trip message jobs: publish trips as messages, then windowed counts over
the message stream, and the batch questions asked of the window results.

Stream jobs read the message table as a file stream from the earliest
offset, set a 5-second watermark on the event time, append closed windows
to a Parquet sink with a checkpoint, and stop when the input is drained
(``availableNow``).  Rerunning with the same checkpoint resumes without
duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.relational import top_k, with_sequence
from farebox.operators.tables import is_folder
from farebox.plans.common import green
from farebox.session import run_folder
from farebox.sources.tables import read_table, table_path
from farebox.streaming.messages import encode_trip_message, parse_trip_message, publish, read_message_stream
from farebox.streaming.windows import (
    run_to_sink, session_count, session_count_batch, threshold_count, tumbling_count, tumbling_sum, with_event_time,
)

PARSED_COLUMNS = ["msg_id", "event_time", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
                  "tip_amount", "total_amount"]


def publish_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Publish green trips as unkeyed JSON messages to a topic folder.

    Returns the published messages numbered 1..n.
    """
    g = green(spark, root)
    topic = run_folder(spark, "publish_trip_messages") + "/green-trips"
    value = encode_trip_message(g, "lpep_pickup_datetime", "lpep_dropoff_datetime")
    publish(g, value, topic)
    sent = spark.read.text(topic)
    return with_sequence(sent).select(F.col("seq").cast("bigint"), "value")


def raw_message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The message table under ``root`` as a file stream from the earliest offset."""
    path = table_path(root, "trip_messages")
    if is_folder(spark, path):
        return read_message_stream(spark, path)
    # A stream reads folders only, so a single file is picked by its name.
    folder, name = path.rsplit("/", 1)
    return read_message_stream(spark, folder, glob=name)


def message_stream(spark: SparkSession, root: str, source: DataFrame | None = None) -> DataFrame:
    """Parsed messages as a stream from the earliest offset.

    ``source`` is a streaming frame of raw messages (``msg_id``, ``value``),
    such as a Kafka topic from ``read_message_stream``; by default the
    message table under ``root`` is read as a file stream.
    """
    return parse_trip_message(source or raw_message_stream(spark, root), keep=["msg_id"])


def parsed_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message table parsed in batch (all rows, no lateness)."""
    return parse_trip_message(read_table(spark, root, "trip_messages", ["msg_id", "value"]), keep=["msg_id"])


def _sink(spark: SparkSession, job: str, sink: str | None = None) -> tuple[str, str]:
    """Sink and checkpoint folders: under ``sink`` when given (restartable), else new ones."""
    folder = sink or run_folder(spark, job)
    return f"{folder}/sink", f"{folder}/checkpoint"


def stream_parse_trips(spark: SparkSession, root: str, source: DataFrame | None = None,
                       sink: str | None = None) -> DataFrame:
    """Parse the message stream into typed trips with an event time.

    Every stream job takes an optional raw ``source`` stream and a ``sink``
    folder; rerunning with the same sink resumes from its checkpoint.
    """
    parsed = message_stream(spark, root, source).where(F.col("event_time").isNotNull()).select(*PARSED_COLUMNS)
    return run_to_sink(parsed, *_sink(spark, "stream_parse_trips", sink))


def stream_threshold_count(spark: SparkSession, root: str, threshold: float = 5.0,
                           source: DataFrame | None = None, sink: str | None = None) -> DataFrame:
    """Running count of JSON-object messages and of those above a distance."""
    parsed = message_stream(spark, root, source).where(F.col("is_object"))
    return run_to_sink(threshold_count(parsed, "trip_distance", threshold),
                       *_sink(spark, "stream_threshold_count", sink), output_mode="complete")


def stream_tumbling_location_count(spark: SparkSession, root: str, size: str = "5 minutes",
                                   source: DataFrame | None = None, sink: str | None = None) -> DataFrame:
    """Trips per pickup location in 5-minute windows, appended as windows close."""
    events = with_event_time(message_stream(spark, root, source))
    return run_to_sink(tumbling_count(events, "PULocationID", size),
                       *_sink(spark, "stream_tumbling_location_count", sink))


def stream_hourly_tips(spark: SparkSession, root: str, size: str = "1 hour",
                       source: DataFrame | None = None, sink: str | None = None) -> DataFrame:
    """Total tips per hour over all locations, appended as windows close."""
    events = with_event_time(message_stream(spark, root, source))
    return run_to_sink(tumbling_sum(events, "tip_amount", size), *_sink(spark, "stream_hourly_tips", sink))


def stream_session_streak(spark: SparkSession, root: str, gap: str = "5 minutes",
                          source: DataFrame | None = None, sink: str | None = None) -> DataFrame:
    """Trips per activity session of each pickup location.

    Sessions are merged inside each input partition before the shuffle, so a
    busy location sends merged sessions, not single events, to its state.
    """
    setting = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        events = with_event_time(message_stream(spark, root, source))
        return run_to_sink(session_count(events, "PULocationID", gap), *_sink(spark, "stream_session_streak", sink))
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def location_events(spark: SparkSession, root: str) -> DataFrame:
    return parsed_messages(spark, root).where(F.col("event_time").isNotNull() & F.col("PULocationID").isNotNull())


def top_location_window(spark: SparkSession, root: str) -> DataFrame:
    """The pickup location and 5-minute window with the most trips."""
    counts = tumbling_count(location_events(spark, root), "PULocationID", "5 minutes")
    return top_k(counts, [F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc()], 1)


def location_sessions(spark: SparkSession, root: str, gap: str = "5 minutes") -> DataFrame:
    """All activity sessions per pickup location, in batch."""
    return session_count_batch(location_events(spark, root), "PULocationID", gap)


def longest_session_streak(spark: SparkSession, root: str) -> DataFrame:
    """The pickup-location session with the most trips."""
    return top_k(location_sessions(spark, root),
                 [F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc()], 1)


def top_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The event-time hour with the highest total tips."""
    events = parsed_messages(spark, root).where(F.col("event_time").isNotNull())
    hours = tumbling_sum(events, "tip_amount", "1 hour")
    return top_k(hours, [F.col("total_tip").desc_nulls_last(), F.col("window_start").asc()], 1)


# DuckDB statement of the message parsing rules, for testing the jobs above.
PARSED_MESSAGES_SQL = """
SELECT msg_id,
  CASE WHEN json_type(value) = 'OBJECT'
        AND json_type(value, '$.lpep_pickup_datetime') = 'VARCHAR'
        AND regexp_full_match(json_extract_string(value, '$.lpep_pickup_datetime'), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(json_extract_string(value, '$.lpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') END AS event_time,
  CASE WHEN json_type(value, '$.PULocationID') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(value, '$.PULocationID') AS INTEGER) END AS PULocationID,
  CASE WHEN json_type(value, '$.DOLocationID') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(value, '$.DOLocationID') AS INTEGER) END AS DOLocationID,
  CASE WHEN json_type(value, '$.passenger_count') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(value, '$.passenger_count') AS DOUBLE) END AS passenger_count,
  CASE WHEN json_type(value, '$.trip_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(value, '$.trip_distance') AS DOUBLE) END AS trip_distance,
  CASE WHEN json_type(value, '$.tip_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(value, '$.tip_amount') AS DOUBLE) END AS tip_amount,
  CASE WHEN json_type(value, '$.total_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(value, '$.total_amount') AS DOUBLE) END AS total_amount,
  COALESCE(json_type(value) = 'OBJECT', false) AS is_object
FROM (SELECT msg_id, CASE WHEN json_valid(value) THEN value END AS value FROM trip_messages)
"""

STREAM_PARSE_TRIPS_SQL = f"""
SELECT msg_id, event_time, PULocationID, DOLocationID, passenger_count, trip_distance, tip_amount, total_amount
FROM ({PARSED_MESSAGES_SQL}) WHERE event_time IS NOT NULL
"""

STREAM_THRESHOLD_COUNT_SQL = f"""
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE COALESCE(trip_distance, 0) > 5.0) AS above
FROM ({PARSED_MESSAGES_SQL}) WHERE is_object
"""

_WINDOW_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       PULocationID, COUNT(*) AS num_trips
FROM ({PARSED_MESSAGES_SQL}) WHERE event_time IS NOT NULL {{where}} GROUP BY 1, 2, 3
"""

STREAM_TUMBLING_LOCATION_COUNT_SQL = f"""
SELECT * FROM ({_WINDOW_COUNTS_SQL.replace('{where}', '')})
WHERE window_end <= (SELECT max(event_time) FROM ({PARSED_MESSAGES_SQL})) - INTERVAL 5 SECOND
"""

TOP_LOCATION_WINDOW_SQL = f"""
SELECT * FROM ({_WINDOW_COUNTS_SQL.replace('{where}', 'AND PULocationID IS NOT NULL')})
ORDER BY num_trips DESC, window_start, PULocationID LIMIT 1
"""

_HOURLY_TIPS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       CAST(ROUND(SUM(CAST(tip_amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_tip
FROM ({PARSED_MESSAGES_SQL}) WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_TIPS_SQL = f"""
SELECT * FROM ({_HOURLY_TIPS_SQL})
WHERE window_end <= (SELECT max(event_time) FROM ({PARSED_MESSAGES_SQL})) - INTERVAL 5 SECOND
"""

TOP_TIP_HOUR_SQL = f"SELECT * FROM ({_HOURLY_TIPS_SQL}) ORDER BY total_tip DESC NULLS LAST, window_start LIMIT 1"

_SESSIONS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_MESSAGES_SQL}) WHERE event_time IS NOT NULL {{where}}),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY PULocationID ORDER BY event_time, msg_id)
                          <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS new_session FROM p),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY PULocationID ORDER BY event_time, msg_id
                                        ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT MIN(event_time) AS window_start, MAX(event_time) + INTERVAL 5 MINUTE AS window_end, PULocationID,
       COUNT(*) AS num_trips
FROM s GROUP BY PULocationID, sid
"""

STREAM_SESSION_STREAK_SQL = f"""
SELECT * FROM ({_SESSIONS_SQL.replace('{where}', '')})
WHERE window_end <= (SELECT max(event_time) FROM ({PARSED_MESSAGES_SQL})) - INTERVAL 5 SECOND
"""

LONGEST_SESSION_STREAK_SQL = f"""
SELECT * FROM ({_SESSIONS_SQL.replace('{where}', 'AND PULocationID IS NOT NULL')})
ORDER BY num_trips DESC, window_start, PULocationID LIMIT 1
"""
