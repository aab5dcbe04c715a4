"""Event-time aggregations over parsed trip messages.

The same functions serve a streaming DataFrame (with a watermark, appended
to a sink as windows close) and a batch DataFrame (all rows, no lateness).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed lateness of events behind the newest event time seen.
DEFAULT_DELAY = "5 seconds"


def with_event_time(parsed: DataFrame, col: str = "event_time", delay: str = DEFAULT_DELAY) -> DataFrame:
    """Drop rows without an event time and set the watermark."""
    return parsed.where(F.col(col).isNotNull()).withWatermark(col, delay)


def _flat(window_col: str, *rest: Column) -> list[Column]:
    return [F.col(f"{window_col}.start").alias("window_start"),
            F.col(f"{window_col}.end").alias("window_end"), *rest]


def tumbling_count(df: DataFrame, key: str, size: str = "5 minutes", ts: str = "event_time") -> DataFrame:
    """Rows per key per tumbling window ``[start, start + size)``."""
    g = df.groupBy(F.window(ts, size).alias("w"), F.col(key)).agg(F.count(F.lit(1)).alias("num_trips"))
    return g.select(*_flat("w", F.col(key), F.col("num_trips")))


def tumbling_sum(df: DataFrame, col: str, size: str = "1 hour", ts: str = "event_time",
                 name: str = "total_tip") -> DataFrame:
    """Exact decimal total of ``col`` per tumbling window, rounded to cents."""
    total = F.round(F.sum(F.col(col).cast("decimal(20,6)")), 2).cast("double")
    g = df.groupBy(F.window(ts, size).alias("w")).agg(total.alias(name))
    return g.select(*_flat("w", F.col(name)))


def session_count(df: DataFrame, key: str, gap: str = "5 minutes", ts: str = "event_time") -> DataFrame:
    """Rows per activity session of each key.

    A session ends ``gap`` after its last event; an event exactly ``gap``
    after the previous one joins its session.
    """
    g = df.groupBy(F.session_window(ts, gap).alias("s"), F.col(key)).agg(F.count(F.lit(1)).alias("num_trips"))
    return g.select(*_flat("s", F.col(key), F.col("num_trips")))


def session_count_batch(df: DataFrame, key: str, gap: str = "5 minutes", ts: str = "event_time",
                        bucket: str = "day") -> DataFrame:
    """Rows per activity session of each key, for a batch of events.

    Same sessions as :func:`session_count`, in two steps so that a key with a
    large share of the events is not sessionized in one task: sessions are
    first formed within (key, ``bucket`` of the event time), which spreads a
    busy key over many tasks, and the resulting fragments are then merged
    per key wherever one fragment's end reaches the next one's start.
    Fragments are far fewer than events for a busy key.
    """
    frags = (df.groupBy(F.session_window(ts, gap).alias("s"), F.col(key), F.date_trunc(bucket, ts).alias("_b"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .select(F.col("s.start").alias("_start"),
                     F.expr("make_interval(0, 0, 0, 0, 0, 0, CAST((unix_micros(s.end) - unix_micros(s.start))"
                            " / 1000000 AS DECIMAL(18, 6)))").alias("_span"),
                     F.col(key), "_n"))
    merged = frags.groupBy(F.session_window("_start", F.col("_span")).alias("m"), F.col(key)).agg(
        F.sum("_n").alias("num_trips"))
    return merged.select(*_flat("m", F.col(key), F.col("num_trips")))


def threshold_count(df: DataFrame, col: str, threshold: float) -> DataFrame:
    """Running count of all rows and of rows with ``col`` strictly above a threshold.

    A missing value counts as 0.
    """
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.coalesce(F.col(col), F.lit(0.0)) > threshold).alias("above"))


def run_to_sink(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append",
                trigger: dict | None = None) -> DataFrame:
    """Run a stream into a Parquet sink; by default over all available input, then stop.

    The checkpoint records offsets and window state, and the file sink
    commits each micro-batch once, so a restart from the same checkpoint
    neither repeats nor loses windows.  ``complete`` output replaces the
    sink's single result each batch.  ``trigger`` takes the keyword
    arguments of ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 minute"}`` for a job that keeps running); the
    call then waits until the query stops.  Returns the sink read as a table.
    """
    spark = df.sparkSession
    if output_mode == "complete":
        def replace(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(path)
        writer = df.writeStream.foreachBatch(replace).outputMode("complete")
    else:
        writer = df.writeStream.format("parquet").option("path", path).outputMode(output_mode)
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(path)


def batch_writer(path: str, batch_column: str = "batch_id"):
    """A ``foreachBatch`` function that stores each micro-batch idempotently.

    Each batch goes to its own ``batch_id`` partition with dynamic partition
    overwrite, so a batch replayed after a failure replaces its earlier copy
    instead of adding to it.  Suits sinks without exactly-once commits.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(batch_column, F.lit(batch_id).cast("bigint")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(batch_column).parquet(path))
    return write


def run_to_table(df: DataFrame, path: str, checkpoint: str, output_mode: str = "append") -> DataFrame:
    """Run a stream over all available input into a table, one partition per batch."""
    query = (df.writeStream.foreachBatch(batch_writer(path)).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return df.sparkSession.read.parquet(path)
