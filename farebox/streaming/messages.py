"""Trip messages: encode rows as JSON, read them back as a stream, parse them.

The wire format is one JSON object per message with plain
``yyyy-MM-dd HH:mm:ss`` times and no missing numbers.  Parsing is lenient per
field: a broken message or a field of the wrong JSON type gives NULL for
what cannot be read, and the job goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import MESSAGE_FIELDS

# Time format of the message time fields.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# JSON value kinds (as reported for a parsed value) that each target type accepts.
_ACCEPTED_KINDS = {
    "string": ("STRING",),
    "int": ("BIGINT",),
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DOUBLE", "DECIMAL"),
}


def encode_trip_message(df: DataFrame, pickup: str, dropoff: str) -> Column:
    """JSON text of a trip with the eight message fields.

    Times become ``yyyy-MM-dd HH:mm:ss`` text, location ids JSON integers and
    every missing number 0.
    """
    fields = []
    for name, typ in MESSAGE_FIELDS:
        if name == "lpep_pickup_datetime":
            v = F.substring(F.col(pickup).cast("string"), 1, 19)
        elif name == "lpep_dropoff_datetime":
            v = F.substring(F.col(dropoff).cast("string"), 1, 19)
        else:
            v = F.coalesce(F.col(name).try_cast(typ), F.lit(0).cast(typ))
        fields.append(v.alias(name))
    return F.to_json(F.struct(*fields))


def publish(df: DataFrame, value: Column, sink: str, fmt: str = "text", topic: str | None = None,
            options: dict[str, str] | None = None) -> None:
    """Write messages without a key: JSON lines in a folder, or a Kafka topic."""
    out = df.select(value.alias("value"))
    w = out.write.options(**(options or {}))
    if fmt == "kafka":
        w.format("kafka").option("topic", topic).save()
    else:
        w.mode("append").format(fmt).save(sink)


def _field(name: str, typ: str) -> Column:
    """Field ``name`` of the raw message ``_raw`` if its JSON kind fits ``typ``."""
    kind = F.expr(f"schema_of_variant(variant_get(try_parse_json(_raw), '$.{name}'))")
    ok = F.lit(False)
    for k in _ACCEPTED_KINDS[typ]:
        ok = ok | kind.startswith(k)
    return F.when(ok, F.expr(f"try_variant_get(try_parse_json(_raw), '$.{name}', '{typ}')"))


def parse_trip_message(df: DataFrame, value: str = "value", keep: list[str] = ()) -> DataFrame:
    """Parse message text into typed fields.

    A value that is not a JSON object leaves every field NULL; a field of the
    wrong JSON type (``"74"`` or ``74.0`` for an integer) is NULL on its own.
    ``event_time`` is the pickup text parsed exactly as
    ``yyyy-MM-dd HH:mm:ss`` in UTC; fractional seconds or a blank give NULL.
    ``is_object`` tells whether the message parsed as a JSON object.

    Clean messages take one pass of the JSON reader with the fixed schema.
    Only messages it rejects are parsed again into a variant, whose value
    kinds are checked field by field, so one bad field does not blank the
    others.
    """
    schema = ", ".join(f"`{n}` {t}" for n, t in MESSAGE_FIELDS) + ", `_corrupt` string"
    fast = F.from_json(F.col(f"`{value}`"), schema, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE",
                                                     "allowNonNumericNumbers": "false"})
    staged = df.select(*keep, F.col(f"`{value}`").alias("_raw"), fast.alias("_j"))
    clean = F.coalesce(F.col("_j").isNotNull() & F.col("_j._corrupt").isNull()
                       & F.ltrim(F.col("_raw")).startswith("{"), F.lit(False))
    slow_object = F.coalesce(F.expr("schema_of_variant(try_parse_json(_raw))").startswith("OBJECT"), F.lit(False))
    fields = [F.when(clean, F.col(f"_j.{n}")).otherwise(_field(n, t)).alias(n) for n, t in MESSAGE_FIELDS]
    out = staged.select(*keep, F.when(clean, F.lit(True)).otherwise(slow_object).alias("is_object"), *fields)
    text = F.col("lpep_pickup_datetime")
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    event_time = F.when(strict, F.try_to_timestamp(F.concat(text, F.lit(" +00:00")),
                                                    F.lit(TIME_FORMAT + " XXX")))
    return out.withColumn("event_time", event_time)


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet", glob: str | None = None,
                        schema: str = "msg_id BIGINT, topic STRING, sent_at TIMESTAMP, value STRING",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Messages as a stream from the earliest offset.

    Files in a folder are read oldest first, all available files per
    micro-batch unless ``options`` set ``maxFilesPerTrigger``; ``fmt="kafka"``
    reads a topic with ``startingOffsets=earliest`` (the value is cast to
    text; pass the servers and topic in ``options``).
    """
    reader = spark.readStream.options(**(options or {}))
    if fmt == "kafka":
        raw = reader.format("kafka").option("startingOffsets", "earliest").load()
        return raw.select(F.col("offset").alias("msg_id"), F.col("value").cast("string").alias("value"))
    reader = reader.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
