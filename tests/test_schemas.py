from pyspark.sql import types as T

from farebox.schemas import FHV_COLUMNS, GREEN_COLUMNS, MESSAGE_FIELDS, YELLOW_COLUMNS, ddl


def test_declared_schemas_match_the_stored_files(spark, sf):
    for name, columns in (("yellow_trips", YELLOW_COLUMNS), ("green_trips", GREEN_COLUMNS),
                          ("fhv_trips", FHV_COLUMNS)):
        stored = spark.read.parquet(f"{sf}/{name}.parquet").drop("source_file")
        assert stored.columns == [n for n, _ in columns], name
        declared = T.StructType.fromDDL(ddl(columns))
        assert [f.dataType for f in declared.fields] == [f.dataType for f in stored.schema.fields], name


def test_message_fields_parse(spark):
    parsed = T.StructType.fromDDL(ddl(MESSAGE_FIELDS))
    assert [f.name for f in parsed.fields][:2] == ["lpep_pickup_datetime", "lpep_dropoff_datetime"]
