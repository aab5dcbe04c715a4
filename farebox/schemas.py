"""Declared schemas of the trip sources and canonical column names."""

from __future__ import annotations

# Yellow trip files as declared by the loaders, in file order.
YELLOW_COLUMNS = [
    ("VendorID", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"),
    ("DOLocationID", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
]

# Green trip files as held by a text-typed staging table, in file order.
GREEN_COLUMNS = [
    ("VendorID", "string"),
    ("lpep_pickup_datetime", "timestamp_ntz"),
    ("lpep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "string"),
    ("RatecodeID", "string"),
    ("PULocationID", "string"),
    ("DOLocationID", "string"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "double"),
]

# For-hire files, with the types a reader infers for them.
FHV_COLUMNS = [
    ("dispatching_base_num", "string"),
    ("pickup_datetime", "timestamp_ntz"),
    ("dropOff_datetime", "timestamp_ntz"),
    ("PUlocationID", "double"),
    ("DOlocationID", "double"),
    ("SR_Flag", "double"),
    ("Affiliated_base_number", "string"),
]

# Fields of one trip message on the topic and their types.
MESSAGE_FIELDS = [
    ("lpep_pickup_datetime", "string"),
    ("lpep_dropoff_datetime", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "double"),
    ("trip_distance", "double"),
    ("tip_amount", "double"),
    ("total_amount", "double"),
]

# Fields hashed into the load fingerprint of a yellow and a green trip.
YELLOW_FINGERPRINT = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "PULocationID", "DOLocationID", "fare_amount", "trip_distance",
]
GREEN_FINGERPRINT = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime",
    "PULocationID", "DOLocationID", "fare_amount", "trip_distance",
]

# Composite key of a staged trip.
TRIP_KEY = [
    "pickup_datetime", "dropoff_datetime", "pickup_location_id",
    "dropoff_location_id", "fare_amount",
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """DDL string of a column list, for ``DataFrameReader.schema``."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
