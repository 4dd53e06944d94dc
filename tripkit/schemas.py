"""Declared schemas of the trip files, the zone lookup and the canonical trip table.

Column order matters: typed CSV is read by position, so each list follows the order of the monthly files.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def parse_schema(spec: str) -> T.StructType:
    """Turn ``"a int, b string"`` into a ``StructType`` with nullable fields (simple types only)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Street-hail (yellow) trips, 18 columns in file order. The raw files carry passenger_count and RatecodeID
# as doubles holding whole numbers; the declared schema types them as int.
YELLOW_DECLARED = parse_schema(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count int, "
    "trip_distance double, RatecodeID int, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double")

# The yellow columns as they land (passenger_count and RatecodeID as doubles).
YELLOW_RAW = parse_schema(
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
    "trip_distance double, RatecodeID double, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type int, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double")

# Neighbourhood-cab (green) trips, 20 columns in file order.
GREEN_DECLARED = parse_schema(
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "RatecodeID int, PULocationID int, DOLocationID int, passenger_count int, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type int, trip_type int, congestion_surcharge double")

# High-volume for-hire trips, 24 columns in file order.
HVFHV_DECLARED = parse_schema(
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp_ntz, on_scene_datetime timestamp_ntz, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, PULocationID bigint, DOLocationID bigint, trip_miles double, trip_time bigint, "
    "base_passenger_fare double, tolls double, bcf double, sales_tax double, congestion_surcharge double, "
    "airport_fee double, tips double, driver_pay double, shared_request_flag string, shared_match_flag string, "
    "access_a_ride_flag string, wav_request_flag string, wav_match_flag string")

# Other for-hire trips exactly as the CSV text arrives (every column a string).
FHV_TEXT = parse_schema(
    "dispatching_base_num string, pickup_datetime string, dropOff_datetime string, PUlocationID string, "
    "DOlocationID string, SR_Flag string, Affiliated_base_number string")

# For-hire trips once typed: times parsed, location ids as integers, text kept.
FHV_TYPED = parse_schema(
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
    "PUlocationID bigint, DOlocationID bigint, SR_Flag string, Affiliated_base_number string")

# The zone lookup as read from its CSV with a header: every column is text.
ZONES_TEXT = parse_schema("LocationID string, Borough string, Zone string, service_zone string")

# One schema for all four services, so they can be queried as one table.
CANONICAL = parse_schema(
    "service string, batch_month string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "VendorID bigint, PULocationID bigint, DOLocationID bigint, passenger_count bigint, trip_distance double, "
    "fare_amount double, tip_amount double, total_amount double, payment_type bigint, dispatching_base_num string")

# Declared source schema per service name.
DECLARED = {
    "yellow": YELLOW_DECLARED,
    "green": GREEN_DECLARED,
    "hvfhv": HVFHV_DECLARED,
    "fhv": FHV_TEXT,
}

# Pickup and drop-off column names per service.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime",
                 "hvfhv": "pickup_datetime", "fhv": "pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime",
                  "hvfhv": "dropoff_datetime", "fhv": "dropOff_datetime"}

# Monthly file name prefix per service, as published: {prefix}_tripdata_{YYYY-MM}.
FILE_PREFIX = {"yellow": "yellow", "green": "green", "hvfhv": "fhvhv", "fhv": "fhv"}

# Raw table name per service in a folder of landed tables.
TABLE_OF_SERVICE = {"yellow": "yellow_trips", "green": "green_trips", "hvfhv": "hvfhv_trips", "fhv": "fhv_trips"}

RAW_TABLES = ("yellow_trips", "green_trips", "hvfhv_trips", "fhv_trips", "zone_lookup")


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
