"""Schemas of the tables that the jobs read and publish."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema with the fields of ``base`` followed by the given nullable columns."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


ARCHIVE_LINES = struct(
    file_path=STRING, line_no=BIGINT, landed_at=TIMESTAMP, line=STRING
)

DAY_SLOTS = struct(
    station=STRING,
    year=INT,
    month=INT,
    element=STRING,
    value=INT,
    day=INT,
    value_c=DOUBLE,
)

OBSERVATIONS = struct(DAY_SLOTS, loaded_at=TIMESTAMP)

LAKE_ROWS = struct(
    file_path=STRING,
    row_no=BIGINT,
    station=STRING,
    year=STRING,
    month=STRING,
    day=STRING,
    element=STRING,
    value_c=DOUBLE,
    datatype=STRING,
    value=DOUBLE,
    tmax=DOUBLE,
    tmin=DOUBLE,
    prcp=DOUBLE,
    windspeed=DOUBLE,
)

LIVE_PAYLOADS = struct(
    request_id=BIGINT, station=STRING, fetched_at=TIMESTAMP, body=STRING, error=STRING
)

LOCATIONS = struct(
    station=STRING, name=STRING, lat=DOUBLE, lon=DOUBLE, time_zone=STRING
)

# Schema of the daily table, excluding the series key columns.
DAILY_VALUES = struct(
    date=TIMESTAMP,
    year=INT,
    month=INT,
    day=INT,
    prcp=DOUBLE,
    tmax=DOUBLE,
    tmin=DOUBLE,
    daily_flag=STRING,
    monthly_flag=STRING,
    windspeed=DOUBLE,
    value_c=DOUBLE,
    element=STRING,
    source=STRING,
)

# Default key columns that identify a series.
BY_STATION = ("station",)
