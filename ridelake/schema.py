"""Trip column definitions and pipeline input schemas.

Schemas are always explicit: inference would turn the station ID ``4410.10`` into ``4410.1``
and produce inconsistent column types across files. All timestamps are local wall-clock times
without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_DEGREES = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


TRIP_TYPES = {
    "ride_id": _TEXT,
    "rideable_type": _TEXT,
    "started_at": _TIME,
    "ended_at": _TIME,
    "start_station_name": _TEXT,
    "start_station_id": _TEXT,
    "end_station_name": _TEXT,
    "end_station_id": _TEXT,
    "start_lat": _DEGREES,
    "start_lng": _DEGREES,
    "end_lat": _DEGREES,
    "end_lng": _DEGREES,
    "member_casual": _TEXT,
}
TRIP_COLUMNS = list(TRIP_TYPES)
TEXT_COLUMNS = [name for name, dtype in TRIP_TYPES.items() if dtype == _TEXT]
TIME_COLUMNS = [name for name, dtype in TRIP_TYPES.items() if dtype == _TIME]
COORDINATE_COLUMNS = [name for name, dtype in TRIP_TYPES.items() if dtype == _DEGREES]

START_DATE = "started_at_date"
TRIP_COLUMNS_WITH_SOURCE = [*TRIP_COLUMNS, "source_file"]
# Extra columns from a trip's source file, as a map of normalized column name to string value.
EXTRA_COLUMNS = "extra_columns"
EXTRA_COLUMNS_TYPE = MapType(_TEXT, _TEXT)
ROUTE_KEY = ["start_station_id", "end_station_id"]

ELECTRIC_BIKE = "electric_bike"
CLASSIC_BIKE = "classic_bike"
MEMBER, CASUAL = "member", "casual"

INPUT_SCHEMAS = {
    "trips": _build_schema(**TRIP_TYPES, source_file=_TEXT),
    "trip_reloads": _build_schema(**TRIP_TYPES, source_file=_TEXT, loaded_at=_TIME),
    "trip_records": _build_schema(**dict.fromkeys(TRIP_COLUMNS_WITH_SOURCE, _TEXT)),
    "trip_files": _build_schema(
        delivery_id=LongType(),
        file_path=_TEXT,
        delivered_at=_TIME,
        content=BinaryType(),
    ),
    "trip_archives": _build_schema(
        fetch_id=LongType(), archive_name=_TEXT, fetched_at=_TIME, content=BinaryType()
    ),
    "landing_objects": _build_schema(
        object_name=_TEXT, uploaded_at=_TIME, content=BinaryType()
    ),
}

LANDED_TYPES = dict(
    sorted({**TRIP_TYPES, "source_file": _TEXT, START_DATE: DateType()}.items())
)
LANDED_SCHEMA = _build_schema(**LANDED_TYPES)
