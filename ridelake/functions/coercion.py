"""Type coercion for string columns. Unparseable values become null; rows are never dropped.

Each value is parsed independently. Spark's casts are too permissive for trip files (they accept
``2025`` as a timestamp, and ``1d`` or ``Infinity`` as a number), so values are validated against a
regex before each cast.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import date_of
from ridelake.schema import COORDINATE_COLUMNS, START_DATE, TIME_COLUMNS, TRIP_COLUMNS

# Default NA values of the pandas CSV reader. Only exact matches count.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def is_missing_marker(text: Column) -> Column:
    return text.isin(*MISSING_MARKERS)


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty or a missing-value marker."""
    return F.when(~text.isin("", *MISSING_MARKERS), text)


def parse_time(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD HH:MM:SS[.ffffff]`` timestamp with a space or ``T`` separator."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_coordinate(text: Column) -> Column:
    """Parse a finite decimal number. The coordinate range is not validated."""
    number = F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def cast_trip_column(name: str) -> Column:
    """Cast the string column ``name`` to its type in the trip schema."""
    if name in TIME_COLUMNS:
        return parse_time(F.col(name))
    if name in COORDINATE_COLUMNS:
        return parse_coordinate(F.col(name))
    return parse_text(F.col(name))


def cast_records(records: DataFrame) -> DataFrame:
    """Cast the trip columns, add ``started_at_date`` and sort all columns by name."""
    trips = records.withColumns({name: cast_trip_column(name) for name in TRIP_COLUMNS})
    trips = trips.withColumn(START_DATE, date_of("started_at"))
    return trips.select(*sorted(trips.columns))
