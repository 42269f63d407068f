"""Validate and parse delivered CSV files, each using its own header.

A delivery is a row with ``delivery_id``, ``file_path``, ``delivered_at`` and the file's bytes in
``content``. Headers are treated as data rather than schema: trip column indices are resolved per
file, so one query plan handles any number of header layouts without a shuffle.

Files are filtered inside ``explode`` rather than with ``where``. Predicate pushdown would move the
filter below the projections and re-split every file for each reference to its records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import csv_text
from ridelake.functions.coercion import parse_text
from ridelake.schema import EXTRA_COLUMNS, LANDED_SCHEMA, TRIP_COLUMNS

# Trip files are at the top level of the work directory and have a lowercase ".csv" extension.
TRIP_FILE_PATTERN = r"[^/]*\.csv"
DELIVERY_KEY = ["file_path", "delivery_id"]
REJECTION_REASONS = [
    "encoding",
    "empty_file",
    "open_quote",
    "duplicate_column",
    "long_row",
]


def is_trip_file() -> Column:
    """Return whether a delivery's path matches ``TRIP_FILE_PATTERN``."""
    return F.col("file_path").endswith(".csv") & ~F.col("file_path").contains("/")


def split_into_records(deliveries: DataFrame) -> DataFrame:
    """Split each trip file into records, filtering out other deliveries.

    Replaces ``content`` with ``lines`` (the raw records, null if the bytes are not valid UTF-8),
    ``header`` (the raw column names, null if the header is missing or incomplete) and ``columns``
    (the normalized names).
    """
    text = F.col("text")
    first_line = F.col("first_line")
    header = F.when(
        ~csv_text.has_open_quote(first_line), csv_text.split_fields(first_line)
    )
    return (
        deliveries.filter(is_trip_file())
        .withColumn("text", csv_text.decode(F.col("content")))
        .withColumn("first_line", csv_text.first_record(text))
        .withColumns({"lines": csv_text.split_records(text), "header": header})
        .withColumn("columns", F.transform("header", csv_text.normalize_name))
        .drop("content", "text", "first_line")
    )


def inspect_files(deliveries: DataFrame) -> DataFrame:
    """Apply :func:`split_into_records` and add each file's rejection ``reason``.

    The reason is null for accepted files. Otherwise it is the first of these that applies:

    - ``encoding``: the bytes are not valid UTF-8.
    - ``empty_file``: there is no header.
    - ``open_quote``: the file ends inside a quoted field.
    - ``duplicate_column``: two column names are equal after normalization.
    - ``long_row``: a record has more fields than the header.
    """
    lines = F.col("lines")
    n_columns = F.size("columns")
    reason = (
        F.when(lines.isNull(), "encoding")
        .when(F.size(lines) == 0, "empty_file")
        .when(csv_text.has_open_quote(F.try_element_at(lines, F.lit(-1))), "open_quote")
        .when(F.size(F.array_distinct("columns")) < n_columns, "duplicate_column")
        .when(
            F.exists(lines, lambda line: csv_text.has_more_fields(line, n_columns)),
            "long_row",
        )
    )
    return split_into_records(deliveries).withColumn("reason", reason)


def is_accepted() -> Column:
    """Return whether an inspected or validated file has no rejection reason."""
    return F.col("reason").isNull()


def data_records() -> Column:
    """Return the records of a split file, excluding the header."""
    return F.slice("lines", 2, F.array_size("lines"))


def column_place(name: str) -> Column:
    """Return the zero-based index of column ``name`` in a split file, or -1 if it is missing."""
    return _index_of(F.col("columns"), name)


def validate_files(deliveries: DataFrame) -> DataFrame:
    """Return one summary row per trip file, with ``reason`` if rejected or ``n_rows`` if accepted.

    A file split by :mod:`ridelake.sources.csv_parts` may span several input rows. If any part
    fails, the whole file is rejected with the highest-priority reason among its parts.
    """
    n_rows = F.when(F.every(is_accepted()), F.sum(F.size("lines") - 1))
    parts_by_file = inspect_files(deliveries).groupBy(
        *deliveries.drop("content").columns
    )
    return parts_by_file.agg(
        first_rejection_reason().alias("reason"), n_rows.alias("n_rows")
    )


def first_rejection_reason() -> Column:
    """Return an aggregate that picks the highest-priority ``reason`` across a file's parts."""
    return F.get(
        F.lit(REJECTION_REASONS),
        F.min(_index_of(F.lit(REJECTION_REASONS), F.col("reason"))),
    )


def read_records(deliveries: DataFrame) -> DataFrame:
    """Parse accepted trip files into rows of ``file_path``, ``delivery_id`` and the trip columns.

    Values are strings, or null if the field is empty or missing from the record or file.
    """
    records = F.when(is_accepted(), data_records())
    return _parse_records(inspect_files(deliveries), records).drop(EXTRA_COLUMNS)


def read_accepted_records(accepted_files: DataFrame) -> DataFrame:
    """Parse already accepted files or parts like :func:`read_records`, skipping validation.

    ``extra_columns`` holds the values of columns outside the landing schema, excluding empty
    fields and missing-value markers. It is null if the file has no extra columns.
    """
    return _parse_records(split_into_records(accepted_files), data_records())


def read_unknown_fields(deliveries: DataFrame) -> DataFrame:
    """Unpivot the non-trip columns of accepted files into one row per field.

    Each row has the one-based ``record_no``, that record's ``ride_id``, the normalized
    ``column_name`` and the ``value``. Empty fields are dropped.
    """
    unknown_cols = F.array_except("columns", F.lit(TRIP_COLUMNS))
    files = inspect_files(deliveries).select(
        *DELIVERY_KEY,
        column_place("ride_id").alias("id_place"),
        _build_index_map(unknown_cols).alias("places"),
        F.when(is_accepted() & (F.size(unknown_cols) > 0), data_records()).alias(
            "records"
        ),
    )
    return (
        files.select("*", F.posexplode_outer("records").alias("index", "record"))
        .withColumn("fields", csv_text.split_fields(F.col("record")))
        .select("*", F.explode_outer("places").alias("column_name", "place"))
        .select(
            *DELIVERY_KEY,
            (F.col("index") + 1).cast("long").alias("record_no"),
            _get_field(F.col("id_place")).alias("ride_id"),
            "column_name",
            _get_field(F.col("place")).alias("value"),
        )
        .dropna(subset="value")
    )


def _get_field(index: Column) -> Column:
    return F.nullif(F.get("fields", index), F.lit(""))


def _index_of(names: Column, name: Column | str) -> Column:
    return (F.array_position(names, name) - 1).cast("int")


def _build_index_map(names: Column) -> Column:
    indices = F.transform(names, lambda name: _index_of(F.col("columns"), name))
    return F.map_from_arrays(names, indices)


def _parse_records(files: DataFrame, records_col: Column) -> DataFrame:
    trip_indices = F.array(*map(column_place, TRIP_COLUMNS)).alias("places")
    extra_cols = F.array_except("columns", F.lit(LANDED_SCHEMA.names))
    extra_indices = F.when(F.size(extra_cols) > 0, _build_index_map(extra_cols)).alias(
        "extra_places"
    )
    records = (
        files.select(
            *DELIVERY_KEY, trip_indices, extra_indices, records_col.alias("records")
        )
        .select(
            *DELIVERY_KEY,
            "places",
            "extra_places",
            F.explode_outer("records").alias("record"),
        )
        .filter(F.col("record").isNotNull())
    )
    values = [
        _get_field(F.col("places")[index]).alias(name)
        for index, name in enumerate(TRIP_COLUMNS)
    ]
    extra_map = F.transform_values(
        "extra_places", lambda _, index: parse_text(F.get("fields", index))
    )
    extra_values = F.map_filter(extra_map, lambda _, value: value.isNotNull()).alias(
        EXTRA_COLUMNS
    )
    parsed_records = records.withColumn(
        "fields", csv_text.split_fields(F.col("record"))
    )
    return parsed_records.select(*DELIVERY_KEY, *values, extra_values)
