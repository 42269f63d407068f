"""CSV parsing with column expressions.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a double quote
extends to its closing quote and may contain commas, line breaks and escaped (doubled) quotes. Any
other quote is treated as a literal, as are backslashes and whitespace.

Spark's CSV reader is not used because it maps columns by position across files, replaces invalid
UTF-8 bytes, and does not expose a record's field count. The patterns below repeat groups only with
possessive quantifiers, so they run in linear time and constant stack space for any field length.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# An escaped (doubled) quote is matched as the end of one quoted segment and the start of the next.
_QUOTED = r'(?:"[^"]*")++(?!")'
_RECORD = r'(?:[^"\r\n]+|(?<![^,\n])(?:"[^"]*"?)++|"|\r(?!\n))++'
_QUOTED_PART = rf"(?<![^,]){_QUOTED}"
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*),"
# Matches a record whose quotes are all redundant and can simply be stripped.
_SIMPLE_QUOTED_RECORD = r'\A(?:(?:"[^",]*"|[^",]*)(?:,|\z))++\z'
# Captures the text between two quotes, plus the closing quote if it is doubled.
_QUOTED_RUN = r'\G"([^"]*+)(?:(")(?=")|")'
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def decode(content: Column) -> Column:
    """Decode file content as UTF-8 and strip the byte-order mark. Return null if invalid."""
    bom = F.lit(_BYTE_ORDER_MARK)
    without_bom = F.when(
        F.startswith(content, bom), F.substr(content, F.length(bom) + 1)
    )
    is_utf8 = F.is_valid_utf8(content.cast("string"))
    return F.when(is_utf8, without_bom.otherwise(content).cast("string"))


def split_records(text: Column) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or null if there is none."""
    return F.regexp_substr(text, F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            record.rlike(_SIMPLE_QUOTED_RECORD),
            F.split(F.replace(record, F.lit('"')), ","),
        )
        .otherwise(F.transform(fields, _unquote))
    )


def field_count(record: Column) -> Column:
    """Count the fields in a record."""
    quote_aware_count = F.regexp_count(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(record.contains('"'), quote_aware_count).otherwise(
        _comma_count(record) + 1
    )


def has_more_fields(record: Column, limit: Column) -> Column:
    """Check whether a record has more than ``limit`` fields.

    A cheap comma count short-circuits the check for most records.
    """
    return (_comma_count(record) >= limit) & (field_count(record) > limit)


def has_open_quote(record: Column) -> Column:
    """Check whether a record ends in an unterminated quoted field."""
    return F.regexp_replace(record, _QUOTED_PART, "x").rlike('(?:^|,)"')


def normalize_name(header_field: Column) -> Column:
    """Trim and lowercase a column name, replacing each space or hyphen with an underscore."""
    # Skip lower() for ASCII names: loading the Unicode case tables takes seconds per executor.
    is_ascii = F.length(header_field) == F.octet_length(header_field)
    name = F.when(is_ascii, header_field).otherwise(F.lower(header_field))
    trimmed = F.regexp_replace(name, _OUTER_SPACE, "")
    return F.translate(trimmed, ascii_uppercase + " -", ascii_lowercase + "__")


def _comma_count(record: Column) -> Column:
    return F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, _QUOTED_RUN, "$1$2")
    return F.when(field.startswith('"'), unquoted).otherwise(field)
