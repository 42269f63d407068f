"""SQL string builders for catalog views, which must be defined as SQL text."""

from pyspark.sql.types import StructField, StructType


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_parquet(schema: StructType, location: str) -> str:
    """Build a query that selects the columns of ``schema`` directly from Parquet files."""
    columns = [
        _cast_as_column(quote_identifier(column.name), column) for column in schema
    ]
    return f"SELECT {', '.join(columns)} FROM parquet.{quote_identifier(location)}"


def select_empty(schema: StructType) -> str:
    """Build a query that returns an empty result with the given schema."""
    return f"SELECT {', '.join(_cast_as_column('NULL', column) for column in schema)} WHERE false"


def _cast_as_column(expr: str, column: StructField) -> str:
    return f"CAST({expr} AS {column.dataType.simpleString()}) AS {quote_identifier(column.name)}"
