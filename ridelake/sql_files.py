"""Reference SQL that defines the expected result of each query.

Each package keeps these statements in its ``sql`` folder, in DuckDB's dialect. They share no code
with the Spark jobs, so they serve as an independent check and as a concise definition for analysts.
"""

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Return the contents of ``ridelake/<package>/sql/<name>.sql``."""
    return (
        resources.files(f"ridelake.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text("utf-8")
    )
