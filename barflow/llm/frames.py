"""Helpers for safely referencing caller-supplied column names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from barflow.functions.sql_text import identifier


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots and backticks."""
    return col(identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast the column to string and replace nulls with empty strings."""
    return coalesce(column(name).cast("string"), lit(""))
