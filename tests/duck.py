"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same data."""

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def assert_same_as_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``sql``, counting duplicates, in any row order."""
    with connect(data_dir) as connection:
        connection.register("found", actual_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual, expected = connection.sql("FROM found"), connection.sql("FROM expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM found LIMIT 5"
        ).fetchall()
        unexpected = connection.sql(
            "FROM found EXCEPT ALL FROM expected LIMIT 5"
        ).fetchall()
        assert (
            not missing and not unexpected
        ), f"missing {missing}, unexpected {unexpected}"
