"""Table profiling: shape, null counts, and single-pass estimates for tables too large for exact counts."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from barflow.functions.parsing import parse_date
from barflow.functions.sql_text import identifier

# 2^14 registers: at most 16 KB per sketch, with a standard error under one percent.
_HLL_REGISTER_BITS = 14
# Merge per-partition sketches into 256 salt buckets first, so that no single task has to merge them all.
_PARTITION_SALT_EXPR = "spark_partition_id() % 256 AS lane"


def _column_types(table: DataFrame) -> list[str]:
    return [field.dataType.simpleString() for field in table.schema]


def table_shape(table: DataFrame, name: str) -> DataFrame:
    """Return one row with the table's name, row count, column count, and column names and types."""
    schema_str = ", ".join(
        f"{column} {data_type}"
        for column, data_type in zip(table.columns, _column_types(table))
    )
    return table.agg(
        lit(name).alias("table_name"),
        expr("count(*) AS row_count"),
        expr(f"{len(table.columns)} AS column_count"),
        lit(schema_str).alias("columns"),
    )


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one :func:`table_shape` row for each named table."""
    return reduce(
        DataFrame.unionByName,
        (table_shape(table, name) for name, table in tables.items()),
    )


def profile_nulls(table: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, plus the table's shape, even if the table is empty."""
    non_null_counts_sql = ", ".join(
        f"count({identifier(name)})" for name in table.columns
    )
    counts_df = table.agg(
        expr("count(*) AS row_count"),
        expr(f"array({non_null_counts_sql}) AS filled"),
        lit(table.columns).alias("names"),
        lit(_column_types(table)).alias("types"),
    )
    return counts_df.selectExpr(
        "*", "posexplode(names) AS (place, column_name)"
    ).selectExpr(
        "column_name",
        "place + 1 AS position",
        "types[place] AS data_type",
        "row_count - filled[place] AS null_count",
        "row_count",
        "size(names) AS column_count",
    )


def estimate_distinct_bars(entries: DataFrame) -> DataFrame:
    """Count entries with a valid date and estimate distinct symbols and bars, per month and overall (``all``).

    Only HyperLogLog sketches are shuffled. The overall row merges the monthly sketches to avoid a second scan.
    """
    parsed_entries = entries.filter("symbol IS NOT NULL").selectExpr(
        "xxhash64(symbol) AS symbol",
        f"explode(array({parse_date('date_text')})) AS date",
    )
    monthly_sketches = (
        parsed_entries.filter("date IS NOT NULL")
        .groupBy(expr("trunc(date, 'month') AS month"), expr(_PARTITION_SALT_EXPR))
        .agg(
            expr("count(*) AS entries"),
            expr(f"hll_sketch_agg(symbol, {_HLL_REGISTER_BITS}) AS symbols"),
            expr(
                f"hll_sketch_agg(xxhash64(symbol, date), {_HLL_REGISTER_BITS}) AS bars"
            ),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(substr(string(month), 1, 7), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            expr("sum(entries) AS entries"),
            expr("hll_sketch_estimate(hll_union_agg(symbols)) AS symbols"),
            expr("hll_sketch_estimate(hll_union_agg(bars)) AS bars"),
        )
    )


def estimate_hot_symbols(
    entries: DataFrame, share: float = 0.004, error: float = 0.001
) -> DataFrame:
    """Find symbols that account for at least ``share`` of the entries, using a fixed-size frequent-items sketch.

    The ``entries`` estimate is accurate to within ``error * total_entries``. All symbols at or above ``share`` are
    reported, and none below ``share - 2 * error``.
    """
    if not 1e-5 <= error < share <= 1:
        raise ValueError("expected 0.00001 <= error < share <= 1")
    # A sketch that tracks n items has a count error below 3.5 / n of the total.
    max_items_tracked = math.ceil(4 / error)
    threshold = share - error
    sketches = (
        entries.filter("symbol IS NOT NULL")
        .groupBy(expr(_PARTITION_SALT_EXPR))
        .agg(
            expr("count(*) AS entries"),
            expr(f"approx_top_k_accumulate(symbol, {max_items_tracked}) AS sketch"),
        )
    )
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked})"
    return (
        sketches.groupBy(expr("'all' AS scope"))
        .agg(
            expr("sum(entries) AS total_entries"),
            expr(
                f"approx_top_k_estimate({merged_sketch}, {max_items_tracked}) AS counted"
            ),
        )
        .selectExpr("inline(counted) AS (symbol, entries)", "total_entries")
        .filter(f"entries >= {threshold}D * total_entries")
    )
