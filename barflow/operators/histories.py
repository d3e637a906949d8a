"""Skew-tolerant window operations over each symbol's bars.

With one bar per symbol and day, a history has at most 366 rows a year and a plain window is enough. External
tables may not follow that grain, so histories too large for one task are detected first and split into chunks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from barflow.functions.sql_text import identifier
from barflow.operators.skew import (
    HOT_GROUP_ROWS,
    apply_by_group_size,
    assign_range_block,
    repartition_hot_groups,
)
from barflow.schemas import BAR_KEY


def history_window(
    bars: DataFrame, direction: str = "ASC", within: str = "symbol"
) -> str:
    """Build a window spec ordered by date. Insertion order (``id``), if present, breaks ties deterministically."""
    order_cols = ["date", "id"] if "id" in bars.columns else ["date"]
    return f"PARTITION BY {within} ORDER BY " + ", ".join(
        f"{name} {direction}" for name in order_cols
    )


def _count_preceding_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    direction: str,
    output_col: str,
) -> DataFrame:
    """For each value of ``order_col`` in a group, count the group's rows that sort before it."""
    running_total = f"sum(count) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_col} {direction})"
    return (
        df.groupBy(*group_cols, order_col)
        .count()
        .selectExpr(*group_cols, order_col, f"{running_total} - count AS {output_col}")
    )


def _add_distributed_row_index(
    bars: DataFrame, output_col: str, direction: str
) -> DataFrame:
    """Add a zero-based row index per symbol without moving all of a symbol's bars into one partition.

    A bar's index is its position within a small block, plus the row counts of that day's preceding blocks and of
    all preceding days. The only window partitioned by symbol alone sees one count per day.
    """
    block_key = [*BAR_KEY, "_block"]
    with_blocks = bars.withColumn(
        "_block", assign_range_block(bars, "id") if "id" in bars.columns else lit(0)
    )
    day_offsets = _count_preceding_rows(
        bars, ["symbol"], "date", direction, "_earlier_days"
    )
    offsets = _count_preceding_rows(
        with_blocks, BAR_KEY, "_block", direction, "_earlier_cells"
    ).join(day_offsets, list(BAR_KEY))
    index_in_block = f"row_number() OVER ({history_window(bars, direction, within=', '.join(block_key))}) - 1"
    return with_blocks.join(offsets, block_key).selectExpr(
        *map(identifier, bars.columns),
        f"_earlier_days + _earlier_cells + {index_in_block} AS {output_col}",
    )


def with_row_index_desc(
    bars: DataFrame, skew_threshold: int | None = HOT_GROUP_ROWS
) -> DataFrame:
    """Add a zero-based ``row_index`` to each symbol's bars, newest first."""
    row_index = f"row_number() OVER ({history_window(bars, 'DESC')}) - 1L AS row_index"
    return apply_by_group_size(
        bars,
        ["symbol"],
        skew_threshold,
        ordinary=lambda df: df.selectExpr("*", row_index),
        hot=lambda hot_df: _add_distributed_row_index(hot_df, "row_index", "DESC"),
    )


def apply_trailing_window(
    bars: DataFrame,
    compute: Callable[[DataFrame, str], DataFrame],
    window_size: int,
    skew_threshold: int | None,
) -> DataFrame:
    """Apply ``compute(bars, window)``, which may use only the current bar and the ``window_size - 1`` preceding it.

    Histories with more than ``skew_threshold`` bars are split into overlapping chunks. Each chunk is prefixed with
    copies of the preceding bars that its first window frames need, and those copies are dropped from the result.
    """

    def compute_in_chunks(hot_df: DataFrame) -> DataFrame:
        chunk_size = max(skew_threshold // 8, window_size)
        chunk_ids = f"explode(sequence(_place DIV {chunk_size}, (_place + {window_size - 1}) DIV {chunk_size})) AS _stretch"
        chunked = _add_distributed_row_index(hot_df, "_place", "ASC").selectExpr(
            "*", chunk_ids
        )
        computed = compute(
            repartition_hot_groups(chunked, "symbol", "_stretch"),
            history_window(bars, within="symbol, _stretch"),
        )
        return computed.filter(f"_stretch = _place DIV {chunk_size}").drop(
            "_place", "_stretch"
        )

    return apply_by_group_size(
        bars,
        ["symbol"],
        skew_threshold,
        lambda df: compute(df, history_window(bars)),
        compute_in_chunks,
    )
