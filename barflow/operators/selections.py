"""Narrowing the analysis table to what a dashboard user has chosen.

Rows are chosen after the indicators are computed, so a date range never changes an indicator's value.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from barflow.operators.skew import join_with_hot_key_salting


def get_default_symbol(bars: DataFrame) -> str | None:
    """The symbol shown when none is chosen: the first in sort order. Runs a job."""
    return bars.selectExpr("min(symbol)").first()[0]


def filter_by_symbol(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """The rows of one symbol. The filter reaches the Parquet scan or the database, even through windows."""
    return bars.filter(
        col("symbol") == (get_default_symbol(bars) if symbol is None else symbol)
    )


def filter_by_date_range(
    bars: DataFrame, date_from: date | None, date_to: date | None
) -> DataFrame:
    """The rows within a range, both ends included. A range that lacks an end is not applied."""
    if date_from is None or date_to is None:
        return bars
    return bars.filter(col("date").between(date_from, date_to))


def join_selected_symbols(
    bars: DataFrame, selections: DataFrame, selections_per_task: int = 2000
) -> DataFrame:
    """:func:`for_symbol` for a whole table of selections: each with every row of its symbol."""
    chosen = selections.withColumn(
        "symbol", coalesce("symbol", lit(get_default_symbol(bars)))
    )
    joined = join_with_hot_key_salting(
        chosen, bars, "symbol", "selection_id", selections_per_task
    )
    return joined.selectExpr("selection_id", "* EXCEPT (selection_id)")


def join_selections(
    bars: DataFrame, selections: DataFrame, selections_per_task: int = 2000
) -> DataFrame:
    """Symbol and date range together, for a whole table of selections."""
    in_range = (
        "date_from IS NULL OR date_to IS NULL OR date BETWEEN date_from AND date_to"
    )
    chosen = join_selected_symbols(bars, selections, selections_per_task)
    return chosen.filter(in_range).drop("date_from", "date_to")
