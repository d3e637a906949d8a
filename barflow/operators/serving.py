"""Datasets for the dashboard's cards, charts and table, all derived from the analysis table.

The series functions support one or many selections: a ``selection_id`` column is preserved if present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow.functions import labels
from barflow.operators.skew import first_per_group
from barflow.schemas import BAR_COLUMNS

# Fallback line colour for symbols without an assigned colour.
DEFAULT_COLOUR = "#FFFFFF"
SNAPSHOT_COLUMNS = ("symbol", "date", "close", "daily_return", "volume", "signal")


def _sma_columns(analysis: DataFrame) -> list[str]:
    return [name for name in analysis.columns if name.startswith("Sma_")]


def _series_key(selected_df: DataFrame) -> list[str]:
    return (
        ["selection_id", "symbol"]
        if "selection_id" in selected_df.columns
        else ["symbol"]
    )


def select_history_columns(analysis: DataFrame) -> DataFrame:
    """Select the columns shown on the dashboard: all except RSI and MACD."""
    return analysis.selectExpr(
        *BAR_COLUMNS, *_sma_columns(analysis), "daily_return", "daily_range", "signal"
    )


def latest_per_symbol(
    analysis: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> DataFrame:
    """Return ``columns`` from the latest row for each symbol. The latest date may differ between symbols."""
    return first_per_group(analysis.selectExpr(*columns), ["symbol"], order="date DESC")


def distinct_symbols(bars: DataFrame) -> DataFrame:
    """Return the sorted distinct symbols for the symbol selector."""
    return bars.select("symbol").distinct().orderBy("symbol")


def coverage(bars: DataFrame) -> DataFrame:
    """Return one row with the first and last dates (the date picker's bounds) and the row count."""
    return bars.selectExpr(
        "min(date) AS first_date",
        "max(date) AS last_date",
        "count(*) AS row_count",
        "count(*) = 0 AS is_empty",
    )


def snapshot_cards(latest_df: DataFrame) -> DataFrame:
    """Format the display labels for each symbol's card."""
    return latest_df.selectExpr(
        "symbol",
        "date",
        f"{labels.signal_badge('signal')} || ' ' || symbol AS title",
        f"{labels.price_label('close')} AS price_label",
        f"{labels.return_label('daily_return')} AS return_label",
        f"'Vol: ' || {labels.volume_label('volume')} AS volume_caption",
        "'Signal: ' || signal AS signal_caption",
    )


def price_series(selected_df: DataFrame) -> DataFrame:
    """Return the price chart series: the close and both moving averages."""
    return selected_df.selectExpr(
        *_series_key(selected_df), "date", "close", *_sma_columns(selected_df)
    )


def volume_series(selected_df: DataFrame) -> DataFrame:
    """Return the volume chart series with each day's ``direction``. A null return is treated as up."""
    direction_expr = f"{labels.direction('daily_return')} AS direction"
    return selected_df.selectExpr(
        *_series_key(selected_df), "date", "volume", direction_expr
    )


def return_series(selected_df: DataFrame) -> DataFrame:
    """Return the daily return chart series with each day's ``direction``. Null returns are excluded."""
    direction_expr = f"{labels.direction('daily_return')} AS direction"
    non_null_df = selected_df.filter("daily_return IS NOT NULL")
    return non_null_df.selectExpr(
        *_series_key(selected_df), "date", "daily_return", direction_expr
    )


def detail_table(selected_df: DataFrame) -> DataFrame:
    """Build the table shown below the charts. ``row_index`` numbers each selection's rows from 0, newest first."""
    key_cols = _series_key(selected_df)
    metric_cols = [
        "close",
        *_sma_columns(selected_df),
        "daily_return",
        "daily_range",
        "signal",
        "volume",
    ]
    # The metric columns are only tie-breakers for duplicate dates.
    order_by = ", ".join(["date DESC", *metric_cols])
    row_index_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by}) - 1 AS row_index"
    return selected_df.selectExpr(*key_cols, row_index_expr, "date", *metric_cols)


def with_colours(bars: DataFrame, colours: DataFrame) -> DataFrame:
    """Add each symbol's line ``colour``. Spark broadcasts ``colours`` if it is below the broadcast threshold."""
    joined_df = bars.join(colours, "symbol", "left")
    return joined_df.withColumn("colour", expr(f"coalesce(colour, '{DEFAULT_COLOUR}')"))


def chart_points(selected_df: DataFrame) -> DataFrame:
    """Return the data for all three charts and the table in one row per day, so that a page needs a single read."""
    direction_expr = labels.direction("daily_return")
    return selected_df.selectExpr(
        *_series_key(selected_df),
        "colour",
        "date",
        "close",
        *_sma_columns(selected_df),
        "volume",
        f"{direction_expr} AS volume_direction",
        "daily_return",
        f"if(daily_return IS NULL, NULL, {direction_expr}) AS return_direction",
        "daily_range",
        "signal",
    )


def comparison_lines(bars: DataFrame, colours: DataFrame) -> DataFrame:
    """Return every symbol's unscaled closes and line colour for the comparison chart."""
    return with_colours(bars.selectExpr("symbol", "date", "close"), colours)


def compare_closes(bars: DataFrame, featured_symbols: DataFrame) -> DataFrame:
    """Return the closes of ``featured_symbols``, one row per date and symbol, for plotting on a shared date axis."""
    return bars.join(featured_symbols, "symbol", "left_semi").selectExpr(
        "date", "symbol", "close"
    )
