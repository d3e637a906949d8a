"""Build dashboard datasets from the stored analysis table."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from barflow.operators import serving
from barflow.operators.selections import (
    filter_by_date_range,
    join_selections,
    filter_by_symbol,
)


class DashboardPage(NamedTuple):
    """Lazy DataFrames, one per control, chart and table. The first four ignore the symbol and date filters."""

    symbols: DataFrame
    coverage: DataFrame
    cards: DataFrame
    comparison: DataFrame
    prices: DataFrame
    volumes: DataFrame
    returns: DataFrame
    details: DataFrame


def build_page(
    analysis: DataFrame,
    colours: DataFrame,
    symbol: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DashboardPage:
    """Build the dashboard page for a symbol and date range. Defaults to the first symbol in sort order."""
    selected = filter_by_date_range(
        filter_by_symbol(analysis, symbol), date_from, date_to
    )
    return DashboardPage(
        symbols=serving.distinct_symbols(analysis),
        coverage=serving.coverage(analysis),
        cards=serving.snapshot_cards(serving.latest_per_symbol(analysis)).orderBy(
            "symbol"
        ),
        comparison=serving.comparison_lines(analysis, colours).orderBy(
            "symbol", "date"
        ),
        prices=serving.price_series(selected).orderBy("date"),
        volumes=serving.volume_series(selected).orderBy("date"),
        returns=serving.return_series(selected).orderBy("date"),
        details=serving.detail_table(selected).orderBy("row_index"),
    )


def build_saved_views(
    analysis: DataFrame, colours: DataFrame, selections: DataFrame
) -> DataFrame:
    """Build the chart and table data for all ``selections`` at once, with one row per selection and date."""
    return serving.chart_points(
        join_selections(
            serving.with_colours(serving.select_history_columns(analysis), colours),
            selections,
        )
    )
