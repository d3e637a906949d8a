"""Dashboard queries. Those that depend on dashboard filters are computed for every saved selection."""

from pyspark.sql import DataFrame, SparkSession

from barflow.functions import labels
from barflow.operators import serving
from barflow.operators.indicators import analyse_sorted, analyse_latest
from barflow.operators.selections import join_selected_symbols, join_selections
from barflow.plans.dashboard import build_saved_views
from barflow.queries.analysis import GOLD_METRICS_SQL, analysis_sql, gold_metrics
from barflow.queries.storage import create_scratch_warehouse
from barflow.schemas import BAR_KEY, PRICE_TABLE
from barflow.sources.datasets import read_dataset, read_prices

_VOLUME_LABEL_SQL = """CASE WHEN volume >= 1000000 THEN printf('%.2fM', volume / 1000000)
    WHEN volume >= 1000 THEN printf('%.1fK', volume / 1000) ELSE volume::VARCHAR END"""
_BADGE_SQL = "CASE signal WHEN 'BUY' THEN '🟢' WHEN 'SELL' THEN '🔴' ELSE '🟡' END"
_DIRECTION_SQL = (
    "CASE WHEN daily_return >= 0 THEN 'up' WHEN daily_return < 0 THEN 'down' END"
)


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full dashboard history, sorted by symbol and date."""
    return serving.select_history_columns(analyse_sorted(read_prices(spark, data_dir)))


_HISTORY_SQL = f"SELECT * EXCLUDE (RSI_14d, macd) FROM ({GOLD_METRICS_SQL})"
SCAN_HISTORY_SQL = f"{_HISTORY_SQL} ORDER BY symbol, date"


def latest_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, daily return, volume and signal for each symbol."""
    return analyse_latest(read_prices(spark, data_dir)).selectExpr(
        *serving.SNAPSHOT_COLUMNS
    )


LATEST_PER_SYMBOL_SQL = f"""
SELECT symbol, date, close, daily_return, volume, signal FROM ({analysis_sql(PRICE_TABLE, keep_id=True)})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, id DESC) = 1"""


def snapshot_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for each symbol's snapshot card: badge, price, return, volume and signal."""
    return serving.snapshot_cards(latest_per_symbol(spark, data_dir))


SNAPSHOT_CARDS_SQL = f"""
SELECT symbol, date, {_BADGE_SQL} || ' ' || symbol AS title, printf('$%.2f', close::DOUBLE) AS price_label,
    coalesce(printf('%+.2f%%', daily_return::DOUBLE), 'N/A') AS return_label,
    'Vol: ' || {_VOLUME_LABEL_SQL} AS volume_caption, 'Signal: ' || signal AS signal_caption
FROM ({LATEST_PER_SYMBOL_SQL})"""


def format_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's volume with an abbreviated label, such as ``1.25M``."""
    bars_df = read_prices(spark, data_dir)
    return bars_df.selectExpr(
        *BAR_KEY, "volume", f"{labels.volume_label('volume')} AS volume_label"
    )


FORMAT_VOLUME_SQL = f"SELECT symbol, date, volume, {_VOLUME_LABEL_SQL} AS volume_label FROM {PRICE_TABLE}"


def signal_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's signal with its coloured badge."""
    analysis_df = gold_metrics(spark, data_dir)
    return analysis_df.selectExpr(
        *BAR_KEY, "signal", f"{labels.signal_badge('signal')} AS badge"
    )


SIGNAL_BADGE_SQL = (
    f"SELECT symbol, date, signal, {_BADGE_SQL} AS badge FROM ({GOLD_METRICS_SQL})"
)


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct symbols for the symbol selector."""
    return serving.distinct_symbols(read_prices(spark, data_dir))


DISTINCT_SYMBOLS_SQL = f"SELECT DISTINCT symbol FROM {PRICE_TABLE} ORDER BY symbol"


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and row count of the price table."""
    return serving.coverage(read_prices(spark, data_dir))


COVERAGE_SQL = f"""
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS row_count, count(*) = 0 AS is_empty
FROM {PRICE_TABLE}"""


def filter_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of each selection's symbol."""
    selections_df = read_dataset(spark, data_dir, "selections").drop(
        "date_from", "date_to"
    )
    return join_selected_symbols(
        serving.select_history_columns(gold_metrics(spark, data_dir)), selections_df
    )


FILTER_SYMBOL_SQL = f"""
SELECT selection_id, history.*
FROM (SELECT * REPLACE (coalesce(symbol, (SELECT min(symbol) FROM {PRICE_TABLE})) AS symbol) FROM selections)
JOIN ({_HISTORY_SQL}) AS history USING (symbol)"""


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each selection's symbol, filtered to the selected date range."""
    selections_df = read_dataset(spark, data_dir, "selections")
    return join_selections(
        serving.select_history_columns(gold_metrics(spark, data_dir)), selections_df
    )


FILTER_DATE_RANGE_SQL = f"""{FILTER_SYMBOL_SQL}
WHERE date_from IS NULL OR date_to IS NULL OR date BETWEEN date_from AND date_to"""


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price chart data for each selection: the close and both moving averages."""
    return serving.price_series(filter_date_range(spark, data_dir))


PRICE_SERIES_SQL = f"SELECT selection_id, symbol, date, close, Sma_5d, Sma_20d FROM ({FILTER_DATE_RANGE_SQL})"


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume chart data for each selection, with each day labelled up or down."""
    return serving.volume_series(filter_date_range(spark, data_dir))


VOLUME_SERIES_SQL = f"""
SELECT selection_id, symbol, date, volume, coalesce({_DIRECTION_SQL}, 'up') AS direction
FROM ({FILTER_DATE_RANGE_SQL})"""


def return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily return chart data for each selection, excluding null returns."""
    return serving.return_series(filter_date_range(spark, data_dir))


RETURN_SERIES_SQL = f"""
SELECT selection_id, symbol, date, daily_return, {_DIRECTION_SQL} AS direction
FROM ({FILTER_DATE_RANGE_SQL}) WHERE daily_return IS NOT NULL"""


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for each selection, with rows numbered by descending date."""
    return serving.detail_table(filter_date_range(spark, data_dir))


DETAIL_TABLE_SQL = f"""
SELECT selection_id, symbol,
    (row_number() OVER (
        PARTITION BY selection_id
        ORDER BY date DESC, close, Sma_5d, Sma_20d, daily_return NULLS FIRST, daily_range, signal, volume
    ) - 1)::INTEGER AS row_index,
    date, close, Sma_5d, Sma_20d, daily_return, daily_range, signal, volume
FROM ({FILTER_DATE_RANGE_SQL})"""


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysis table and build the dashboard view from it, with one row per saved selection and day."""
    analysis_table = create_scratch_warehouse(spark, data_dir).analysis
    analysis_table.replace(gold_metrics(spark, data_dir))
    colours_df, selections_df = (
        read_dataset(spark, data_dir, name) for name in ("symbol_colours", "selections")
    )
    return build_saved_views(analysis_table.read(), colours_df, selections_df)


DASHBOARD_VIEW_SQL = f"""
SELECT selection_id, symbol, coalesce(colour, '#FFFFFF') AS colour, date, close, Sma_5d, Sma_20d, volume,
    coalesce({_DIRECTION_SQL}, 'up') AS volume_direction, daily_return, {_DIRECTION_SQL} AS return_direction,
    daily_range, signal
FROM ({FILTER_DATE_RANGE_SQL}) LEFT JOIN symbol_colours USING (symbol)"""


def symbol_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closes and colour for the comparison chart. Non-featured symbols default to white."""
    colours_df = read_dataset(spark, data_dir, "symbol_colours")
    return serving.comparison_lines(read_prices(spark, data_dir), colours_df)


SYMBOL_LOOKUP_SQL = f"""
SELECT symbol, date, close, coalesce(colour, '#FFFFFF') AS colour
FROM {PRICE_TABLE} LEFT JOIN symbol_colours USING (symbol)"""


def compare_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices for the featured symbols, with one row per date and symbol."""
    return serving.compare_closes(
        read_prices(spark, data_dir), read_dataset(spark, data_dir, "symbol_colours")
    )


COMPARE_CLOSES_SQL = f"SELECT date, symbol, close FROM {PRICE_TABLE} SEMI JOIN symbol_colours USING (symbol)"
