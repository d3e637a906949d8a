"""Technical indicator queries over the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import indicators
from barflow.schemas import BAR_KEY, PRICE_TABLE
from barflow.sources.datasets import read_prices


def _rounded_division_sql(dividend: str, divisor: str) -> str:
    """Build SQL for integer division, rounding half away from zero.

    DuckDB's built-in ``avg`` and ``/`` use doubles, so ties can be rounded incorrectly.
    """
    magnitude = (
        f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs(nullif({divisor}, 0)))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({magnitude}))"


def _moving_average_sql(ticks: str, start_offset: int, end_offset: int = 0) -> str:
    frame = f"OVER (history ROWS BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"
    return _rounded_division_sql(f"10000 * sum({ticks}) {frame}", f"count(*) {frame}")


def _ticks_to_decimal_sql(ticks: str, precision: int) -> str:
    return f"(({ticks})::DECIMAL(30, 0) * 0.0001)::DECIMAL({precision}, 4)"


def percent_change_sql(close: str, previous_close: str) -> str:
    """Build SQL for the percent change between two prices, with exact rounding."""
    current_ticks, previous_ticks = (
        f"({price} * 10000)::HUGEINT" for price in (close, previous_close)
    )
    return _ticks_to_decimal_sql(
        _rounded_division_sql(
            f"({current_ticks} - {previous_ticks}) * 1000000", previous_ticks
        ),
        20,
    )


def analysis_sql(prices: str, keep_id: bool = False) -> str:
    """Build SQL that computes the analysis table from ``prices``, a relation with the price table's schema."""
    return f"""
WITH ticked AS (
    SELECT *, (close * 10000)::HUGEINT AS ticks, lag(ticks) OVER history AS previous
    FROM {prices} WINDOW history AS (PARTITION BY symbol ORDER BY date, id)
), changed AS (
    SELECT *, {_rounded_division_sql("(ticks - previous) * 1000000", "previous")} AS change FROM ticked
), framed AS (
    SELECT *, {_moving_average_sql("ticks", 4)} AS mean_5, {_moving_average_sql("ticks", 19)} AS mean_20,
        {_moving_average_sql("ticks", 11)} - {_moving_average_sql("ticks", 25)} AS gap,
        {_moving_average_sql("greatest(change, 0)", 14, 1)} AS gain, {_moving_average_sql("greatest(-change, 0)", 14, 1)} AS loss
    FROM changed WINDOW history AS (PARTITION BY symbol ORDER BY date, id)
), weighed AS (
    -- Decimal arithmetic keeps gain / loss to 14 places, and to 13 once one is added.
    SELECT *, {_rounded_division_sql("gain * 100000000000000", "loss")} AS ratio_14,
        {_rounded_division_sql("ratio_14", "10")} AS ratio_13,
        coalesce({_rounded_division_sql("1000000 * ratio_13", "10000000000000 + ratio_13")}, 1000000) AS strength
    FROM framed
)
SELECT {"id, " if keep_id else ""}symbol, date, open, high, low, close, volume,
    {_ticks_to_decimal_sql(_rounded_division_sql("mean_5", "10000"), 11)} AS Sma_5d,
    {_ticks_to_decimal_sql(_rounded_division_sql("mean_20", "10000"), 11)} AS Sma_20d,
    {_ticks_to_decimal_sql("change", 20)} AS daily_return,
    (high - low)::DECIMAL(12, 4) AS daily_range,
    CASE WHEN Sma_5d > Sma_20d THEN 'BUY' WHEN Sma_5d < Sma_20d THEN 'SELL' ELSE 'HOLD' END AS signal,
    {_ticks_to_decimal_sql("strength", 22)} AS RSI_14d,
    {_ticks_to_decimal_sql(_rounded_division_sql("gap", "10000"), 12)} AS macd
FROM weighed"""


def gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table: each stored bar with its moving averages, return, range, signal, RSI and MACD."""
    return indicators.analyse(read_prices(spark, data_dir))


GOLD_METRICS_SQL = analysis_sql(PRICE_TABLE)


def sma_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar simple moving average, the fast line of the trading signal."""
    bars = read_prices(spark, data_dir)
    return indicators.with_moving_average(bars, 5).selectExpr(
        *BAR_KEY, "close", "Sma_5d"
    )


SMA_5_SQL = f"SELECT symbol, date, close, Sma_5d FROM ({GOLD_METRICS_SQL})"


def sma_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar simple moving average, the slow line of the trading signal."""
    bars = read_prices(spark, data_dir)
    return indicators.with_moving_average(bars, 20).selectExpr(
        *BAR_KEY, "close", "Sma_20d"
    )


SMA_20_SQL = f"SELECT symbol, date, close, Sma_20d FROM ({GOLD_METRICS_SQL})"


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change of each close from the symbol's previous close."""
    bars = read_prices(spark, data_dir)
    return indicators.with_daily_return(bars).selectExpr(
        *BAR_KEY, "close", "daily_return"
    )


DAILY_RETURN_SQL = f"SELECT symbol, date, close, daily_return FROM ({GOLD_METRICS_SQL})"


def daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-low range of each bar."""
    bars = read_prices(spark, data_dir)
    return indicators.with_daily_range(bars).selectExpr(
        *BAR_KEY, "high", "low", "daily_range"
    )


DAILY_RANGE_SQL = (
    f"SELECT symbol, date, high, low, daily_range FROM ({GOLD_METRICS_SQL})"
)


def signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's buy, sell or hold signal and the two moving averages it is derived from."""
    with_averages = indicators.with_moving_average(read_prices(spark, data_dir), 5, 20)
    return indicators.with_signal(with_averages).selectExpr(
        *BAR_KEY, "Sma_5d", "Sma_20d", "signal"
    )


SIGNAL_SQL = f"SELECT symbol, date, Sma_5d, Sma_20d, signal FROM ({GOLD_METRICS_SQL})"


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over the 14 returns preceding each bar."""
    bars = read_prices(spark, data_dir)
    return indicators.with_rsi(bars).selectExpr(*BAR_KEY, "close", "RSI_14d")


RSI_SQL = f"SELECT symbol, date, close, RSI_14d FROM ({GOLD_METRICS_SQL})"


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's MACD as the 12-bar minus the 26-bar simple moving average."""
    bars = read_prices(spark, data_dir)
    return indicators.with_macd(bars).selectExpr(*BAR_KEY, "close", "macd")


MACD_SQL = f"SELECT symbol, date, close, macd FROM ({GOLD_METRICS_SQL})"
