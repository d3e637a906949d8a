"""Full-history and market-wide research queries: period rollups, breadth, risk, backtesting and correlations."""

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas
from barflow.operators import backtest, correlation, market, rollups
from barflow.operators.cleaning import rename_fields
from barflow.operators.deliveries import first_wins, transform_incoming_bars
from barflow.operators.indicators import with_indicators
from barflow.operators.loading import select_bars_to_load
from barflow.operators.skew import Transform
from barflow.operators.validation import screen
from barflow.queries.analysis import analysis_sql, percent_change_sql
from barflow.queries.archive import DEDUPE_FIRST_WINS_SQL
from barflow.sources.datasets import read_dataset, read_responses
from barflow.sources.folders import create_scratch_folder, materialise_to_scratch
from barflow.sources.tables import ParquetTable, Table

_ANALYSED_ARCHIVE_SQL = analysis_sql(
    f"(SELECT arrival_seq AS id, * FROM ({DEDUPE_FIRST_WINS_SQL}))"
)


def _transform_archived_bars(
    spark: SparkSession, data_dir: str, transform: Transform
) -> DataFrame:
    entries_df = rename_fields(read_dataset(spark, data_dir, "raw_bars"))
    return transform_incoming_bars(
        entries_df, lambda incoming_df: transform(first_wins(incoming_df))
    )


def _compute_returns_and_signals(bars: DataFrame) -> DataFrame:
    indicators_df = with_indicators(bars, hot_from=None)
    return indicators_df.selectExpr(
        *schemas.BAR_KEY, "close", "volume", "daily_return", "signal"
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate archived bars by week, month and year, with period returns, for long-range charts and reports."""
    return _transform_archived_bars(spark, data_dir, rollups.period_bars)


PERIOD_BARS_SQL = f"""
WITH daily AS MATERIALIZED ({DEDUPE_FIRST_WINS_SQL}), rolled AS (
    SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, count(*) AS bars,
        arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
        sum(volume)::DECIMAL(38, 0) AS volume
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM daily) GROUP BY ALL
)
SELECT rolled.*, {percent_change_sql("rolled.close", "daily.close")} AS period_return
FROM rolled ASOF LEFT JOIN daily ON rolled.symbol = daily.symbol AND period_start > date"""


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the market per archived trading day: breadth, signals, turnover, median return and top movers."""
    return market.market_summary(
        materialise_to_scratch(
            _transform_archived_bars(spark, data_dir, _compute_returns_and_signals),
            "analysed",
        )
    )


MARKET_SUMMARY_SQL = f"""
SELECT date, count(*) AS symbols, count(*) FILTER (daily_return > 0) AS advancers,
    count(*) FILTER (daily_return < 0) AS decliners, count(*) FILTER (daily_return = 0) AS unchanged,
    count(*) FILTER (signal = 'BUY') AS buy_signals, count(*) FILTER (signal = 'SELL') AS sell_signals,
    sum(close::DECIMAL(19, 4) * volume)::DECIMAL(38, 4) AS turnover,
    ((quantile_disc(daily_return, 0.5) - quantile_disc(-daily_return, 0.5)) * 0.5)::DECIMAL(21, 5) AS median_return,
    first(symbol ORDER BY daily_return DESC, symbol) FILTER (daily_return IS NOT NULL) AS best_symbol,
    first(symbol ORDER BY daily_return, symbol) FILTER (daily_return IS NOT NULL) AS worst_symbol
FROM ({_ANALYSED_ARCHIVE_SQL}) GROUP BY date"""


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, market beta, value at risk and maximum drawdown for each archived symbol."""
    return market.risk_profile(
        materialise_to_scratch(
            _transform_archived_bars(spark, data_dir, _compute_returns_and_signals),
            "analysed",
        )
    )


def signal_backtest(
    spark: SparkSession, data_dir: str, trade_log: Table | None = None
) -> DataFrame:
    """Backtest the signal against buy-and-hold for each archived symbol, overwriting ``trade_log`` with the trades."""
    accounts_df = materialise_to_scratch(
        _transform_archived_bars(
            spark,
            data_dir,
            lambda bars_df: backtest.simulate_accounts(
                _compute_returns_and_signals(bars_df)
            ),
        ),
        "accounts",
    )
    trade_log = trade_log or ParquetTable(
        create_scratch_folder(spark, "trades"), schemas.TRADES
    )
    trade_log.replace(backtest.extract_trades(accounts_df))
    return backtest.summarise_accounts(accounts_df)


def correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.9, min_returns: int = 60
) -> DataFrame:
    """Find symbol pairs with highly correlated returns in the responses, for hedging or concentration analysis."""
    bars_df = _compute_returns_and_signals(
        select_bars_to_load(screen(read_responses(spark, data_dir)))
    )
    returns_df = materialise_to_scratch(
        bars_df.selectExpr(*schemas.BAR_KEY, "daily_return"), "returns"
    )
    return correlation.correlated_pairs(returns_df, threshold, min_returns)
