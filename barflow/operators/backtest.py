"""Backtesting of the trading signal.

Each account starts with a cash balance of 1. At each close it executes the previous bar's signal: ``BUY`` invests
all cash and ``SELL`` closes the position, with no transaction costs. Bars without a positive close are excluded.
The position thus depends only on the last such signal and the account value is a cumulative product, so both are
computed with window functions rather than a step-by-step simulation.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_HISTORY_WINDOW = "PARTITION BY symbol ORDER BY date"
_CUMULATIVE_WINDOW = f"{_HISTORY_WINDOW} ROWS UNBOUNDED PRECEDING"


def simulate_accounts(signals: DataFrame) -> DataFrame:
    """Run the backtest, returning one row per symbol for :func:`extract_trades` and :func:`summarise_accounts`.

    The input must have one bar per symbol and day, with a ``signal`` column.
    """
    log_return = f"if(held, ln(double(close) / lag(close) OVER ({_HISTORY_WINDOW})), 0)"
    last_order = (
        f"lag(if(signal = 'HOLD', NULL, signal)) IGNORE NULLS OVER ({_HISTORY_WINDOW})"
    )
    return (
        signals.filter("close > 0")
        .selectExpr("symbol", "date", "close", f"{last_order} <=> 'BUY' AS invested")
        .selectExpr("*", f"lag(invested, 1, false) OVER ({_HISTORY_WINDOW}) AS held")
        .selectExpr("*", f"{log_return} AS log_growth")
        .selectExpr("*", f"sum(log_growth) OVER ({_CUMULATIVE_WINDOW}) AS log_value")
        .selectExpr("*", f"max(log_value) OVER ({_CUMULATIVE_WINDOW}) AS log_peak")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS bars"),
            # Orders alternate between buys and sells.
            expr(
                "sort_array(collect_list(struct(date, close)) FILTER (WHERE invested != held)) AS orders"
            ),
            expr("exp(max_by(log_value, date)) AS final_value"),
            expr("double(max_by(close, date)) / min_by(close, date) AS hold_value"),
            expr("exp(min(log_value - log_peak)) AS trough_ratio"),
        )
    )


def extract_trades(accounts: DataFrame) -> DataFrame:
    """Pair each buy with its sell. The sell columns are null for an open trade."""
    order_pairs = "transform(orders, (made, place) -> struct(place, made AS bought, get(orders, place + 1) AS sold))"
    return (
        accounts.selectExpr("symbol", f"inline({order_pairs}) AS (place, bought, sold)")
        .filter("place % 2 = 0")
        .selectExpr(
            "symbol",
            "bought.date AS bought_on",
            "bought.close AS bought_at",
            "sold.date AS sold_on",
            "sold.close AS sold_at",
        )
    )


def summarise_accounts(accounts: DataFrame) -> DataFrame:
    """Return each symbol's trade counts, account ``final_value`` and buy-and-hold benchmark ``hold_value``.

    ``trough_ratio`` is the lowest ratio of the account value to its running peak (1 minus the maximum drawdown).
    """
    winning_sells = "filter(orders, (made, place) -> place % 2 = 1 AND made.close > get(orders, place - 1).close)"
    return accounts.selectExpr(
        "symbol",
        "bars",
        "(size(orders) + 1) DIV 2 AS trades",
        f"bigint(size({winning_sells})) AS winning_trades",
        "size(orders) % 2 = 1 AS invested",
        "final_value",
        "hold_value",
        "trough_ratio",
    )
