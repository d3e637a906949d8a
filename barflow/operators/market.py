"""Market-wide aggregates and per-symbol risk metrics.

The input is the analysis table, with one row per symbol and date. It is read more than once, so materialize it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

# Bands are log-scale histogram buckets, so a few thousand cover every possible return.
_RETURN_BAND_EXPR = (
    "int(signum(daily_return) * floor(64 * log1p(abs(daily_return) * 10000)))"
)
# True if the ``size`` values ending at rank ``upto`` include either middle rank of the ``total`` sorted values.
_CONTAINS_MEDIAN = "upto >= (total + 1) DIV 2 AND upto - size <= total DIV 2"


def median_returns(analysis: DataFrame) -> DataFrame:
    """Compute the exact ``median_return`` for each date with at least one non-null return.

    A histogram locates the bands containing the median and only their values are sorted, so no single task has to
    process all returns for a date.
    """
    return_counts = (
        analysis.filter("daily_return IS NOT NULL")
        .groupBy("date", "daily_return")
        .agg(count("*").alias("size"))
    )
    return_counts = return_counts.selectExpr("*", f"{_RETURN_BAND_EXPR} AS band")
    median_bands = (
        return_counts.groupBy("date", "band")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY date ORDER BY band) AS upto",
            "sum(size) OVER (PARTITION BY date) AS total",
        )
        .filter(_CONTAINS_MEDIAN)
        .selectExpr("date", "band", "total", "upto - size AS below")
    )
    return (
        return_counts.join(median_bands, ["date", "band"])
        .selectExpr(
            "*",
            "below + sum(size) OVER (PARTITION BY date, band ORDER BY daily_return) AS upto",
        )
        .filter(_CONTAINS_MEDIAN)
        .groupBy("date")
        .agg(expr("CAST(avg(daily_return) AS DECIMAL(21, 5)) AS median_return"))
    )


def market_summary(analysis: DataFrame) -> DataFrame:
    """Summarize each date: advancers, decliners, signals, turnover, median return, and best and worst performers.

    Bars with a null return do not count as advancing, declining or unchanged. Ties are broken by symbol, ascending.
    """
    daily_stats = analysis.groupBy("date").agg(
        expr("count(*) AS symbols"),
        expr("count_if(daily_return > 0) AS advancers"),
        expr("count_if(daily_return < 0) AS decliners"),
        expr("count_if(daily_return = 0) AS unchanged"),
        expr("count_if(signal = 'BUY') AS buy_signals"),
        expr("count_if(signal = 'SELL') AS sell_signals"),
        expr("sum(close * volume) AS turnover"),
        expr(
            "min(struct(-daily_return, symbol)) FILTER (WHERE daily_return IS NOT NULL) AS best"
        ),
        expr(
            "min(struct(daily_return, symbol)) FILTER (WHERE daily_return IS NOT NULL) AS worst"
        ),
    )
    return daily_stats.join(median_returns(analysis), "date", "left").selectExpr(
        "* EXCEPT (best, worst)",
        "best.symbol AS best_symbol",
        "worst.symbol AS worst_symbol",
    )


def risk_profile(analysis: DataFrame) -> DataFrame:
    """Compute each symbol's count of ``returns`` and four risk metrics, which are null where undefined.

    ``volatility`` is the sample standard deviation of returns, ``beta`` their least-squares slope against the
    market's median return, and ``var_95`` their 5th percentile. ``max_drawdown`` is the largest decline from a
    prior peak to a positive close. All except ``beta`` are percentages. Rows per symbol are bounded by the number
    of calendar days.
    """
    running_max = (
        "max(close) OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)"
    )
    daily_metrics = analysis.join(median_returns(analysis), "date", "left").selectExpr(
        "symbol",
        "daily_return",
        "if(daily_return IS NULL, NULL, median_return) AS market",
        f"if(close > 0, 100 * double({running_max} - close) / {running_max}, NULL) AS drawdown",
    )
    return daily_metrics.groupBy("symbol").agg(
        expr("count(daily_return) AS returns"),
        expr("stddev_samp(daily_return) AS volatility"),
        expr(
            "if(min(market) < max(market), regr_slope(daily_return, market), NULL) AS beta"
        ),
        expr(
            "get(sort_array(collect_list(daily_return)), int((count(daily_return) - 1) DIV 20)) AS var_95"
        ),
        expr("max(drawdown) AS max_drawdown"),
    )
