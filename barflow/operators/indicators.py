"""Per-symbol technical indicators over daily bars.

Window frames are measured in bars, not days. Partial frames at the start of a history still produce a value.

Rolling sums are computed as a cumulative sum of values entering the frame minus values leaving it, so the cost
per bar is independent of the period, and all indicators share one shuffle and one sort. Histories too large
for one task are split first (see :mod:`barflow.operators.histories`), with identical results.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barflow import schemas
from barflow.functions import indicators as formulas
from barflow.functions.fixed_point import to_decimal, to_ticks
from barflow.functions.sql_text import identifier
from barflow.operators.histories import history_window, apply_trailing_window
from barflow.operators.skew import HOT_GROUP_ROWS, apply_by_group_size

# Forty years of trading days; the integer formulas are exact up to this limit.
MAX_PERIOD = 10_000


def sma_name(period: int) -> str:
    """Return the column name for the moving average over ``period`` bars."""
    return f"Sma_{period}d"


def rsi_name(period: int) -> str:
    """Return the column name for the RSI over ``period`` bars."""
    return f"RSI_{period}d"


def _check_periods(periods: Iterable[int]) -> None:
    for period in periods:
        if not 1 <= period <= MAX_PERIOD:
            raise ValueError(
                f"a period must lie between 1 and {MAX_PERIOD} bars, not {period}"
            )


def _required_lookback(averaged: Sequence[int], rsi_period: int) -> int:
    # RSI uses the returns preceding the current bar, and the earliest return needs one additional close.
    return max([*averaged, rsi_period + 2])


@dataclass(frozen=True)
class Periods:
    """Indicator window sizes for the analysis table, in bars."""

    fast_sma: int = 5
    slow_sma: int = 20
    rsi: int = 14
    macd_short: int = 12
    macd_long: int = 26

    def __post_init__(self) -> None:
        _check_periods(astuple(self))
        if self.fast_sma == self.slow_sma:
            raise ValueError(
                "the signal needs two moving averages with different periods"
            )

    @property
    def averaged(self) -> tuple[int, ...]:
        """The moving average periods used by the SMA and MACD columns."""
        return self.fast_sma, self.slow_sma, self.macd_short, self.macd_long

    @property
    def reach(self) -> int:
        """The lookback needed to compute all indicators, in bars, including the current bar."""
        return _required_lookback(self.averaged, self.rsi)

    @property
    def schema(self) -> StructType:
        """The schema of the analysis table."""
        indicator_fields = [
            StructField(sma_name(self.fast_sma), schemas.SMA_TYPE),
            StructField(sma_name(self.slow_sma), schemas.SMA_TYPE),
            StructField("daily_return", schemas.RETURN_TYPE),
            StructField("daily_range", schemas.SPREAD_TYPE),
            StructField("signal", StringType()),
            StructField(rsi_name(self.rsi), schemas.RSI),
            StructField("macd", schemas.SPREAD_TYPE),
        ]
        return StructType([*schemas.BARS, *indicator_fields])


DEFAULT_PERIODS = Periods()


def _with_window_indicators(
    bars: DataFrame,
    indicator_exprs: dict[str, str],
    averaged: Sequence[int] = (),
    rsi_period: int = 1,
    hot_from: int | None = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add the columns in ``indicator_exprs``, which are SQL expressions over each bar's rolling sums."""
    _check_periods([*averaged, rsi_period])

    def compute_indicators(df: DataFrame, window_spec: str) -> DataFrame:
        passthrough_cols = [
            identifier(name) for name in df.columns if name not in indicator_exprs
        ]
        indicator_cols = [f"{expr} AS {name}" for name, expr in indicator_exprs.items()]
        return _with_frame_totals(
            df, window_spec, sorted(set(averaged)), rsi_period
        ).selectExpr(*passthrough_cols, *indicator_cols)

    return apply_trailing_window(
        bars, compute_indicators, _required_lookback(averaged, rsi_period), hot_from
    )


def _with_frame_totals(
    bars: DataFrame, window_spec: str, averaged: Sequence[int], rsi_period: int
) -> DataFrame:
    """Add the rolling sums used by the indicators. The optimizer prunes unused sums and their window passes."""
    over_cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    lags = sorted({1, *averaged, rsi_period, rsi_period + 1})
    return (
        bars.selectExpr("*", f"{to_ticks('close')} AS _close_0")
        .selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS _bar_number",
            *(
                f"lag(_close_0, {lag}, 0) OVER ({window_spec}) AS _close_{lag}"
                for lag in lags
            ),
        )
        .selectExpr(
            "*",
            f"{_lagged_change_expr(0)} AS _change",
            f"{_lagged_change_expr(rsi_period)} AS _leaving",
        )
        .selectExpr(
            "*",
            *(
                f"sum(_close_0 - _close_{period}) {over_cumulative} AS _total_{period}"
                for period in averaged
            ),
            f"sum(greatest(_change, 0) - greatest(_leaving, 0)) {over_preceding} AS _gains",
            f"sum(least(_leaving, 0) - least(_change, 0)) {over_preceding} AS _losses",
            f"least(_bar_number - 1, {rsi_period}) AS _returns",
        )
        .selectExpr(
            "*",
            f"{formulas.estimate_rsi('_gains', '_losses', '_returns')} AS _rsi_estimate",
        )
    )


def _lagged_change_expr(lag: int) -> str:
    return formulas.percent_change(f"_close_{lag}", f"_close_{lag + 1}")


def _frame_exprs(period: int) -> tuple[str, str]:
    return f"_total_{period}", f"least(_bar_number, {period})"


def _moving_average_exprs(*periods: int) -> dict[str, str]:
    return {
        sma_name(period): formulas.moving_average(*_frame_exprs(period))
        for period in periods
    }


def _daily_return_exprs() -> dict[str, str]:
    return {"daily_return": to_decimal("_change", schemas.RETURN_TYPE)}


def _rsi_exprs(period: int) -> dict[str, str]:
    return {
        rsi_name(period): formulas.rsi("_rsi_estimate", "_gains", "_losses", "_returns")
    }


def _macd_exprs(short_period: int, long_period: int) -> dict[str, str]:
    return {
        "macd": formulas.macd(*_frame_exprs(short_period), *_frame_exprs(long_period))
    }


def with_moving_average(bars: DataFrame, *periods: int) -> DataFrame:
    """Add ``Sma_<period>d`` for each period: the mean close of the current and up to ``period - 1`` preceding bars."""
    return _with_window_indicators(
        bars, _moving_average_exprs(*periods), averaged=periods
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return``: the percent change in close, null for a symbol's first bar and after a zero close."""
    return _with_window_indicators(bars, _daily_return_exprs())


def with_daily_range(bars: DataFrame) -> DataFrame:
    """Add ``daily_range``: high minus low."""
    return bars.withColumn("daily_range", F.expr(formulas.daily_range("high", "low")))


def with_signal(averaged: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Add ``signal`` by comparing the two rounded moving averages. It is set on every bar, not only at crossovers."""
    signal_expr = formulas.signal(
        sma_name(periods.fast_sma), sma_name(periods.slow_sma)
    )
    return averaged.withColumn("signal", F.expr(signal_expr))


def with_rsi(bars: DataFrame, period: int = DEFAULT_PERIODS.rsi) -> DataFrame:
    """Add ``RSI_<period>d``.

    This is not Wilder's RSI: it uses simple averages of the rounded percent returns of the ``period`` bars
    *before* the current one, treats null returns as zero, and is 100 when the window contains no losses.
    """
    return _with_window_indicators(bars, _rsi_exprs(period), rsi_period=period)


def with_macd(
    bars: DataFrame,
    short_period: int = DEFAULT_PERIODS.macd_short,
    long_period: int = DEFAULT_PERIODS.macd_long,
) -> DataFrame:
    """Add ``macd``. Unlike standard MACD, this uses simple rather than exponential moving averages."""
    return _with_window_indicators(
        bars,
        _macd_exprs(short_period, long_period),
        averaged=(short_period, long_period),
    )


def with_indicators(
    bars: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    hot_from: int | None = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add every indicator in one pass, keeping all input columns.

    Pass ``hot_from=None`` to skip skew detection when the input is known to have one bar per symbol and date.
    """
    indicator_exprs = {
        **_moving_average_exprs(periods.fast_sma, periods.slow_sma),
        **_daily_return_exprs(),
        **_rsi_exprs(periods.rsi),
        **_macd_exprs(periods.macd_short, periods.macd_long),
    }
    indicators_df = _with_window_indicators(
        bars, indicator_exprs, periods.averaged, periods.rsi, hot_from
    )
    return with_signal(with_daily_range(indicators_df), periods)


def analyse(bars: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Build the analysis table: each bar with its moving averages, return, range, signal, RSI and MACD."""
    return with_indicators(bars, periods).selectExpr(*periods.schema.names)


def analyse_sorted(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, hot_from: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Build the analysis table sorted by symbol and date. The windows and sort share one range-partitioning shuffle."""
    analysis = apply_by_group_size(
        bars,
        ["symbol"],
        hot_from,
        ordinary=lambda ordinary_df: with_indicators(
            ordinary_df.repartitionByRange("symbol"), periods, hot_from=None
        ),
        hot=lambda hot_df: with_indicators(hot_df, periods, hot_from),
    )
    return analysis.selectExpr(*periods.schema.names).orderBy(*schemas.BAR_KEY)


def analyse_incremental(
    bars: DataFrame, new_bars: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the analysis rows added or changed by ``new_bars``: those with a new bar in their lookback window.

    ``bars`` must have one bar per symbol and date, including the new bars. Indicators are computed only over the
    affected rows and the preceding bars needed for their lookback.
    """
    new_keys = new_bars.selectExpr(*schemas.BAR_KEY, "true AS _new")
    max_lag = periods.reach - 1
    affected_histories = bars.join(
        new_keys.select("symbol").distinct(), "symbol", "left_semi"
    )
    window_spec = history_window(bars)
    last_new_row = (
        f"max(if(_new, _place, NULL)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    next_new_row = f"lead(if(_new, _place, NULL)) IGNORE NULLS OVER ({window_spec})"
    required_bars = (
        affected_histories.join(new_keys, list(schemas.BAR_KEY), "left")
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS _place")
        .selectExpr(
            "*",
            f"_place - {last_new_row} <= {max_lag} AS _changed",
            f"{next_new_row} - _place <= {max_lag} AS _leads_in",
        )
        .filter("_changed OR _leads_in")
    )
    return (
        with_indicators(required_bars, periods, hot_from=None)
        .filter("_changed")
        .selectExpr(*periods.schema.names)
    )


def analyse_latest(bars: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Compute the analysis row for each symbol's latest bar, for use when no analysis table is stored.

    Each task keeps only the last ``periods.reach`` bars per symbol before the shuffle.
    """
    ranked_bars = bars.selectExpr(
        "*", f"row_number() OVER ({history_window(bars, 'DESC')}) AS _age"
    )
    recent_analysis = with_indicators(
        ranked_bars.filter(f"_age <= {periods.reach}"), periods, hot_from=None
    )
    return recent_analysis.filter("_age = 1").selectExpr(*periods.schema.names)
