"""Technical indicator expressions, computed from window sums in ticks.

Means are rounded to eight decimals and results to four, both half away from zero. This matches how Spark
evaluates ``round(avg(price), 4)``, so the results are identical to those of plain decimal arithmetic.
"""

from barflow import schemas
from barflow.functions.fixed_point import (
    TICKS_PER_UNIT,
    cast_to_price,
    divide_half_up,
    to_decimal,
)

_HUNDRED_PERCENT = 100 * TICKS_PER_UNIT
# In ticks; 1000 times the maximum error of the floating-point RSI relative to the decimal RSI.
_TIE_MARGIN = 1e-4


def moving_average(close_sum: str, row_count: str) -> str:
    """Compute the mean close over a window of ``row_count`` bars whose closes sum to ``close_sum``."""
    return to_decimal(f"{close_sum} * 10 DIV {row_count}", schemas.SMA_TYPE, places=5)


def macd(short_sum: str, short_count: str, long_sum: str, long_count: str) -> str:
    """Compute the short SMA minus the long SMA, rounding to four decimals only after subtracting."""
    short_mean = divide_half_up(f"{short_sum} * {TICKS_PER_UNIT}", short_count)
    long_mean = divide_half_up(f"{long_sum} * {TICKS_PER_UNIT}", long_count)
    return to_decimal(f"{short_mean} - {long_mean}", schemas.SPREAD_TYPE, places=8)


def percent_change(close: str, prev_close: str) -> str:
    """Compute the percent change from ``prev_close`` to ``close``, in ticks; null if ``prev_close`` is 0 or null."""
    change = divide_half_up(
        f"({close} - {prev_close}) * {_HUNDRED_PERCENT}", prev_close
    )
    return f"if({prev_close} != 0, {change}, NULL)"


def estimate_rsi(gain_sum: str, loss_sum: str, row_count: str) -> str:
    """Estimate the RSI in floating-point ticks; null when the mean loss is zero or there is no previous bar."""
    # Adding 0.25 rounds exact ties up (``rint`` would round them to even) without affecting any other result.
    avg_gain, avg_loss = (
        f"rint(({total} * {TICKS_PER_UNIT}D + 0.25D) / {row_count})"
        for total in (gain_sum, loss_sum)
    )
    return f"{_HUNDRED_PERCENT} - {_HUNDRED_PERCENT} / (1 + try_divide({avg_gain}, {avg_loss}))"


def rsi(estimate: str, gain_sum: str, loss_sum: str, row_count: str) -> str:
    """Compute the RSI as ``100 - 100 / (1 + mean gain / mean loss)``, or 100 when there are no losses.

    Uses the floating-point estimate, falling back to decimal arithmetic near a rounding tie in the fourth decimal.
    """
    avg_gain, avg_loss = (
        f"CAST(CAST({total} AS DECIMAL(20, 0)) / ({row_count} * {TICKS_PER_UNIT}) AS DECIMAL(24, 8))"
        for total in (gain_sum, loss_sum)
    )
    return f"""CASE
        WHEN {estimate} IS NULL THEN 100
        WHEN abs({estimate} - rint({estimate})) < {0.5 - _TIE_MARGIN}D
            THEN {to_decimal(f"floor({estimate} + 0.5D)", schemas.RSI)}
        ELSE CAST(100 - 100 / (1 + {avg_gain} / {avg_loss}) AS {schemas.RSI.simpleString()})
    END"""


def daily_range(high: str, low: str) -> str:
    """Compute high minus low. The result is negative if the feed swapped the two."""
    return f"CAST({cast_to_price(high)} - {cast_to_price(low)} AS {schemas.SPREAD_TYPE.simpleString()})"


def signal(fast_sma: str, slow_sma: str) -> str:
    """Return ``BUY`` when the fast SMA is above the slow SMA, ``SELL`` when below, otherwise ``HOLD``."""
    return f"CASE WHEN {fast_sma} > {slow_sma} THEN 'BUY' WHEN {fast_sma} < {slow_sma} THEN 'SELL' ELSE 'HOLD' END"
