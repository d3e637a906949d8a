"""Resample daily bars to longer calendar periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow import schemas
from barflow.functions.fixed_point import to_decimal, to_ticks
from barflow.functions.indicators import percent_change

CALENDAR_PERIODS = ("week", "month", "quarter", "year")


def period_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Aggregate daily bars into one bar per symbol and calendar ``period`` with data, including partial periods.

    The input must have one bar per symbol and date. ``period_start`` is the period's first calendar day (Monday for
    weeks). ``period_return`` is the percent change from the symbol's last close before the period, regardless of its
    age, and is null if that close is missing or zero.
    """
    if not periods or not set(periods) <= set(CALENDAR_PERIODS):
        raise ValueError(f"periods must be among {CALENDAR_PERIODS}")
    period_structs = ", ".join(
        f"struct('{name}' AS period, trunc(date, '{name}') AS period_start)"
        for name in periods
    )
    group_cols = ["symbol", "period", "period_start"]
    aggregated_bars = (
        bars.selectExpr(*schemas.BAR_COLUMNS, f"inline(array({period_structs}))")
        .groupBy(group_cols)
        .agg(
            expr("count(*) AS bars"),
            expr("min_by(open, date) AS open"),
            expr("max(high) AS high"),
            expr("min(low) AS low"),
            expr("max_by(close, date) AS close"),
            expr("sum(CAST(volume AS DECIMAL(28, 0))) AS volume"),
        )
    )
    prev_close_expr = f"lag({to_ticks('close')}) OVER (PARTITION BY symbol, period ORDER BY period_start) AS previous"
    return_expr = to_decimal(
        percent_change(to_ticks("close"), "previous"), schemas.RETURN_TYPE
    )
    return aggregated_bars.selectExpr("*", prev_close_expr).selectExpr(
        *aggregated_bars.columns, f"{return_expr} AS period_return"
    )
