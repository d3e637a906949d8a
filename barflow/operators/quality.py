"""Reports on what loading lets through: it checks neither plausibility nor completeness, and never corrects."""

from pyspark.sql import DataFrame

from barflow.operators.indicators import with_daily_return
from barflow.schemas import BAR_COLUMNS, BAR_KEY, QUOTE_COLUMNS


def find_implausible_bars(bars: DataFrame, jump_factor: int = 5) -> DataFrame:
    """A row for each ``issue`` of each suspect bar, with its prices and return.

    The issues are ``non_positive_price``, ``high_below_low``, ``outside_range`` (the open or close is not
    between the low and the high) and ``price_jump`` (the return says that the close has multiplied or divided
    by ``jump_factor`` or more, as after a misprint or a large split).
    """
    factor = int(jump_factor)
    checks = {
        "non_positive_price": "least(open, high, low, close) <= 0",
        "high_below_low": "high < low",
        "outside_range": "least(open, close) < least(low, high) OR greatest(open, close) > greatest(low, high)",
        "price_jump": f"daily_return + 100 >= 100 * {factor} OR (daily_return + 100) * {factor} <= 100",
    }
    issues = ", ".join(
        f"if({failed}, '{issue}', NULL)" for issue, failed in checks.items()
    )
    checked = with_daily_return(bars).selectExpr(
        *BAR_COLUMNS, "daily_return", f"explode(array({issues})) AS issue"
    )
    return checked.filter("issue IS NOT NULL")


def build_trading_calendar(bars: DataFrame) -> DataFrame:
    """Every ``date`` on which any symbol has a bar, numbered in ``day_number``: at most 366 rows a year."""
    dates = (
        bars.select("date")
        .distinct()
        .selectExpr("sort_array(collect_list(date)) AS dates")
    )
    return dates.selectExpr("posexplode(dates) AS (day_number, date)")


def find_history_gaps(bars: DataFrame) -> DataFrame:
    """Each run of trading days missing inside a symbol's history: the bars around it, and its length.

    Frames count bars, so indicators silently reach across these gaps. The list says what to backfill.
    """
    before = "OVER (PARTITION BY symbol ORDER BY date)"
    return (
        bars.selectExpr(*BAR_KEY)
        .distinct()
        .join(build_trading_calendar(bars), "date")
        .selectExpr(
            "symbol",
            f"lag(date) {before} AS last_before",
            "date AS first_after",
            f"day_number - lag(day_number) {before} - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def find_ignored_corrections(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """The bars whose ``latest`` delivered version differs from the stored one, which a load will not replace.

    ``changed`` names the columns that differ; both versions of each column follow.
    """
    kept = stored.selectExpr(
        *BAR_KEY, *(f"{name} AS stored_{name}" for name in QUOTE_COLUMNS)
    )
    differs = {name: f"{name} != stored_{name}" for name in QUOTE_COLUMNS}
    changed = ", ".join(f"if({test}, '{name}', NULL)" for name, test in differs.items())
    return (
        latest.join(kept, list(BAR_KEY))
        .filter(" OR ".join(differs.values()))
        .selectExpr(
            *BAR_KEY,
            "arrival_seq",
            f"concat_ws(',', {changed}) AS changed",
            *(column for name in QUOTE_COLUMNS for column in (f"stored_{name}", name)),
        )
    )
