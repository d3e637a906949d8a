"""Test the data quality reports on synthetic bars with known issues."""

from decimal import Decimal

from barflow import schemas
from barflow.operators import quality
from tests.builders import make_bar, day, make_df, make_history, collect_sorted


def make_bar_with_prices(symbol: str, *prices: int) -> tuple:
    return symbol, day(1), *map(Decimal, prices), 100


def test_implausible_bars(spark):
    rows = [
        make_bar_with_prices("FINE", 2, 3, 1, 3),
        make_bar_with_prices("SWAPPED", 2, 1, 3, 2),
        make_bar_with_prices("ZERO", 2, 3, 1, 0),
    ]
    rows += make_history("MISPRINT", [10, 49, 10, 100, 10])
    issues_df = quality.find_implausible_bars(make_df(spark, rows, schemas.BARS))
    assert collect_sorted(issues_df, "symbol", "day(date)", "issue") == [
        ("MISPRINT", 7, "price_jump"),
        ("MISPRINT", 9, "price_jump"),
        ("SWAPPED", 1, "high_below_low"),
        ("ZERO", 1, "non_positive_price"),
        ("ZERO", 1, "outside_range"),
    ]


def test_history_gaps_count_only_trading_days(spark):
    days_by_symbol = {"WHOLE": [1, 2, 5, 8, 9], "HALTED": [1, 8, 9], "SHORT": [2, 5]}
    bars_df = make_df(
        spark,
        [
            make_bar(symbol, day_number)
            for symbol in days_by_symbol
            for day_number in days_by_symbol[symbol]
        ],
        schemas.BARS,
    )
    assert collect_sorted(quality.find_history_gaps(bars_df)) == [
        ("HALTED", day(1), day(8), 2)
    ]


def test_ignored_corrections_show_both_versions(spark):
    stored_df = make_df(
        spark, [make_bar("A", 1), make_bar("A", 2), make_bar("A", 3)], schemas.BARS
    )
    incoming_rows = [
        make_bar("A", 1),
        make_bar("A", 2, volume=7),
        make_bar("A", 3, close=11),
        make_bar("A", 4),
    ]
    latest_df = make_df(
        spark, [(*row, 9, 0) for row in incoming_rows], schemas.LATEST_BARS
    )
    assert collect_sorted(
        quality.find_ignored_corrections(latest_df, stored_df),
        "date",
        "changed",
        "stored_close",
        "close",
    ) == [
        (day(2), "volume", 10, 10),
        (day(3), "open,high,low,close", 10, 11),
    ]
