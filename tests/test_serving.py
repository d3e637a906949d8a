"""Tests for selections, labels and dashboard datasets."""

import random
from decimal import Decimal

import pytest

from barflow import schemas
from barflow.functions import labels
from barflow.operators import histories, selections, serving
from barflow.operators.indicators import analyse
from barflow.plans.dashboard import build_page, build_saved_views
from barflow.sources.folders import materialise, create_scratch_folder
from tests.builders import make_bar, day, make_df, sort_rows, collect_sorted

BARS = [
    make_bar("b", 1, 5),
    make_bar("B", 1, 10),
    make_bar("B", 2, 8),
    make_bar("B", 3, 8),
    make_bar("B", 5, "12.345", 1_250_000),
]
BARS += [make_bar("O'X.Y", 2, 1), make_bar("Å", 4, 2)]


@pytest.fixture(scope="module")
def analysis(spark):
    return materialise(
        analyse(make_df(spark, BARS, schemas.BARS)),
        create_scratch_folder(spark, "test"),
    )


@pytest.fixture(scope="module")
def colours(spark):
    return make_df(
        spark, [("B", "#112233"), ("UNSTORED", "#000000")], schemas.SYMBOL_COLOURS
    )


def collect_labels(spark, label_fn, values, data_type) -> dict:
    return dict(
        make_df(spark, [(value,) for value in values], f"x {data_type}")
        .selectExpr("x", label_fn("x"))
        .collect()
    )


def test_volume_labels(spark):
    expected = {
        0: "0",
        999: "999",
        1000: "1.0K",
        1150: "1.1K",
        1250: "1.2K",
        999_999: "1000.0K",
    }
    expected |= {
        1_000_000: "1.00M",
        1_125_000: "1.12M",
        2_500_000_000: "2500.00M",
        -5000: "-5000",
        None: None,
    }
    expected |= {volume: f"{volume / 1e3:.1f}K" for volume in range(1050, 200_000, 100)}
    expected |= {
        volume: f"{volume / 1e6:.2f}M"
        for volume in range(1_005_000, 20_000_000, 10_000)
    }
    assert collect_labels(spark, labels.volume_label, expected, "bigint") == expected


def test_price_and_return_labels(spark):
    values = [
        Decimal(ticks).scaleb(-4)
        for ticks in [0, -10, 10, 9_999_999_999, *range(-30_050, 30_000, 100)]
    ]
    expected_returns = {value: f"{float(value):+.2f}%" for value in values} | {
        None: "N/A"
    }
    assert (
        collect_labels(spark, labels.return_label, expected_returns, "decimal(20,4)")
        == expected_returns
    )
    expected_prices = {value: f"${float(value):.2f}" for value in values}
    assert (
        collect_labels(spark, labels.price_label, expected_prices, "decimal(10,4)")
        == expected_prices
    )


def test_signal_badges(spark):
    expected = {"BUY": "🟢", "SELL": "🔴", "HOLD": "🟡", "buy": "🟡", None: "🟡"}
    assert collect_labels(spark, labels.signal_badge, expected, "string") == expected


def test_build_page_with_defaults(analysis, colours):
    page = build_page(analysis, colours)
    assert [row.symbol for row in page.symbols.collect()] == ["B", "O'X.Y", "b", "Å"]
    assert collect_sorted(page.coverage) == [(day(1), day(5), 7, False)]
    assert collect_sorted(page.cards)[:2] == [
        ("B", day(5), "🟡 B", "$12.35", "+54.31%", "Vol: 1.25M", "Signal: HOLD"),
        ("O'X.Y", day(2), "🟡 O'X.Y", "$1.00", "N/A", "Vol: 1.0K", "Signal: HOLD"),
    ]
    assert (
        collect_sorted(page.comparison, "colour")
        == [("#112233",)] * 4 + [("#FFFFFF",)] * 3
    )
    assert [row.direction for row in page.volumes.collect()] == [
        "up",
        "down",
        "up",
        "up",
    ]
    assert [(row.date.day, row.direction) for row in page.returns.collect()] == [
        (2, "down"),
        (3, "up"),
        (5, "up"),
    ]
    assert [(row.row_index, row.date.day) for row in page.details.collect()] == [
        (0, 5),
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_date_filter_is_inclusive_and_preserves_indicators(analysis, colours):
    page = build_page(analysis, colours, "B", day(2), day(3))
    assert collect_sorted(page.prices, "date", "Sma_5d") == [
        (day(2), 9),
        (day(3), Decimal("8.6667")),
    ]
    assert page.comparison.count() == len(BARS)
    assert build_page(analysis, colours, "B", day(2), None).prices.count() == 4


def test_detail_table_orders_duplicate_dates_deterministically(analysis):
    single_row_df = analysis.filter("symbol = 'b'")
    duplicates_df = single_row_df.selectExpr(
        "* EXCEPT (volume)", "explode(array(3L, 1L, 2L)) AS volume"
    )
    assert collect_sorted(
        serving.detail_table(duplicates_df), "row_index", "volume"
    ) == [(0, 1), (1, 2), (2, 3)]


def test_symbol_filter_prevents_sql_injection(analysis):
    assert selections.filter_by_symbol(analysis, "O'X.Y").count() == 1
    assert selections.filter_by_symbol(analysis, "' OR '' = '").count() == 0
    assert selections.filter_by_symbol(analysis, "").count() == 0


def test_empty_input_produces_empty_page(analysis, colours):
    page = build_page(analysis.limit(0), colours)
    assert collect_sorted(page.coverage) == [(None, None, 0, True)]
    assert page.details.isEmpty() and page.cards.isEmpty()


@pytest.mark.parametrize("selections_per_task", [10_000, 20])
def test_hot_key_salting_does_not_change_selection_results(
    spark, analysis, selections_per_task
):
    rng = random.Random(2)
    symbols = ["B"] * 8 + ["O'X.Y"] * 4 + [None, "b", "Å", "B ", ""]
    days = [None, *map(day, range(7))]
    selection_rows = [
        (selection_id, rng.choice(symbols), *rng.choices(days, k=2))
        for selection_id in range(250)
    ]
    joined_df = selections.join_selections(
        analysis,
        make_df(spark, selection_rows, schemas.SELECTIONS),
        selections_per_task,
    )
    assert collect_sorted(joined_df, "selection_id", "symbol", "date") == sort_rows(
        (selection_id, symbol, date)
        for selection_id, selected_symbol, start, end in selection_rows
        for symbol, date, *_ in BARS
        if symbol == ("B" if selected_symbol is None else selected_symbol)
        and (None in (start, end) or start <= date <= end)
    )


def test_saved_views_match_hand_computed_values(spark, analysis, colours):
    default_symbol = (1, None, day(1), day(3))
    reversed_range = (2, "B", day(3), day(1))
    missing_end_date = (3, "b", day(9), None)
    unknown_symbol = (4, "UNSTORED", None, None)
    selections_df = make_df(
        spark,
        [default_symbol, reversed_range, missing_end_date, unknown_symbol],
        schemas.SELECTIONS,
    )
    mean = Decimal("8.6667")
    assert collect_sorted(build_saved_views(analysis, colours, selections_df)) == [
        (1, "B", "#112233", day(1), 10, 10, 10, 1000, "up", None, None, 0, "HOLD"),
        (1, "B", "#112233", day(2), 8, 9, 9, 1000, "down", -20, "down", 0, "HOLD"),
        (1, "B", "#112233", day(3), 8, mean, mean, 1000, "up", 0, "up", 0, "HOLD"),
        (3, "b", "#FFFFFF", day(1), 5, 5, 5, 1000, "up", None, None, 0, "HOLD"),
    ]


def test_comparison_of_many_symbols_can_be_materialised(spark):
    symbols = ["QZORV", "qzorv", *(f"S{i}" for i in range(998))]
    bars_df = make_df(
        spark,
        [
            make_bar(symbol, 1, close)
            for close, symbol in enumerate([*symbols, "OTHER"])
        ],
        schemas.BARS,
    )
    watchlist_df = make_df(
        spark,
        [(symbol,) for symbol in [*symbols, "QZORV", "UNSTORED"]],
        schemas.WATCHLIST,
    )
    comparison_df = materialise(
        serving.compare_closes(bars_df, watchlist_df),
        create_scratch_folder(spark, "test"),
    )
    assert collect_sorted(comparison_df) == sort_rows(
        (day(1), symbol, close) for close, symbol in enumerate(symbols)
    )


def test_row_index_is_newest_first_per_symbol(analysis):
    indexed_rows = collect_sorted(
        histories.with_row_index_desc(analysis), "symbol", "row_index", "day(date)"
    )
    assert indexed_rows[:5] == [
        ("B", 0, 5),
        ("B", 1, 3),
        ("B", 2, 2),
        ("B", 3, 1),
        ("O'X.Y", 0, 2),
    ]
