"""Test sketch-based estimates against exact counts."""

import pytest

from barflow import schemas
from barflow.operators import profiling
from barflow.operators.cleaning import rename_fields
from barflow.queries import archive
from tests.builders import make_df, collect_sorted
from tests.duck import connect


def assert_distinct_counts_close(estimates, exact_counts):
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2), estimate[0]


def assert_hot_symbols_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        symbol for symbol, count in exact_counts.items() if count >= 0.004 * total
    } <= {row[0] for row in estimates}
    for symbol, estimated_count, total_entries in estimates:
        assert total_entries == total
        assert exact_counts[symbol] >= 0.002 * total
        assert abs(estimated_count - exact_counts[symbol]) <= 0.001 * total


def test_distinct_bar_estimates_on_edge_case_entries(spark):
    keys = [
        ("", "2024-01-01"),
        ("", "2024-01-01"),
        ("a", "2024-01-02"),
        ("A", "2024-01-02"),
        ("A", "0999-02-01"),
    ]
    keys += [(None, "2024-03-01"), ("B", "2024-02-30"), ("B", "2024-04"), ("B", None)]
    entries_df = rename_fields(
        make_df(
            spark,
            [(symbol, 1, 0, date, None) for symbol, date in keys],
            schemas.RAW_ENTRIES,
        )
    )
    assert collect_sorted(profiling.estimate_distinct_bars(entries_df)) == [
        ("0999-02", 1, 1, 1),
        ("2024-01", 4, 3, 3),
        ("all", 5, 3, 4),
    ]
    assert (
        collect_sorted(
            profiling.estimate_distinct_bars(entries_df.filter("symbol = 'B'"))
        )
        == []
    )


def test_distinct_bar_estimates_on_archive(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = connect(data_dir).sql(
        f"""
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT symbol), count(DISTINCT (symbol, date))
        FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM ({archive.CAST_BARS_SQL}))
        WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY ROLLUP (month) ORDER BY 1"""
    )
    assert_distinct_counts_close(
        collect_sorted(archive.approx_distinct_bars(spark, data_dir)),
        exact_counts.fetchall(),
    )


def test_hot_symbol_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = """CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 1000 < 7 THEN '' WHEN id % 1000 < 9 THEN 'hot'
        WHEN id % 1000 < 20 THEN NULL WHEN id > 596000 THEN 'ÅT THE END' ELSE string(id % 90001) END"""
    entries_df = spark.range(600_000, numPartitions=12).selectExpr(
        f"{symbol_expr} AS symbol"
    )
    exact_counts = dict(
        entries_df.filter("symbol IS NOT NULL").groupBy("symbol").count().collect()
    )
    estimates = collect_sorted(profiling.estimate_hot_symbols(entries_df))
    assert [row[0] for row in estimates] == ["", "HOT", "ÅT THE END"]
    assert_hot_symbols_within_bounds(estimates, exact_counts)
    assert (
        collect_sorted(
            profiling.estimate_hot_symbols(entries_df.filter("symbol IS NULL"))
        )
        == []
    )


def test_hot_symbol_estimates_on_archive(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_counts = connect(data_dir).sql(
        "SELECT symbol, count(*) FROM raw_bars WHERE symbol IS NOT NULL GROUP BY 1"
    )
    assert_hot_symbols_within_bounds(
        collect_sorted(archive.approx_hot_symbols(spark, data_dir)),
        dict(exact_counts.fetchall()),
    )
