"""End-to-end tests for loading, reporting, analysis refresh and recovery on synthetic responses."""

import hashlib
from datetime import datetime

import pytest

from barflow import schemas
from barflow.operators.indicators import Periods, analyse
from barflow.operators.loading import with_audit_columns, with_total_row
from barflow.plans import loading
from barflow.plans.analysis import RefreshResult, refresh_analysis
from barflow.plans.recovery import rebuild_from_landing
from barflow.plans.warehouse import Warehouse
from barflow.sources.folders import Folder
from barflow.sources.landing import Landing
from barflow.sources.quote_service import QuoteService
from tests.builders import (
    make_bar,
    make_body,
    day,
    make_entry,
    make_fields,
    make_df,
    make_response,
    collect_sorted,
)
from tests.physical import get_physical_plan, count_shuffles, stages_run


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(Folder(spark, tmp_path / "warehouse"), buckets=2)


def make_body_from_closes(**closes_by_day: object) -> str:
    return make_body(
        *(
            (day(int(day_key[1:])), make_fields(str(close)))
            for day_key, close in closes_by_day.items()
        )
    )


def test_incremental_loads(spark, warehouse):
    def load_and_verify(*responses):
        responses_df = make_df(spark, responses, schemas.RESPONSES)
        preview = collect_sorted(
            loading.preview_load(responses_df, warehouse.prices.read())
        )
        report = collect_sorted(loading.load_responses(responses_df, warehouse))
        assert report == preview
        refresh_result = refresh_analysis(warehouse)
        assert collect_sorted(warehouse.analysis.read()) == collect_sorted(
            analyse(warehouse.prices.read())
        )
        return report, refresh_result

    initial_body = make_body_from_closes(d2=10, d3=11, d5=12)
    assert load_and_verify(make_response(1, "AAA", initial_body)) == (
        [("AAA", 3, "success")],
        RefreshResult.REBUILT,
    )
    assert load_and_verify(make_response(2, "AAA", initial_body)) == (
        [("AAA", 0, "success")],
        RefreshResult.UNCHANGED,
    )
    assert load_and_verify(
        make_response(3, "AAA", make_body_from_closes(d5=99, d8=9)),
        make_response(4, "NEW", make_body_from_closes(d1=1)),
    ) == (
        [("AAA", 1, "success"), ("NEW", 1, "success")],
        RefreshResult.UPDATED,
    )
    zero_volume_body = make_body((day(1), make_fields(volume="0")))
    assert load_and_verify(
        make_response(5, "AAA", make_body_from_closes(d4=7)),
        make_response(6, "BBB", initial_body, 503),
        make_response(7, "CCC", zero_volume_body),
    ) == (
        [("AAA", 1, "success"), ("BBB", 0, "failed"), ("CCC", 0, "success")],
        RefreshResult.UPDATED,
    )
    stored_rows = collect_sorted(
        warehouse.prices.read().filter("symbol = 'AAA'"), "day(date)", "close"
    )
    assert stored_rows == [(2, 10), (3, 11), (4, 7), (5, 12), (8, 9)]


def store_and_refresh(warehouse, *bars, run_time=None) -> list[tuple]:
    """Store the bars, refresh the analysis table and return the keys of the newly written analysis rows."""
    parts_before = warehouse.analysis.parts()
    loading.store_bars(make_df(warehouse.spark, bars, schemas.BARS), warehouse)
    refresh_analysis(warehouse, run_time)
    return collect_sorted(
        warehouse.analysis.read_parts(warehouse.analysis.parts() - parts_before),
        "symbol",
        "date",
    )


def test_late_bar_recomputes_only_affected_rows_of_its_symbol(warehouse):
    store_and_refresh(
        warehouse,
        *(
            make_bar(symbol, 2 * n, 50 + 7 * n % 11)
            for symbol in "AB"
            for n in range(150)
        ),
    )
    affected_keys = [("A", day(day_number)) for day_number in [81, *range(82, 132, 2)]]
    assert store_and_refresh(warehouse, make_bar("A", 81, close=500)) == affected_keys
    assert (
        len(
            store_and_refresh(
                warehouse,
                make_bar("B", -1),
                make_bar("B", 161),
                make_bar("B", 400),
                make_bar("C", 1),
            )
        )
        == 26 + 26 + 2
    )
    assert collect_sorted(warehouse.analysis.read()) == collect_sorted(
        analyse(warehouse.prices.read())
    )


def test_compaction_resizes_buckets_and_preserves_pending_loads(spark, warehouse):
    store_and_refresh(warehouse, *(make_bar(f"S{i}", 2) for i in range(40)))
    warehouse.compact(bucket_bytes=1000)
    assert (
        warehouse.prices.buckets
        == warehouse.analysis.buckets
        == len(warehouse.prices.read().inputFiles())
        > 2
    )
    assert refresh_analysis(warehouse) is RefreshResult.UNCHANGED

    loading.store_bars(
        make_df(spark, [make_bar("S1", 1, close=5)], schemas.BARS), warehouse
    )
    warehouse.compact()
    refresh_analysis(warehouse)
    assert collect_sorted(warehouse.analysis.read()) == collect_sorted(
        analyse(warehouse.prices.read())
    )


def test_audited_warehouse_records_refresh_time_per_row(spark, tmp_path):
    warehouse = Warehouse(Folder(spark, tmp_path), buckets=1, audited=True)
    monday = datetime(2024, 1, 1, 22)
    tuesday = datetime(2024, 1, 2, 22)
    store_and_refresh(warehouse, make_bar("A", 1), run_time=monday)
    store_and_refresh(warehouse, make_bar("A", 2), run_time=tuesday)
    assert collect_sorted(warehouse.analysis.read(), "date", "processed_at") == [
        (day(1), monday),
        (day(2), tuesday),
    ]


def test_failed_responses_and_invalid_entries_are_quarantined_once(spark, warehouse):
    rows = [
        make_response(3, "A", make_body_from_closes(d1=3, d2=3)),
        make_response(2, "A", make_body_from_closes(d1=2, d2="n/a")),
        make_response(1, "A", '{"Information": "quota"}'),
        make_response(4, "ELEVENCHARS", make_body_from_closes(d1=4)),
    ]
    reports = [
        collect_sorted(
            loading.load_responses(make_df(spark, rows, schemas.RESPONSES), warehouse)
        )
        for _ in range(2)
    ]
    assert reports == [
        [("A", rows_saved, "success"), ("ELEVENCHARS", 0, "success")]
        for rows_saved in (2, 0)
    ]
    assert collect_sorted(warehouse.prices.read(), "symbol", "date", "close") == [
        ("A", day(1), 2),
        ("A", day(2), 3),
    ]
    assert collect_sorted(warehouse.failed_responses.read()) == [
        (1, "A", 200, "information", "quota")
    ]
    assert collect_sorted(warehouse.rejected_entries.read()) == [
        (2, 1, "A", str(day(2)), make_fields("n/a"), "bad_price", "rejected"),
        (4, 0, "ELEVENCHARS", str(day(1)), make_fields("4"), "bad_symbol", "rejected"),
    ]


def test_load_stages_validated_rows_unsorted_and_reads_each_once(spark, warehouse):
    body = make_body(
        *(
            (day(day_number), make_fields("10" if day_number % 10 else "n/a"))
            for day_number in range(100)
        )
    )
    responses_df = make_df(
        spark,
        [
            make_response(1, "A", body),
            make_response(2, "B", body),
            make_response(3, "C", ""),
        ],
        schemas.RESPONSES,
    )
    with stages_run(spark) as stages:
        loading.store_responses(responses_df, warehouse)
    assert (stages[0].rows_written, stages[0].memory) == (201, 0)
    assert [stage.rows_read for stage in stages if stage.rows_read] == [1, 20, 180]


@pytest.mark.parametrize(
    ("rows", "bars", "failed", "rejected"),
    [
        ([], 0, 0, 0),
        ([make_response(1, "A", None), make_response(2, None, None, None)], 0, 2, 0),
        ([make_response(1, "A", make_body(("undated", make_fields())))] * 2, 0, 0, 1),
        (
            [
                make_response(1, None, make_body_from_closes(d1=1)),
                *[make_response(2, "", make_body_from_closes(d1=1))] * 2,
            ],
            1,
            0,
            1,
        ),
        ([make_response(1, "A", "", 503)] * 2, 0, 2, 0),
        (
            [
                make_response(
                    -(2**63), "A", make_body(("0001-01-01", make_fields()), ("", None))
                )
            ],
            1,
            0,
            1,
        ),
    ],
)
def test_empty_and_edge_case_loads_are_idempotent(
    spark, warehouse, rows, bars, failed, rejected
):
    for expected_saved in (bars, 0):
        report_df = loading.load_responses(
            make_df(spark, rows, schemas.RESPONSES), warehouse
        )
        assert report_df.sparkSession is spark
        assert sum(row.rows_saved for row in report_df.collect()) == expected_saved
    tables = warehouse.prices, warehouse.failed_responses, warehouse.rejected_entries
    assert [table.read().count() for table in tables] == [bars, failed, rejected]


def test_daily_ingestion_job(spark, warehouse, tmp_path):
    stub_responses = {
        "A": (200, make_body_from_closes(d1=1, d2=2)),
        "TOTAL": (200, make_body_from_closes(d1=1)),
        "B": (200, "<html>"),
    }
    # The URL and API key are dummy values. A symbol with no stubbed response causes a transport error.
    service = QuoteService(
        "https://quotes.invalid",
        "made-up",
        lambda request: stub_responses[request.params["symbol"]],
    )
    watchlist_df = make_df(
        spark, [(symbol,) for symbol in [*stub_responses, "C", "A"]], schemas.WATCHLIST
    )
    report_df = loading.ingest(
        watchlist_df,
        service,
        Landing(Folder(spark, tmp_path / "landing")),
        warehouse,
        "today",
    )
    assert collect_sorted(report_df) == [
        ("A", 2, "success"),
        ("B", 0, "failed"),
        ("C", 0, "failed"),
        ("TOTAL", 1, "success"),
        ("TOTAL", 3, None),
    ]
    assert collect_sorted(with_total_row(report_df.limit(0))) == [("TOTAL", 0, None)]


def test_import_then_backfill(spark, warehouse):
    existing_rows = [(7, *make_bar("A", 1, close=2)), (5, *make_bar("A", 1, close=1))]
    loading.import_prices(
        make_df(spark, existing_rows, schemas.NUMBERED_BARS), warehouse
    )
    archive_rows = [
        make_entry("A", 1, 1, close="3"),
        make_entry("A", 3, 2, close="5"),
        make_entry("A", 2, 2, close="4"),
    ]
    assert (
        loading.backfill(
            make_df(spark, archive_rows, schemas.RAW_ENTRIES), warehouse
        ).count()
        == 1
    )
    warehouse.create_views()
    assert collect_sorted(
        spark.sql(f"SELECT date, close FROM {schemas.PRICE_TABLE}")
    ) == [(day(1), 1), (day(2), 4)]


def test_custom_periods_use_separate_analysis_table(spark, warehouse, tmp_path):
    loading.store_bars(
        make_df(
            spark,
            [make_bar("A", 1, close=10), make_bar("A", 2, close=20)],
            schemas.BARS,
        ),
        warehouse,
    )
    custom_warehouse = Warehouse(
        Folder(spark, tmp_path / "warehouse"), periods=Periods(macd_short=1)
    )
    assert (
        refresh_analysis(warehouse)
        is refresh_analysis(custom_warehouse)
        is RefreshResult.REBUILT
    )
    assert collect_sorted(warehouse.analysis.read(), "macd") == [(0,), (0,)]
    assert collect_sorted(custom_warehouse.analysis.read(), "macd") == [(0,), (5,)]


def test_recovery_uses_only_landing_zone_files(spark, warehouse, tmp_path):
    loading.store_bars(
        make_df(
            spark, [make_bar("A", 1, close=99), make_bar("STALE", 1)], schemas.BARS
        ),
        warehouse,
    )
    landing = Landing(Folder(spark, tmp_path / "landing"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        rebuild_from_landing(landing, warehouse)
    assert warehouse.prices.read().count() == 2

    landing.write(
        make_df(
            spark,
            [make_response(2, "A", make_body_from_closes(d1=7, d3=15))],
            schemas.RESPONSES,
        ),
        "a-later-run",
    )
    landing.write(
        make_df(
            spark,
            [make_response(1, "A", make_body_from_closes(d1=10))],
            schemas.RESPONSES,
        ),
        "the-first-run",
    )
    assert collect_sorted(rebuild_from_landing(landing, warehouse)) == [
        ("A", 2, day(1), day(3), 15, 50, 100, "HOLD")
    ]


def test_recovery_snapshot_scans_analysis_table_once(spark, warehouse, tmp_path):
    landing = Landing(Folder(spark, tmp_path / "landing"))
    landing.begin("monday")
    assert collect_sorted(rebuild_from_landing(landing, warehouse)) == []

    rows = [
        make_response(1, "A", make_body_from_closes(d2=10, d5=15)),
        make_response(2, "", make_body_from_closes(d9=3)),
        make_response(3, None, make_body_from_closes(d1=1)),
    ]
    landing.write(
        make_df(spark, [*rows, *rows, make_response(4, "B", None)], schemas.RESPONSES),
        "monday",
    )
    snapshot_df = rebuild_from_landing(landing, warehouse)
    assert (
        get_physical_plan(snapshot_df).count("FileScan"),
        count_shuffles(snapshot_df),
    ) == (1, 0)
    assert collect_sorted(snapshot_df) == [
        ("", 1, day(9), day(9), 3, None, 100, "HOLD"),
        ("A", 2, day(2), day(5), 15, 50, 100, "HOLD"),
    ]


def test_audit_columns(spark):
    bars_df = make_df(spark, [make_bar("A", 1)], schemas.BARS)
    run_time = datetime(2024, 10, 6, 2, 30)
    row_id = hashlib.md5(b"A:2024-01-01").hexdigest()
    assert collect_sorted(with_audit_columns(bars_df, run_time)) == [
        (row_id, *make_bar("A", 1), run_time)
    ]
    assert with_audit_columns(bars_df).first().processed_at > run_time
