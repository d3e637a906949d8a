"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, arrival order and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from barflow import schemas
from barflow.operators.indicators import analyse
from barflow.operators.monitoring import hourly_health
from barflow.plans.warehouse import Warehouse
from barflow.sources.folders import Folder
from barflow.sources.landing import Landing
from barflow.sources.tables import ParquetTable, MergeOnReadTable
from barflow.streaming import jobs
from barflow.streaming.replay import (
    assign_batches_by_arrival,
    assign_batches_out_of_order,
    replay,
)
from tests import by_hand
from tests.builders import (
    FETCHED_AT,
    make_body,
    day,
    make_dirty_archive,
    make_entry,
    make_fields,
    make_df,
    sort_rows,
    make_response,
    collect_sorted,
)

ARCHIVE = make_dirty_archive(random.Random(4))


def expected_latest_bars() -> list[tuple]:
    latest_by_key = {}
    for symbol, seq, pos, date_text, fields in sorted(
        ARCHIVE, key=lambda row: row[1:3]
    ):
        parsed_bar = by_hand.parse_bar(date_text, fields)
        if parsed_bar and symbol is not None and len(symbol) <= 10:
            latest_by_key[symbol, parsed_bar[0]] = (symbol, *parsed_bar, seq, pos)
    return sort_rows(latest_by_key.values())


def run_to_completion(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def fail_after_next_write(table, method_name: str) -> None:
    """Inject a one-time failure after the table write but before the checkpoint commit, the worst case for recovery."""
    original_write = getattr(table, method_name)

    def write_then_fail(df):
        setattr(table, method_name, original_write)
        original_write(df)
        raise RuntimeError("stopped for the test")

    setattr(table, method_name, write_then_fail)


@pytest.mark.parametrize("cut", ["scattered", "newest first"])
def test_upsert_keeps_latest_valid_entry(spark, tmp_path, cut):
    archive_df = make_df(spark, ARCHIVE, schemas.RAW_ENTRIES)
    batch_id_col = (
        assign_batches_out_of_order(4)
        if cut == "scattered"
        else 9 - assign_batches_by_arrival(archive_df, 3)
    )
    table = MergeOnReadTable(Folder(spark, tmp_path / "table"), schemas.LATEST_BARS)
    replay(
        archive_df,
        batch_id_col,
        lambda stream_df: jobs.upsert_bars(
            stream_df, table, str(tmp_path / "checkpoint")
        ),
    )
    assert collect_sorted(table.read()) == expected_latest_bars()

    jobs.merge_latest_bars(archive_df.filter("pos = 0"), table)
    jobs.merge_latest_bars(archive_df.filter("symbol IS NULL"), table)
    assert collect_sorted(table.read()) == expected_latest_bars()


def test_merge_skips_stale_and_duplicate_entries(spark, tmp_path):
    table = MergeOnReadTable(Folder(spark, tmp_path), schemas.LATEST_BARS, buckets=2)

    def merge_and_count_written_rows(*entries) -> int:
        files_before = set(tmp_path.rglob("*.parquet"))
        jobs.merge_latest_bars(make_df(spark, entries, schemas.RAW_ENTRIES), table)
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - files_before
        )

    batch = [make_entry("A", 5, i, pos=i) for i in range(100)]
    assert merge_and_count_written_rows(*batch) == 100
    assert (
        merge_and_count_written_rows(
            make_entry("A", 6, 7, close="11"), make_entry("A", 4, 8, close="11")
        )
        == 1
    )
    assert merge_and_count_written_rows(*batch, make_entry("A", 4, 9, close="11")) == 0
    assert collect_sorted(table.read().filter("close = 11"), "date") == [(day(7),)]


def test_replay_delivers_each_row_once_in_batch_order(spark, tmp_path):
    received_batches = []

    def record_batches(stream_df):
        writer = stream_df.writeStream.option("checkpointLocation", str(tmp_path))
        return writer.foreachBatch(
            lambda batch_df, batch_id: received_batches.append(
                (batch_id, collect_sorted(batch_df))
            )
        )

    df = make_df(
        spark, [(seq,) for seq in (10**15, -5, 3, 2, 1, 4)], "arrival_seq bigint"
    )
    replay(df, assign_batches_by_arrival(df, 3), record_batches)
    assert received_batches == [
        (0, [(-5,), (1,)]),
        (1, [(2,), (3,)]),
        (2, [(4,), (10**15,)]),
    ]

    empty_df = df.filter(lit(False))
    replay(empty_df, assign_batches_by_arrival(empty_df, 3), record_batches)
    assert len(received_batches) == 3


def test_fetch_health_counts_late_responses_and_recovers_from_failure(spark, tmp_path):
    landing = Landing(Folder(spark, tmp_path / "landing"))
    table = ParquetTable(Folder(spark, tmp_path / "health"), schemas.HOURLY_HEALTH)

    def land_and_run(run_name, *responses):
        landing.write(make_df(spark, responses, schemas.RESPONSES), run_name)
        run_to_completion(
            jobs.track_fetch_health(
                landing.stream(), table, str(tmp_path / "checkpoint")
            )
        )

    land_and_run(
        "first",
        make_response(1, "A", "{}"),
        make_response(2, "A", "", at=FETCHED_AT + timedelta(days=900)),
    )
    assert collect_sorted(table.read(), "responses") == [(1,), (1,)]
    fail_after_next_write(table, "replace")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        land_and_run("second", make_response(3, "A", None, None))
    land_and_run("third", make_response(4, "A", make_body((day(1), make_fields()))))
    assert collect_sorted(table.read()) == collect_sorted(hourly_health(landing.read()))
    assert collect_sorted(table.read(), "responses") == [(1,), (3,)]


def test_continuous_loading_recovers_from_failure_between_load_and_refresh(
    spark, tmp_path
):
    landing = Landing(Folder(spark, tmp_path / "landing"))
    warehouse = Warehouse(Folder(spark, tmp_path / "warehouse"), buckets=2)

    def land_and_run(seq, *days):
        body = make_body(*((day(i), make_fields(str(seq))) for i in days))
        landing.write(
            make_df(spark, [make_response(seq, "A", body)], schemas.RESPONSES),
            f"run-{seq}",
        )
        run_to_completion(
            jobs.load_continuously(
                landing.stream(), warehouse, str(tmp_path / "checkpoint")
            )
        )

    fail_after_next_write(warehouse.prices, "append")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        land_and_run(1, 1, 3)
    land_and_run(2, 2, 3, 4)
    assert collect_sorted(warehouse.prices.read(), "day(date)", "close") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]
    assert collect_sorted(warehouse.analysis.read()) == collect_sorted(
        analyse(warehouse.prices.read())
    )
