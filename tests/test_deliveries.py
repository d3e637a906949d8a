"""Test delivery reconciliation against a reference implementation on a synthetic archive of dirty data."""

import random
from itertools import groupby

import pytest

from barflow import schemas
from barflow.operators import deliveries, revisions
from barflow.operators.cleaning import rename_fields
from tests import by_hand
from tests.builders import (
    make_bar,
    day,
    make_dirty_archive,
    make_entry,
    make_df,
    sort_rows,
    collect_sorted,
)
from tests.physical import stages_run

ARCHIVE = make_dirty_archive(random.Random(3))
INCOMING = by_hand.incoming_bars(ARCHIVE)
# The hot keys at each threshold are, respectively: no bars, the most frequent symbol's bars, and nearly all bars.
HOT_KEY_THRESHOLDS = [1_000_000, 40, 5]


def entries(spark, rows=ARCHIVE):
    return rename_fields(make_df(spark, rows, schemas.RAW_ENTRIES).repartition(3))


@pytest.mark.parametrize("hot_from", [1_000_000, 400])
def test_keeps_first_valid_delivery(spark, hot_from):
    result_df = deliveries.transform_incoming_bars(
        entries(spark), deliveries.first_wins, hot_from
    )
    assert collect_sorted(result_df) == sort_rows(
        (*key, *arrivals[0][1], arrivals[0][0], len(arrivals))
        for key, arrivals in INCOMING.items()
    )


def test_invalid_last_entry_invalidates_only_its_own_delivery(spark):
    rows = [
        make_entry("A", 1, 1, close="1"),
        make_entry("A", 1, 1, pos=1, close="n/a"),
        make_entry("A", 2, 1, close="2"),
    ]
    result_df = deliveries.first_wins(deliveries.incoming_bars(entries(spark, rows)))
    assert collect_sorted(result_df, "close", "arrival_seq", "deliveries") == [
        (2, 2, 1)
    ]


def test_keeps_latest_version_at_integer_boundaries(spark):
    sort_keys = [
        (-(2**63), 0),
        (-1, 2**31 - 1),
        (0, -(2**31)),
        (2**63 - 2, 2**31 - 1),
        (2**63 - 1, 0),
        (2**63 - 1, 1),
    ]
    rows = [
        (*make_bar("A", version_count, close=rank), *sort_key)
        for version_count in range(1, len(sort_keys) + 1)
        for rank, sort_key in enumerate(sort_keys[:version_count], 1)
    ]
    result_df = deliveries.keep_latest_bars(make_df(spark, rows, schemas.LATEST_BARS))
    assert collect_sorted(result_df, "close", "arrival_seq", "pos") == [
        (rank, *sort_key) for rank, sort_key in enumerate(sort_keys, 1)
    ]


def test_late_bars(spark):
    expected = []
    for (symbol, date), arrivals in INCOMING.items():
        first_seq = arrivals[0][0]
        seen_dates = [
            other_date
            for (other_symbol, other_date), other_arrivals in INCOMING.items()
            if other_symbol == symbol
            and any(seq < first_seq for seq, _ in other_arrivals)
        ]
        if seen_dates and max(seen_dates) > date:
            expected.append(
                (
                    symbol,
                    date,
                    first_seq,
                    max(seen_dates),
                    (max(seen_dates) - date).days,
                )
            )
    assert expected
    assert collect_sorted(
        deliveries.late_bars(deliveries.incoming_bars(entries(spark)))
    ) == sort_rows(expected)


def expected_versions(incoming):
    for key, arrivals in incoming.items():
        runs = [
            (quote, [seq for seq, _ in run])
            for quote, run in groupby(arrivals, key=lambda arrival: arrival[1])
        ]
        end_seqs = [seqs[0] for _, seqs in runs[1:]] + [None]
        for version, ((quote, seqs), end_seq) in enumerate(zip(runs, end_seqs), 1):
            yield (*key, version, *quote, seqs[0], end_seq, len(seqs))


@pytest.mark.parametrize("hot_from", HOT_KEY_THRESHOLDS)
def test_revision_history_is_independent_of_hot_key_threshold(spark, hot_from):
    history_df = revisions.build_revision_history(entries(spark), hot_from)
    assert collect_sorted(history_df) == sort_rows(expected_versions(INCOMING))


def test_hot_key_detection_does_not_shuffle_per_bar_counts(spark):
    rows = [
        make_entry(f"S{seq}", seq, day_number, pos=day_number)
        for seq in range(200)
        for day_number in range(100)
    ]
    archive_df = rename_fields(make_df(spark, rows, schemas.RAW_ENTRIES))
    with stages_run(spark) as stages:
        revisions.build_revision_history(archive_df)
    assert 0 < sum(stage.rows_shuffled for stage in stages) < len(rows) / 10


@pytest.mark.parametrize("hot_from", [1_000_000, 2])
def test_revision_history_handles_empty_and_edge_case_archives(spark, hot_from):
    assert (
        collect_sorted(revisions.build_revision_history(entries(spark, []), hot_from))
        == []
    )
    null_key_rows = [make_entry(None, 1, 1), ("A", 2, 0, None, None)]
    invalid_delivery_rows = [
        make_entry("", 4, 1, close="1"),
        make_entry("", 4, 1, pos=1, close=None),
    ]
    history_df = revisions.build_revision_history(
        entries(
            spark, [*null_key_rows, make_entry("", 3, 1), *invalid_delivery_rows] * 3
        ),
        hot_from,
    )
    assert collect_sorted(history_df) == [
        ("", day(1), 1, 9, 11, 8, 10, 100, 3, None, 1)
    ]


def test_merges_versions_spanning_multiple_blocks(spark):
    rng = random.Random(5)
    rows = []
    for pos, (symbol, change_probability) in enumerate(
        {"STILL": 0, "RARE": 0.005, "SOME": 0.05, "BUSY": 0.9}.items()
    ):
        close = 1
        for seq in [*range(-700, 900), 2**62]:
            close = 3 - close if rng.random() < change_probability else close
            rows.append(make_entry(symbol, seq, 1, pos, close=str(close)))
    history_df = revisions.build_revision_history(entries(spark, rows), hot_from=100)
    assert collect_sorted(history_df) == sort_rows(
        expected_versions(by_hand.incoming_bars(rows))
    )


@pytest.mark.parametrize(
    ("moment", "expected"), [(9, []), (10, [1]), (29, [1]), (30, [2]), (99, [1])]
)
def test_as_of(spark, moment, expected):
    rows = [
        make_entry("A", seq, 1, close=close)
        for seq, close in [(10, "1"), (20, "1.00001"), (30, "2"), (40, "1")]
    ]
    snapshot_df = revisions.as_of(
        revisions.build_revision_history(entries(spark, rows)), moment
    )
    assert collect_sorted(snapshot_df, "date", "close") == [
        (day(1), close) for close in expected
    ]
