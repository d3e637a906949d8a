"""Tests for rejection reasons, constraint violation counts and data profiling. The invalid entries are synthetic."""

import pytest
from pyspark.errors import PySparkException

from barflow import schemas
from barflow.operators import cleaning, profiling, validation
from barflow.plans.loading import quarantine_archive
from barflow.sources.folders import create_scratch_folder
from barflow.sources.tables import ParquetTable
from tests.builders import make_bar, day, make_fields, make_df, collect_sorted

# symbol, date, fields, reason
CASES = [
    ("A", "2024-01-01", make_fields("-1", high="1", low="3"), None),
    ("", "2024-01-01", {**make_fields(), "6. note": "extra"}, None),
    ("ÅÖÉ-ÅÖÉ.😀0", "2024-01-01", make_fields(), None),
    (None, None, None, "bad_date"),
    ("A", "2024-02-30", make_fields("n/a"), "bad_date"),
    ("A", "2024-01-02", make_fields("", volume=None, open=None), "bad_price"),
    ("B", "2024-01-02", make_fields("999999.99995"), "bad_price"),
    ("A", "2024-01-03", None, "bad_volume"),
    ("A", "2024-01-04", make_fields(None, volume="12.5"), "bad_volume"),
    ("A", "2024-01-05", make_fields(None, volume="0"), "missing_price"),
    ("A", "2024-01-06", {"1. OPEN": "1", "5. volume": "1"}, "missing_price"),
    (None, "2024-01-01", make_fields(volume="-5"), "no_volume"),
    (None, "2024-01-01", make_fields(), "bad_symbol"),
    ("ELEVENCHARS", "2024-01-01", make_fields(), "bad_symbol"),
]
ROWS = [
    (symbol, 1, pos, date_text, fields)
    for pos, (symbol, date_text, fields, _) in enumerate(CASES)
]


def entries(spark, rows):
    return cleaning.rename_fields(make_df(spark, rows, schemas.RAW_ENTRIES))


def test_quarantine_stores_rejects_once_with_first_reason_and_raw_fields(spark):
    rejects_table = ParquetTable(
        create_scratch_folder(spark, "test"), schemas.REJECTED_ENTRIES
    )
    archive_df = make_df(spark, ROWS * 2, schemas.RAW_ENTRIES)
    quarantine_archive(archive_df, rejects_table)
    assert quarantine_archive(archive_df, rejects_table).count() == 0
    assert collect_sorted(rejects_table.read()) == [
        (
            1,
            pos,
            *case,
            "dropped" if case[-1] in ("missing_price", "no_volume") else "rejected",
        )
        for pos, case in enumerate(CASES)
        if case[-1]
    ]


def test_incomplete_and_untraded_entries_are_dropped(spark):
    zero_volume_row = ("A", 2, 0, "2024-01-09", make_fields(volume="0"))
    complete_df = cleaning.drop_incomplete(
        cleaning.cast_bars(entries(spark, [*ROWS, zero_volume_row]))
    )
    assert collect_sorted(complete_df, "arrival_seq", "pos") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (1, 13),
        (2, 0),
    ]
    assert (
        collect_sorted(cleaning.drop_untraded(complete_df), "arrival_seq") == [(1,)] * 4
    )


def test_rows_are_counted_under_every_violated_constraint(spark):
    violations_df = validation.constraint_violations(
        entries(spark, [*ROWS, ROWS[0], ROWS[4]])
    )
    assert collect_sorted(violations_df) == [
        ("date_null", 3, 1),
        ("duplicate_key", 2, 1),
        ("price_null", 8, 1),
        ("price_range", 1, 1),
        ("symbol_length", 1, 1),
        ("symbol_null", 3, 0),
        ("volume_null", 4, 1),
    ]


def test_empty_input_has_no_constraint_violations(spark):
    violations_df = validation.constraint_violations(entries(spark, []))
    assert collect_sorted(violations_df, "violating_rows", "symbols") == [(0, 0)] * 7


@pytest.mark.parametrize(
    "row",
    [make_bar("ELEVENCHARS", 1), make_bar(None, 1), make_bar("A", 1, volume=None)],
)
def test_bar_constraint_violation_fails_job(spark, row):
    with pytest.raises(PySparkException, match=f"breaks the constraints.*{day(1)}"):
        validation.enforce_bar_constraints(
            make_df(spark, [make_bar("A", 2), row], schemas.BARS)
        ).collect()


def test_null_profile_and_table_shape_support_arbitrary_schemas(spark):
    df = make_df(
        spark, [("", 0), (None, None), ("x", None)], "`odd.na``me` string, n int"
    )
    assert collect_sorted(profiling.profile_nulls(df)) == [
        ("n", 2, "int", 2, 3, 2),
        ("odd.na`me", 1, "string", 1, 3, 2),
    ]
    assert (
        collect_sorted(profiling.profile_nulls(df.limit(0)), "null_count", "row_count")
        == [(0, 0)] * 2
    )
    assert collect_sorted(profiling.table_shape(df, "it's")) == [
        ("it's", 3, 2, "odd.na`me string, n int")
    ]
