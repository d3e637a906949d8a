"""Tests for Parquet tables and scratch folders."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from barflow import schemas
from barflow.schemas import BAR_KEY
from barflow.sources.folders import (
    Folder,
    read_or_compute,
    create_scratch_folder,
    scratch_scope,
    materialise_to_scratch,
    temporary_folder,
)
from barflow.sources.tables import (
    BucketedTable,
    ParquetTable,
    MergeOnReadTable,
    insert_if_absent,
)
from tests.builders import make_bar, make_df, collect_sorted
from tests.physical import count_shuffles
from tests.settings import list_scratch_folders


def make_bars_df(spark, *rows):
    return make_df(spark, rows, schemas.BARS)


def with_injected_failure(df):
    return df.repartition(2).filter("if(volume > 0, raise_error('made to fail'), true)")


def list_versions(root: Path) -> list[str]:
    return sorted(path.name[:9] for path in root.glob("v*"))


@pytest.fixture
def root(tmp_path):
    return tmp_path / "it's a table"


@pytest.fixture(params=["plain", "bucketed"])
def open_table(spark, root, request):
    folder = Folder(spark, root)
    if request.param == "plain":
        return lambda: ParquetTable(folder, schemas.BARS)
    return lambda: BucketedTable(folder, schemas.BARS, 3)


def test_insert_if_absent_inserts_and_returns_only_new_keys(spark, open_table):
    table = open_table()
    assert table.read().schema == schemas.BARS
    first_df = insert_if_absent(
        table, make_bars_df(spark, make_bar("A", 1), make_bar("B", 1)), BAR_KEY
    )
    second_df = insert_if_absent(
        table,
        make_bars_df(
            spark, make_bar("A", 1, close=99), make_bar("A", 2), make_bar("a", 1)
        ),
        BAR_KEY,
    )
    third_df = insert_if_absent(table, make_bars_df(spark, make_bar("A", 2)), BAR_KEY)
    assert collect_sorted(first_df) == [make_bar("A", 1), make_bar("B", 1)]
    assert collect_sorted(second_df) == [make_bar("A", 2), make_bar("a", 1)]
    assert collect_sorted(third_df) == []
    assert collect_sorted(open_table().read()) == [
        make_bar("A", 1),
        make_bar("A", 2),
        make_bar("B", 1),
        make_bar("a", 1),
    ]


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.replace(make_bars_df(spark, make_bar("A", 1)))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="made to fail"):
            write(with_injected_failure(make_bars_df(spark, make_bar("B", 1))))
        assert collect_sorted(open_table().read()) == [make_bar("A", 1)]
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if not catalog_table.isTemporary
    ]


def test_uncommitted_version_is_ignored(spark, open_table, root):
    open_table().replace(make_bars_df(spark, make_bar("A", 1)))
    make_bars_df(spark, make_bar("HALF", 1)).write.parquet(str(root / "v00000002-b3"))
    assert collect_sorted(open_table().read()) == [make_bar("A", 1)]
    open_table().replace(make_bars_df(spark, make_bar("C", 1)))
    assert collect_sorted(open_table().read()) == [make_bar("C", 1)]


def test_run_removes_only_its_own_superseded_versions(spark, open_table, root):
    open_table().replace(make_bars_df(spark, make_bar("EARLIER", 1)))
    table = open_table()
    for i in range(3):
        table.replace(table.read().unionByName(make_bars_df(spark, make_bar("A", i))))
    assert table.read().count() == 4
    assert list_versions(root) == ["v00000001", "v00000003", "v00000004"]
    assert len(table.superseded()) == 2


def test_reset_empties_table_and_preserves_schema(spark, open_table):
    open_table().replace(make_bars_df(spark, make_bar("A", 1)))
    open_table().reset()
    assert open_table().read().isEmpty()
    assert open_table().read().schema == schemas.BARS


def test_relative_path_resolves_consistently_for_reads_and_writes(spark, root):
    table = BucketedTable(Folder(spark, os.path.relpath(root)), schemas.BARS, 1)
    assert (
        collect_sorted(table.append(make_bars_df(spark, make_bar("A", 1))))
        == collect_sorted(table.read())
        == [make_bar("A", 1)]
    )
    assert list(root.rglob("*.parquet"))


def test_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Folder(spark, tmp_path / "prices[old]")


def test_version_keeps_original_bucket_count(spark, root):
    rows = [make_bar(f"S{i}", 1) for i in range(20)]
    BucketedTable(Folder(spark, root), schemas.BARS, 3).replace(
        make_bars_df(spark, *rows[:10])
    )
    reopened_table = BucketedTable(Folder(spark, root), schemas.BARS, 5)
    assert (
        insert_if_absent(reopened_table, make_bars_df(spark, *rows), BAR_KEY).count()
        == 10
    )
    assert collect_sorted(reopened_table.read().filter("symbol = 'S17'")) == [
        make_bar("S17", 1)
    ]


def test_compaction_leaves_one_file_per_bucket(spark, root):
    rows = [
        make_bar(f"S{symbol_index}", day_index)
        for day_index in range(3)
        for symbol_index in range(10)
    ]
    for start in range(0, 30, 10):
        BucketedTable(Folder(spark, root), schemas.BARS, 2).append(
            make_bars_df(spark, *rows[start : start + 10])
        )
    table = BucketedTable(Folder(spark, root), schemas.BARS)
    assert len(table.read().inputFiles()) == 6
    table.compact()
    assert len(table.read().inputFiles()) == 2
    assert collect_sorted(table.read()) == sorted(rows)


def test_upserted_rows_supersede_existing_rows(spark, root):
    table = MergeOnReadTable(Folder(spark, root), schemas.BARS, 2)
    assert table.read().isEmpty()
    table.upsert(make_bars_df(spark, make_bar("A", 0), make_bar("A", 1)))
    for close in (11, 13, 12):
        assert collect_sorted(
            table.upsert(make_bars_df(spark, make_bar("A", 1, close)))
        ) == [make_bar("A", 1, close)]
    with pytest.raises(Exception, match="made to fail"):
        table.upsert(
            with_injected_failure(make_bars_df(spark, make_bar("A", 0, close=99)))
        )
    assert collect_sorted(
        MergeOnReadTable(Folder(spark, root), schemas.BARS).read()
    ) == [make_bar("A", 0), make_bar("A", 1, 12)]
    assert count_shuffles(table.read()) == 0
    table.compact()
    assert collect_sorted(table.read_with_superseded()) == [
        make_bar("A", 0),
        make_bar("A", 1, 12),
    ]


def test_calendar_boundary_dates_round_trip(spark, root):
    bars_df = make_bars_df(
        spark,
        *(
            ("A", bar_date, *make_bar("A", 1)[2:])
            for bar_date in (date.min, date(1582, 10, 10), date.max)
        ),
    )
    table = MergeOnReadTable(Folder(spark, root), schemas.BARS, 1)
    table.upsert(bars_df)
    assert collect_sorted(table.read()) == collect_sorted(bars_df)


def test_temporary_folder_is_created_under_checkpoint_dir(spark):
    with temporary_folder(spark, "test") as folder:
        assert folder.parent.path == "file:" + spark.conf.get("spark.checkpoint.dir")
        assert folder.exists()
    assert not folder.exists()


def test_scratch_scope_removes_only_its_own_folders(spark):
    preexisting = create_scratch_folder(spark, "earlier")
    with scratch_scope():
        outer = create_scratch_folder(spark, "outer")
        with pytest.raises(ZeroDivisionError), scratch_scope(), temporary_folder(
            spark, "removed-twice"
        ):
            inner = create_scratch_folder(spark, "inner")
            raise ZeroDivisionError
        assert outer.exists() and not inner.exists()
        after_inner = create_scratch_folder(spark, "after-inner")
    assert preexisting.exists() and not outer.exists() and not after_inner.exists()


@pytest.mark.parametrize("count", [0, 3])
def test_read_or_compute_reuses_only_completed_results(spark, tmp_path, count):
    folder = Folder(spark, tmp_path)
    scratch_before = list_scratch_folders(spark)
    spark.range(7).write.parquet(str(tmp_path / "attempt-killed"))
    with pytest.raises(Exception, match="made to fail"):
        read_or_compute(
            folder,
            lambda: with_injected_failure(
                materialise_to_scratch(spark.range(1, 3).toDF("volume"), "input")
            ),
        )
    assert os.listdir(tmp_path) == ["attempt-killed"]

    computed_df = read_or_compute(
        folder, lambda: materialise_to_scratch(spark.range(count), "input")
    )
    reused_df = read_or_compute(folder, lambda: pytest.fail("computed twice"))
    assert (
        computed_df.count() == reused_df.count() == count
        and reused_df.dtypes == computed_df.dtypes
    )
    assert list_scratch_folders(spark) == scratch_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_preexisting_folder_cannot_be_created_or_removed(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with pytest.raises(FileExistsError):
        folder.create()
    with pytest.raises(PermissionError):
        folder.remove()
    with pytest.raises(PermissionError):
        (folder / "own").create().parent.remove()
