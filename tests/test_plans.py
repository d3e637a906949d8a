"""Test the physical plan properties that determine job performance on a large cluster."""

import re

import pytest

from barflow.operators import (
    cleaning,
    deliveries,
    indicators,
    monitoring,
    responses,
    selections,
    validation,
)
from barflow.operators.revisions import build_revision_history
from barflow.operators.serving import latest_per_symbol
from barflow.queries.dashboard import scan_history
from barflow.queries.storage import create_seeded_warehouse
from barflow.schemas import BAR_KEY, PRICE_TABLE
from barflow.sources.datasets import read_dataset
from barflow.sources.tables import ParquetTable, insert_if_absent
from tests.physical import (
    max_generated_method_size,
    get_physical_plan,
    shuffled_columns,
    count_shuffles,
)
from tests.settings import session_setting

# The JVM does not JIT-compile methods larger than this, which makes a stage several times slower.
JIT_LIMIT = 8000


@pytest.fixture(autouse=True)
def plans_as_for_large_tables(spark):
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.debug.maxToStringFields", "1000"),
        session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
    ):
        yield


@pytest.fixture(scope="module")
def table(spark, data_root):
    return lambda name: read_dataset(spark, str(data_root / "sf0.01"), name)


@pytest.fixture(scope="module")
def entries(table):
    return cleaning.rename_fields(table("raw_bars"))


@pytest.fixture(scope="module")
def warehouse(spark, data_root):
    return create_seeded_warehouse(spark, str(data_root / "sf0.001"))


def test_all_indicators_share_one_shuffle_and_one_sort(table):
    analysis_df = indicators.analyse(table(PRICE_TABLE))
    assert (
        count_shuffles(analysis_df)
        == get_physical_plan(analysis_df).count(" Sort ")
        == 1
    )
    assert get_physical_plan(analysis_df).count(" Window ") == 2
    assert max_generated_method_size(analysis_df) < JIT_LIMIT


def test_sorted_history_uses_one_shuffle(spark, data_root):
    assert count_shuffles(scan_history(spark, str(data_root / "sf0.01"))) == 1


def test_unused_indicators_and_columns_are_pruned(table):
    plan = get_physical_plan(
        indicators.analyse(table(PRICE_TABLE)).select("symbol", "daily_return")
    )
    assert plan.count(" Window ") == 1
    assert (
        "ReadSchema: struct<id:bigint,symbol:string,date:date,close:decimal(10,4)>"
        in plan
    )


def test_symbol_filter_is_pushed_down_through_windows(table):
    filtered_df = selections.filter_by_symbol(
        indicators.analyse(table(PRICE_TABLE)), "QZORV"
    )
    assert "EqualTo(symbol,QZORV)" in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    "operator",
    [
        responses.flatten,
        responses.preview,
        cleaning.clean_bars,
        cleaning.head_and_tail,
        validation.screen,
    ],
)
def test_response_bodies_are_parsed_once_in_jvm_without_shuffle(table, operator):
    result_df = operator(table("payloads"))
    assert count_shuffles(result_df) == 0
    assert "Python" not in get_physical_plan(result_df)
    parsed_df = responses.parse(table("payloads")).select(
        "series", *{"error"} & set(result_df.columns)
    )
    assert get_physical_plan(result_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")
    assert max_generated_method_size(result_df) < JIT_LIMIT


@pytest.mark.parametrize(
    "operator",
    [
        deliveries.valid_entries,
        deliveries.incoming_bars,
        validation.constraint_violations,
        lambda entries: validation.rejected_entries(
            validation.with_reject_reason(entries)
        ),
    ],
)
def test_each_price_is_parsed_once_in_compiled_code(entries, operator):
    result_df = operator(entries)
    assert get_physical_plan(result_df).count("octet_length") == 4
    assert max_generated_method_size(result_df) < JIT_LIMIT


def test_window_group_limit_is_applied_before_shuffle(table, entries):
    for result_df in (
        deliveries.incoming_bars(entries),
        deliveries.keep_latest_bars(deliveries.valid_entries(entries)),
        indicators.analyse_latest(table(PRICE_TABLE)),
    ):
        assert count_shuffles(result_df) == 1
        assert (
            "WindowGroupLimit"
            in get_physical_plan(result_df).partition(" Exchange ")[2]
        )


def test_non_skewed_symbols_are_reconciled_with_one_shuffle(entries):
    assert (
        count_shuffles(
            deliveries.transform_incoming_bars(entries, deliveries.late_bars)
        )
        == 1
    )


def test_revision_history_applies_skew_handling_only_to_hot_keys(entries):
    assert count_shuffles(build_revision_history(entries)) == 1
    skew_plan = get_physical_plan(build_revision_history(entries, hot_from=10))
    assert re.search(r"hashpartitioning\(symbol#\d+, date#\d+, block#", skew_plan)
    # The four price columns are parsed once for hot keys and once for the remaining keys.
    assert skew_plan.count("octet_length") == 2 * 4
    assert "ReusedExchange" in skew_plan


def test_entry_shuffle_excludes_derived_columns_and_puts_delivery_columns_first(
    entries,
):
    columns = shuffled_columns(build_revision_history(entries))
    assert columns == [
        "symbol",
        "arrival_seq",
        "pos",
        "date",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ]


def test_retry_queue_does_not_shuffle_response_bodies(table):
    plan = get_physical_plan(
        monitoring.retry_queue(table("watchlist"), table("payloads"))
    )
    assert plan.count("from_json") == get_physical_plan(
        responses.classify(table("payloads")).drop("error")
    ).count("from_json")
    assert "body#" not in plan[: plan.rindex("Exchange hashpartitioning")]


def test_hot_symbol_selections_are_distributed_across_partitions(spark, table):
    selections_df = spark.range(400).selectExpr(
        "id AS selection_id", "'QZORV' AS symbol"
    )
    joined_df = selections.join_selected_symbols(
        table(PRICE_TABLE), selections_df, selections_per_task=25
    )
    rows_per_partition = [
        row["count"]
        for row in joined_df.selectExpr("spark_partition_id() p")
        .groupBy("p")
        .count()
        .collect()
    ]
    assert max(rows_per_partition) < sum(rows_per_partition) / 3


def test_bucketed_table_is_analysed_and_served_without_shuffle(warehouse):
    prices_df = warehouse.prices.read()
    assert count_shuffles(latest_per_symbol(indicators.analyse(prices_df))) == 0
    assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
        selections.filter_by_symbol(prices_df, "QZORV")
    )


def test_load_shuffles_only_incoming_bars(spark, warehouse, table, monkeypatch):
    monkeypatch.setattr(
        ParquetTable, "append", lambda _, df: (get_physical_plan(df), spark.conf.getAll)
    )
    plan, conf_during_append = insert_if_absent(
        warehouse.prices, table(PRICE_TABLE), BAR_KEY
    )
    assert conf_during_append == spark.conf.getAll
    assert plan.count(" Exchange ") == 1
    assert "Bucketed: true" in plan
