"""Test each built-in query against its equivalent SQL on both generated and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.queries import dashboard, storage
from barflow.queries.analysis import GOLD_METRICS_SQL
from barflow.queries.catalogue import all_queries, get_equivalent_sql
from barflow.sources.datasets import DATASET_SCHEMAS, dataset_path
from tests.builders import collect_sorted
from tests.duck import assert_same_as_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    dataset_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            to_arrow_schema(schema).empty_table(), dataset_path(dataset_dir, name)
        )
    return dataset_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, empty_dir):
    """Run the selected comparisons concurrently, since a small query uses little more than one core."""

    def compare(name: str, tables: str) -> None:
        dataset_dir = empty_dir if tables == "empty" else data_dir
        assert_same_as_sql(
            QUERIES[name](spark.newSession(), dataset_dir),
            get_equivalent_sql(QUERIES[name]),
            dataset_dir,
        )

    # PySpark's lazy initialisation of foreachBatch is not thread-safe, so trigger it before starting the pool.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["generated", "empty"])
def test_query_matches_equivalent_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_queries_without_sql_are_tested_separately():
    approximate_queries = {"approx_distinct_bars", "approx_hot_symbols"}
    floating_point_queries = {"correlated_pairs", "risk_profile", "signal_backtest"}
    assert set(QUERIES) - set(WITH_SQL) == {
        *approximate_queries,
        *floating_point_queries,
        "audit_columns",
        "table_shape",
    }


def test_history_is_sorted_by_symbol_and_date(spark, data_root):
    keys = [
        (row.symbol, row.date)
        for row in dashboard.scan_history(spark, str(data_root / "sf0.001")).collect()
    ]
    assert keys == sorted(keys)


def test_table_shape(spark, data_dir):
    shapes = collect_sorted(
        storage.table_shape(spark, data_dir), "table_name", "row_count", "column_count"
    )
    assert shapes == sorted(
        (name, *pq.read_table(dataset_path(data_dir, name)).shape)
        for name in DATASET_SCHEMAS
    )


def test_audit_columns_record_run_time(spark, data_dir):
    run_time = datetime(2024, 10, 6, 2, 30)
    columns = (
        f"md5(symbol || ':' || date) AS id, *, TIMESTAMP '{run_time}' AS processed_at"
    )
    sql = f"SELECT {columns} FROM ({GOLD_METRICS_SQL})"
    assert_same_as_sql(storage.audit_columns(spark, data_dir, run_time), sql, data_dir)
