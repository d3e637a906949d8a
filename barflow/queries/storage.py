"""Queries that read, load and rebuild the stored tables.

The data directory is treated as read-only. Queries that write data use a new scratch warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from barflow.operators import histories, loading, profiling, validation
from barflow.operators.selections import filter_by_symbol
from barflow.plans.analysis import rebuild_analysis
from barflow.plans.loading import backfill, import_prices, preview_load
from barflow.plans.recovery import rebuild_from_landing
from barflow.plans.warehouse import Warehouse
from barflow.queries.analysis import analysis_sql
from barflow.queries.archive import DEDUPE_FIRST_WINS_SQL
from barflow.queries.responses import CLASSIFIED_RESPONSES, CLEAN_BARS_SQL
from barflow.schemas import PRICE_TABLE
from barflow.session import session_with_parallelism
from barflow.sources.datasets import (
    DATASET_SCHEMAS,
    read_dataset,
    read_prices,
    read_responses,
)
from barflow.sources.folders import create_scratch_folder
from barflow.sources.landing import Landing
from barflow.sources.tables import estimate_bucket_count

# Approximate minimum size of one bar (date, field names and values) in a response body.
_BODY_BYTES_PER_BAR = 100

IMPORTED_BARS = (
    f"SELECT * FROM {PRICE_TABLE} QUALIFY id = min(id) OVER (PARTITION BY symbol, date)"
)
FIRST_RESPONSE_BARS = f"""
SELECT symbol, date, open, high, low, close, volume, arrival_seq FROM ({CLEAN_BARS_SQL})
WHERE length(symbol) <= 10 QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY symbol, date)"""


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    sized_for: str = PRICE_TABLE,
    audited: bool = False,
) -> Warehouse:
    """Create a warehouse in shared scratch space, with a bucket count estimated from the ``sized_for`` table."""
    num_buckets = estimate_bucket_count(
        spark, _estimate_bar_count(read_dataset(spark, data_dir, sized_for))
    )
    return Warehouse(
        create_scratch_folder(spark, "warehouse"), buckets=num_buckets, audited=audited
    )


def _estimate_bar_count(rows: DataFrame) -> int:
    """Estimate the bar count from total body size for responses, or use the row count for other tables."""
    if "body" not in rows.columns:
        return rows.count()
    return (
        rows.selectExpr("sum(octet_length(body))").first()[0] or 0
    ) // _BODY_BYTES_PER_BAR


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, audited: bool = False
) -> Warehouse:
    """Create a scratch warehouse seeded with the stored bars."""
    warehouse = create_scratch_warehouse(spark, data_dir, audited=audited)
    import_prices(
        read_prices(
            session_with_parallelism(spark, warehouse.prices.buckets), data_dir
        ),
        warehouse,
    )
    return warehouse


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full price table using its declared schema."""
    return read_prices(spark, data_dir)


SCAN_TABLE_SQL = f"SELECT * FROM {PRICE_TABLE}"


def scan_symbol(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Read one symbol's stored bars using predicate pushdown. Defaults to the most frequently selected symbol."""
    if symbol is None:
        symbol = _most_selected_symbol(read_dataset(spark, data_dir, "selections"))
    return filter_by_symbol(scan_table(spark, data_dir), symbol)


def _most_selected_symbol(selections: DataFrame) -> str | None:
    counts_df = selections.filter("symbol IS NOT NULL").groupBy("symbol").count()
    top_row = counts_df.orderBy(desc("count"), "symbol").first()
    return top_row.symbol if top_row else None


SCAN_SYMBOL_SQL = f"""
SELECT * FROM {PRICE_TABLE} WHERE symbol = coalesce(
    (SELECT symbol FROM selections WHERE symbol IS NOT NULL GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
    (SELECT min(symbol) FROM {PRICE_TABLE}))"""


def rank_bars_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars with a zero-based row index per symbol, numbered newest first."""
    return histories.with_row_index_desc(scan_table(spark, data_dir)).drop("id")


NEWEST_FIRST_SQL = f"""
SELECT * EXCLUDE id, row_number() OVER (PARTITION BY symbol ORDER BY date DESC, id DESC) - 1 AS row_index
FROM {PRICE_TABLE}"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, columns and column types of each input table."""
    return profiling.table_shapes(
        {name: read_dataset(spark, data_dir, name) for name in DATASET_SCHEMAS}
    )


def new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that loading the pending responses would insert, each tagged with its source response."""
    incoming_df = loading.select_bars_to_load(
        validation.screen(read_responses(spark, data_dir))
    )
    return loading.filter_new_bars(incoming_df, scan_table(spark, data_dir))


NEW_BARS_SQL = f"SELECT * FROM ({FIRST_RESPONSE_BARS}) ANTI JOIN {PRICE_TABLE} USING (symbol, date)"


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol with pending responses, report whether any succeeded and how many rows a load would insert."""
    return preview_load(read_responses(spark, data_dir), scan_table(spark, data_dir))


INGEST_REPORT_SQL = f"""
SELECT symbol, coalesce(rows_saved, 0) AS rows_saved, CASE WHEN succeeded THEN 'success' ELSE 'failed' END AS status
FROM (SELECT symbol, bool_or(error_kind IS NULL) AS succeeded FROM ({CLASSIFIED_RESPONSES}) GROUP BY symbol)
LEFT JOIN (SELECT symbol, count(*) AS rows_saved FROM ({NEW_BARS_SQL}) GROUP BY symbol) USING (symbol)"""


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest report with a ``TOTAL`` row appended."""
    return loading.with_total_row(ingest_report(spark, data_dir))


INGEST_TOTALS_SQL = f"""
WITH report AS ({INGEST_REPORT_SQL})
SELECT * FROM report UNION ALL SELECT 'TOTAL', coalesce(sum(rows_saved), 0)::BIGINT, NULL FROM report"""


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the price table from the archive, inserting only missing bars, and return the table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    backfill(read_dataset(spark, data_dir, "raw_bars"), warehouse)
    return warehouse.prices.read()


APPEND_NEW_BARS_SQL = f"""
SELECT * EXCLUDE id FROM ({IMPORTED_BARS})
UNION ALL
SELECT * EXCLUDE (arrival_seq, deliveries)
FROM ({DEDUPE_FIRST_WINS_SQL}) ANTI JOIN {PRICE_TABLE} USING (symbol, date)"""


def audit_columns(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Build the analysis table with audit columns: a row ID and ``processed_at`` (``run_time``, defaulting to now)."""
    warehouse = create_seeded_warehouse(spark, data_dir, audited=True)
    rebuild_analysis(warehouse, run_time)
    return warehouse.analysis.read()


def rebuild_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all responses as text files, rebuild every table from those files alone, and return the snapshot."""
    landing_zone = Landing(create_scratch_folder(spark, "landing"))
    landing_zone.write(read_responses(spark, data_dir), run="payloads")
    return rebuild_from_landing(
        landing_zone, create_scratch_warehouse(spark, data_dir, sized_for="payloads")
    )


REBUILD_FROM_LANDED_FILES_SQL = f"""
SELECT symbol, count(*) OVER whole AS bars, min(date) OVER whole AS first_date, date, close, daily_return,
    volume, signal
FROM ({analysis_sql(f"(SELECT arrival_seq AS id, * FROM ({FIRST_RESPONSE_BARS}))")})
WINDOW whole AS (PARTITION BY symbol) QUALIFY date = max(date) OVER whole"""
