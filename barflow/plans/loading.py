"""Load bars into the price table.

These jobs only insert missing keys, so they are idempotent and safe to rerun after an interruption.
"""

import math
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, to_date

from barflow.operators import deliveries, loading, validation
from barflow.operators.cleaning import rename_fields
from barflow.operators.monitoring import deduplicate_watchlist
from barflow.operators.responses import route_responses
from barflow.plans.warehouse import Warehouse
from barflow.schemas import BAR_KEY, ENTRY_KEY
from barflow.sources.folders import (
    Folder,
    materialise_partitioned,
    read_parquet,
    materialise_to_scratch,
    temporary_folder,
)
from barflow.sources.landing import Landing
from barflow.sources.quote_service import QuoteService, fetch
from barflow.sources.tables import Table, insert_if_absent

_MIN_BATCHES = 4
# Enough files to keep batches roughly equal in size, since a file is never split between batches.
_FILES_PER_BATCH = 8
_OUTCOME_SQL = "CASE WHEN error_kind IS NOT NULL THEN 'failed' WHEN reason IS NOT NULL THEN 'rejected' ELSE 'storable' END"


def fetch_and_land(
    watchlist: DataFrame,
    service: QuoteService,
    landing: Landing,
    run_id: str,
    requests_per_commit: int = 500,
) -> DataFrame:
    """Fetch the watchlist symbols not yet landed for ``run_id`` and return all of the run's responses.

    Responses are committed in batches, so an interruption loses only the current batch: about a quarter of the
    symbols, or ``requests_per_commit`` per connection, whichever is smaller.

    Failures are landed like any other response; retry those symbols under a new run. Sequence numbers start
    from the current time in microseconds, which orders runs without reading earlier ones.
    """
    spark = watchlist.sparkSession
    pending = deduplicate_watchlist(watchlist)
    if landing.has(run_id):
        pending = pending.join(
            landing.read(run_id).select("symbol"), "symbol", "left_anti"
        )
    else:
        landing.begin(run_id)
    connections = service.connections or spark.sparkContext.defaultParallelism
    with temporary_folder(spark, "pending-symbols") as folder:
        for batch in _iter_symbol_batches(
            pending, folder, most=connections * requests_per_commit
        ):
            landing.write(
                fetch(batch, service, first_seq=time.time_ns() // 1000), run_id
            )
    return landing.read(run_id)


def _iter_symbol_batches(
    symbols: DataFrame, folder: Folder, most: int
) -> Iterator[DataFrame]:
    """Stage ``symbols`` in an empty folder and yield about a quarter per batch, capped at roughly ``most`` rows.

    Each batch is a partition directory or a range of files, so every row is read once regardless of batch count.
    """
    # Use a different hash from the one that assigns symbols to connections, so each batch uses all connections.
    partitioned = symbols.withColumn(
        "_quarter", expr(f"pmod(hash(symbol), {_MIN_BATCHES})")
    )
    rows_per_file = math.ceil(most / _FILES_PER_BATCH)
    _, metrics = materialise_partitioned(
        partitioned, folder, "_quarter", ["count(*) AS symbols"], rows_per_file
    )
    required_batches = math.ceil(metrics["symbols"] / most)
    paths = [
        entry.path
        for entry in folder.matching(
            "*/*.parquet" if required_batches > _MIN_BATCHES else "_quarter=*"
        )
    ]
    num_batches = min(max(required_batches, _MIN_BATCHES), len(paths))
    for batch_index in range(num_batches):
        start = batch_index * len(paths) // num_batches
        end = (batch_index + 1) * len(paths) // num_batches
        yield read_parquet(symbols.sparkSession, symbols.schema, paths[start:end])


def store_bars(
    bars: DataFrame, warehouse: Warehouse, min_date: date | None = None
) -> DataFrame:
    """Insert and return the bars that are not yet stored. ``bars`` must be unique by symbol and date.

    Pass the earliest date in ``bars`` as ``min_date``, if known, to skip reading older stored bars.
    """
    date_filter = (
        None if min_date is None else col("date") >= to_date(lit(min_date.isoformat()))
    )
    return insert_if_absent(
        warehouse.prices, validation.enforce_bar_constraints(bars), BAR_KEY, date_filter
    )


@contextmanager
def _staged_load(
    responses: DataFrame, warehouse: Warehouse
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Load responses in a single pass over the bodies, and yield the validated rows and the inserted bars.

    The validated rows are readable only inside the ``with`` block. They are staged in partitions by outcome, so
    each table's load reads only its own partition.
    """
    tagged = validation.screen(responses).withColumn("outcome", expr(_OUTCOME_SQL))
    # Collect the date as a string so that the JVM's calendar and time zone cannot alter it.
    min_exprs = ["min(arrival_seq) AS arrival_seq", "string(min(date)) AS date"]
    with temporary_folder(warehouse.spark, "load") as staging:
        validated, min_values = materialise_partitioned(
            tagged, staging, "outcome", min_exprs
        )
        failed = validated.filter("outcome = 'failed'")
        rejected = validated.filter("outcome = 'rejected'")
        storable = validated.filter("outcome = 'storable'")
        load_filter = col("arrival_seq") >= min_values["arrival_seq"]
        min_date = (
            date.fromisoformat(min_values["date"]) if min_values["date"] else None
        )
        insert_if_absent(
            warehouse.failed_responses,
            route_responses(failed).failed,
            ["arrival_seq"],
            load_filter,
        )
        insert_if_absent(
            warehouse.rejected_entries,
            validation.rejected_entries(rejected),
            ENTRY_KEY,
            load_filter,
        )
        yield validated, store_bars(
            loading.select_bars_to_load(storable), warehouse, min_date
        )


def store_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert and return the new bars from landed responses, quarantining failures and invalid entries."""
    with _staged_load(responses, warehouse) as (_, inserted):
        return inserted


def load_responses(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load responses like :func:`store_responses`, but return the ingest report."""
    with _staged_load(responses, warehouse) as (validated, inserted):
        return materialise_to_scratch(
            loading.build_ingest_report(validated, inserted), "report"
        )


def preview_load(responses: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ingest report for a dry run of loading ``responses`` into ``prices``. No tables are modified."""
    statuses = validation.screen(responses).selectExpr(*BAR_KEY, "error_kind", "reason")
    validated = materialise_to_scratch(statuses, "preview")
    keys = validation.filter_storable(validated).selectExpr(*BAR_KEY).distinct()
    return loading.build_ingest_report(validated, loading.filter_new_bars(keys, prices))


def ingest(
    watchlist: DataFrame,
    service: QuoteService,
    landing: Landing,
    warehouse: Warehouse,
    run_id: str,
) -> DataFrame:
    """Run the daily job: fetch, land, clean and store each watchlist symbol. Returns the report with a total row."""
    return loading.with_total_row(
        load_responses(fetch_and_land(watchlist, service, landing, run_id), warehouse)
    )


def quarantine_archive(raw_entries: DataFrame, rejects_table: Table) -> DataFrame:
    """Quarantine invalid archive entries in ``rejects_table`` and return the newly inserted rows.

    An archive has its own delivery sequence numbers, so it cannot share a rejects table with the responses.
    """
    rejected = validation.rejected_entries(
        validation.with_reject_reason(rename_fields(raw_entries))
    )
    return insert_if_absent(rejects_table, rejected, ENTRY_KEY)


def backfill(raw_entries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill missing bars from an archive of deliveries and return the inserted bars."""
    return store_bars(
        deliveries.first_wins(deliveries.incoming_bars(rename_fields(raw_entries))),
        warehouse,
    )


def import_prices(source_bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Import an existing price table, keeping the lowest ``id`` per key, and return the inserted bars."""
    return store_bars(deliveries.first_wins(source_bars, order="id"), warehouse)
