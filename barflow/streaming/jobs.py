"""Streaming jobs that keep stored tables up to date.

No job uses a watermark, so late bars and responses are never dropped. Batch writes are idempotent, so
reprocessing a batch after a restart from the checkpoint leaves the table unchanged.

Each job returns a configured writer. The caller sets a trigger and calls ``start()``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from barflow.operators.cleaning import rename_fields
from barflow.operators.deliveries import keep_latest_bars, valid_entries
from barflow.operators.monitoring import hourly_health
from barflow.plans.analysis import refresh_analysis
from barflow.plans.loading import store_responses
from barflow.plans.warehouse import Warehouse
from barflow.schemas import BAR_KEY, ENTRY_KEY
from barflow.sources.folders import scratch_scope
from barflow.sources.tables import MergeOnReadTable, Table


def _for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame], object], checkpoint: str
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_fn(batch_df)

    return stream_df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )


def merge_latest_bars(raw_entries: DataFrame, table: MergeOnReadTable) -> DataFrame:
    """Upsert and return the latest version of each bar, unless the table already has the same or a newer one.

    The table stores each version's ``arrival_seq`` and ``pos``, so stale and duplicate entries are skipped. Only
    those columns and the keys are read from the table, and it is not shuffled.
    """
    existing_df = table.read_with_superseded().select(
        *(col(name).alias(f"known_{name}") for name in BAR_KEY + ENTRY_KEY)
    )
    is_stale = """symbol = known_symbol AND date = known_date
        AND (arrival_seq < known_arrival_seq OR arrival_seq = known_arrival_seq AND pos <= known_pos)"""
    return table.upsert(
        keep_latest_bars(valid_entries(rename_fields(raw_entries))).join(
            existing_df, expr(is_stale), "left_anti"
        )
    )


def upsert_bars(
    raw_entries: DataFrame, table: MergeOnReadTable, checkpoint: str
) -> DataStreamWriter:
    """Upsert the latest version of each bar into ``table``, handling duplicate and out-of-order entries.

    Compact the table periodically between runs to remove superseded versions.
    """
    return _for_each_batch(
        raw_entries, lambda batch_df: merge_latest_bars(batch_df, table), checkpoint
    )


def track_fetch_health(
    responses: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain hourly response counts by outcome in ``table``.

    The streaming state and the table hold one row per hour (under 9,000 a year), regardless of traffic.
    """
    return _for_each_batch(
        hourly_health(responses), table.replace, checkpoint
    ).outputMode("complete")


def load_continuously(
    responses: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Load responses as they arrive, and refresh the analysis table after each micro-batch."""

    def load_batch(batch_df: DataFrame) -> None:
        store_responses(batch_df, warehouse)
        refresh_analysis(warehouse)

    return _for_each_batch(responses, load_batch, checkpoint)
