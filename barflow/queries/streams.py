"""Queries that run the streaming jobs to completion by replaying the input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas
from barflow.plans.analysis import refresh_analysis
from barflow.queries.analysis import analysis_sql
from barflow.queries.archive import CAST_BARS_SQL, STORABLE_CONDITION
from barflow.queries.responses import CLASSIFIED_RESPONSES
from barflow.queries.storage import IMPORTED_BARS, NEW_BARS_SQL, create_seeded_warehouse
from barflow.session import create_isolated_session, session_with_parallelism
from barflow.sources.datasets import read_dataset, read_responses
from barflow.sources.folders import create_scratch_folder
from barflow.sources.tables import ParquetTable, MergeOnReadTable, estimate_bucket_count
from barflow.streaming import jobs
from barflow.streaming.replay import (
    assign_batches_by_arrival,
    assign_batches_out_of_order,
    replay,
)


def stream_upsert_bars(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay the archive out of order and upsert it into an empty table, keeping the latest version of each bar."""
    entry_count = read_dataset(spark, data_dir, "raw_bars").count()
    archive_df = read_dataset(
        session_with_parallelism(
            spark, estimate_bucket_count(spark, entry_count // num_batches)
        ),
        data_dir,
        "raw_bars",
    )
    folder = create_scratch_folder(spark, "latest-bars")
    table = MergeOnReadTable(
        folder / "table", schemas.LATEST_BARS, estimate_bucket_count(spark, entry_count)
    )
    job = partial(
        jobs.upsert_bars, table=table, checkpoint=(folder / "checkpoint").path
    )
    replay(archive_df, assign_batches_out_of_order(num_batches), job)
    return table.read().drop("pos")


STREAM_UPSERT_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, arrival_seq FROM ({CAST_BARS_SQL})
WHERE {STORABLE_CONDITION}
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY arrival_seq DESC, pos DESC) = 1"""


def stream_fetch_health(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay responses in arrival order and aggregate hourly counts of successes and of failures by cause."""
    folder = create_scratch_folder(spark, "fetch-health")
    table = ParquetTable(folder / "table", schemas.HOURLY_HEALTH)
    job = partial(
        jobs.track_fetch_health, table=table, checkpoint=(folder / "checkpoint").path
    )
    # Partial aggregation runs before the shuffle, so only one row per task and hour reaches the state store.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            1 + spark.sparkContext.defaultParallelism // 256
        )
    }
    responses_df = read_responses(
        create_isolated_session(spark, shuffle_settings), data_dir
    )
    replay(responses_df, assign_batches_by_arrival(responses_df, num_batches), job)
    return table.read()


STREAM_FETCH_HEALTH_SQL = f"""
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (error_kind IS NULL) AS successes,
    count(*) FILTER (error_kind = 'transport') AS transport_errors,
    count(*) FILTER (error_kind = 'http') AS http_errors,
    count(*) FILTER (error_kind IN ('error_message', 'information', 'error')) AS service_errors,
    count(*) FILTER (error_kind IN ('malformed', 'no_series')) AS bad_bodies
FROM ({CLASSIFIED_RESPONSES}) GROUP BY hour_start"""


def incremental_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Load responses into a seeded warehouse in micro-batches and return the refreshed analysis table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    job = partial(
        jobs.load_continuously,
        warehouse=warehouse,
        checkpoint=create_scratch_folder(spark, "checkpoint").path,
    )
    responses_df = read_responses(spark, data_dir)
    replay(responses_df, assign_batches_by_arrival(responses_df, num_batches), job)
    # No-op unless there were no responses, in which case no micro-batch ran.
    refresh_analysis(warehouse)
    return warehouse.analysis.read()


INCREMENTAL_REFRESH_SQL = analysis_sql(
    f"(({IMPORTED_BARS}) UNION ALL BY NAME ({NEW_BARS_SQL}))"
)
