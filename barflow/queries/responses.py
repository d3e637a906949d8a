"""Queries that classify, parse and clean ``payloads``, the quote API responses pending ingestion."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import cleaning, monitoring
from barflow.operators.responses import classify, flatten, preview
from barflow.queries.archive import CLEAN_CONDITION, typed_entries_sql
from barflow.sources.datasets import read_dataset, read_responses
from barflow.sources.folders import create_scratch_folder
from barflow.sources.landing import write_by_outcome

CLASSIFIED_RESPONSES = """
SELECT *, doc -> '$."Time Series (Daily)"' AS series,
    CASE WHEN status_code IS NULL THEN 'transport'
        WHEN status_code != 200 THEN 'http'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN 'Error Message' IN json_keys(doc) THEN 'error_message'
        WHEN 'Information' IN json_keys(doc) THEN 'information'
        WHEN 'error' IN json_keys(doc) THEN 'error'
        WHEN coalesce(len(json_keys(series)), 0) = 0 THEN 'no_series' END AS error_kind,
    CASE error_kind WHEN 'http' THEN 'HTTP error ' || status_code
        WHEN 'error_message' THEN doc ->> '$."Error Message"'
        WHEN 'information' THEN doc ->> '$.Information'
        WHEN 'error' THEN doc ->> '$.error' END AS error
FROM (SELECT *, try_cast(body AS JSON) AS doc FROM payloads)"""


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response, write successes and failures separately, and read both back as one DataFrame."""
    classified_df = classify(read_responses(spark, data_dir)).selectExpr(
        "arrival_seq", "symbol", "error_kind", "error"
    )
    routed = write_by_outcome(classified_df, create_scratch_folder(spark, "verdicts"))
    return routed.successful.unionByName(routed.failed)


CLASSIFY_PAYLOADS_SQL = (
    f"SELECT arrival_seq, symbol, error_kind, error FROM ({CLASSIFIED_RESPONSES})"
)


def route_failed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed responses and return their full records for inspection."""
    return write_by_outcome(
        classify(read_responses(spark, data_dir)),
        create_scratch_folder(spark, "routed"),
    ).failed


ROUTE_FAILED_PAYLOADS_SQL = f"""
SELECT arrival_seq, symbol, fetched_at, status_code, body, error_kind, error
FROM ({CLASSIFIED_RESPONSES}) WHERE error_kind IS NOT NULL"""


def flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into one row per entry, preserving the raw string values."""
    return flatten(read_responses(spark, data_dir))


FLATTEN_SERIES_SQL = f"""
SELECT arrival_seq, pos::INTEGER AS pos, symbol, date_text, entry ->> '$."1. open"' AS open_text,
    entry ->> '$."2. high"' AS high_text, entry ->> '$."3. low"' AS low_text,
    entry ->> '$."4. close"' AS close_text, entry ->> '$."5. volume"' AS volume_text
FROM (
    SELECT arrival_seq, symbol, unnest(range(len(json_keys(series)))) AS pos,
        unnest(json_keys(series)) AS date_text, unnest(series -> '$.*') AS entry
    FROM ({CLASSIFIED_RESPONSES}) WHERE error_kind IS NULL
)"""


def payload_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first ``rows`` entries of each successful response."""
    return preview(read_responses(spark, data_dir), rows)


PAYLOAD_PREVIEW_SQL = f"""
WITH merged AS (
    SELECT *, min(pos) OVER (PARTITION BY arrival_seq, date_text) AS first_pos FROM ({FLATTEN_SERIES_SQL})
    QUALIFY pos = max(pos) OVER (PARTITION BY arrival_seq, date_text)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY arrival_seq ORDER BY first_pos) - 1 AS place FROM merged
)
SELECT * EXCLUDE (first_pos, place) REPLACE (place::INTEGER AS pos) FROM placed WHERE place < 5"""


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful response's typed bars, numbered newest first, excluding incomplete or untraded bars."""
    return cleaning.clean_bars(read_responses(spark, data_dir))


CLEAN_BARS_SQL = f"""
SELECT arrival_seq, symbol, date, open, high, low, close, volume,
    (row_number() OVER (PARTITION BY arrival_seq ORDER BY date DESC) - 1)::INTEGER AS row_index
FROM (
    SELECT * FROM ({typed_entries_sql(FLATTEN_SERIES_SQL)})
    QUALIFY pos = max(pos) OVER (PARTITION BY arrival_seq, date_text)
) WHERE {CLEAN_CONDITION}"""


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the newest bar, oldest bar and bar count for each response after cleaning."""
    return cleaning.head_and_tail(read_responses(spark, data_dir))


HEAD_TAIL_SQL = f"""
SELECT arrival_seq, edge, symbol, date, open, high, low, close, volume, bar_count
FROM (
    SELECT *, count(*) OVER (PARTITION BY arrival_seq) AS bar_count, unnest(['newest', 'oldest']) AS edge
    FROM ({CLEAN_BARS_SQL})
) WHERE row_index = CASE edge WHEN 'newest' THEN 0 ELSE bar_count - 1 END"""


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist symbols to retry because their latest response failed or they were never fetched."""
    return monitoring.retry_queue(
        read_dataset(spark, data_dir, "watchlist"), read_responses(spark, data_dir)
    )


RETRY_QUEUE_SQL = f"""
WITH outcomes AS (
    SELECT symbol, arrival_seq, status_code, fetched_at,
        max(arrival_seq) FILTER (error_kind IS NULL) OVER (PARTITION BY symbol) AS success_seq
    FROM ({CLASSIFIED_RESPONSES})
)
SELECT symbol, CASE WHEN count(arrival_seq) = 0 THEN 'never_fetched' ELSE 'failed' END AS reason,
    count(arrival_seq) FILTER (success_seq IS NULL OR arrival_seq > success_seq) AS failures,
    arg_max_null(status_code, arrival_seq) AS last_status_code,
    arg_max(fetched_at, arrival_seq) AS last_fetched_at,
    max(fetched_at) FILTER (arrival_seq = success_seq) AS last_success_at
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL) LEFT JOIN outcomes USING (symbol)
GROUP BY symbol HAVING count(arrival_seq) = 0 OR failures > 0"""
