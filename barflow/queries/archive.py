"""Queries that clean, validate and reconcile ``raw_bars``, the archive of untyped entries."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import cleaning, deliveries, profiling, validation
from barflow.operators.revisions import build_revision_history
from barflow.plans.loading import quarantine_archive
from barflow.schemas import (
    BAR_COLUMNS,
    ENTRY_KEY,
    PRICE_COLUMNS,
    REJECTED_ENTRIES,
    TEXT_COLUMNS,
)
from barflow.sources.datasets import read_dataset
from barflow.sources.folders import create_scratch_folder
from barflow.sources.tables import ParquetTable


def _read_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rename_fields(read_dataset(spark, data_dir, "raw_bars"))


def _price_columns_sql(template: str, separator: str) -> str:
    return separator.join(template.replace("{price}", name) for name in PRICE_COLUMNS)


_NUMERAL_SQL = r"regexp_full_match({price}_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
_PRICE_SQL = (
    "CASE WHEN "
    + _NUMERAL_SQL
    + " THEN try_cast(trim({price}_text) AS DECIMAL(10, 4)) END AS {price}"
)
CLEAN_CONDITION = f"date IS NOT NULL AND {_price_columns_sql('{price} IS NOT NULL', ' AND ')} AND volume > 0"
STORABLE_CONDITION = f"length(symbol) <= 10 AND {CLEAN_CONDITION}"


def typed_entries_sql(entries_sql: str) -> str:
    """Build SQL that adds the typed columns to the result of ``entries_sql``."""
    return f"""
SELECT *, {_price_columns_sql(_PRICE_SQL, ", ")},
    CASE WHEN regexp_full_match(volume_text, ' *[+-]?[0-9]+ *') THEN try_cast(volume_text AS BIGINT) END AS volume,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS date
FROM ({entries_sql})"""


def rename_and_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its requested symbol and the numbered API fields renamed to plain column names."""
    entries = cleaning.rename_fields(read_dataset(spark, data_dir, "raw_bars"))
    return entries.selectExpr(*ENTRY_KEY, "symbol", *TEXT_COLUMNS)


RENAME_AND_TAG_SQL = """
SELECT arrival_seq, pos, symbol, date AS date_text, fields['1. open'] AS open_text,
    fields['2. high'] AS high_text, fields['3. low'] AS low_text, fields['4. close'] AS close_text,
    fields['5. volume'] AS volume_text
FROM raw_bars"""
_TYPED_SQL = typed_entries_sql(RENAME_AND_TAG_SQL)


def cast_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each entry's date, prices and volume. Unparseable values become null."""
    return cleaning.cast_bars(_read_archive_entries(spark, data_dir)).selectExpr(
        *ENTRY_KEY, *BAR_COLUMNS
    )


CAST_BARS_SQL = f"SELECT arrival_seq, pos, symbol, date, open, high, low, close, volume FROM ({_TYPED_SQL})"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed entries that contain no nulls."""
    return cleaning.drop_incomplete(cast_bars(spark, data_dir))


DROP_INCOMPLETE_SQL = f"SELECT * FROM ({CAST_BARS_SQL}) WHERE COLUMNS(*) IS NOT NULL"


def positive_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete entries with positive trading volume."""
    return cleaning.drop_untraded(drop_incomplete(spark, data_dir))


POSITIVE_VOLUME_SQL = f"SELECT * FROM ({DROP_INCOMPLETE_SQL}) WHERE volume > 0"


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid entries and their raw fields to a rejects table, and return them with the rejection reason."""
    rejects_table = ParquetTable(
        create_scratch_folder(spark, "rejects"), REJECTED_ENTRIES
    )
    return quarantine_archive(
        read_dataset(spark, data_dir, "raw_bars"), rejects_table
    ).drop("fields")


REJECTED_BARS_SQL = f"""
SELECT DISTINCT arrival_seq, pos, symbol, date_text,
    CASE WHEN date IS NULL THEN 'bad_date'
        WHEN {_price_columns_sql("({price} IS NULL AND {price}_text IS NOT NULL)", " OR ")} THEN 'bad_price'
        WHEN volume IS NULL THEN 'bad_volume'
        WHEN {_price_columns_sql("{price}_text IS NULL", " OR ")} THEN 'missing_price'
        WHEN volume <= 0 THEN 'no_volume'
        ELSE 'bad_symbol' END AS reason,
    CASE WHEN reason IN ('missing_price', 'no_volume') THEN 'dropped' ELSE 'rejected' END AS action
FROM ({_TYPED_SQL}) WHERE ({STORABLE_CONDITION}) IS NOT TRUE"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries and distinct symbols that would violate each constraint if bulk-loaded without cleaning."""
    return validation.constraint_violations(_read_archive_entries(spark, data_dir))


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH checked AS (
    SELECT symbol, symbol IS NULL AS symbol_null, length(symbol) > 10 AS symbol_length,
        date IS NULL AS date_null,
        {_price_columns_sql(f"({_NUMERAL_SQL} IS NOT TRUE)", " OR ")} AS price_null,
        {_price_columns_sql("({price} IS NULL AND " + _NUMERAL_SQL + ")", " OR ")} AS price_range,
        volume IS NULL AS volume_null,
        symbol IS NOT NULL AND count(date) OVER (PARTITION BY symbol, date) > 1 AS duplicate_key
    FROM ({_TYPED_SQL})
), broken AS (
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE symbol) INTO NAME rule VALUE breaks) WHERE breaks
)
SELECT rule, count(breaks) AS violating_rows, count(DISTINCT symbol) AS symbols
FROM unnest(['symbol_null', 'symbol_length', 'date_null', 'price_null', 'price_range', 'volume_null',
    'duplicate_key']) AS rules(rule)
LEFT JOIN broken USING (rule) GROUP BY rule"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed archive: its schema, row count and null count per column."""
    return profiling.profile_nulls(cast_bars(spark, data_dir).drop(*ENTRY_KEY))


NULL_PROFILE_SQL = f"""
SELECT unnest(['symbol', 'date', 'open', 'high', 'low', 'close', 'volume']) AS column_name,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
    unnest(['string', 'date'] || repeat(['decimal(10,4)'], 4) || ['bigint']) AS data_type,
    row_count - unnest(filled) AS null_count, row_count, 7 AS column_count
FROM (
    SELECT count(*) AS row_count,
        [count(symbol), count(date), count(open), count(high), count(low), count(close), count(volume)] AS filled
    FROM ({_TYPED_SQL})
)"""

_INCOMING_SQL = f"""
SELECT * FROM (
    SELECT * FROM ({CAST_BARS_SQL})
    QUALIFY row_number() OVER (PARTITION BY arrival_seq, symbol, date ORDER BY pos DESC) = 1
) WHERE {STORABLE_CONDITION}"""


def dedupe_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by symbol and date, keeping the first valid bar delivered, as an insert-only load would."""
    return deliveries.transform_incoming_bars(
        _read_archive_entries(spark, data_dir), deliveries.first_wins
    )


DEDUPE_FIRST_WINS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, arrival_seq,
    count(*) OVER (PARTITION BY symbol, date) AS deliveries
FROM ({_INCOMING_SQL}) QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY arrival_seq) = 1"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each bar with the ``arrival_seq`` range in which it was current (SCD Type 2)."""
    return build_revision_history(_read_archive_entries(spark, data_dir))


BAR_REVISION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume))
        OVER (PARTITION BY symbol, date ORDER BY arrival_seq) AS changed
    FROM ({_INCOMING_SQL})
), numbered AS (
    SELECT *, (count_if(changed) OVER (PARTITION BY symbol, date ORDER BY arrival_seq))::INTEGER AS version
    FROM marked
)
SELECT symbol, date, version, open, high, low, close, volume, min(arrival_seq) AS from_seq,
    lead(min(arrival_seq)) OVER (PARTITION BY symbol, date ORDER BY version) AS to_seq, count(*) AS deliveries
FROM numbered GROUP BY symbol, date, version, open, high, low, close, volume"""


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that first arrived after newer bars of the same symbol, changing already published indicators."""
    return deliveries.transform_incoming_bars(
        _read_archive_entries(spark, data_dir), deliveries.late_bars
    )


LATE_BARS_SQL = f"""
WITH incoming AS ({_INCOMING_SQL}), known AS (
    SELECT symbol, arrival_seq, max(max(date)) OVER (
        PARTITION BY symbol ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_known
    FROM incoming GROUP BY symbol, arrival_seq
)
SELECT symbol, date, arrival_seq, newest_known, (newest_known - date)::INTEGER AS days_late
FROM (SELECT symbol, date, min(arrival_seq) AS arrival_seq FROM incoming GROUP BY symbol, date)
JOIN known USING (symbol, arrival_seq) WHERE newest_known > date"""


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbols and bars that a backfill from the archive would cover, by month and overall."""
    return profiling.estimate_distinct_bars(
        cleaning.rename_fields(read_dataset(spark, data_dir, "raw_bars"))
    )


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which symbols account for at least 0.4 percent of the archive, a sign of excessive polling."""
    return profiling.estimate_hot_symbols(read_dataset(spark, data_dir, "raw_bars"))
