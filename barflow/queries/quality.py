"""Data quality checks for the stored bars."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import deliveries, quality
from barflow.operators.cleaning import rename_fields
from barflow.queries.analysis import GOLD_METRICS_SQL
from barflow.queries.streams import STREAM_UPSERT_BARS_SQL
from barflow.schemas import PRICE_TABLE
from barflow.sources.datasets import read_dataset, read_prices


def implausible_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with implausible values that distort the indicators, with one row per issue."""
    return quality.find_implausible_bars(read_prices(spark, data_dir))


IMPLAUSIBLE_BARS_SQL = f"""
WITH bars AS (SELECT symbol, date, open, high, low, close, volume, daily_return FROM ({GOLD_METRICS_SQL}))
SELECT *, 'non_positive_price' AS issue FROM bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
UNION ALL SELECT *, 'high_below_low' FROM bars WHERE high < low
UNION ALL SELECT *, 'outside_range' FROM bars
    WHERE sign(open - low) * sign(open - high) > 0 OR sign(close - low) * sign(close - high) > 0
UNION ALL SELECT *, 'price_jump' FROM bars WHERE daily_return >= 400 OR daily_return <= -80"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data gaps and trading halts in each symbol's history, measured in days on which other symbols traded."""
    return quality.find_history_gaps(read_prices(spark, data_dir))


HISTORY_GAPS_SQL = f"""
SELECT symbol, lag(date) OVER history AS last_before, date AS first_after,
    (day_number - lag(day_number) OVER history - 1)::INTEGER AS missing_days
FROM (SELECT symbol, date, dense_rank() OVER (ORDER BY date) AS day_number FROM {PRICE_TABLE})
WINDOW history AS (PARTITION BY symbol ORDER BY date) QUALIFY missing_days > 0"""


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that differ from their latest valid archive entry and return both versions."""
    entries_df = rename_fields(read_dataset(spark, data_dir, "raw_bars"))
    latest_df = deliveries.keep_latest_bars(deliveries.valid_entries(entries_df))
    return quality.find_ignored_corrections(latest_df, read_prices(spark, data_dir))


IGNORED_CORRECTIONS_SQL = f"""
SELECT symbol, date, arrival_seq,
    concat_ws(',', if(kept.open != latest.open, 'open', NULL), if(kept.high != latest.high, 'high', NULL),
        if(kept.low != latest.low, 'low', NULL), if(kept.close != latest.close, 'close', NULL),
        if(kept.volume != latest.volume, 'volume', NULL)) AS changed,
    kept.open AS stored_open, latest.open, kept.high AS stored_high, latest.high, kept.low AS stored_low,
    latest.low, kept.close AS stored_close, latest.close, kept.volume AS stored_volume, latest.volume
FROM ({STREAM_UPSERT_BARS_SQL}) AS latest JOIN {PRICE_TABLE} AS kept USING (symbol, date)
WHERE changed != ''"""
