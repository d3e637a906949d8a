"""Deduplication of bars across overlapping deliveries.

A delivery is the set of entries that share an ``arrival_seq``. Its *incoming bar* for a symbol and date is its
last entry for that key, provided the entry is storable.

The input may be heavily skewed towards one symbol, bar or duplicated row, so every step performs map-side
aggregation before shuffling.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow.functions import validity
from barflow.operators.cleaning import cast_bars
from barflow.operators.skew import (
    HOT_GROUP_ROWS,
    Transform,
    apply_by_group_size,
    first_per_group,
)
from barflow.schemas import BAR_COLUMNS, BAR_KEY, ENTRY_KEY, QUOTE_COLUMNS


def valid_entries(entries: DataFrame) -> DataFrame:
    """Return every storable entry as a typed bar, with its ``arrival_seq`` and ``pos``."""
    return (
        cast_bars(entries)
        .filter(validity.is_storable())
        .selectExpr(*BAR_COLUMNS, *ENTRY_KEY)
    )


def filter_keyed_entries(entries: DataFrame) -> DataFrame:
    """Return the typed entries that have a valid symbol and date.

    Entries that fail other checks are kept because they still supersede earlier entries in the same delivery.
    """
    keyed_entries = cast_bars(entries).filter(
        f"{validity.is_valid_symbol()} AND date IS NOT NULL"
    )
    # Put the columns shared across a delivery first so they compress together in the upcoming shuffle.
    return keyed_entries.selectExpr("symbol", *ENTRY_KEY, "date", *QUOTE_COLUMNS)


def deduplicate_within_delivery(keyed_entries: DataFrame) -> DataFrame:
    """Reduce the output of :func:`filter_keyed_entries` to each delivery's incoming bars."""
    last_entries = first_per_group(
        keyed_entries, (*BAR_KEY, "arrival_seq"), order="pos DESC"
    )
    return last_entries.filter(validity.is_clean()).selectExpr(
        *BAR_COLUMNS, "arrival_seq"
    )


def incoming_bars(entries: DataFrame) -> DataFrame:
    """Return every delivery's incoming bars, with its ``arrival_seq``."""
    return deduplicate_within_delivery(filter_keyed_entries(entries))


def transform_incoming_bars(
    entries: DataFrame, transform: Transform, skew_threshold: int = HOT_GROUP_ROWS
) -> DataFrame:
    """Compute ``transform(incoming_bars(entries))``, where ``transform`` processes each symbol independently.

    Symbols with at most ``skew_threshold`` entries are shuffled only once, however ``transform`` groups them.
    """
    return apply_by_group_size(
        entries,
        ["symbol"],
        skew_threshold,
        ordinary=lambda df: transform(
            deduplicate_within_delivery(filter_keyed_entries(df).repartition("symbol"))
        ),
        hot=lambda hot_df: transform(incoming_bars(hot_df)),
    )


def first_wins(bars: DataFrame, order: str = "arrival_seq") -> DataFrame:
    """Keep the first bar by ``order`` for each symbol and date, and count the ``deliveries`` containing that key.

    ``order`` must be unique within each key.
    """
    # One aggregate per column keeps the aggregation buffer fixed-width; aggregating a struct would force a sort.
    first_values = [f"min_by({name}, {order}) AS {name}" for name in QUOTE_COLUMNS]
    aggregates = [*first_values, f"min({order}) AS {order}", "count(*) AS deliveries"]
    return bars.groupBy(*BAR_KEY).agg(*map(expr, aggregates))


def keep_latest_bars(bars: DataFrame) -> DataFrame:
    """Keep the latest bar for each symbol and date, by highest ``arrival_seq`` and then highest ``pos``."""
    return first_per_group(bars, BAR_KEY, order="arrival_seq DESC, pos DESC")


def late_bars(incoming: DataFrame) -> DataFrame:
    """Return the bars that first arrived after a newer bar of the same symbol, and how many days late they are.

    The window sees one row per date, with each delivery's dates in ascending order, so a running maximum
    greater than a row's own date can only come from an earlier delivery.
    """
    cumulative_window = (
        "PARTITION BY symbol ORDER BY arrival_seq, date ROWS UNBOUNDED PRECEDING"
    )
    return (
        first_wins(incoming)
        .selectExpr(
            *BAR_KEY,
            "arrival_seq",
            f"max(date) OVER ({cumulative_window}) AS newest_known",
        )
        .filter("newest_known > date")
        .selectExpr("*", "datediff(newest_known, date) AS days_late")
    )
