"""Bar revision history (SCD Type 2) for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from barflow.operators.deliveries import (
    incoming_bars,
    filter_keyed_entries,
    deduplicate_within_delivery,
)
from barflow.operators.skew import (
    HOT_GROUP_ROWS,
    apply_by_group_size,
    assign_range_block,
    repartition_hot_groups,
)
from barflow.schemas import BAR_KEY, QUOTE_COLUMNS

_BLOCK_KEY = (*BAR_KEY, "block")


def build_revision_history(
    entries: DataFrame, hot_from: int | None = HOT_GROUP_ROWS
) -> DataFrame:
    """Return one row per bar version: a run of consecutive deliveries with identical prices and volume.

    ``version`` starts at 1, and reverting to earlier values creates a new version. Each version is valid from
    ``from_seq`` (inclusive) to ``to_seq`` (exclusive, null if current). ``deliveries`` is its delivery count.

    Most bars need only one shuffle and sort. For hot keys with more than ``hot_from`` entries, runs are
    computed within blocks of ``arrival_seq`` values and then merged, so that no single task has to process
    the bar's entire history.
    """

    def build_ordinary_versions(ordinary_df: DataFrame) -> DataFrame:
        return _collapse_runs(
            deduplicate_within_delivery(
                filter_keyed_entries(ordinary_df).repartition(*BAR_KEY)
            ),
            BAR_KEY,
        )

    def build_hot_versions(hot_df: DataFrame) -> DataFrame:
        bars_with_block = incoming_bars(hot_df).withColumn(
            "block", assign_range_block(hot_df, "arrival_seq")
        )
        return _merge_runs_across_blocks(
            _collapse_runs(
                repartition_hot_groups(bars_with_block, *_BLOCK_KEY), _BLOCK_KEY
            )
        )

    versions = apply_by_group_size(
        entries,
        ("symbol", "date_text"),
        hot_from,
        build_ordinary_versions,
        build_hot_versions,
        pooled=True,
    )
    return versions.selectExpr(
        *BAR_KEY, "version", "quote.*", "from_seq", "to_seq", "deliveries"
    )


def as_of(history: DataFrame, arrival_seq: int) -> DataFrame:
    """Return the version of each bar that was current as of delivery ``arrival_seq``, inclusive."""
    as_of_seq = lit(arrival_seq)
    return history.filter(
        (col("from_seq") <= as_of_seq)
        & (isnull("to_seq") | (col("to_seq") > as_of_seq))
    )


def _collapse_runs(bars: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Collapse consecutive bars with equal prices and volume within each window partition."""
    window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY arrival_seq"
    return (
        bars.selectExpr(
            *partition_cols,
            "arrival_seq",
            f"struct({', '.join(QUOTE_COLUMNS)}) AS quote",
        )
        .selectExpr(
            "*",
            f"quote <=> lag(quote) OVER ({window_spec}) AS repeats",
            f"row_number() OVER ({window_spec}) AS place",
            f"count(*) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total",
        )
        .filter("NOT repeats")
        .selectExpr(
            *partition_cols,
            f"row_number() OVER ({window_spec}) AS version",
            "quote",
            "arrival_seq AS from_seq",
            f"lead(arrival_seq) OVER ({window_spec}) AS to_seq",
            f"coalesce(lead(place) OVER ({window_spec}), total + 1) - place AS deliveries",
        )
    )


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    """Merge per-block runs into runs over a bar's entire history.

    A block's first run is dropped if it continues the previous block's last run. Its last run is extended to the
    first new run in a later block, and the deliveries in between are added to its count.
    """
    return (
        runs.join(_compute_block_boundaries(runs), list(_BLOCK_KEY))
        .filter("version > 1 OR NOT continues")
        .selectExpr(
            *BAR_KEY,
            "int(version + version_shift) AS version",
            "quote",
            "from_seq",
            "coalesce(to_seq, next_seq) AS to_seq",
            "deliveries + if(to_seq IS NULL, carried, 0) AS deliveries",
        )
    )


def _compute_block_boundaries(runs: DataFrame) -> DataFrame:
    """Compute each block's continuation flag, version offset, next version start and carried-over delivery count."""
    block_window = "PARTITION BY symbol, date ORDER BY block"
    later_blocks_window = (
        f"{block_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    deliveries_before_new_run = "CASE WHEN NOT continues THEN seen - total WHEN runs > 1 THEN seen - total + head END"
    block_stats = runs.groupBy(*_BLOCK_KEY).agg(
        expr("count(*) AS runs"),
        expr("sum(deliveries) AS total"),
        expr("min_by(deliveries, version) AS head"),
        expr("min_by(quote, version) AS first_quote"),
        expr("max_by(quote, version) AS last_quote"),
        expr("min(from_seq) AS first_seq"),
        expr("min(to_seq) AS second_seq"),
    )
    return block_stats.selectExpr(
        "*",
        f"first_quote <=> lag(last_quote) OVER ({block_window}) AS continues",
        f"sum(total) OVER ({block_window}) AS seen",
    ).selectExpr(
        *_BLOCK_KEY,
        "continues",
        f"sum(runs - int(continues)) OVER ({block_window}) - runs AS version_shift",
        f"min(if(continues, second_seq, first_seq)) OVER ({later_blocks_window}) AS next_seq",
        f"coalesce(min({deliveries_before_new_run}) OVER ({later_blocks_window}), max(seen) OVER ({later_blocks_window}), seen) - seen AS carried",
    )
