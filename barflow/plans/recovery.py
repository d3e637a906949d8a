"""Bootstrap the warehouse or recover lost tables using only the landed responses."""

from pyspark.sql import DataFrame

from barflow.operators.serving import SNAPSHOT_COLUMNS, latest_per_symbol
from barflow.plans.analysis import rebuild_analysis
from barflow.plans.loading import store_responses
from barflow.plans.warehouse import Warehouse
from barflow.sources.landing import Landing


def rebuild_from_landing(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Reset the warehouse and reload it from all landed responses.

    Returns each symbol's ``bars`` count, ``first_date`` and latest snapshot from the stored analysis table,
    as a quick check that the dashboard data has been restored.
    """
    responses = landing.read()
    warehouse.reset()
    store_responses(responses, warehouse)
    rebuild_analysis(warehouse)
    # Match the ordering of the window that finds the latest row, so both share one scan, one sort and one pass.
    window_sql = "OVER (PARTITION BY symbol ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    with_stats = warehouse.analysis.read().selectExpr(
        "*", f"count(*) {window_sql} AS bars", f"min(date) {window_sql} AS first_date"
    )
    metric_cols = [name for name in SNAPSHOT_COLUMNS if name != "symbol"]
    return latest_per_symbol(with_stats, ["symbol", "bars", "first_date", *metric_cols])
