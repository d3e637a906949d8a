"""Keep the analysis table in sync with the price table.

An audited warehouse stores ``run_time`` as ``processed_at`` in the rows written. It defaults to the current time.
"""

from datetime import datetime
from enum import Enum

from barflow.operators.indicators import analyse_incremental, with_indicators
from barflow.operators.loading import with_audit_columns
from barflow.plans.warehouse import Warehouse


class RefreshResult(Enum):
    """Outcome of an analysis table refresh."""

    UNCHANGED = "unchanged"
    UPDATED = "updated"
    REBUILT = "rebuilt"


def rebuild_analysis(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Recompute all indicators and overwrite the analysis table. Bucketed tables are not shuffled."""
    analysed = with_indicators(
        warehouse.prices.read(), warehouse.periods, hot_from=None
    )
    warehouse.analysis.replace(with_audit_columns(analysed, run_time))
    warehouse.mark_analysed()


def refresh_analysis(
    warehouse: Warehouse, run_time: datetime | None = None
) -> RefreshResult:
    """Incrementally refresh the analysis table, producing the same result as a full rebuild.

    Upserts only the bars loaded since the last refresh and the subsequent rows whose window frames include a
    late-arriving bar. Loads stay pending until the upsert completes, so if a job is interrupted between a load
    and the end of its refresh, the next run recovers.
    """
    new_bars = warehouse.unanalysed_bars()
    if new_bars is None:
        rebuild_analysis(warehouse, run_time)
        return RefreshResult.REBUILT
    outcome = RefreshResult.UNCHANGED if new_bars.isEmpty() else RefreshResult.UPDATED
    if outcome is RefreshResult.UPDATED:
        updates = analyse_incremental(
            warehouse.prices.read(), new_bars, warehouse.periods
        )
        warehouse.analysis.upsert(with_audit_columns(updates, run_time))
    warehouse.mark_analysed()
    return outcome
