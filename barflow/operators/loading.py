"""Select the bars to insert into the price table and build the ingest report."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, localtimestamp

from barflow.operators.deliveries import first_wins
from barflow.operators.validation import filter_storable
from barflow.schemas import BAR_COLUMNS, BAR_KEY


def select_bars_to_load(validated_df: DataFrame) -> DataFrame:
    """Return the first storable bar to arrive for each symbol and date from validated responses."""
    return first_wins(filter_storable(validated_df)).selectExpr(
        *BAR_COLUMNS, "arrival_seq"
    )


def filter_new_bars(bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the bars whose (symbol, date) key is not already stored. Stored bars are never updated."""
    return bars.join(stored_bars, list(BAR_KEY), "left_anti")


def build_ingest_report(
    classified_responses: DataFrame, saved_bars: DataFrame
) -> DataFrame:
    """Report ``rows_saved`` and ``status`` per requested symbol. The status is ``failed`` if no response succeeded.

    A successful load can save zero rows, for example on a rerun.
    """
    response_rows = classified_responses.selectExpr(
        "symbol", "0 AS saved", "error_kind IS NULL AS succeeded"
    )
    saved_rows = saved_bars.selectExpr("symbol", "1 AS saved", "true AS succeeded")
    return (
        response_rows.unionByName(saved_rows)
        .groupBy("symbol")
        .agg(
            expr("sum(saved) AS rows_saved"),
            expr("if(any(succeeded), 'success', 'failed') AS status"),
        )
    )


def with_total_row(report: DataFrame) -> DataFrame:
    """Add a ``TOTAL`` row, even to an empty report. Its null status distinguishes it from a symbol of that name."""
    total_key = "struct('TOTAL' AS symbol, string(NULL) AS status)"
    # Emit each row under its own key and the total key to scan the report once; a union with its sum would scan twice.
    exploded_df = report.selectExpr(
        f"inline(array(struct(symbol, status), {total_key}))", "rows_saved"
    )
    zero_total_df = report.sparkSession.sql(
        f"SELECT inline(array({total_key})), 0L AS rows_saved"
    )
    totals_df = (
        exploded_df.unionByName(zero_total_df)
        .groupBy("symbol", "status")
        .agg(expr("sum(rows_saved) AS rows_saved"))
    )
    return totals_df.selectExpr("symbol", "rows_saved", "status")


def with_audit_columns(
    bars: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Add ``id`` and ``processed_at``, which defaults to the current time.

    The id is a hash of the key rather than a sequence number, so it is stable across retries and rebuilds.
    """
    timestamp_col = (
        localtimestamp()
        if processed_at is None
        else lit(processed_at.isoformat()).cast("timestamp_ntz")
    )
    return bars.select(
        expr("md5(symbol || ':' || date) AS id"),
        "*",
        timestamp_col.alias("processed_at"),
    )
