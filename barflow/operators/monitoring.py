"""Quote service health metrics and the symbol retry queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow.operators.responses import classify
from barflow.operators.skew import salted_join_groups, aggregate_salt_mask
from barflow.schemas import ERROR_KEYS

# Maps each error column in the hourly report to the error kinds it counts.
_ERROR_CATEGORIES = {
    "transport_errors": ["transport"],
    "http_errors": ["http"],
    "service_errors": list(ERROR_KEYS),
    "bad_bodies": ["malformed", "no_series"],
}


def deduplicate_watchlist(watchlist: DataFrame) -> DataFrame:
    """Deduplicate by symbol without normalizing it. Other columns come from an arbitrary row for that symbol."""
    return watchlist.filter("symbol IS NOT NULL").dropDuplicates(["symbol"])


def hourly_health(responses: DataFrame) -> DataFrame:
    """Count responses, successes and errors by category per hour of ``fetched_at``. Supports batch and streaming."""
    # ``date_trunc`` uses the session time zone and would shift timestamps that fall in a DST gap.
    hour_start = "CAST(date(fetched_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(fetched_at))"
    error_count_exprs = (
        f"count_if(error_kind IN ({', '.join(map(repr, kinds))})) AS {category}"
        for category, kinds in _ERROR_CATEGORIES.items()
    )
    count_exprs = [
        "count(*) AS responses",
        "count_if(error_kind IS NULL) AS successes",
        *error_count_exprs,
    ]
    return (
        classify(responses)
        .groupBy(expr(f"{hour_start} AS hour_start"))
        .agg(*map(expr, count_exprs))
    )


def retry_queue(watchlist: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the watchlist symbols that were ``never_fetched`` or whose latest response by arrival order ``failed``.

    ``failures`` is the number of consecutive failures since the last success.
    """
    return (
        deduplicate_watchlist(watchlist.select("symbol"))
        .join(_count_consecutive_failures(responses), "symbol", "left")
        .filter("failures IS NULL OR failures > 0")
        .selectExpr(
            "symbol",
            "if(failures IS NULL, 'never_fetched', 'failed') AS reason",
            "coalesce(failures, 0) AS failures",
            "last_status_code",
            "last_fetched_at",
            "last_success_at",
        )
    )


def _count_consecutive_failures(responses: DataFrame) -> DataFrame:
    """Return each symbol's latest response, last success time and number of ``failures`` since that success.

    Every response after the last success is a failure, so the second pass does not read bodies. To handle skew
    from a hot symbol, both passes partially aggregate before the shuffle and the join between them is salted.
    """
    success_seq = "if(error_kind IS NULL, arrival_seq, NULL)"
    last_successes = (
        classify(responses)
        .groupBy("symbol")
        .agg(
            expr(f"max({success_seq}) AS success_seq"),
            expr(f"max_by(fetched_at, {success_seq}) AS success_at"),
            aggregate_salt_mask("arrival_seq").alias("salts"),
        )
    )
    return (
        salted_join_groups(responses, last_successes, ["symbol"], "arrival_seq")
        .groupBy("symbol")
        .agg(
            expr(
                "count_if(success_seq IS NULL OR arrival_seq > success_seq) AS failures"
            ),
            expr("max_by(status_code, arrival_seq) AS last_status_code"),
            expr("max_by(fetched_at, arrival_seq) AS last_fetched_at"),
            expr("max(success_at) AS last_success_at"),
        )
    )
