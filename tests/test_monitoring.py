"""Test the retry queue and the hourly health report on synthetic responses."""

import random
from datetime import datetime, timedelta

from barflow import schemas
from barflow.operators import monitoring
from tests.builders import (
    FETCHED_AT,
    make_body,
    day,
    make_fields,
    make_df,
    sort_rows,
    make_response,
    collect_sorted,
)

VALID_BODY = make_body((day(1), make_fields()))


def test_retry_queue_follows_arrival_order(spark):
    rng = random.Random(9)
    success_rates = {"DEAD": 0, "dead": 0.004, "FINE": 1, "": 0.3, "UNWATCHED": 0}
    success_rates |= {f"S{i}": 0.2 for i in range(20)}
    symbols = ["DEAD", "dead"] * 12 + list(success_rates)
    rows = []
    for seq in [*sorted(rng.sample(range(5000), 2000)), 2**62]:
        symbol = rng.choice(symbols)
        failed_response = rng.choice([(None, None), (VALID_BODY, 503), ("{}", 200)])
        body, status = (
            (VALID_BODY, 200)
            if rng.random() < success_rates[symbol]
            else failed_response
        )
        rows.append(
            make_response(
                seq,
                symbol,
                body,
                status,
                FETCHED_AT + timedelta(minutes=rng.randrange(9999)),
            )
        )

    watched_symbols = [*(set(success_rates) - {"UNWATCHED"}), "DEAD "]
    expected = []
    for symbol in watched_symbols:
        consecutive_failures = 0
        last_attempt = (None, None)
        last_success_at = None
        for _, _, fetched_at, status, body in (row for row in rows if row[1] == symbol):
            consecutive_failures = consecutive_failures + 1
            last_attempt = (status, fetched_at)
            if (body, status) == (VALID_BODY, 200):
                consecutive_failures = 0
                last_success_at = fetched_at
        if consecutive_failures or not last_success_at:
            expected.append(
                (
                    symbol,
                    "failed" if consecutive_failures else "never_fetched",
                    consecutive_failures,
                    *last_attempt,
                    last_success_at,
                )
            )

    rng.shuffle(rows)
    watchlist_df = make_df(
        spark,
        [(symbol,) for symbol in [*watched_symbols, "DEAD", None]],
        schemas.WATCHLIST,
    )
    assert collect_sorted(
        monitoring.retry_queue(watchlist_df, make_df(spark, rows, schemas.RESPONSES))
    ) == sort_rows(expected)


def test_hourly_health_counts_each_response_in_one_category(spark):
    responses = [
        (VALID_BODY, 200),
        (VALID_BODY, None),
        (VALID_BODY, 429),
        ('{"error": null}', 200),
        ("{}", 200),
        (None, 200),
    ]
    rows = [
        make_response(seq, "A", *response, datetime(2024, 12, 16, 9, 59, 59))
        for seq, response in enumerate(responses)
    ]
    # This hour falls in a daylight saving time gap in the test session's time zone.
    rows.append(make_response(9, "A", VALID_BODY, at=datetime(2024, 10, 6, 2, 30)))
    assert collect_sorted(
        monitoring.hourly_health(make_df(spark, rows, schemas.RESPONSES))
    ) == [
        (datetime(2024, 10, 6, 2), 1, 1, 0, 0, 0, 0),
        (datetime(2024, 12, 16, 9), 6, 1, 1, 1, 1, 2),
    ]
