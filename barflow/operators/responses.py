"""Classify quote service responses and parse them into untyped entries.

A response is a row with ``arrival_seq``, ``symbol``, ``status_code`` and ``body``. Responses are processed
independently, so no shuffle is needed. A malformed response never fails the job.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from barflow.functions import json_body
from barflow.schemas import ENTRY_KEY, ERROR_KEYS, TEXT_COLUMNS

_ENTRY_COLUMNS = (*ENTRY_KEY, "symbol", *TEXT_COLUMNS)


class RoutedResponses(NamedTuple):
    """Classified responses split by outcome. Each response appears in exactly one DataFrame."""

    successful: DataFrame
    failed: DataFrame


def _error_kind_expr() -> str:
    service_error_cases = (
        f"WHEN map_contains_key(_members, '{key}') THEN '{kind}'"
        for kind, key in ERROR_KEYS.items()
    )
    return f"""CASE
        WHEN status_code IS NULL THEN 'transport'
        WHEN status_code != 200 THEN 'http'
        WHEN _members IS NULL THEN 'malformed'
        {" ".join(service_error_cases)}
        WHEN NOT {json_body.has_series("body", "_members")} THEN 'no_series'
    END"""


def _error_message_expr() -> str:
    key_expr = f"CASE error_kind {' '.join(f'WHEN {kind!r} THEN {name!r}' for kind, name in ERROR_KEYS.items())} END"
    return f"""CASE
        WHEN error_kind = 'http' THEN 'HTTP error ' || status_code
        WHEN error_kind IN {tuple(ERROR_KEYS)} THEN {json_body.extract_raw_member("body", key_expr)}
    END"""


def classify(responses: DataFrame) -> DataFrame:
    """Add ``error_kind`` (null on success) and the ``error`` message, if any.

    The first matching kind is used: ``transport`` (no status), ``http`` (not 200), ``malformed`` (not a
    single JSON object), ``error_message``, ``information`` or ``error`` (the body has that key, even alongside
    bars or with a null value), ``no_series`` (no entries).
    """
    return (
        responses.selectExpr(
            "*",
            f"if(status_code = 200, {json_body.parse_top_level_members('body')}, NULL) AS _members",
        )
        .selectExpr("*", f"{_error_kind_expr()} AS error_kind")
        .selectExpr("* EXCEPT (_members)", f"{_error_message_expr()} AS error")
    )


def parse(responses: DataFrame) -> DataFrame:
    """Classify responses as in :func:`classify` and add the parsed ``series``, which is null for failures.

    Bodies matching the expected schema are parsed once. Only the rest, mostly short error messages, are reparsed.
    Unquoted numbers in the series keep their original digits.
    """
    needs_fallback = "status_code = 200 AND _regular IS NULL"
    series_expr = f"if(error_kind IS NULL, coalesce(_regular, {json_body.parse_irregular_series('_members')}), NULL)"
    return (
        responses.selectExpr("*", f"{json_body.quote_bare_numbers('body')} AS _quoted")
        .selectExpr(
            "*",
            f"if(status_code = 200, {json_body.parse_regular_series('_quoted')}, NULL) AS _regular",
        )
        .selectExpr(
            "*",
            f"if({needs_fallback}, {json_body.parse_top_level_members('_quoted')}, NULL) AS _members",
        )
        .selectExpr(
            "*", f"if(_regular IS NULL, {_error_kind_expr()}, NULL) AS error_kind"
        )
        .selectExpr(
            "* EXCEPT (_quoted, _regular, _members)",
            f"{_error_message_expr()} AS error",
            f"{series_expr} AS series",
        )
    )


def route_responses(classified_df: DataFrame) -> RoutedResponses:
    """Split classified responses by outcome. Materialize the input first if both outputs will be used."""
    return RoutedResponses(
        classified_df.filter("error_kind IS NULL"),
        classified_df.filter("error_kind IS NOT NULL"),
    )


def _explode_raw_entries(responses: DataFrame, entries_expr: str) -> DataFrame:
    return (
        parse(responses)
        .selectExpr("arrival_seq", "symbol", f"inline({entries_expr})")
        .selectExpr(*_ENTRY_COLUMNS)
    )


def flatten(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row of unvalidated strings per entry, with the requested symbol."""
    return _explode_raw_entries(responses, json_body.extract_entries("series"))


def preview(responses: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` entries (at least one) of each successful response, in document order."""
    return _explode_raw_entries(
        responses, json_body.take_first_entries("series", max(int(rows), 1))
    )
