"""Conversion of untyped entries to clean, typed bars. None of these transformations shuffle."""

from pyspark.sql import DataFrame

from barflow.functions import json_body, validity
from barflow.functions.parsing import parse_bar
from barflow.operators.responses import parse
from barflow.schemas import BAR_COLUMNS, API_FIELD_NAMES


def rename_fields(raw_entries: DataFrame) -> DataFrame:
    """Add the ``*_text`` columns of a flattened response to archived entries, leaving ``fields`` unchanged."""
    # A map lookup decodes every key before the matching one, so try each field's expected position first.
    text_exprs = (
        f"if(get(map_keys(fields), {pos}) = '{api_name}', get(map_values(fields), {pos}), fields['{api_name}'])"
        f" AS {name}_text"
        for pos, (name, api_name) in enumerate(API_FIELD_NAMES.items())
    )
    return raw_entries.selectExpr("* EXCEPT (date)", "date AS date_text", *text_exprs)


def cast_bars(entries: DataFrame) -> DataFrame:
    """Add typed date, price and volume columns alongside the text columns. Unparseable values become null."""
    # Use a generator to block predicate pushdown. A filter pushed below a plain projection would re-parse
    # each value every time the predicate references it.
    return entries.selectExpr("*", f"inline(array({parse_bar()}))")


def drop_incomplete(typed_bars: DataFrame) -> DataFrame:
    """Keep the rows that have a symbol, a date, four prices and a volume."""
    return typed_bars.filter(f"symbol IS NOT NULL AND {validity.is_complete()}")


def drop_untraded(typed_bars: DataFrame) -> DataFrame:
    """Keep the rows with a positive volume."""
    return typed_bars.filter(validity.has_positive_volume())


def _extract_bars_per_response(responses: DataFrame) -> DataFrame:
    """Return each response's clean bars as an array, newest first. It is never larger than the response body."""
    typed_expr = f"transform({json_body.deduplicate_entries_by_date('series')}, entry -> {parse_bar('entry')})"
    clean_expr = f"filter({typed_expr}, bar -> {validity.is_clean('bar')})"
    return parse(responses).selectExpr(
        "arrival_seq", "symbol", f"explode(array({clean_expr})) AS bars"
    )


def clean_bars(responses: DataFrame) -> DataFrame:
    """Return the clean bars of each successful response, with a zero-based ``row_index``, newest first.

    If a response body repeats a date, the last entry takes precedence, even if it is invalid.
    """
    indexed_bars = _extract_bars_per_response(responses).selectExpr(
        "arrival_seq", "symbol", "posexplode(bars) AS (row_index, bar)"
    )
    return indexed_bars.selectExpr("arrival_seq", "symbol", "bar.*", "row_index")


def head_and_tail(responses: DataFrame, rows: int = 1) -> DataFrame:
    """Return each response's ``rows`` newest and oldest clean bars, labelled by ``edge``, with its ``bar_count``."""
    edge_exprs = (
        f"transform(slice({bars_expr}, 1, {max(int(rows), 1)}), bar -> struct('{edge}' AS edge, bar AS bar))"
        for edge, bars_expr in (("newest", "bars"), ("oldest", "reverse(bars)"))
    )
    return (
        _extract_bars_per_response(responses)
        .selectExpr(
            "arrival_seq",
            "symbol",
            "bigint(size(bars)) AS bar_count",
            f"inline({' || '.join(edge_exprs)})",
        )
        .selectExpr("*", "bar.*")
        .selectExpr("arrival_seq", "edge", *BAR_COLUMNS, "bar_count")
    )
