"""Validate price table constraints before writing, since Parquet does not enforce them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barflow import schemas
from barflow.functions import json_body, validity
from barflow.functions.parsing import is_numeric
from barflow.operators.cleaning import cast_bars
from barflow.operators.responses import parse

# Row-level constraints. Price text is checked only inside an ``if``: with ``AND``, subexpression elimination
# would hoist the regex shared by two rules and evaluate it on every row.
_PRICE_IS_NUMERIC = is_numeric("{price}_text")
_ROW_RULES = {
    "symbol_null": "symbol IS NULL",
    "symbol_length": f"length(symbol) > {schemas.MAX_SYMBOL_LENGTH}",
    "date_null": "date IS NULL",
    "price_null": validity.any_price_matches(
        f"if({{price}} IS NULL, {_PRICE_IS_NUMERIC} IS NOT TRUE, false)"
    ),
    "price_range": validity.any_price_matches(
        f"if({{price}} IS NULL, {_PRICE_IS_NUMERIC}, false)"
    ),
    "volume_null": "volume IS NULL",
}


def with_reject_reason(entries: DataFrame) -> DataFrame:
    """Cast the entries and add a rejection ``reason`` column, which is null for valid entries."""
    return cast_bars(entries).selectExpr("*", f"{validity.reject_reason()} AS reason")


def rejected_entries(validated: DataFrame) -> DataFrame:
    """Return the deduplicated entries that have a ``reason``, with their raw text and the action taken."""
    rejected = validated.filter("reason IS NOT NULL").selectExpr(
        *schemas.ENTRY_KEY, "symbol", "date_text", "fields", "reason"
    )
    deduplicated = rejected.dropDuplicates(list(schemas.ENTRY_KEY))
    return deduplicated.selectExpr("*", f"{validity.reject_action('reason')} AS action")


def screen(responses: DataFrame) -> DataFrame:
    """Parse and validate responses for loading, in a single pass over the bodies.

    A failed response produces one row with ``error_kind`` set. A successful response produces one row per date:
    either a valid bar, or a rejected entry with a ``reason`` and its raw text in ``date_text`` and ``fields``.
    """
    status_cols = schemas.FAILED_RESPONSES.names
    entries = parse(responses).selectExpr(
        *status_cols, f"inline_outer({json_body.deduplicate_entries_by_date('series')})"
    )
    fields = ", ".join(
        f"'{api_name}', {name}_text"
        for name, api_name in schemas.API_FIELD_NAMES.items()
    )
    return with_reject_reason(entries).selectExpr(
        *status_cols,
        "pos",
        "date",
        *schemas.QUOTE_COLUMNS,
        "if(error_kind IS NULL, reason, NULL) AS reason",
        "if(reason IS NULL, NULL, date_text) AS date_text",
        f"if(reason IS NULL, NULL, map({fields})) AS fields",
    )


def filter_storable(validated: DataFrame) -> DataFrame:
    """Filter the output of :func:`screen` to bars that are valid for the price table."""
    return validated.filter("error_kind IS NULL AND reason IS NULL")


def constraint_violations(entries: DataFrame) -> DataFrame:
    """Count the uncleaned entries and distinct symbols that violate each constraint.

    Counts are aggregated by key, then by symbol, then globally. Each step uses partial aggregation before its
    shuffle and none needs a distinct count, so a single pass covers all rules regardless of skew.
    """
    rules = [*_ROW_RULES, "duplicate_key"]
    by_key = (
        cast_bars(entries)
        .groupBy(*schemas.BAR_KEY)
        .agg(
            expr(
                "if(symbol IS NOT NULL AND date IS NOT NULL AND count(*) > 1, count(*), 0) AS duplicate_key"
            ),
            *(
                expr(f"count_if({condition}) AS {rule}")
                for rule, condition in _ROW_RULES.items()
            ),
        )
    )
    by_symbol = by_key.groupBy("symbol").agg(
        *(expr(f"sum({rule}) AS {rule}") for rule in rules)
    )
    totals = ", ".join(
        f"struct('{rule}' AS rule, coalesce(sum({rule}), 0) AS violating_rows,"
        f" count_if({rule} > 0 AND symbol IS NOT NULL) AS symbols)"
        for rule in rules
    )
    return by_symbol.selectExpr(f"array({totals}) AS totals").selectExpr(
        "inline(totals)"
    )


def enforce_bar_constraints(bars: DataFrame) -> DataFrame:
    """Return typed bars unchanged, raising at execution time on a missing value or a symbol that is too long."""
    message = f"'bar breaks the constraints of the price table: ' || to_json(struct({', '.join(schemas.BAR_KEY)}))"
    return bars.filter(
        f"if({validity.is_valid_symbol()} AND {validity.is_complete()}, true, raise_error({message}))"
    )
