"""Validation rules and rejection reasons for parsed entries."""

from barflow.schemas import MAX_SYMBOL_LENGTH, PRICE_COLUMNS, QUOTE_COLUMNS


def any_price_matches(condition: str) -> str:
    """Check whether any price column satisfies ``condition``, where ``{price}`` is a placeholder for the column."""
    return (
        "("
        + " OR ".join(condition.replace("{price}", name) for name in PRICE_COLUMNS)
        + ")"
    )


def is_complete(bar: str = "") -> str:
    """Check whether the date, prices and volume are all non-null, as columns or in the struct ``bar``."""
    prefix = f"{bar}." if bar else ""
    return " AND ".join(
        f"{prefix}{name} IS NOT NULL" for name in ("date", *QUOTE_COLUMNS)
    )


def has_positive_volume(bar: str = "") -> str:
    """Check whether the volume is greater than zero."""
    return f"{bar}.volume > 0" if bar else "volume > 0"


def is_clean(bar: str = "") -> str:
    """Check whether the bar is complete with positive volume. Prices are not range-checked: zero or less passes."""
    return f"({is_complete(bar)} AND {has_positive_volume(bar)})"


def is_valid_symbol() -> str:
    """Check whether the symbol is non-null and within the price table's length limit."""
    return f"(symbol IS NOT NULL AND length(symbol) <= {MAX_SYMBOL_LENGTH})"


def is_storable() -> str:
    """Check whether the entry can be written to the price table."""
    return f"({is_valid_symbol()} AND {is_clean()})"


def reject_reason() -> str:
    """Return the rejection reason, or null for a storable entry. Requires both the raw text and typed columns."""
    return f"""CASE
        WHEN date IS NULL THEN 'bad_date'
        WHEN {any_price_matches("{price} IS NULL AND {price}_text IS NOT NULL")} THEN 'bad_price'
        WHEN volume IS NULL THEN 'bad_volume'
        WHEN {any_price_matches("{price} IS NULL")} THEN 'missing_price'
        WHEN NOT {has_positive_volume()} THEN 'no_volume'
        WHEN NOT {is_valid_symbol()} THEN 'bad_symbol'
    END"""


def reject_action(reason: str) -> str:
    """Return ``dropped`` for expected gaps in the feed and ``rejected`` for errors that need review."""
    return f"if({reason} IN ('missing_price', 'no_volume'), 'dropped', 'rejected')"
