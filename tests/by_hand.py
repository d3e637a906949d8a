"""Pure Python reference implementation of field and response parsing, used to verify the Spark results."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

FIELD_NAMES = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


class JsonObjectPairs(list):
    """A JSON object as key-value pairs, preserving order and duplicate keys."""


def parse_date(text: str | None) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII)
            else None
        )
    except ValueError:
        return None


def read_price(text: str | None) -> Decimal | None:
    trimmed = (text or "").strip(" ")
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trimmed, re.ASCII)
        or abs(float(trimmed)) > 2e6
    ):
        return None
    price = Decimal(trimmed if float(trimmed) else 0).quantize(
        Decimal("0.0001"), ROUND_HALF_UP
    )
    return price if abs(price) < 1_000_000 else None


def read_volume(text: str | None) -> int | None:
    trimmed = (text or "").strip(" ")
    return (
        int(trimmed)
        if re.fullmatch(r"[+-]?\d+", trimmed, re.ASCII)
        and -(2**63) <= int(trimmed) < 2**63
        else None
    )


def parse_bar(date_text: str | None, fields: dict | None) -> tuple | None:
    """Parse an entry's date, prices and volume. Return ``None`` if any is invalid or the volume is not positive."""
    *prices, volume = ((fields or {}).get(name) for name in FIELD_NAMES)
    parsed = (parse_date(date_text), *map(read_price, prices), read_volume(volume))
    return parsed if None not in parsed and parsed[-1] > 0 else None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_body(
    status: int | None, body: str | None
) -> tuple[str | None, list[tuple[str, dict]]]:
    """Return ``(error_kind, [])`` for a failed response, or ``(None, entries)`` for a successful one."""
    if status != 200:
        return "transport" if status is None else "http", []
    try:
        document = json.loads(
            body or "",
            object_pairs_hook=JsonObjectPairs,
            parse_float=str,
            parse_int=str,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return "malformed", []
    if not isinstance(document, JsonObjectPairs):
        return "malformed", []
    members = dict(document)
    for key in ("Error Message", "Information", "error"):
        if key in members:
            return key.lower().replace(" ", "_"), []
    series = members.get("Time Series (Daily)")
    if not isinstance(series, JsonObjectPairs) or not series:
        return "no_series", []
    return None, [
        (key, dict(value) if isinstance(value, JsonObjectPairs) else {})
        for key, value in series
    ]


def incoming_bars(raw_entries: list[tuple]) -> dict[tuple, list[tuple]]:
    """Map each symbol and date to the ``(arrival_seq, prices and volume)`` of its valid deliveries, in order."""
    latest_entries = {
        (seq, symbol, date_text): fields
        for symbol, seq, _, date_text, fields in sorted(
            raw_entries, key=lambda row: row[1:3]
        )
    }
    bars_by_key: dict[tuple, list[tuple]] = {}
    for (seq, symbol, date_text), fields in latest_entries.items():
        bar = parse_bar(date_text, fields)
        if bar and symbol is not None and len(symbol) <= 10:
            bars_by_key.setdefault((symbol, bar[0]), []).append((seq, bar[1:]))
    return bars_by_key
