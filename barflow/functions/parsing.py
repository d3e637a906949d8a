"""Strict parsers for the string fields of an entry. Invalid input yields null instead of raising.

Spark's casts alone are too lenient: they accept ``2024`` as a date, control characters around a number,
and non-ASCII digits.
"""

from barflow import schemas

_PRICE = schemas.PRICE_TYPE.simpleString()
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMERIC_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def _starts_with_digit(text: str) -> str:
    return f"{text} >= '0' AND {text} < ':'"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format."""
    return f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def is_numeric(text: str) -> str:
    """Check whether the text is ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return f"({text} RLIKE r'{_NUMERIC_PATTERN}')"


def parse_price(text: str) -> str:
    """Parse a price, rounding half away from zero to four decimals; null if it overflows the price type."""
    # Fast path: nearly every price is just digits and a decimal point, so skip the regex, which costs more than
    # the cast. A string that still parses with an exponent appended has no padding or exponent of its own.
    fast_path_guard = (
        f"{_starts_with_digit(text)} AND octet_length({text}) = length({text})"
    )
    fast_path = f"if({fast_path_guard}, try_cast({text} || 'e0' AS {_PRICE}), NULL)"
    # An extreme exponent such as 1e-99999999 makes the cast run for minutes or fail, so range-check as a double first.
    magnitude = f"abs(double({text}))"
    bounded = f"CASE WHEN {magnitude} < 1e-9D THEN '0' WHEN {magnitude} < 1e9D THEN {text} END"
    slow_path = f"if({is_numeric(text)}, try_cast({bounded} AS {_PRICE}), NULL)"
    return f"coalesce({fast_path}, {slow_path})"


def parse_volume(text: str) -> str:
    """Parse a 64-bit integer with an optional sign and surrounding spaces."""
    trimmed = f"trim({text})"
    has_valid_ends = f"{trimmed} >= '+' AND {trimmed} < ':' AND {_starts_with_digit(f'substr({trimmed}, -1)')}"
    return f"if({has_valid_ends}, try_cast({text} AS BIGINT), NULL)"


def parse_bar(entry: str = "") -> str:
    """Parse the ``*_text`` columns, or those fields of ``entry``, into a struct of typed date, prices and volume."""
    prefix = f"{entry}." if entry else ""
    parsers = {
        "date": parse_date,
        **dict.fromkeys(schemas.PRICE_COLUMNS, parse_price),
        "volume": parse_volume,
    }
    typed_fields = ", ".join(
        f"{parse(f'{prefix}{name}_text')} AS {name}" for name, parse in parsers.items()
    )
    return f"struct({typed_fields})"
