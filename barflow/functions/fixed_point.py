"""Exact fixed-point arithmetic on four-decimal values stored as integer ticks (one tick is 0.0001).

Spark divides decimals using arbitrary-precision objects. 64-bit integers give the same results several times
faster, and are wide enough for every price, return and window sum in the price table.
"""

from pyspark.sql.types import DecimalType

from barflow.schemas import PRICE_TYPE

TICKS_PER_UNIT = 10_000


def cast_to_price(value: str) -> str:
    """Round to the price type. A double such as 0.57 is just below its decimal value, so truncating loses a tick."""
    return f"CAST({value} AS {PRICE_TYPE.simpleString()})"


def to_ticks(value: str) -> str:
    """Convert a price of any numeric type to integer ticks."""
    return f"bigint({cast_to_price(value)} * {TICKS_PER_UNIT})"


def to_decimal(unscaled: str, result_type: DecimalType, places: int = 4) -> str:
    """Convert an integer with ``places`` implied decimals to ``result_type``, rounding half away from zero."""
    return f"CAST(CAST({unscaled} AS DECIMAL(18, 0)) * 1e-{places}BD AS {result_type.simpleString()})"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Divide integers, rounding half away from zero using the identity ``round(x) = trunc(2x) - trunc(x)``."""
    return f"(({dividend}) * 2 DIV {divisor} - ({dividend}) DIV {divisor})"
