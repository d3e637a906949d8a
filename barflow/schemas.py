"""Names, limits and table schemas shared by all jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Quote API response format: the time series key, the bar field names, and the
# top-level keys that indicate an error (by error kind, in order of precedence).
SERIES_KEY = "Time Series (Daily)"
API_FIELD_NAMES = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
ERROR_KEYS = {
    "error_message": "Error Message",
    "information": "Information",
    "error": "error",
}

# Names of the price table and the analysis table derived from it.
PRICE_TABLE = "stock_prices"
ANALYSIS_TABLE = "stock_analysis"

# Price table constraints.
PRICE_TYPE = DecimalType(10, 4)
MAX_SYMBOL_LENGTH = 10

BAR_KEY = ("symbol", "date")
ENTRY_KEY = ("arrival_seq", "pos")
PRICE_COLUMNS = ("open", "high", "low", "close")
QUOTE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = (*BAR_KEY, *QUOTE_COLUMNS)
TEXT_COLUMNS = tuple(f"{name}_text" for name in ("date", *QUOTE_COLUMNS))

# Indicator column types.
SMA_TYPE = DecimalType(11, 4)
RETURN_TYPE = DecimalType(20, 4)
SPREAD_TYPE = DecimalType(12, 4)
RSI = DecimalType(22, 4)

_STRING = StringType()
STRING_MAP = MapType(_STRING, _STRING)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def with_audit_fields(schema: StructType) -> StructType:
    """Return the schema with ``id`` prepended and ``processed_at`` appended."""
    return _build_schema(
        StructField("id", _STRING), *schema, processed_at=TimestampNTZType()
    )


WATCHLIST = _build_schema(symbol=_STRING)
RESPONSES = _build_schema(
    arrival_seq=LongType(),
    symbol=_STRING,
    fetched_at=TimestampNTZType(),
    status_code=IntegerType(),
    body=_STRING,
)
RAW_ENTRIES = _build_schema(
    symbol=_STRING,
    arrival_seq=LongType(),
    pos=IntegerType(),
    date=_STRING,
    fields=STRING_MAP,
)
BARS = _build_schema(
    symbol=_STRING,
    date=DateType(),
    open=PRICE_TYPE,
    high=PRICE_TYPE,
    low=PRICE_TYPE,
    close=PRICE_TYPE,
    volume=LongType(),
)
NUMBERED_BARS = _build_schema(StructField("id", LongType()), *BARS)
LATEST_BARS = _build_schema(*BARS, arrival_seq=LongType(), pos=IntegerType())
SELECTIONS = _build_schema(
    selection_id=LongType(), symbol=_STRING, date_from=DateType(), date_to=DateType()
)
SYMBOL_COLOURS = _build_schema(symbol=_STRING, colour=_STRING)
FAILED_RESPONSES = _build_schema(
    arrival_seq=LongType(),
    symbol=_STRING,
    status_code=IntegerType(),
    error_kind=_STRING,
    error=_STRING,
)
REJECTED_ENTRIES = _build_schema(
    arrival_seq=LongType(),
    pos=IntegerType(),
    symbol=_STRING,
    date_text=_STRING,
    fields=STRING_MAP,
    reason=_STRING,
    action=_STRING,
)
HOURLY_HEALTH = _build_schema(
    hour_start=TimestampNTZType(),
    responses=LongType(),
    successes=LongType(),
    transport_errors=LongType(),
    http_errors=LongType(),
    service_errors=LongType(),
    bad_bodies=LongType(),
)
TRADES = _build_schema(
    symbol=_STRING,
    bought_on=DateType(),
    bought_at=PRICE_TYPE,
    sold_on=DateType(),
    sold_at=PRICE_TYPE,
)
