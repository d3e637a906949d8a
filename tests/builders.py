"""Test data builders. All symbols, prices and responses are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow import schemas

FIRST_DAY = date(2024, 1, 1)
FETCHED_AT = datetime(2024, 12, 16, 9, 15)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sort_rows(tuple(row) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def day(day_number: int) -> date:
    """Return the date for ``day_number``, where day 1 is 2024-01-01."""
    return FIRST_DAY + timedelta(days=day_number - 1)


def make_bar(
    symbol: str, day_number: int, close: object = 10, volume: int = 1000
) -> tuple:
    price = Decimal(str(close))
    return symbol, day(day_number), price, price, price, price, volume


def make_history(symbol: str, closes: Iterable[object]) -> list[tuple]:
    """Build bars two days apart, to catch logic that counts calendar days instead of bars."""
    return [
        make_bar(symbol, 2 * index + 1, close) for index, close in enumerate(closes)
    ]


def make_fields(
    close: object = "10", volume: object = "100", **overrides: object
) -> dict:
    values = {
        "open": "9",
        "high": "11",
        "low": "8",
        "close": close,
        "volume": volume,
        **overrides,
    }
    return {schemas.API_FIELD_NAMES[name]: value for name, value in values.items()}


def make_body(*entries: tuple[object, object]) -> str:
    """Build a successful response body. Entries are pairs rather than a dict to allow duplicate dates."""
    members = ", ".join(
        f"{json.dumps(str(key))}: {json.dumps(value)}" for key, value in entries
    )
    return (
        '{"About": {"Information": "nested"}, "Time Series (Daily)": {' + members + "}}"
    )


def make_response(
    seq: int, symbol: str, body: str | None, status: int | None = 200, at=FETCHED_AT
) -> tuple:
    return seq, symbol, at, status, body


def make_entry(
    symbol: str | None, seq: int, day_number: int, pos: int = 0, **overrides: object
) -> tuple:
    return symbol, seq, pos, str(day(day_number)), make_fields(**overrides)


def make_dirty_archive(rng: random.Random) -> list[tuple]:
    """Generate overlapping deliveries with symbol skew, revisions, duplicate dates and rows, and malformed values."""
    symbols = ["HOT"] * 5 + ["hot", "HOT ", "ÅÖ", "", None, "ELEVENCHARS"]
    rows = []
    for seq in rng.sample(range(7_000_000_000, 7_000_000_900), 300):
        symbol = rng.choice(symbols)
        for pos in range(rng.randint(1, 8)):
            date_text = rng.choice(
                [None, "2024", *(str(day(60 * step)) for step in range(-5, 7))]
            )
            close = rng.choice(["10"] * 8 + ["10.00001", " 1e1", "11", "n/a", None])
            fields = rng.choice(
                [make_fields(close)] * 12
                + [make_fields(close, "0"), make_fields(close, "7"), None]
            )
            rows += [(symbol, seq, pos, date_text, fields)] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows
