"""Test the strict parsers on hand-picked and generated strings. All malformed values are synthetic."""

import itertools
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.functions.parsing import parse_date, parse_price, parse_volume
from tests import by_hand
from tests.builders import make_df
from tests.settings import session_setting

PRICE_CASES = {
    "89.2000": "89.2",
    "1.23455": "1.2346",
    "-1.23455": "-1.2346",
    "1.2345499999999999999999999999999999999999999": "1.2345",
    " +7 ": "7",
    "5.": "5",
    ".5": "0.5",
    "1.005400e+02": "100.54",
    "0" * 50 + "1.5": "1.5",
    "999999.99994": "999999.9999",
    "0e400": "0",
    "1e-99999999": "0",
    "1e-99999999999999": "0",
}
INVALID_PRICES = [
    None,
    "",
    " ",
    ".",
    "-",
    "n/a",
    "NaN",
    "Infinity",
    "12,5000",
    "1 000",
    "1e",
    "1d",
    "0x10",
    "1_0",
]
INVALID_PRICES += [
    "999999.99995",
    "1000000",
    "1e400",
    "1e2147483647",
    "\t1",
    "1\n",
    "1٢",
    "１",
    "\u00a01",
]


def parse_texts(spark, parser, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string").repartition(2)
    return dict(df.selectExpr("text", parser("text")).collect())


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with session_setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


def test_parse_price(spark, either_ansi_mode):
    expected = {
        text: Decimal(value) for text, value in PRICE_CASES.items()
    } | dict.fromkeys(INVALID_PRICES)
    assert parse_texts(spark, parse_price, expected) == expected


def test_parse_volume(spark, either_ansi_mode):
    expected = {
        "7": 7,
        " +12 ": 12,
        "-5": -5,
        "0": 0,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [
            None,
            "",
            "+",
            "12.0",
            "12.",
            "1e3",
            "9K",
            "1 2",
            "\t1",
            "1\n",
            "1\x7f",
            str(2**63),
        ]
    )
    assert parse_texts(spark, parse_volume, expected) == expected


def test_parse_date(spark, either_ansi_mode):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    expected |= dict.fromkeys(
        [None, "", "2024", "2023-02-29", "2024-13-01", "2024-1-05", "2024/01/05"]
    )
    expected |= dict.fromkeys(
        [
            " 2024-01-05",
            "2024-01-05\n",
            "2024-01-05 17:00:00",
            "0000-01-01",
            "12024-01-05",
        ]
    )
    assert parse_texts(spark, parse_date, expected) == expected


def assert_number_parsing_matches_reference(spark, texts):
    assert parse_texts(spark, parse_price, texts) == {
        text: by_hand.read_price(text) for text in texts
    }
    assert parse_texts(spark, parse_volume, texts) == {
        text: by_hand.read_volume(text) for text in texts
    }


def test_number_parsing_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("05.-+e \t", repeat=length)
    ]
    assert_number_parsing_matches_reference(spark, texts)


NUMBER_LIKE_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,21}(\.[0459]{0,7})?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(NUMBER_LIKE_STRINGS | st.text(max_size=4), min_size=30, max_size=60)
)
def test_number_parsing_on_generated_strings(spark, texts):
    assert_number_parsing_matches_reference(spark, texts)
