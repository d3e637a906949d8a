"""Tests for classifying, flattening and cleaning responses. All bodies, including corrupted ones, are synthetic."""

import hashlib
import json
import random
from decimal import Decimal

import pytest

from barflow import schemas
from barflow.operators import cleaning, responses, validation
from barflow.sources.folders import create_scratch_folder
from barflow.sources.landing import write_by_outcome
from tests import by_hand
from tests.builders import (
    make_body,
    day,
    make_fields,
    make_df,
    sort_rows,
    make_response,
    collect_sorted,
)
from tests.settings import session_setting

VALID_BODY = make_body((day(2), make_fields()))
SERIES = '"Time Series (Daily)"'
BARS = f"{SERIES}: " + json.dumps({str(day(2)): make_fields()})

# status, body, error_kind, error
CLASSIFICATION_CASES = [
    (200, VALID_BODY, None, None),
    (200, f"\n {VALID_BODY}\r\n", None, None),
    (
        200,
        '{"Error message": "x", "ERROR": 1, "Note": "error", ' + BARS + "}",
        None,
        None,
    ),
    (200, '{"Note": "a \\"quoted\\" word", ' + BARS + "}", None, None),
    (200, '{"Time Series \\u0028Daily)": {"any key": null}}', None, None),
    (200, "{" + SERIES + ': {"2024-01-02": 5}}', None, None),
    (200, "{" + SERIES + ": {}, " + BARS + "}", None, None),
    (None, VALID_BODY, "transport", None),
    (503, VALID_BODY, "http", "HTTP error 503"),
    (204, None, "http", "HTTP error 204"),
    (200, None, "malformed", None),
    (200, "", "malformed", None),
    (200, "<html></html>", "malformed", None),
    (200, "null", "malformed", None),
    (200, '"text"', "malformed", None),
    (200, f"[{VALID_BODY}]", "malformed", None),
    (200, VALID_BODY[:-1], "malformed", None),
    (200, VALID_BODY + " junk", "malformed", None),
    (200, VALID_BODY + VALID_BODY, "malformed", None),
    (200, f"{VALID_BODY},{VALID_BODY}", "malformed", None),
    (200, VALID_BODY + ",{}]}", "malformed", None),
    (200, VALID_BODY + ',{"end_of_body":""}]} junk', "malformed", None),
    (
        200,
        VALID_BODY
        + ',{"end_of_body":"'
        + hashlib.md5(VALID_BODY.encode()).hexdigest()
        + '"}]} junk',
        "malformed",
        None,
    ),
    (200, VALID_BODY.replace('"', "'"), "malformed", None),
    (200, '{"x": NaN, ' + BARS + "}", "malformed", None),
    (200, '{"Information": "cut off', "malformed", None),
    (
        200,
        '{"Information": "quota", "Error Message": "no \\"X\\" \\u2013"}',
        "error_message",
        'no "X" –',
    ),
    (200, "{" + BARS + ', "error": 1, "Information": "quota"}', "information", "quota"),
    (200, "{" + BARS + ', "Information": null}', "information", None),
    (200, '{"error": ""}', "error", ""),
    (200, '{"error": "first", "error": "last"}', "error", "last"),
    (
        200,
        '{"error": {"why": "é", "code": [4, true]}}',
        "error",
        '{"why":"é","code":[4,true]}',
    ),
    (200, '{"error": 1e400}', "error", "1e400"),
    (200, '{"error": 0.12345678901234567890123}', "error", "0.12345678901234567890123"),
    (
        200,
        '{"error": [-0, {"a-1": 1.50}, "2.50 \\" 3.0"]}',
        "error",
        '[-0,{"a-1":1.50},"2.50 \\" 3.0"]',
    ),
    (200, '{"error": "limit: 1.50, or -2"}', "error", "limit: 1.50, or -2"),
    (200, "{}", "no_series", None),
    (200, '{"Note": "slow down"}', "no_series", None),
    (200, VALID_BODY.lower(), "no_series", None),
    (200, '{"About": {' + BARS + "}}", "no_series", None),
    (200, "{" + SERIES + ": { }}", "no_series", None),
    (200, "{" + SERIES + ": null}", "no_series", None),
    (200, "{" + SERIES + ': [{"2024-01-02": {}}]}', "no_series", None),
    (
        200,
        "{" + SERIES + ": " + json.dumps('{"2024-01-02": {}}') + "}",
        "no_series",
        None,
    ),
]


def make_responses_df(spark, *bodies):
    return make_df(
        spark,
        [make_response(seq, "A", body) for seq, body in enumerate(bodies)],
        schemas.RESPONSES,
    )


@pytest.fixture
def examples(spark):
    rows = [
        make_response(seq, "A", body, status)
        for seq, (status, body, _, _) in enumerate(CLASSIFICATION_CASES)
    ]
    return make_df(spark, rows, schemas.RESPONSES).repartition(2)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("operator", [responses.classify, responses.parse])
def test_classifies_responses(spark, examples, operator, ansi):
    with session_setting(spark, "spark.sql.ansi.enabled", ansi):
        actual = collect_sorted(
            operator(examples),
            "arrival_seq",
            "status_code",
            "body",
            "error_kind",
            "error",
        )
    assert [row[1:] for row in actual] == CLASSIFICATION_CASES


def test_each_response_is_routed_to_exactly_one_output(spark, examples):
    classified_df = responses.classify(examples)
    successful_seqs = [
        (seq,) for seq, case in enumerate(CLASSIFICATION_CASES) if case[2] is None
    ]
    for routed in (
        responses.route_responses(classified_df),
        write_by_outcome(classified_df, create_scratch_folder(spark, "test")),
    ):
        assert collect_sorted(routed.successful, "arrival_seq") == successful_seqs
        assert collect_sorted(
            routed.successful.unionByName(routed.failed)
        ) == collect_sorted(classified_df)


def test_flatten_preserves_raw_entries(spark):
    body = (
        "{"
        + SERIES
        + ': {"b": {"5. volume": 1e3, "1. open": 1.50, "2. high": -0, "3. low": " 2 ", "x": "y"},'
        ' "a": null, "b": {"4. close": "caf\\u00e9", "1. Open": "9", "2. high": ": 1.50,", "3. low": null}}}'
    )
    assert collect_sorted(responses.flatten(make_responses_df(spark, body))) == [
        (0, 0, "A", "b", "1.50", "-0", " 2 ", None, "1e3"),
        (0, 1, "A", "a", None, None, None, None, None),
        (0, 2, "A", "b", None, ": 1.50,", None, "café", None),
    ]


def test_non_object_entries_have_null_fields(spark):
    invalid_values = [5, "", "text", [make_fields()], json.dumps(make_fields()), {}]
    body = make_body(
        *((day(1), value) for value in invalid_values), (day(2), make_fields(volume=7))
    )
    actual = collect_sorted(
        responses.flatten(make_responses_df(spark, body)),
        "pos",
        "open_text",
        "volume_text",
    )
    assert actual == [(pos, None, None) for pos in range(len(invalid_values))] + [
        (len(invalid_values), "9", "7")
    ]
    assert collect_sorted(
        cleaning.clean_bars(make_responses_df(spark, body)), "date"
    ) == [(day(2),)]


@pytest.mark.parametrize(
    ("rows", "expected"), [(5, "zab"), (2, "za"), (1, "z"), (0, "z"), (-3, "z")]
)
def test_preview_keeps_first_position_and_last_value_of_duplicate_key(
    spark, rows, expected
):
    body = make_body(
        ("z", make_fields("old")),
        ("a", make_fields("a")),
        ("z", make_fields("z")),
        ("b", make_fields("b")),
    )
    actual = collect_sorted(
        responses.preview(make_responses_df(spark, body, "{}"), rows),
        "pos",
        "date_text",
        "close_text",
    )
    assert actual == [(pos, key, key) for pos, key in enumerate(expected)]


def test_cleaning_rules(spark):
    body = make_body(
        (day(1), make_fields("1.23455")),
        (day(9), make_fields("-2", volume=5, high="1", low="3")),
        (day(2), make_fields(volume="0")),
        (day(3), make_fields(None)),
        (day(4), make_fields("5")),
        (day(4), make_fields("n/a")),
        (day(5), make_fields("n/a")),
        (day(5), make_fields("0")),
        (day(6), make_fields(volume="12.5")),
        (day(7), make_fields("1000000")),
        ("2024-02-30", make_fields()),
    )
    bars_df = cleaning.clean_bars(
        make_df(
            spark, [make_response(1, "A-VERY-LONG-SYMBOL", body)], schemas.RESPONSES
        )
    )
    assert collect_sorted(bars_df, "row_index", "date", "close", "volume") == [
        (0, day(9), -2, 5),
        (1, day(5), 0, 100),
        (2, day(1), Decimal("1.2346"), 100),
    ]


def test_head_and_tail(spark):
    multi_day_body = make_body(
        *((day(i), make_fields()) for i in (2, 3, 1)), (day(4), make_fields(volume="0"))
    )
    responses_df = make_responses_df(
        spark,
        multi_day_body,
        VALID_BODY,
        make_body((day(1), make_fields(volume="0"))),
        "{}",
    )
    assert collect_sorted(
        cleaning.head_and_tail(responses_df), "arrival_seq", "edge", "date", "bar_count"
    ) == [
        (0, "newest", day(3), 3),
        (0, "oldest", day(1), 3),
        (1, "newest", day(2), 1),
        (1, "oldest", day(2), 1),
    ]
    two_per_edge_df = cleaning.head_and_tail(
        make_responses_df(spark, multi_day_body), rows=2
    )
    assert collect_sorted(two_per_edge_df, "edge", "day(date)") == [
        ("newest", 2),
        ("newest", 3),
        ("oldest", 1),
        ("oldest", 2),
    ]


def make_corrupted_bodies() -> list[str]:
    """Return every prefix of a valid body, plus copies with random character deletions, replacements or insertions."""
    rng = random.Random(11)
    valid_body = make_body(
        (day(2), make_fields(1.5, 20)),
        (day(1), None),
        (day(3), make_fields()),
        (day(2), make_fields("3")),
    )
    bodies = [valid_body[:size] for size in range(len(valid_body) + 1)]
    for _ in range(6000):
        body = valid_body
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            replacement = rng.choice(["", *'{}[]",:\\ \n0.e-x'])
            body = body[:offset] + replacement + body[offset + rng.randint(0, 1) :]
        bodies.append(body)
    return bodies


def test_parsing_corrupted_bodies_matches_strict_json_parser(spark):
    bodies = make_corrupted_bodies()
    responses_df = make_responses_df(spark, *bodies).repartition(4)
    reference_results = [by_hand.parse_body(200, body) for body in bodies]

    expected_kinds = [(seq, kind) for seq, (kind, _) in enumerate(reference_results)]
    assert (
        collect_sorted(responses.classify(responses_df), "arrival_seq", "error_kind")
        == expected_kinds
    )
    assert (
        collect_sorted(responses.parse(responses_df), "arrival_seq", "error_kind")
        == expected_kinds
    )

    assert collect_sorted(responses.flatten(responses_df).drop("symbol")) == [
        (seq, pos, key, *map(fields.get, by_hand.FIELD_NAMES))
        for seq, (_, entries) in enumerate(reference_results)
        for pos, (key, fields) in enumerate(entries)
    ]
    assert collect_sorted(
        cleaning.clean_bars(responses_df).drop("symbol", "row_index")
    ) == sort_rows(
        (seq, *parsed_bar)
        for seq, (_, entries) in enumerate(reference_results)
        for key, fields in dict(entries).items()
        if (parsed_bar := by_hand.parse_bar(key, fields))
    )


def test_quoted_and_unquoted_prices_avoid_double_rounding(spark):
    closes = {
        "2.0000499999999999": "2.0000",
        "999999.99994999999999": "999999.9999",
        "2.00005": "2.0001",
    }
    quoted_body = make_body(
        *((day(i), make_fields(raw_close)) for i, raw_close in enumerate(closes, 1))
    )
    unquoted_body = quoted_body
    for raw_close in closes:
        unquoted_body = unquoted_body.replace(f'"{raw_close}"', raw_close)
    responses_df = make_responses_df(spark, quoted_body, unquoted_body)
    expected = [
        (seq, day(i), Decimal(close))
        for seq in (0, 1)
        for i, close in enumerate(closes.values(), 1)
    ]
    for bars_df in (
        cleaning.clean_bars(responses_df),
        validation.filter_storable(validation.screen(responses_df)),
    ):
        assert collect_sorted(bars_df, "arrival_seq", "date", "close") == expected
    assert (
        collect_sorted(
            cleaning.head_and_tail(responses_df).filter("edge = 'oldest'"),
            "close",
            "bar_count",
        )
        == [(2, 3)] * 2
    )
