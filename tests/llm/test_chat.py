"""Tests for layout detection and lossless chat template round trips. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from barflow.llm.chat_format import ChatTemplate, format_conversations, format_records
from barflow.llm.chat_layouts import (
    TURNS_SCHEMA,
    Layout,
    normalise_turns,
    extract_field_paths,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.physical import get_physical_plan, count_shuffles

EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"role": role, "content": text} for role, text in EXCHANGE]
PARTS = [{"type": "text", "text": "one "}, {"type": "image"}, "two"]
# (input record, expected layout, expected turns)
RECORDS = [
    ({"messages": MESSAGES}, "messages", EXCHANGE),
    ({"id": 5, "messages": MESSAGES, "meta": {"prompt": "x"}}, "messages", EXCHANGE),
    ({"prompt": "x", "response": "y", "messages": MESSAGES}, "messages", EXCHANGE),
    (
        {"messages": [{"role": "user", "content": PARTS}, None]},
        "messages",
        [("user", "one two"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
    (
        {"output": 42, "input": "I", "instruction": "Q"},
        "instruction",
        [("user", "Q\n\nI"), ("assistant", "42")],
    ),
    ({"instruction": "Q", "response": "A"}, "instruction_with_context", EXCHANGE),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "completion",
        [("system", "S"), *EXCHANGE],
    ),
    ({"question": "Q", "answer": None}, "question", [("user", "Q"), ("assistant", "")]),
    (
        {"role": None, "text": '["kept as text"]'},
        "single_turn",
        [("", '["kept as text"]')],
    ),
    ({"prompt": "no answer"}, None, None),
    ({"messages": "no list"}, None, None),
    ([1, 2], None, None),
]


def test_normalises_mixed_layouts_to_canonical_turns(spark):
    texts = [*(json.dumps(record) for record, _, _ in RECORDS), '{"cut": ', "", None]
    turns_df = normalise_turns(
        with_conflicting_columns(
            make_df(spark, enumerate(texts), "place int, record string")
        )
    )
    rows = sorted(
        turns_df.select("place", "schema_fingerprint", "layout", "turns").collect()
    )
    assert [row[2:] for row in rows] == [example[1:] for example in RECORDS] + [
        (None, None)
    ] * 3
    assert rows[0][1] == rows[1][1] != rows[2][1] and rows[5][1] == rows[6][1]
    assert_conflicting_columns_preserved(turns_df)
    assert count_shuffles(turns_df) == 0 and "Python" not in get_physical_plan(turns_df)


def test_custom_nested_layout_parses_struct_records(spark):
    records_df = spark.sql(
        "SELECT named_struct('ask', named_struct('body', 'Q'), 'reply', 'A') AS turns"
    )
    turns_df = normalise_turns(
        records_df, [Layout.exchange("own", "ask.body", "reply")], record_col="turns"
    )
    assert collect_sorted(turns_df, "layout", "turns") == [("own", EXCHANGE)]


def test_extracts_field_paths_up_to_max_depth(spark):
    record = parse_json(
        lit('{"a": [{"b": {"too": "deep"}}, {"c": null}], "d": {"e": 1}}')
    )
    assert (
        sorted(spark.range(1).select(extract_field_paths(record, 3)).first()[0])
        == "a a[] a[].b a[].c d d.e".split()
    )


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("«start»", "«say»", "«end»\n", ("assistant", "tool")),
    ],
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(4)
    controls = [template.opening, template.separator, template.closing]
    fragments = [
        part for control in controls for part in (control, control[:3], control[3:])
    ] + [*"\\\\0123é😀\n"]
    roles = [
        "user",
        "assistant",
        "tool",
        "",
        template.separator,
        "assistant" + template.closing,
    ]
    conversations = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=size)))
            for size in range(index % 9)
        ]
        for index in range(200)
    ] + [[("assistant", LONG_TEXT)] * 2]
    result_df = format_records(
        make_df(spark, enumerate(conversations), f"place int, turns {TURNS_SCHEMA}"),
        template,
    )
    parsed_cols = template.read_turns(result_df.formatted), template.read_trained_text(
        result_df.formatted, result_df.loss_mask
    )
    for index, _, text, mask, turns, trained_text in result_df.select(
        "*", *parsed_cols
    ).collect():
        answers = [
            content
            for role, content in conversations[index]
            if role in template.trained_roles
        ]
        assert (turns, trained_text, len(mask)) == (
            conversations[index],
            "".join(answers),
            len(answers),
        )
        assert [text.count(control) for control in controls] == [len(turns)] * 3


def test_concatenates_turns_in_order_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, [("assistant", "last")]),
        (1, 2, [("assistant", "b")]),
        (1, 2, [("assistant", "a")]),
        (1, 2, [("assistant", "a")]),
        (1, 0, [("user", "é"), (None, None)]),
        (1, 1, None),
        (None, 0, None),
    ]
    records_df = with_conflicting_columns(
        make_df(spark, rows, f"conv_id bigint, turn int, turns {TURNS_SCHEMA}")
    )
    conversations_df = format_conversations(records_df)
    assert count_shuffles(conversations_df) == 1
    null_id_row, (_, text, mask, unparsed_count) = collect_sorted(conversations_df)
    answers = "".join(
        f"<turn>assistant<text>{content}</turn>" for content in ("a", "a", "b", "last")
    )
    assert (text, unparsed_count) == (
        f"<turn>user<text>é</turn><turn><text></turn>{answers}",
        1,
    )
    assert [text.encode()[start : start + length] for start, length in mask] == [
        b"a",
        b"a",
        b"b",
        b"last",
    ]
    assert null_id_row == (None, "", [], 1)


def test_blockwise_formatting_of_skewed_conversation_matches_default(spark):
    records_df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, NULL, id DIV 12) AS conv_id",
        "CASE WHEN id = 1 THEN shiftleft(1L, 62) WHEN id % 100 > 0 THEN id DIV 4 END AS turn",
        "if(id % 77 > 0, array(struct(if(id % 2 = 0, 'user', 'assistant') AS role, 'é' || id AS text)), NULL) AS turns",
    )
    blockwise_df = format_conversations(records_df, hot_from=100)
    assert "block" in get_physical_plan(blockwise_df)
    assert collect_sorted(blockwise_df) == collect_sorted(
        format_conversations(records_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(
        normalise_turns(make_df(spark, [], "conv_id int, turn int, record string"))
    ).isEmpty()


@pytest.mark.parametrize(
    "controls",
    [("<a>", "<a>", "]"), ("##", "[", "]"), ("[", "", "]"), ("<1>", "[", "]")],
)
def test_rejects_ambiguous_template(controls):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(*controls)
