"""Normalise prompt, instruction and message records in various layouts into canonical chat turns.

A record's schema fingerprint is a hash of its nested field paths. Each distinct fingerprint is matched once
against declarative layouts, and every record is then converted using the layout matched to its fingerprint.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    lit,
    map_entries,
    nullif,
    sequence,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from barflow.llm.frames import column

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn that joins the texts at ``paths`` with blank lines. Omitted if ``optional`` and empty."""

    role: str
    paths: Sequence[str]
    optional: bool = False

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(nullif(_extract_text(record, path), lit("")) for path in self.paths),
        )
        turns = array(_build_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at ``path`` to a turn. Without a path, the record itself is the message."""

    path: str | None
    role_field: str
    text_field: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Column) -> Column:
        messages = (
            try_variant_get(record, f"$.{self.path}", "array<variant>")
            if self.path
            else array(record)
        )
        return transform(
            messages,
            lambda message: _build_turn_struct(
                self._role(message), _extract_text(message, self.text_field)
            ),
        )

    def _role(self, message: Column) -> Column:
        role = raw_role = _extract_text(message, self.role_field)
        for name, canonical in self.role_names.items():
            role = when(raw_role == name, canonical).otherwise(role)
        return role


@dataclass(frozen=True)
class Layout:
    """A conversion rule for records that contain all ``required`` paths, e.g. ``messages[].role``."""

    name: str
    required: Collection[str]
    parts: Sequence[Turn | Messages]

    @classmethod
    def exchange(cls, name: str, prompt: str, answer: str, *context: str) -> "Layout":
        """Build a prompt/answer layout with optional context fields and an optional system prompt."""
        return cls(
            name,
            {prompt, answer},
            [_SYSTEM_TEXT, Turn(USER, [prompt, *context]), Turn(ASSISTANT, [answer])],
        )

    @classmethod
    def dialogue(cls, name: str, messages: Messages) -> "Layout":
        """Build a message-based layout with an optional leading system prompt."""
        prefix = f"{messages.path}[]." if messages.path else ""
        return cls(
            name,
            {prefix + messages.role_field, prefix + messages.text_field},
            [_SYSTEM_TEXT, messages],
        )


_SYSTEM_TEXT = Turn(SYSTEM, ["system"], optional=True)

# Common layouts of public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout.dialogue("messages", Messages("messages", "role", "content")),
    Layout.dialogue(
        "speakers",
        Messages("conversations", "from", "value", {"human": USER, "gpt": ASSISTANT}),
    ),
    Layout.exchange("instruction", "instruction", "output", "input"),
    Layout.exchange("instruction_with_context", "instruction", "response", "context"),
    Layout.exchange("completion", "prompt", "completion"),
    Layout.exchange("response", "prompt", "response"),
    Layout.exchange("question", "question", "answer", "context"),
    Layout.dialogue("single_turn", Messages(None, "role", "text")),
)


def normalise_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, record_col: str = "record"
) -> DataFrame:
    """Add or replace the ``schema_fingerprint``, ``layout`` and ``turns`` (role and text structs) columns.

    A record may be a JSON string, a variant or a struct. Fields that no layout requires do not affect its
    fingerprint, and null fields are treated as present but empty. Multi-part content is concatenated into one text.
    Null, malformed or unrecognised records are retained with null ``layout`` and ``turns``.

    Only the distinct sets of required paths, bounded by the layouts, are collected. The records are not shuffled.
    """
    record = column(record_col)
    if not isinstance(records.select(record).schema[0].dataType, StringType):
        record = to_json(record, {"ignoreNullFields": "false"})
    required_paths = sorted({path for layout in layouts for path in layout.required})
    max_depth = max(
        (path.count(".") + path.count("[]") + 1 for path in required_paths), default=1
    )
    parsed = records.select(
        struct("*").alias("row"), try_parse_json(record).alias("record")
    )
    paths = array_intersect(
        lit(required_paths).cast("array<string>"),
        extract_field_paths(col("record"), max_depth),
    )
    parsed = parsed.withColumn("paths", paths).withColumn(
        "fingerprint", xxhash64("paths")
    )

    fingerprints_by_layout: dict[int, list[int]] = {}
    for fingerprint, present_paths in (
        parsed.select("fingerprint", "paths").distinct().collect()
    ):
        matches = [
            index
            for index, layout in enumerate(layouts)
            if set(layout.required) <= set(present_paths)
        ]
        if matches:
            fingerprints_by_layout.setdefault(matches[0], []).append(fingerprint)

    layout_name = lit(None).cast("string")
    turns = lit(None).cast(TURNS_SCHEMA)
    for index, fingerprints in sorted(fingerprints_by_layout.items()):
        is_match, layout = col("fingerprint").isin(fingerprints), layouts[index]
        layout_name = when(is_match, layout.name).otherwise(layout_name)
        turns = when(
            is_match, concat(*(part.turns(col("record")) for part in layout.parts))
        ).otherwise(turns)
    new_cols = {
        "schema_fingerprint": col("fingerprint"),
        "layout": layout_name,
        "turns": turns,
    }
    passthrough_cols = [
        col("row")[name].alias(name) for name in records.drop(*new_cols).columns
    ]
    return parsed.select(
        *passthrough_cols, *(value.alias(name) for name, value in new_cols.items())
    )


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's distinct field paths, up to ``max_depth`` object or array levels. Null has no paths."""

    def build_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        path = parent["path"]
        empty_array = array().cast("array<struct<path: string, value: variant>>")
        entries = map_entries(
            try_variant_get(parent["value"], "$", "map<string, variant>")
        )
        field_nodes = transform(
            entries,
            lambda entry: build_node(
                concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        items = try_variant_get(parent["value"], "$", "array<variant>")
        item_nodes = transform(
            items, lambda item: build_node(concat_ws("", path, lit("[]")), item)
        )
        return coalesce(field_nodes, item_nodes, empty_array)

    def append_next_level(acc: Column, _: Column) -> Column:
        return array_append(acc, flatten(transform(element_at(acc, -1), get_children)))

    initial_levels = array(array(build_node(lit(None).cast("string"), record)))
    levels = aggregate(
        sequence(lit(1), lit(max_depth)), initial_levels, append_next_level
    )
    return array_distinct(array_compact(flatten(levels)["path"]))


def _build_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _extract_text(record: Column, path: str) -> Column:
    parts = try_variant_get(record, f"$.{path}", "array<variant>")

    def extract_part_text(part: Column) -> Column:
        is_object = try_variant_get(part, "$", "map<string, variant>").isNotNull()
        return when(is_object, try_variant_get(part, "$.text", "string")).otherwise(
            part.try_cast("string")
        )

    plain_text = try_variant_get(record, f"$.{path}", "string")
    return coalesce(
        array_join(transform(parts, extract_part_text), ""), plain_text, lit("")
    )
