"""Format canonical chat turns as training text with a loss mask, and parse that text back into turns."""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from barflow.llm.chat_layouts import ASSISTANT, TURNS_SCHEMA
from barflow.llm.frames import column
from barflow.operators.skew import (
    apply_by_group_size,
    assign_range_block,
    repartition_hot_groups,
)

_ESCAPE = "\\"
_SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"


@dataclass(frozen=True)
class ChatTemplate:
    r"""A template that renders each turn as ``opening``, role, ``separator``, text and ``closing``.

    In roles and texts, a backslash is escaped as ``\0`` and the three delimiters as ``\1``, ``\2`` and ``\3``.
    The escaping is reversible and prevents text from injecting a turn.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = (ASSISTANT,)

    def __post_init__(self) -> None:
        delimiters = self._escaped[1:]
        has_valid_chars = all(
            delimiter and not set(delimiter) & set(_ESCAPE + "0123")
            for delimiter in delimiters
        )
        has_no_overlap = all(
            (i == j or left not in right)
            and not any(left.endswith(right[:n]) for n in range(1, len(right)))
            for (i, left), (j, right) in product(enumerate(delimiters), repeat=2)
        )
        if not (has_valid_chars and has_no_overlap):
            raise ValueError(
                "control strings must not overlap one another, nor hold a backslash or a digit up to 3"
            )

    @property
    def _escaped(self) -> tuple[str, ...]:
        return _ESCAPE, self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        for code, token in enumerate(self._escaped):
            text = replace(text, lit(token), lit(f"{_ESCAPE}{code}"))
        return text

    def unescape(self, text: Column) -> Column:
        for code, token in reversed(list(enumerate(self._escaped))):
            text = replace(text, lit(f"{_ESCAPE}{code}"), lit(token))
        return text

    def write_turn(self, turn: Column) -> Column:
        """Render a turn as a struct of ``head``, ``body`` and a ``trained`` flag for inclusion in the loss mask."""
        role, text = (coalesce(turn[field], lit("")) for field in ("role", "text"))
        head = concat(lit(self.opening), self.escape(role), lit(self.separator))
        is_trained = role.isin(*self.trained_roles)
        return struct(
            head.alias("head"),
            self.escape(text).alias("body"),
            is_trained.alias("trained"),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into its original roles and texts."""

        def parse_turn(rendered_turn: Column) -> Column:
            content = substr(rendered_turn, lit(len(self.opening) + 1))
            role, text = (
                self.unescape(split_part(content, lit(self.separator), lit(n)))
                for n in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def read_trained_text(self, formatted: Column, loss_mask: Column) -> Column:
        """Return the text covered by the loss mask, unescaped and concatenated in order without a separator."""

        def extract_spans(encoded: Column) -> Column:
            texts = transform(
                loss_mask,
                lambda span: encoded.substr(span["start"] + 1, span["length"]).cast(
                    "string"
                ),
            )
            return array_join(texts, "")

        # Wrap the bytes in a single-element array so that the cast runs once instead of once per span.
        return self.unescape(
            transform(array(formatted.cast("binary")), extract_spans)[0]
        )


def format_records(
    df: DataFrame, template: ChatTemplate = ChatTemplate(), turns_col: str = "turns"
) -> DataFrame:
    """Render each row's turns into ``formatted`` and ``loss_mask`` columns, replacing them if they exist.

    The mask has one span for the text of each trained turn: a zero-based ``start`` and a ``length``, in UTF-8 bytes.
    Null turns produce an empty string, and a null role or text is treated as empty. Requires no shuffle.
    """
    rendered = transform(
        coalesce(column(turns_col), array().cast(TURNS_SCHEMA)), template.write_turn
    )
    turn_texts = transform(
        rendered, lambda turn: concat(turn["head"], turn["body"], lit(template.closing))
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + octet_length(turn["head"])
        length = octet_length(turn["body"]).cast("long")
        spans = when(
            turn["trained"],
            array_append(acc["spans"], _build_span_struct(start, length)),
        )
        end = start + length + len(template.closing.encode())
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    initial_state = struct(
        lit(0).cast("long").alias("end"), array().cast(_SPANS_SCHEMA).alias("spans")
    )
    loss_mask = aggregate(rendered, initial_state, accumulate_spans)["spans"]
    return df.withColumns(
        {"formatted": array_join(turn_texts, ""), "loss_mask": loss_mask}
    )


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    order_col: str = "turn",
    turns_col: str = "turns",
    hot_from: int = 10_000,
) -> DataFrame:
    """Aggregate multi-row conversations into ``conv_id``, ``formatted``, ``loss_mask`` and ``unreadable_records``.

    Rows are formatted map-side with ``format_records`` and concatenated in order of the numeric ``order_col``.
    Nulls sort last, ties are broken by text, and duplicate rows are kept. Rows with a null id form one conversation,
    and rows with null turns are only counted. Other columns are dropped; empty input produces empty output.

    To handle skew, a conversation with more than ``hot_from`` rows is sorted and concatenated in blocks across the
    cluster, leaving a single task to concatenate only the blocks. Its text is still one value and must fit in
    memory; ``format_records`` does not have this limitation.
    """

    def format_rows(rows_df: DataFrame) -> DataFrame:
        return format_records(rows_df, template).withColumn(
            "unreadable_records", expr("bigint(turns IS NULL)")
        )

    def format_hot_groups(hot_df: DataFrame) -> DataFrame:
        block = when(isnotnull("place"), assign_range_block(hot_df, "bigint(place)"))
        formatted_df = format_rows(hot_df).withColumn("block", block)
        blocks_df = _concat_formatted_parts(
            repartition_hot_groups(formatted_df, "conv_id", "block"), "conv_id", "block"
        )
        return _concat_formatted_parts(
            blocks_df.withColumnRenamed("block", "place"), "conv_id"
        )

    rows_df = df.select(column(id_col), column(order_col), column(turns_col)).toDF(
        "conv_id", "place", "turns"
    )
    return apply_by_group_size(
        rows_df,
        ["conv_id"],
        hot_from,
        lambda cold_df: _concat_formatted_parts(format_rows(cold_df), "conv_id"),
        format_hot_groups,
    )


def _concat_formatted_parts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Concatenate each group's formatted parts in ``place`` order, shifting their loss mask offsets to match."""
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY place NULLS LAST, formatted ROWS UNBOUNDED PRECEDING"
    offsets_df = df.selectExpr(
        "*",
        f"sum(octet_length(formatted)) OVER ({window}) - octet_length(formatted) AS start",
    )
    shifted_mask = transform(
        "loss_mask",
        lambda span: _build_span_struct(span["start"] + col("start"), span["length"]),
    )
    grouped_df = offsets_df.groupBy(*group_cols).agg(
        sort_array(
            collect_list(struct("start", "formatted", shifted_mask.alias("loss_mask")))
        ).alias("parts"),
        F.sum("unreadable_records").alias("unreadable_records"),
    )
    text_expr = "array_join(parts.formatted, '') AS formatted"
    mask_expr = "flatten(parts.loss_mask) AS loss_mask"
    return grouped_df.selectExpr(
        *group_cols, text_expr, mask_expr, "unreadable_records"
    )


def _build_span_struct(start: Column, length: Column) -> Column:
    return struct(start.alias("start"), length.alias("length"))
