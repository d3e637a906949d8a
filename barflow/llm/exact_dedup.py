"""Skew-resistant exact deduplication for corpora in which one text may account for a large share of the rows.

Duplicates are aggregated in three stages: within each task, per salt, and across salts. Every stage groups by
both the digest and the full text, so a hash collision can never merge two different texts. Each text contributes
one row per task to the first shuffle and one per salt to the second, regardless of its duplicate count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from barflow.functions.sql_text import identifier
from barflow.llm.frames import column, text_or_empty
from barflow.operators.skew import salted_join_groups, aggregate_salt_mask
from barflow.sources.folders import materialise_to_scratch

TextFunction = Callable[[Column], Column]

_TASK_SALTS = 256


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def unchanged(text: Column) -> Column:
    return text


def find_duplicate_groups(
    docs: DataFrame,
    normalise: TextFunction = unchanged,
    digest: TextFunction = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``digest`` for every row.

    Among rows with the same normalised text, the one with the largest id is kept. Null text is treated as empty, and
    texts are compared in full regardless of length. Null ids rank lowest. Rows with the same id and text each count
    towards ``group_size`` and get the same result. Other columns are dropped, and empty input gives empty output.
    """
    hashed_docs = _with_digests(
        docs, normalise(text_or_empty(text_col)), digest, column(id_col).alias("doc_id")
    )
    groups = _aggregate_by_content(
        hashed_docs,
        keep_id=(F.max("doc_id"), F.max("keep_id")),
        group_size=(count("*"), F.sum("group_size")),
        salts=(aggregate_salt_mask("doc_id"), bit_or("salts")),
    )
    digest_groups = materialise_to_scratch(groups.drop("content"), "duplicate-groups")
    if digest_groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # There are no hash collisions, so join on the digest alone to avoid shuffling the text again.
        members = salted_join_groups(
            hashed_docs.drop("content"), digest_groups, ["digest"], "doc_id"
        )
    else:
        members = salted_join_groups(
            hashed_docs, groups, ["digest", "content"], "doc_id"
        )
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_duplicates(
    docs: DataFrame,
    normalise: TextFunction = unchanged,
    digest: TextFunction = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate by normalised text, keeping exactly one unmodified row per text: the one with the largest id.

    Nulls are handled as in ``find_duplicate_groups``. Ties on id are broken by a hash of the whole row.
    """
    row = struct("*")
    rank = struct(column(id_col).alias("id"), xxhash64(row.cast("string")).alias("tie"))
    hashed_docs = _with_digests(
        docs,
        normalise(text_or_empty(text_col)),
        digest,
        rank.alias("rank"),
        row.alias("row"),
    )
    # Shuffle the text only as the grouping key, unless normalisation changed it.
    text_field = identifier(text_col)
    text = col("row")[text_col]
    text_is_key = text.eqNullSafe(col("content"))
    payload = struct(
        col("row").withField(text_field, when(~text_is_key, text)).alias("row"),
        text_is_key.alias("is_key"),
    )
    deduplicated = _aggregate_by_content(
        hashed_docs,
        winner=(max_by(payload, "rank"), max_by("winner", "rank")),
        rank=(F.max("rank"),) * 2,
    )
    restored_row = col("row").withField(
        text_field, when(col("is_key"), col("content")).otherwise(text)
    )
    return (
        deduplicated.select("content", "winner.*")
        .select(restored_row.alias("row"))
        .select("row.*")
    )


def _with_digests(
    docs: DataFrame, content: Column, digest: TextFunction, *passthrough_cols: Column
) -> DataFrame:
    return docs.select(*passthrough_cols, content.alias("content")).withColumn(
        "digest", digest(col("content"))
    )


def _aggregate_by_content(
    hashed_docs: DataFrame, **aggregations: tuple[Column, Column]
) -> DataFrame:
    """Aggregate to one row per digest and content. Each aggregation is a (partial, merge) pair of expressions.

    The per-task stage is the map-side aggregation that Spark inserts before the first shuffle.
    """
    salted = hashed_docs.withColumn("task_salt", spark_partition_id() % _TASK_SALTS)
    partials = salted.groupBy("digest", "task_salt", "content").agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggregations.items())
    )
    return partials.groupBy("digest", "content").agg(
        *(merge_agg.alias(name) for name, (_, merge_agg) in aggregations.items())
    )
