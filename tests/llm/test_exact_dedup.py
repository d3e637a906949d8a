"""Tests for exact deduplication against a dictionary-based reference implementation."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length, lower

from barflow.llm import queries
from barflow.llm.exact_dedup import drop_duplicates, find_duplicate_groups, sha256
from tests.builders import sort_rows, collect_sorted
from tests.duck import assert_same_as_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
)
from tests.physical import get_physical_plan


def always_colliding(text):
    return length(text) * 0


def expected_duplicate_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    canonical_ids = {
        text: max((key for key in ids if key is not None), default=None)
        for text, ids in groups.items()
    }
    return sort_rows(
        (key, canonical_ids[text], len(ids), key == canonical_ids[text])
        for text, ids in groups.items()
        for key in ids
    )


@pytest.mark.parametrize("digest", [sha256, always_colliding])
def test_groups_edge_case_rows_by_content_despite_hash_collisions(odd_docs, digest):
    assert collect_sorted(
        find_duplicate_groups(odd_docs, digest=digest).drop("digest")
    ) == expected_duplicate_groups(EDGE_CASE_ROWS)
    deduped_df = drop_duplicates(odd_docs, digest=digest)
    assert collect_sorted(deduped_df, "doc_id", "text", "source") == sort_rows(
        EDGE_CASE_ROWS[index] for index in (1, 2, 3, 4, 7, 8, 9)
    )
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_hot_key_and_long_texts_with_common_prefix(spark):
    texts = ["hot" if index % 3 else f"text {index % 500}" for index in range(3000)]
    rows = [
        (doc_id, text, "a")
        for doc_id, text in enumerate([*texts, LONG_TEXT + "x", LONG_TEXT + "y"])
    ]
    assert collect_sorted(
        find_duplicate_groups(make_documents_df(spark, rows).repartition(7)).drop(
            "digest"
        )
    ) == expected_duplicate_groups(rows)


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    docs_df = make_documents_from_texts(spark, ["", "word", "WORD", "other", None])
    assert collect_sorted(
        drop_duplicates(docs_df, normalise=lower), "doc_id", "text"
    ) == [(2, "WORD"), (3, "other"), (4, None)]


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", source) for source in "abcdef"]
    assert collect_sorted(
        drop_duplicates(make_documents_df(spark, rows))
    ) == collect_sorted(drop_duplicates(make_documents_df(spark, rows[::-1])))


def test_empty_input_returns_no_rows(no_docs):
    assert (
        find_duplicate_groups(no_docs).collect()
        == drop_duplicates(no_docs).collect()
        == []
    )


def test_plan_partially_aggregates_before_each_shuffle_without_python_udfs(odd_docs):
    plan = get_physical_plan(drop_duplicates(odd_docs.select("doc_id", "text")))
    assert [("partial_" in stage) for stage in plan.split(" Exchange ")] == [
        False,
        True,
        True,
    ]
    assert "task_salt" in plan and "Python" not in plan


def test_exact_duplicates_query_matches_sql(spark, data_dir):
    assert_same_as_sql(
        queries.exact_duplicates(spark, data_dir),
        queries.EXACT_DUPLICATES_SQL,
        data_dir,
    )
