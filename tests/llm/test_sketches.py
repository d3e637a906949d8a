"""Tests for sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from barflow.llm import sketches
from barflow.llm.sketches import Sketcher, with_sketches
from tests.builders import make_df, sort_rows, collect_sorted
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    generate_text,
)


def shingles(text: str | None) -> set[bytes]:
    words = (text or "").lower().encode().split()
    return {
        b" ".join(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_sketch(*texts: str | None, scale: int = 8) -> list[int]:
    hashes = {
        xxh64_intdigest(shingle, 42) >> 1
        for text in texts
        for shingle in shingles(text)
    }
    return sorted(value for value in hashes if value < 2**63 // scale)


def sketch_text_pairs(spark, *pairs):
    texts_df = make_df(spark, pairs, "one string, other string")
    return texts_df.select(
        *(Sketcher().sketch(texts_df[name]).alias(name) for name in texts_df.columns)
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    sketched_df = with_sketches(odd_docs)
    assert collect_sorted(sketched_df, "doc_id", "sketch") == sort_rows(
        (doc_id, reference_sketch(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(sketched_df, "sketch")
    assert with_sketches(no_docs).collect() == []


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    excerpt = " ".join(LONG_TEXT.split()[-1500:])
    extended_excerpt = f"{excerpt} {generate_text(random.Random(5), 1500)}"
    pairs_df = sketch_text_pairs(
        spark,
        (excerpt, LONG_TEXT),
        (extended_excerpt, LONG_TEXT),
        (extended_excerpt, excerpt),
    )
    scores_df = pairs_df.select(
        sketches.estimate_containment(pairs_df.one, pairs_df.other),
        sketches.estimate_jaccard(pairs_df.one, pairs_df.other),
    )
    contained, half_contained, overlapping = scores_df.collect()
    assert contained[0] == 1 and contained[1] < 0.01
    assert (half_contained[0], *overlapping) == pytest.approx((0.5, 0.5, 0.5), abs=0.08)


def test_empty_sketches_match_only_each_other(spark):
    text = generate_text(random.Random(6), 300)
    pairs_df = sketch_text_pairs(spark, (None, ""), ("", text), (text, ""))
    scores_df = pairs_df.select(
        sketches.estimate_containment(pairs_df.one, pairs_df.other),
        sketches.estimate_jaccard(pairs_df.one, pairs_df.other),
    )
    assert scores_df.collect() == [(1, 1), (0, 0), (0, 0)]


def test_sketches_merge_and_rescale_exactly(spark):
    left = LONG_TEXT[:60_000]
    right = LONG_TEXT[30_000:90_000] * 2
    merged = sketches.merge_sketches(col("one"), col("other"))
    columns = (
        merged,
        Sketcher(scale=64).rescale(merged),
        Sketcher().distinct_shingles(merged),
        sketches.sketch_to_hex(merged),
    )
    union, rescaled, cardinality, hex_string = (
        sketch_text_pairs(spark, (left, right)).select(*columns).first()
    )
    assert (union, rescaled) == (
        reference_sketch(left, right),
        reference_sketch(left, right, scale=64),
    )
    assert cardinality == pytest.approx(len(shingles(left) | shingles(right)), rel=0.08)
    assert hex_string == "".join(f"{value:016x}" for value in union)


def test_merges_sketches_by_source(odd_docs):
    assert collect_sorted(
        sketches.merge_sketches_by_group(with_sketches(odd_docs), ["source"])
    ) == sort_rows(
        (source, value)
        for source in ("a", "b", None)
        for value in reference_sketch(
            *(text for _, text, doc_source in EDGE_CASE_ROWS if doc_source == source)
        )
    )
