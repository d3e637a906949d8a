"""Tests that source mixing meets its targets, samples documents without bias and is deterministic."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from barflow.llm import queries
from barflow.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources, plan_mix
from barflow.sources.datasets import dataset_path
from tests.builders import sort_rows, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
)
from tests.physical import get_physical_plan
from tests.settings import session_setting


def expected_targets(sizes: dict, weights: dict) -> dict:
    targets, budget = {}, sum(sizes.values())
    while pending_sources := sizes.keys() - targets.keys():
        shares = {
            source: budget * weights[source] / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped = {
            source: 3 * sizes[source]
            for source in pending_sources
            if shares[source] > 3 * sizes[source]
        }
        targets |= capped or shares
        budget -= sum(capped.values())
    return targets


def assert_meets_targets(plan: list, rows: list, weights: dict) -> None:
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    for row in plan:
        rows_by_source[row.source].append(row)
    assert len(plan) == len({(doc_id, source) for doc_id, _, source in rows})
    for source, target in expected_targets(sizes, weights).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 3
            for row in source_rows
            if row.size
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_skewed_and_capped_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 1500 + ["warm"] * 700 + ["cool"] * 200 + ["rare"] * 3 + [None] * 40
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    weights = {"hot": 1, "warm": 2, "cool": 2, "rare": 3, None: 1, "absent": 9}
    config = MixConfig(fan_in=8)
    plan_df = plan_mix(make_documents_df(spark, rows), weights, config)
    assert "Python" not in get_physical_plan(plan_df)
    assert_meets_targets(plan_df.collect(), rows, weights)
    assert collect_sorted(plan_df) == collect_sorted(
        plan_mix(make_documents_df(spark, rows[::-1]).repartition(5), weights, config)
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(pow(7, id % 3))) AS text", "'a' AS source"
    )
    plans = [
        plan_mix(docs_df, {"a": 1}, MixConfig(share=0.3, seed=seed)).collect()
        for seed in (0, 1)
    ]
    for plan in plans:
        sampled_counts = Counter(row.size for row in plan if row.copies)
        assert sampled_counts == {
            size: pytest.approx(0.3 * 4000, abs=100) for size in (1, 7, 49)
        }
    assert sorted(plans[0]) != sorted(plans[1])


def test_meets_targets_without_biasing_sampling_of_very_long_documents(spark):
    word_count_expr = "if(id % 203 < 3, 1000, 20)"
    docs_df = spark.range(200 * 203).selectExpr(
        "id AS doc_id",
        f"repeat('w ', {word_count_expr}) AS text",
        "id DIV 203 AS source",
    )
    plan = (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), MixConfig(share=0.4))
        .filter("copies > 0")
        .collect()
    )
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.size
    assert sampled_words == dict.fromkeys(range(200), pytest.approx(0.4 * 7000, abs=10))
    assert sum(row.size == 1000 for row in plan) == pytest.approx(0.4 * 600, abs=20)


def test_handles_edge_case_rows(odd_docs):
    weights = {"a": 1, "b": 2, None: 3}
    plan = plan_mix(odd_docs, assign_cyclic_weights(odd_docs, (1, 2, 3))).collect()
    assert_meets_targets(plan, EDGE_CASE_ROWS, weights)
    copies = {(row.doc_id, row.source): row.copies for row in plan}
    assert (copies[1, "a"], copies[6, "a"], copies[None, "a"], copies[7, None]) == (
        0,
        3,
        3,
        3,
    )
    mixed_df = mix_sources(odd_docs, weights)
    expected = [row for row in EDGE_CASE_ROWS for _ in range(copies[row[0], row[2]])]
    assert collect_sorted(mixed_df, "doc_id", "text", "source") == sort_rows(expected)
    assert_conflicting_columns_preserved(mixed_df)


def test_excludes_sources_with_missing_or_negative_weight(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", "listed"), (2, "c d", "unlisted"), (3, "e f", "negative")]
    )
    assert (
        collect_sorted(mix_sources(docs_df, {"listed": 0.1, "negative": -1}), "doc_id")
        == [(1,)] * 3
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mix_sources(no_docs, assign_cyclic_weights(no_docs, (1, 2, 3))).collect() == []
    )


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    sources = sorted(
        ["", "Z", "a", "é", chr(0xFF5E), "😀", *(f"src{index}" for index in range(300))]
    ) + [None]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        weights_df = assign_cyclic_weights(
            make_documents_df(spark, [(0, "", source) for source in sources[::-1] * 2]),
            (1, 2, 3),
        )
    assert collect_sorted(weights_df) == sort_rows(zip(sources, cycle((1, 2, 3))))


def test_source_mix_query_meets_targets(spark, data_dir):
    rows = collect_sorted(
        spark.read.parquet(dataset_path(data_dir, "documents")),
        "doc_id",
        "text",
        "source",
    )
    plan = queries.source_mix(spark, data_dir).collect()
    assert_meets_targets(
        plan, rows, dict(zip(sorted({row[2] for row in rows}), cycle((1, 2, 3))))
    )
    assert all(row.taken == row.copies * row.size for row in plan)
