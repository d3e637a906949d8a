"""Tests for skew handling: hot keys are detected by row count and each is split across tasks."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from barflow.operators import skew
from tests.builders import collect_sorted
from tests.physical import get_physical_plan


def test_range_blocks_stay_balanced_with_outlier(spark):
    ids_df = spark.range(200_000).union(spark.range(2**62, 2**62 + 1))
    block_sizes_df = ids_df.groupBy(skew.assign_range_block(ids_df, "id")).count()
    block_count, max_block_size = block_sizes_df.selectExpr(
        "count(*)", "max(count)"
    ).first()
    assert block_count < 1000 and max_block_size < 2000


def test_search_sorted_returns_left_insertion_index(spark):
    for boundaries in ([], [3], [-2, 0, 1, 5], [-(2**63), 2, 2**63 - 1]):
        result_df = spark.range(-4, 8).withColumn(
            "place", skew.search_sorted("id", boundaries)
        )
        assert collect_sorted(result_df) == [
            (value, sum(boundary < value for boundary in boundaries))
            for value in range(-4, 8)
        ]


def test_detects_all_hot_keys_in_small_table(spark):
    df = spark.range(6000).selectExpr("if(id < 4500, nullif(id % 1500, 0), id) AS key")
    flagged_df = skew.apply_by_group_size(
        df,
        ["key"],
        2,
        lambda cold_df: cold_df.selectExpr("false AS hot"),
        lambda hot_df: hot_df.selectExpr("true AS hot"),
    )
    assert collect_sorted(flagged_df.groupBy("hot").count()) == [
        (False, 1500),
        (True, 4500),
    ]


@pytest.mark.parametrize(
    ("null_keys", "hot_from", "hot"),
    [(100, 100, 0), (101, 100, 101), (2, 2, 0), (3, 2, 3)],
)
def test_pooled_counts_detect_hot_keys_exactly(spark, null_keys, hot_from, hot):
    df = spark.range(6000).selectExpr(f"if(id < {null_keys}, NULL, id) AS key")
    transforms = lambda cold_df: cold_df.selectExpr(
        "false AS hot"
    ), lambda hot_df: hot_df.selectExpr("true AS hot")
    flagged_df = skew.apply_by_group_size(
        df, ["key"], hot_from, *transforms, pooled=True
    )
    assert ("Union" in get_physical_plan(flagged_df)) == bool(hot)
    assert collect_sorted(flagged_df, "count(*)", "count_if(hot)") == [(6000, hot)]


def test_salting_distributes_over_a_thousand_hot_keys(spark):
    requests_df = spark.range(1200 * 40).selectExpr("id", "id % 1200 AS key")
    joined_df = skew.join_with_hot_key_salting(
        requests_df, spark.range(1200).toDF("key"), "key", "id", rows_per_task=2
    )
    grouped_by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    key_stats_df = grouped_by_key.agg(count("*"), F.min("task") < F.max("task")).drop(
        "key"
    )
    assert collect_sorted(key_stats_df) == [(40, True)] * 1200


def test_self_join_splits_hot_group_across_partitions_and_keeps_all_pairs(spark):
    df = spark.range(400).selectExpr("id", "if(id < 300, -1, id DIV 2) AS key")
    matches = skew.self_join_within_groups(
        df,
        ["key"],
        "id",
        30,
        lambda pairs_df: pairs_df.selectExpr(
            "a.id AS one", "b.id AS other", "spark_partition_id()"
        ),
    ).collect()
    expected = [
        *product(range(300), repeat=2),
        *((left_id, left_id ^ bit) for left_id in range(300, 400) for bit in (0, 1)),
    ]
    assert sorted((left_id, right_id) for left_id, right_id, _ in matches) == sorted(
        expected
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in matches).values())
        < len(matches) / 3
    )


def test_group_join_is_salted_without_dropping_or_duplicating_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, -1, id) AS key")
    groups_df = df.groupBy("key").agg(
        count("*").alias("size"), skew.aggregate_salt_mask("id").alias("salts")
    )
    joined_df = skew.salted_join_groups(df, groups_df, ["key"], "id")
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted(joined_df, "id", "size") == [
        (row_id, 2000 if row_id < 2000 else 1) for row_id in range(3000)
    ]
